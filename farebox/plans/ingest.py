"""Ingest jobs: clean trips, rejected rows, the zone lookup, enrichment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from farebox.operators.charges import with_restored_charges
from farebox.operators.cleanse import cleanse_trips, quarantine_trips
from farebox.operators.dedup import deduplicate_raw
from farebox.operators.enrich import enrich_trips
from farebox.operators.filters import filter_year
from farebox.operators.monthly_load import load_month
from farebox.plans.common import clean_trips, enriched_trips, raw_fleets, zones
from farebox.schema import CLEAN_COLUMNS
from farebox.sources.cleanup import remove_own_table
from farebox.sources.raw import TRIP_COLUMNS, scan_trips_csv, scan_zone_lookup
from farebox.sources.workspace import work_dir
from farebox.sources.zones import load_zone_lookup as name_zones


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a Parquet table at a new ``path``; never overwrites."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clean_table(trips: DataFrame, path: str, by_month: bool = True) -> None:
    """Write clean trips as a Parquet table at a new ``path``.

    With ``by_month`` (for a table many jobs will read), rows are first
    range-partitioned on fleet and pickup time, then stored in fleet, pickup
    year and pickup month folders: every task holds a contiguous stretch of
    time and writes into one or two month folders, a busy month is split over
    many tasks, and month filters on the table read only their folders.  The
    price is one shuffle of the clean rows.

    Without it (for a table read once or twice), there is no shuffle: rows go
    to fleet folders, sorted by pickup time within each task so Parquet
    row-group time ranges stay tight and month filters skip most row groups.
    """
    if not by_month:
        write_table(trips.sortWithinPartitions("taxi_type", "pickup_ts"), path, ("taxi_type",))
        return
    by_time = trips.repartitionByRange("taxi_type", "pickup_ts").withColumns(
        {"pickup_year": F.year("pickup_ts"), "pickup_month": F.month("pickup_ts")}
    )
    # Sorted by the folder columns first, as the writer needs, then by time.
    ordered = by_time.sortWithinPartitions("taxi_type", "pickup_year", "pickup_month", "pickup_ts")
    write_table(ordered, path, ("taxi_type", "pickup_year", "pickup_month"))


def ingest_clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read both fleets' raw records, validate them and write one typed table
    of clean trips in fleet, year and month folders; returns the table."""
    path = work_dir(spark, "clean_trips")
    trips = clean_trips(spark, source_dir)
    write_clean_table(trips, path)
    return spark.read.schema(trips.schema).parquet(path).select(*CLEAN_COLUMNS)


def ingest_clean_trips_truncated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips with the looser numeric bound (distance and fare above -1),
    the bound an integer-truncating comparison applies in effect."""
    return clean_trips(spark, source_dir, truncate=True)


def quarantine_rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every rejected raw row, with the first reason it failed, to a
    quarantine table apart from the clean table; returns the quarantine."""
    path = work_dir(spark, "quarantine")
    write_table(quarantine_trips(*raw_fleets(spark, source_dir)), path)
    return spark.read.parquet(path)


def load_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup read with a declared schema, under the join names."""
    return zones(spark, source_dir)


def enrich_trips_with_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean trip with its pickup and drop-off borough, zone and
    service zone; ids without a zone give nulls."""
    return enriched_trips(spark, source_dir)


def load_csv_archive(spark: SparkSession, fleet_folders: list[str], zones_path: str) -> DataFrame:
    """Enriched clean trips of an archive that arrives as CSV with header rows:
    one folder of files for each fleet, and the zone lookup as a file.  Files may
    order their columns differently.

    Columns are read as text and converted by the cleansing checks, so an
    amount that is no number rejects its row and does not end the job."""
    fleets = [scan_trips_csv(spark, folder, required=TRIP_COLUMNS) for folder in fleet_folders]
    lookup = name_zones(scan_zone_lookup(spark, zones_path, "csv"))
    return enrich_trips(cleanse_trips(*fleets), lookup)


def deduplicate_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips with repeated deliveries of one raw record kept once,
    written as a table."""
    deduped = [deduplicate_raw(r) for r in raw_fleets(spark, source_dir)]
    path = work_dir(spark, "deduplicated_trips")
    write_table(cleanse_trips(*deduped), path)
    return spark.read.parquet(path)


def reload_month_idempotent(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Load each month of ``year`` into a month-partitioned table, then load all
    twelve again; each load replaces its month, so nothing doubles."""
    path, staged = work_dir(spark, "monthly_trips"), work_dir(spark, "staged_months")
    # The raw tables are read once; each month is then loaded from its own folder.
    trips = filter_year(clean_trips(spark, source_dir, pickup_dates=(date(year, 1, 1), date(year + 1, 1, 1))), year)
    write_table(trips.withColumn("staged_month", F.month("pickup_ts")), staged, ("staged_month",))
    stored = spark.read.schema(StructType([*trips.schema, StructField("staged_month", IntegerType())])).parquet(staged)
    for _ in range(2):
        for month in range(1, 13):
            one = stored.filter(F.col("staged_month") == month).drop("staged_month")
            load_month(one, path, year, month)
    remove_own_table(spark, staged)
    return (
        spark.read.parquet(path)
        .filter(F.col("pickup_year") == F.lit(year))
        .select(*CLEAN_COLUMNS, F.col("pickup_month").cast("int"))
    )


def restore_lost_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all raw records as a table, with congestion surcharges and airport
    fees that got lost restored from the total; returns the damaged records."""
    path = work_dir(spark, "restored_charges")
    records = with_restored_charges(*raw_fleets(spark, source_dir))
    write_table(records, path)
    return (
        spark.read.schema(records.schema)
        .parquet(path)
        .filter(F.col("charges") != "complete")
        .select(
            "taxi_type",
            "raw_pickup",
            "pu_location_id",
            "do_location_id",
            "total_amount",
            "congestion_surcharge",
            "airport_fee",
            (F.col("charges") == "restored").alias("restored"),
        )
    )
