"""The trip report: borough counts and rankings, short expensive trips by
weekday, June's unusual days, March's fare per mile, solo share and each
fleet's peak month, plus the run that publishes them together."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.functions import fare_per_mile, month_name
from farebox.operators.enrich import attach_statistics
from farebox.operators.filters import (
    filter_by_label,
    filter_positive_distance,
    filter_short_expensive,
    filter_year_month,
)
from farebox.operators.metrics import (
    avg_fare_per_mile,
    borough_counts,
    daily_counts,
    monthly_counts,
    solo_share,
    table_shape,
    weekday_counts,
)
from farebox.operators.quantiles import label_by_fences
from farebox.operators.ranking import peak_month, preview_rows, sort_results, top_boroughs as rank_boroughs
from farebox.plans.common import clean_trips, enriched_trips, zones
from farebox.schema import CLEAN_COLUMNS, ENRICHED_COLUMNS, GREEN, REPORT_ROWS_SCHEMA, YELLOW
from farebox.sources.raw import TripTables
from farebox.sources.results import publish_run, published_row_counts, scan_json_results
from farebox.sources.cleanup import remove_own_table
from farebox.sources.workspace import work_dir

ANOMALY_SCHEMA = StructType(
    [
        StructField("date", StringType(), True),
        StructField("count", LongType(), True),
        StructField("anomaly", StringType(), True),
    ]
)


# ---------------------------------------------------------------- operators


def short_expensive_by_weekday(
    trips: DataFrame,
    fleet: str = YELLOW,
    fare_above: float = 50.0,
    distance_below: float = 1.0,
    start: str = "2023-01-01",
    end: str = "2023-01-07",
) -> DataFrame:
    """Trips over ``fare_above`` dollars and under ``distance_below`` miles per
    weekday of pickup in a date range: ``day_of_week`` (1 = Sunday),
    ``day_name`` and ``trips``; weekdays without such trips are absent."""
    picked = filter_short_expensive(
        trips.filter(F.col("taxi_type") == F.lit(fleet)), fare_above, distance_below, start, end
    )
    return weekday_counts(picked)


def daily_anomalies(
    trips: DataFrame,
    year: int = 2023,
    month: int = 6,
    fleet: str = YELLOW,
    probs: tuple[float, float] = (0.4, 0.6),
    k: float = 1.5,
) -> DataFrame:
    """Each day of one month labelled High, Low or Normal by its trip count
    against fences from that month's own daily counts.

    Columns ``date`` (text ``yyyy-MM-dd``), ``count`` and ``anomaly``.  Days
    without trips are absent; an empty month gives no rows.
    """
    month_trips = filter_year_month(trips.filter(F.col("taxi_type") == F.lit(fleet)), year, month)
    counts = daily_counts(month_trips, by=("taxi_type",))
    labelled = label_by_fences(counts, ["taxi_type"], "trips", probs, k)
    return labelled.select(
        F.date_format("pickup_date", "yyyy-MM-dd").alias("date"),
        F.col("trips").alias("count"),
        "anomaly",
    )


def fare_per_mile_rows(
    trips: DataFrame, year: int = 2023, month: int = 3, fleet: str = YELLOW, truncate: bool = False
) -> DataFrame:
    """Every trip of one month with a positive distance, its fare per mile and
    the month's plain mean of those ratios on every row.

    The mean is attached by a join on the fleet key (one statistics row), so
    the trips stay distributed; nothing is collected.
    """
    picked = filter_positive_distance(
        filter_year_month(trips.filter(F.col("taxi_type") == F.lit(fleet)), year, month), truncate
    ).select("taxi_type", "fare_amount", "trip_distance")
    mean = avg_fare_per_mile(picked, by=("taxi_type",))
    rows = picked.select("taxi_type", fare_per_mile().alias("fare_per_mile"))
    return attach_statistics(rows, mean, ["taxi_type"], per_fleet=True).select("fare_per_mile", "avg_fare_per_mile")


def published_results(trips: DataFrame, zone_lookup: DataFrame, counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The twelve published results, keyed by result name, as lazy plans."""
    if counts is None:
        counts = borough_counts(trips, zone_lookup)
    top = rank_boroughs(counts)
    out: dict[str, DataFrame] = {}
    for fleet, prefix in ((YELLOW, "yellow"), (GREEN, "green")):
        for role in ("pickup", "dropoff"):
            sel = (F.col("taxi_type") == F.lit(fleet)) & (F.col("role") == F.lit(role))
            out[f"{prefix}_{role}"] = counts.filter(sel)
    for fleet, prefix in ((YELLOW, "yellow"), (GREEN, "green")):
        for role in ("pickup", "dropoff"):
            sel = (F.col("taxi_type") == F.lit(fleet)) & (F.col("role") == F.lit(role))
            out[f"{prefix}_{role}_top5"] = top.filter(sel)
    out["yellow_filtered_trip_counts"] = short_expensive_by_weekday(trips)
    out["yellow_june_2023_anomalies"] = sort_results(daily_anomalies(trips), ["date"])
    out["yellow_march_2023_fare_per_mile"] = fare_per_mile_rows(trips)
    out["most_popular_months"] = peak_month(monthly_counts(trips, with_year=False))
    return out


# ---------------------------------------------------------------- jobs


def borough_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per fleet, role (pickup or drop-off) and borough."""
    return borough_counts(clean_trips(spark, source_dir), zones(spark, source_dir))


def top_boroughs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest boroughs per fleet and role, with their rank."""
    return rank_boroughs(borough_counts(clean_trips(spark, source_dir), zones(spark, source_dir)), k=5)


def short_expensive_trips_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips of 1-7 January 2023 over 50 dollars and under one mile, per weekday."""
    week = (date(2023, 1, 1), date(2023, 1, 8))
    return short_expensive_by_weekday(clean_trips(spark, source_dir, fleets=(YELLOW,), pickup_dates=week))


def daily_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day of June 2023 labelled by its clean yellow trip count, in date
    order (at most 31 rows)."""
    june = (date(2023, 6, 1), date(2023, 7, 1))
    return sort_results(daily_anomalies(clean_trips(spark, source_dir, fleets=(YELLOW,), pickup_dates=june)), ["date"])


def fare_per_mile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile of every yellow trip of March 2023 with positive distance,
    with the month's mean on every row."""
    march = (date(2023, 3, 1), date(2023, 4, 1))
    return fare_per_mile_rows(clean_trips(spark, source_dir, fleets=(YELLOW,), pickup_dates=march))


def fare_per_mile_truncated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The March 2023 fare-per-mile report over trips of at least one mile."""
    march = (date(2023, 3, 1), date(2023, 4, 1))
    return fare_per_mile_rows(clean_trips(spark, source_dir, fleets=(YELLOW,), pickup_dates=march), truncate=True)


def solo_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of clean trips with exactly one passenger, per fleet."""
    return solo_share(clean_trips(spark, source_dir))


def peak_month_per_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's busiest month of the year (years folded together)."""
    return peak_month(monthly_counts(clean_trips(spark, source_dir), with_year=False))


def peak_month_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's busiest month with its full English name."""
    peak = peak_month_per_fleet(spark, source_dir)
    return peak.select("taxi_type", "month", month_name("month").alias("month_name"), "trips")


def anomaly_days_by_label(
    spark: SparkSession, source_dir: str, labels: Iterable[str] = ("High", "Low")
) -> DataFrame:
    """The days of the June 2023 anomaly result carrying one of ``labels``."""
    return filter_by_label(daily_volume_anomalies(spark, source_dir), labels)


def enriched_table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each fleet's enriched trips."""
    return table_shape(enriched_trips(spark, source_dir))


def preview_enriched_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` enriched trips of each fleet in a fixed order."""
    order = [
        "pickup_ts",
        "dropoff_ts",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "trip_distance",
        "passenger_count",
    ]
    return preview_rows(enriched_trips(spark, source_dir).select(*ENRICHED_COLUMNS), order, n)


def publish_report(spark: SparkSession, source: str | TripTables, root: str | None = None, run_id: str | None = None) -> dict[str, str]:
    """Cleanse both fleets once, compute the twelve results and publish them
    as JSON Lines under one new run folder; returns the folder of each.

    The raw tables are scanned once: the clean trips are written as a table
    in the shared work folder and every result reads that table.  The borough
    counts feed eight results and are checkpointed once.  Results are written
    by concurrent jobs, and their row counts come from one job over the
    published files, so no trip row reaches the driver.
    """
    from farebox.plans.ingest import write_clean_table

    # Read a few times and then dropped: no shuffle to a month layout, time
    # order within each task is enough for the month filters to skip row groups.
    clean_path = work_dir(spark, "report_clean_trips")
    clean = clean_trips(spark, source)
    write_clean_table(clean, clean_path, by_month=False)
    trips = spark.read.schema(clean.schema).parquet(clean_path).select(*CLEAN_COLUMNS)
    lookup = zones(spark, source)
    counts = borough_counts(trips, lookup).checkpoint(eager=True)
    results = published_results(trips, lookup, counts)
    root = root or work_dir(spark, "trip_reports")
    paths = publish_run(results, root, run_id)
    remove_own_table(spark, clean_path)
    return paths


def trip_report_run(spark: SparkSession, source_dir: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the twelve results of the trip report under one new run folder;
    returns each result's row count."""
    return published_row_counts(spark, publish_report(spark, source_dir, root, run_id))


def published_report_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All rows of a published trip report as one table, read back from its files:
    the columns of :data:`REPORT_ROWS_SCHEMA`, null where a result has no such column.
    ``paths`` are the folders that :func:`publish_report` returns."""
    stored = StructType([*REPORT_ROWS_SCHEMA.fields, StructField("count", LongType())])
    rows = spark.read.schema(stored).json(list(paths.values()))
    name = F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+$", 1)
    columns = {
        "result_name": name,
        # Results of one fleet name it only in their own name.
        "taxi_type": F.coalesce("taxi_type", F.when(name.startswith("yellow"), YELLOW).when(name.startswith("green"), GREEN)),
        "trips": F.coalesce("trips", "count"),
    }
    return rows.select(*[columns.get(c, F.col(c)).alias(c) for c in REPORT_ROWS_SCHEMA.fieldNames()])


def read_saved_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the June 2023 anomaly result as the report run does, then read
    it back from its JSON folder with a declared schema."""
    result = daily_volume_anomalies(spark, source_dir).orderBy("date")
    paths = publish_run({"yellow_june_2023_anomalies": result}, work_dir(spark, "saved_results"))
    return scan_json_results(spark, paths["yellow_june_2023_anomalies"], ANOMALY_SCHEMA)
