"""Data quality: what is dirty in the raw records and in the zone lookup,
repeated deliveries, and clean trips that deserve a second look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.functions import duration_minutes
from farebox.operators.cleanse import REJECT_REASONS, non_negative, reject_reason, with_trip_times
from farebox.operators.dedup import copy_groups
from farebox.operators.enrich import BROADCAST_MAX_ROWS, has_at_most, small_side
from farebox.operators.filters import filter_year
from farebox.operators.metrics import percentage
from farebox.plans.common import clean_trips, unified_raw, zones
from farebox.plans.ingest import write_table
from farebox.schema import CLEAN_COLUMNS
from farebox.sources.workspace import work_dir

# The checks of the data quality report, in report order.
QUALITY_CHECKS = (
    "bad_pickup",
    "bad_dropoff",
    "null_dropoff",
    "bad_distance",
    "bad_fare",
    "zero_distance",
    "null_passengers",
    "outside_2023",
    "dropoff_before_pickup",
    "no_pickup_zone",
    "no_dropoff_zone",
    "extra_copies",
)


def _zone_flags(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    ids = lookup.select("location_id").distinct()
    pick = ids.select(F.col("location_id").alias("pu_location_id"), F.lit(True).alias("_pu_known"))
    drop = ids.select(F.col("location_id").alias("do_location_id"), F.lit(True).alias("_do_known"))
    if has_at_most(ids, BROADCAST_MAX_ROWS):
        pick, drop = F.broadcast(pick), F.broadcast(drop)
    return raw.join(pick, "pu_location_id", "left").join(drop, "do_location_id", "left")


def quality_counts(raw: DataFrame, lookup: DataFrame, year: int = 2023) -> DataFrame:
    """Raw rows failing each check, per fleet, one row per fleet and check.

    All row checks come from one pass with conditional counts; the copy
    count groups rows by all columns (see :mod:`farebox.operators.dedup`).
    """
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    flagged = with_trip_times(_zone_flags(raw, lookup))
    checks = {
        "bad_pickup": pickup.isNull(),
        "bad_dropoff": dropoff.isNull(),
        "null_dropoff": F.col("raw_dropoff").isNull(),
        "bad_distance": ~non_negative("trip_distance"),
        "bad_fare": ~non_negative("fare_amount"),
        "zero_distance": F.col("trip_distance") == F.lit(0.0),
        "null_passengers": F.col("passenger_count").isNull(),
        "outside_2023": pickup.isNotNull() & (F.year(pickup) != F.lit(year)),
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
        "no_pickup_zone": F.col("_pu_known").isNull(),
        "no_dropoff_zone": F.col("_do_known").isNull(),
    }
    row_checks = flagged.groupBy("taxi_type").agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()]
    )
    copies = (
        copy_groups(raw, min_copies=2)
        .groupBy("taxi_type")
        .agg(F.sum(F.col("copies") - F.lit(1)).alias("extra_copies"))
    )
    wide = row_checks.join(copies, "taxi_type", "left").fillna(0, subset=["extra_copies"])
    names = list(checks) + ["extra_copies"]
    return wide.unpivot(["taxi_type"], [F.col(n).cast("long").alias(n) for n in names], "check", "rows")


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw rows failing each validation check per fleet, and write the
    report as a table."""
    report = quality_counts(unified_raw(spark, source_dir), zones(spark, source_dir))
    path = work_dir(spark, "data_quality_report")
    write_table(report, path)
    return spark.read.parquet(path)


def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records delivered more than once, with the number of copies."""
    groups = copy_groups(unified_raw(spark, source_dir))
    return groups.select(
        "taxi_type",
        "raw_pickup",
        "raw_dropoff",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "copies",
    )


def out_of_period_trips(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Clean trips whose pickup lies outside the reporting year."""
    return filter_year(clean_trips(spark, source_dir), year, inside=False)


def unmatched_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids used by clean trips that have no zone, per fleet and role,
    with how many trips use them."""
    trips = clean_trips(spark, source_dir)
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
        )
    )
    used = (
        trips.select("taxi_type", roles.alias("r"))
        .groupBy("taxi_type", F.col("r.role").alias("role"), F.col("r.location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = small_side(zones(spark, source_dir).select("location_id"))
    return used.join(known, "location_id", "left_anti").select("taxi_type", "role", "location_id", "trips")


def audit_zone_lookup(lookup: DataFrame) -> DataFrame:
    """Rows of the zone lookup with at least one issue, and the sorted issues:
    duplicate_id, null_service_zone, null_zone, untrimmed."""
    ws = r"^\s|\s$"
    dup = F.count(F.lit(1)).over(Window.partitionBy("location_id")) > F.lit(1)
    untrimmed = F.coalesce(F.col("borough").rlike(ws), F.lit(False)) | F.coalesce(F.col("zone").rlike(ws), F.lit(False))
    issues = F.array_compact(
        F.array(
            F.when(dup, F.lit("duplicate_id")),
            F.when(F.col("service_zone").isNull(), F.lit("null_service_zone")),
            F.when(F.col("zone").isNull(), F.lit("null_zone")),
            F.when(untrimmed, F.lit("untrimmed")),
        )
    )
    return lookup.select("location_id", "borough", "zone", "service_zone", issues.alias("issues")).filter(
        F.size("issues") > F.lit(0)
    )


def zone_lookup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the zone lookup before any join uses it."""
    return audit_zone_lookup(zones(spark, source_dir))


def dropoff_before_pickup_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips whose drop-off precedes the pickup, with how many minutes
    back it lies."""
    trips = clean_trips(spark, source_dir).filter(F.col("dropoff_ts") < F.col("pickup_ts"))
    return trips.select(*CLEAN_COLUMNS, duration_minutes("dropoff_ts", "pickup_ts").alias("minutes_back"))


def trip_speed_outliers(spark: SparkSession, source_dir: str, max_mph: float = 80.0) -> DataFrame:
    """Clean trips that move forward in time at a mean speed above ``max_mph``
    miles per hour, impossible for a taxi in the city: meter or clock faults
    that cleansing lets through."""
    trips = clean_trips(spark, source_dir).withColumn("duration_minutes", duration_minutes())
    mph = F.col("trip_distance") / (F.col("duration_minutes") / F.lit(60.0))
    return (
        trips.filter(F.col("duration_minutes") > F.lit(0.0))
        .withColumn("mph", mph)
        .filter(F.col("mph") > F.lit(max_mph))
        .select(*CLEAN_COLUMNS, "duration_minutes", "mph")
    )


def vendor_rejection_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows each technology provider (VendorID) sends per fleet, how many
    fail validation, the rejected percentage and the count per first reason,
    so the owner of each feed sees its own error rate.  One pass."""
    raw = with_trip_times(unified_raw(spark, source_dir)).withColumn("_reason", reject_reason())
    per_reason = [F.count_if(F.col("_reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    agg = raw.groupBy("taxi_type", "VendorID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected_rows"),
        *per_reason,
    )
    return agg.select(
        "taxi_type",
        F.col("VendorID").alias("vendor_id"),
        "raw_rows",
        "rejected_rows",
        percentage("rejected_rows", "raw_rows").alias("rejected_pct"),
        *REJECT_REASONS,
    )
