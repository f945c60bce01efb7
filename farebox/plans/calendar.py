"""Volume over time: daily, weekly and monthly series, profiles, rolling
sums, and unusual days per fleet and per zone.

Raw trips are reduced to per-day (or per-hour) counts by one partially
aggregated pass; every window below runs over those counts, whose size is
bounded by the calendar (days x fleets, or days x zones), never over trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.functions import day_of_week, pickup_date
from farebox.operators.metrics import daily_counts, monthly_counts, percentage, share_of_group
from farebox.operators.quantiles import label_by_fences
from farebox.operators.ranking import top_k_per_group
from farebox.plans.common import clean_trips
from farebox.schema import GREEN, YELLOW


def daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per fleet and pickup date, stray years included."""
    return daily_counts(clean_trips(spark, source_dir))


def monthly_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per fleet, pickup year and month."""
    return monthly_counts(clean_trips(spark, source_dir))


def hourly_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per fleet, weekday and hour of pickup, with each cell's
    share of the fleet's trips."""
    cells = clean_trips(spark, source_dir).groupBy(
        "taxi_type", day_of_week("pickup_ts").alias("day_of_week"), F.hour("pickup_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return share_of_group(cells, "trips", ["taxi_type"]).select(
        "taxi_type", F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "trips", "share_pct"
    )


def busiest_day_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest pickup date of each fleet and month, ties to the earlier date."""
    daily = daily_counts(clean_trips(spark, source_dir)).withColumns(
        {"year": F.year("pickup_date"), "month": F.month("pickup_date")}
    )
    best = top_k_per_group(
        daily, ["taxi_type", "year", "month"], [F.desc("trips"), F.asc("pickup_date")], 1
    )
    return best.select("taxi_type", "year", "month", "pickup_date", "trips")


def rolling_7day_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's trips over the seven calendar days ending on each date
    with trips; absent days count zero, and the average always divides by 7."""
    daily = daily_counts(clean_trips(spark, source_dir))
    by_day = F.unix_date("pickup_date").cast("long")
    w = Window.partitionBy("taxi_type").orderBy(by_day).rangeBetween(-6, 0)
    return daily.select(
        "taxi_type",
        "pickup_date",
        "trips",
        F.sum("trips").over(w).cast("long").alias("trips_7d"),
    ).withColumn("avg_7d", F.col("trips_7d") / F.lit(7.0))


def week_start(ts: str) -> Column:
    """The Monday on or before the date of ``ts`` (time-zone free)."""
    d = pickup_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def week_over_week_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet and Monday-to-Sunday week, with the previous week's
    count and the percentage change."""
    weekly = clean_trips(spark, source_dir).groupBy(
        "taxi_type", week_start("pickup_ts").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    prev = weekly.select(
        "taxi_type",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("trips").alias("prev_trips"),
    )
    joined = weekly.join(prev, ["taxi_type", "week_start"], "left")
    change = F.try_divide((F.col("trips") - F.col("prev_trips")).cast("double") * F.lit(100.0), F.col("prev_trips").cast("double"))
    return joined.select("taxi_type", "week_start", "trips", "prev_trips", change.alias("change_pct"))


def fleet_monthly_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly clean trips of both fleets side by side, with the green share."""
    monthly = monthly_counts(clean_trips(spark, source_dir))
    wide = monthly.groupBy("year", "month").agg(
        F.sum(F.when(F.col("taxi_type") == F.lit(YELLOW), F.col("trips")).otherwise(F.lit(0))).cast("long").alias("yellow_trips"),
        F.sum(F.when(F.col("taxi_type") == F.lit(GREEN), F.col("trips")).otherwise(F.lit(0))).cast("long").alias("green_trips"),
    )
    return wide.withColumn(
        "green_share_pct", percentage(F.col("green_trips"), F.col("yellow_trips") + F.col("green_trips"))
    )


def monthly_anomaly_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of every month labelled High, Low or Normal per fleet,
    against fences from that month's own daily counts."""
    daily = daily_counts(clean_trips(spark, source_dir)).withColumns(
        {"year": F.year("pickup_date"), "month": F.month("pickup_date")}
    )
    labelled = label_by_fences(daily, ["taxi_type", "year", "month"], "trips")
    return labelled.select(
        "taxi_type", "pickup_date", "trips", F.col("q_lo").cast("long"), F.col("q_hi").cast("long"), "anomaly"
    )


def zone_daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pickup zone's daily counts labelled against fences from that
    zone's own month; a zone-month with one day is Normal."""
    daily = (
        clean_trips(spark, source_dir)
        .groupBy("taxi_type", "pu_location_id", pickup_date("pickup_ts").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumns({"year": F.year("pickup_date"), "month": F.month("pickup_date")})
    )
    labelled = label_by_fences(daily, ["taxi_type", "pu_location_id", "year", "month"], "trips")
    return labelled.select("taxi_type", "pu_location_id", "pickup_date", "trips", "anomaly")
