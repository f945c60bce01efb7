"""Approximate answers that stay cheap over the full history: sketched
quantiles and distinct counts, heavy-hitter routes, and a sampled mean.

``percentile_approx`` and ``approx_count_distinct`` keep fixed-size sketches
that merge map-side, so their cost does not grow with a group's size and a
hot group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import duration_minutes, fare_per_mile
from farebox.operators.cleanse import cleanse_trips
from farebox.operators.filters import filter_positive_distance
from farebox.plans.common import clean_trips, raw_fleets
from farebox.plans.routes import route_counts
from farebox.schema import YELLOW

# Rank error of the quantile sketches: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_fare_per_mile_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fare per mile per fleet
    and month (rank error at most 0.1% of the group), with the exact count."""
    trips = filter_positive_distance(clean_trips(spark, source_dir))
    q = F.percentile_approx(fare_per_mile(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = trips.groupBy("taxi_type", F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "taxi_type", "year", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_routes(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and the estimated number of distinct zone-to-zone routes
    per fleet and month (HyperLogLog++, relative standard deviation ``rsd``)."""
    trips = clean_trips(spark, source_dir)
    route = F.xxhash64("pu_location_id", "do_location_id")
    return trips.groupBy("taxi_type", F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(route, rsd).cast("long").alias("routes_est")
    )


def approx_heavy_routes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of a fleet's trips, with their counts.

    Route keys are pairs of zone ids, a domain bounded by the zone count
    squared, so the per-route counts are exact: a partial aggregation reduces
    every input task to at most one row per route before the shuffle.  Exact
    counts satisfy any heavy-hitter error bound.
    """
    routes = route_counts(clean_trips(spark, source_dir))
    totals = routes.groupBy("taxi_type").agg(F.sum("trips").alias("_n"))
    return (
        routes.join(totals, "taxi_type")
        .filter(F.col("trips") >= F.lit(share) * F.col("_n"))
        .select("taxi_type", "pu_location_id", "do_location_id", F.col("trips").alias("trips_est"))
    )


def approx_trip_duration_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median duration in minutes of trips that move forward in
    time, per fleet, pickup zone and month, with the exact trip count."""
    trips = clean_trips(spark, source_dir).filter(F.col("dropoff_ts") > F.col("pickup_ts"))
    return trips.groupBy(
        "taxi_type", "pu_location_id", F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx(duration_minutes(), 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
    )


def sampled_fare_per_mile_mean(
    spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42, fleet: str = YELLOW
) -> DataFrame:
    """Estimate each month's mean fare per mile from a Bernoulli sample of
    ``fraction`` of the trips with positive distance, with the standard error
    and a 95% normal confidence interval of the estimate."""
    # Drawn from the raw rows: only sampled trips are parsed and checked.
    raw = [r.sample(withReplacement=False, fraction=fraction, seed=seed) for r in raw_fleets(spark, source_dir, (fleet,))]
    sample = filter_positive_distance(cleanse_trips(*raw))
    est = sample.groupBy("taxi_type", F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("sample_trips"),
        F.avg(fare_per_mile()).alias("est_avg_fare_per_mile"),
        F.stddev_samp(fare_per_mile()).alias("_sd"),
    )
    se = F.col("_sd") / F.sqrt(F.col("sample_trips"))
    return est.select(
        "taxi_type",
        "year",
        "month",
        "sample_trips",
        "est_avg_fare_per_mile",
        se.alias("std_error"),
        (F.col("est_avg_fare_per_mile") - F.lit(1.96) * se).alias("ci_low"),
        (F.col("est_avg_fare_per_mile") + F.lit(1.96) * se).alias("ci_high"),
    )
