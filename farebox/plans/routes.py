"""Where trips go: borough flows, busiest routes and zones, short expensive
trips by zone, and each zone's peak hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import duration_minutes
from farebox.operators.filters import filter_pickup_between
from farebox.operators.metrics import percentage
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.ranking import top_k_per_group
from farebox.plans.common import clean_trips, enriched_trips


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare per fleet from each pickup borough to each drop-off
    borough."""
    return enriched_trips(spark, source_dir).groupBy("taxi_type", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per fleet and zone-to-zone route."""
    return trips.groupBy("taxi_type", "pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))


def top_zone_routes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most travelled zone-to-zone routes per fleet."""
    ranked = top_k_per_group(
        route_counts(clean_trips(spark, source_dir)),
        ["taxi_type"],
        [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")],
        k,
    )
    return ranked.select("taxi_type", F.col("rank").cast("int"), "pu_location_id", "do_location_id", "trips")


def top_zones_per_borough(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup zones inside each borough, per fleet."""
    trips = enriched_trips(spark, source_dir).filter(F.col("pickup_borough").isNotNull())
    counts = trips.groupBy("taxi_type", "pickup_borough", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.first("pickup_zone", ignorenulls=True).alias("pickup_zone")
    )
    ranked = top_k_per_group(counts, ["taxi_type", "pickup_borough"], [F.desc("trips"), F.asc("pu_location_id")], k)
    return ranked.select(
        "taxi_type", "pickup_borough", F.col("rank").cast("int"), "pu_location_id", "pickup_zone", "trips"
    )


def short_expensive_by_zone(
    spark: SparkSession,
    source_dir: str,
    start: str = "2023-01-01",
    end: str = "2023-12-31",
    fare_above: float = 50.0,
    distance_below: float = 1.0,
) -> DataFrame:
    """Short but expensive trips per fleet and pickup zone over a period, and
    their share of the zone's trips in that period."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    trips = filter_pickup_between(
        clean_trips(spark, source_dir, pickup_dates=(first, last + timedelta(days=1))), start, end
    )
    short_exp = (F.col("fare_amount") > F.lit(fare_above)) & (F.col("trip_distance") < F.lit(distance_below))
    agg = trips.groupBy("taxi_type", "pu_location_id").agg(
        F.count_if(short_exp).alias("trips"), F.count(F.lit(1)).alias("_all")
    )
    return agg.filter(F.col("trips") > F.lit(0)).select(
        "taxi_type", "pu_location_id", "trips", percentage("trips", "_all").alias("share_pct")
    )


def zone_hourly_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pickup zone's busiest hour of day per fleet, ties to the smaller hour."""
    hourly = clean_trips(spark, source_dir).groupBy("taxi_type", "pu_location_id", F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    best = F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour")))
    return hourly.groupBy("taxi_type", "pu_location_id").agg(
        F.sum("trips").cast("long").alias("total_trips"), best.alias("b")
    ).select(
        "taxi_type",
        "pu_location_id",
        "total_trips",
        (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
        F.col("b.trips").alias("peak_trips"),
    )


def trip_speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The congestion profile of the city: per fleet, pickup borough and hour
    of day, trips that move forward in time and cover distance, and their
    exact discrete median speed in miles per hour."""
    trips = enriched_trips(spark, source_dir).withColumn("minutes", duration_minutes())
    moving = trips.filter((F.col("minutes") > F.lit(0.0)) & (F.col("trip_distance") > F.lit(0.0)))
    speeds = moving.select(
        "taxi_type",
        "pickup_borough",
        F.hour("pickup_ts").alias("hour"),
        (F.col("trip_distance") / (F.col("minutes") / F.lit(60.0))).alias("mph"),
    ).checkpoint(eager=True)
    keys = ["taxi_type", "pickup_borough", "hour"]
    return exact_quantiles(speeds, keys, "mph", (0.5,), ("median_mph",), count_name="trips")


def two_way_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone pairs travelled in both directions, per fleet: trips each way and
    the balance, the smaller direction's share of the pair's trips (50 means
    as many trips back as out).  Each unordered pair appears once, with
    ``zone_a`` the smaller id; trips within one zone are left out."""
    routes = route_counts(clean_trips(spark, source_dir)).filter(F.col("pu_location_id") != F.col("do_location_id"))
    a = F.least("pu_location_id", "do_location_id")
    b = F.greatest("pu_location_id", "do_location_id")
    forward = F.col("pu_location_id") == a
    pairs = routes.groupBy("taxi_type", a.alias("zone_a"), b.alias("zone_b")).agg(
        F.sum(F.when(forward, F.col("trips")).otherwise(F.lit(0))).cast("long").alias("trips_a_to_b"),
        F.sum(F.when(~forward, F.col("trips")).otherwise(F.lit(0))).cast("long").alias("trips_b_to_a"),
    )
    both = pairs.filter((F.col("trips_a_to_b") > F.lit(0)) & (F.col("trips_b_to_a") > F.lit(0)))
    return both.withColumn(
        "balance_pct",
        percentage(F.least("trips_a_to_b", "trips_b_to_a"), F.col("trips_a_to_b") + F.col("trips_b_to_a")),
    )
