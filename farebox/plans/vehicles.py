"""Jobs over the trip log of single vehicles, over trips under way at once, and
over rides that could be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import vehicle_log
from farebox.operators.cleanse import cleanse_trips
from farebox.operators.dedup import deduplicate_raw
from farebox.operators.enrich import small_side
from farebox.operators.release import release_in_levels
from farebox.operators.ride_sharing import shared_rides
from farebox.plans.common import raw_fleets, zones
from farebox.sources.raw import read_vehicle_log
from farebox.sources.workspace import work_dir


def driver_shifts(spark: SparkSession, source_dir: str, max_gap_hours: float = 4.0) -> DataFrame:
    """Every driver's shifts: when they worked, how much of it with a
    passenger, and the fares taken."""
    return vehicle_log.shifts(vehicle_log.clean_log(read_vehicle_log(spark, source_dir)), max_gap_hours)


def zone_dwell_between_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long vehicles wait for their next pickup in the zone where they
    dropped off, per zone and hour."""
    return vehicle_log.dwell_by_zone_and_hour(vehicle_log.clean_log(read_vehicle_log(spark, source_dir)))


def overlapping_vehicle_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips during which the same vehicle was on another trip: meters left
    running, or one vehicle id used by two cabs."""
    return vehicle_log.overlapping_trips(vehicle_log.clean_log(read_vehicle_log(spark, source_dir))).select(
        "vehicle_id",
        "driver_id",
        "pickup_ts",
        "dropoff_ts",
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        "overlapping_trips",
    )


def peak_of_each_day(trips: DataFrame) -> DataFrame:
    """The largest number of a fleet's trips under way at one moment of each
    date, and the first such moment.

    A trip counts from its pickup up to its drop-off, on every date it touches.
    Starts and ends are summed by second before they are put in order, so a day
    has at most 86,400 rows to order, however many trips it has."""
    last = F.to_date(F.col("dropoff_ts") - F.expr("INTERVAL 1 SECOND"))
    days = trips.filter(F.col("dropoff_ts") > F.col("pickup_ts")).select(
        "taxi_type", "pickup_ts", "dropoff_ts", F.explode(F.sequence(F.to_date("pickup_ts"), last)).alias("date")
    )
    start = F.greatest("pickup_ts", F.col("date").cast("timestamp_ntz"))
    changes = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_ts").alias("at"), F.lit(-1).alias("change")),
    )
    by_second = (
        days.select("taxi_type", "date", F.inline(changes))
        .filter(F.to_date("at") == F.col("date"))
        .groupBy("taxi_type", "date", "at")
        .agg(F.sum("change").alias("change"))
    )
    upto = Window.partitionBy("taxi_type", "date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busy = by_second.withColumn("trips", F.sum("change").over(upto))
    most = Window.partitionBy("taxi_type", "date")
    return (
        busy.withColumn("peak_trips", F.max("trips").over(most))
        .filter(F.col("trips") == F.col("peak_trips"))
        .groupBy("taxi_type", "date", "peak_trips")
        .agg(F.min("at").alias("peak_at"))
    )


def peak_concurrent_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many cabs each fleet needs at once, for each date with a trip under
    way; records delivered again count once."""
    return peak_of_each_day(cleanse_trips(*[deduplicate_raw(r) for r in raw_fleets(spark, source_dir)]))


def shared_ride_potential(
    spark: SparkSession, source_dir: str, max_wait_minutes: float = 10.0, max_passengers: int = 4
) -> DataFrame:
    """Rides and miles that each fleet would save, by hour, if riders on the same
    route at nearly the same time shared a cab."""
    trips = cleanse_trips(*[deduplicate_raw(r) for r in raw_fleets(spark, source_dir)])
    return shared_rides(trips, max_wait_minutes, max_passengers)


def driver_detours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers who take riders the long way round, measured against what other
    drivers drove between the same zones."""
    return vehicle_log.driver_detours(vehicle_log.clean_log(read_vehicle_log(spark, source_dir)))


def standby_zones(spark: SparkSession, source_dir: str, n: int = 10, max_minutes: float = 10.0) -> DataFrame:
    """The zones where waiting cabs reach the most pickups within ten minutes,
    chosen one after the other."""
    work_dir(spark, "standby")  # sets the folder of checkpoints
    log = vehicle_log.clean_log(read_vehicle_log(spark, source_dir))
    for key in vehicle_log.ROUTE:
        known = zones(spark, source_dir).select(F.col("location_id").alias(key)).distinct()
        log = log.join(small_side(known), key, "left_semi")
    return spark.createDataFrame(
        vehicle_log.standby_zones(log, n, max_minutes),
        "rank int, location_id bigint, added_pickups bigint, reached_pct double",
    )


def anonymous_trip_release(spark: SparkSession, source_dir: str, min_drivers: int = 5) -> DataFrame:
    """The vehicle log for publication: trips grouped in as much detail as hides
    each driver among at least ``min_drivers``."""
    work_dir(spark, "release")  # sets the folder of checkpoints
    log = vehicle_log.clean_log(read_vehicle_log(spark, source_dir))
    return release_in_levels(log, zones(spark, source_dir), min_drivers)
