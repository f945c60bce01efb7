"""Rides that riders on the same route could share.

A route's trips join rides in order of pickup, so each ride depends on the one
before it.  Yet a ride takes at most ``max_passengers`` trips, which makes the
next few trips enough to tell the length of the ride that a trip *would* start.
Which trips do start one then depends only on how many trips the ride before
still takes up: a number under ``max_passengers``.  So every hour of a route is
worked out for each such number by itself, and the hours are linked afterwards.
A busy route is thereby spread over as many tasks as it has hours.  A ride cannot
take up more trips of the next hour than start early in it, so most hours have
only one number to work out and carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ("taxi_type", "pu_location_id", "do_location_id")
TRIP_ORDER = ("pickup_ts", "passengers", "trip_distance")


def with_ride_from_here(trips: DataFrame, max_wait_minutes: float, max_passengers: int) -> DataFrame:
    """Trips by route and ``block`` (hour), each with its ``place`` there and the
    ride it would start: ``taken`` (its trips), ``alone`` (their miles) and
    ``shared`` (the longest).  An ``early`` trip may join a ride of the hour before."""
    hour = F.date_trunc("hour", F.col("pickup_ts")).cast("timestamp_ntz")
    early = F.timestamp_diff("SECOND", hour, F.col("pickup_ts")) <= F.lit(max_wait_minutes * 60)
    before = hour - F.expr("INTERVAL 1 HOUR")
    # The first trips of an hour may still join a ride of the hour before.
    own, ahead = F.struct(hour.alias("block"), F.lit(True).alias("own")), F.struct(before.alias("block"), F.lit(False).alias("own"))
    dealt = trips.select(
        *ROUTE,
        "pickup_ts",
        "trip_distance",
        F.greatest(F.coalesce("passenger_count", F.lit(1)), F.lit(1)).alias("passengers"),
        early.alias("early"),
        F.inline(F.when(early, F.array(own, ahead)).otherwise(F.array(own))),
    )
    order = Window.partitionBy(*ROUTE, "block").orderBy(*TRIP_ORDER)
    # Equal trips have no order of their own, so their places are kept.
    dealt = dealt.withColumn("place", F.row_number().over(order))
    fits, riders = F.lit(True), F.col("passengers")
    taken, alone, shared = F.lit(1), F.col("trip_distance"), F.col("trip_distance")
    for k in range(1, max_passengers):
        after = F.col(f"_after{k}")
        dealt = dealt.withColumn(f"_after{k}", F.lead(F.struct(*TRIP_ORDER), k).over(order))
        riders = riders + after["passengers"]
        waits = F.timestamp_diff("SECOND", F.col("pickup_ts"), after["pickup_ts"])
        fits = F.coalesce(fits & (waits <= F.lit(max_wait_minutes * 60)) & (riders <= F.lit(max_passengers)), F.lit(False))
        dealt = dealt.withColumn(f"_fits{k}", fits)
        fits = F.col(f"_fits{k}")
        taken = taken + fits.cast("int")
        alone = alone + F.when(fits, after["trip_distance"]).otherwise(F.lit(0.0))
        shared = F.greatest(shared, F.when(fits, after["trip_distance"]))
    return dealt.filter("own").select(
        *ROUTE, "block", "early", "place", taken.alias("taken"), alone.alias("alone"), shared.alias("shared")
    )


def shared_rides(trips: DataFrame, max_wait_minutes: float = 10.0, max_passengers: int = 4) -> DataFrame:
    """Per fleet and hour of a ride's first pickup: trips, the rides they would
    share, their miles alone and shared.

    A trip joins its route's latest ride if it starts at most
    ``max_wait_minutes`` (up to 60) after that ride's first pickup and the ride
    then has at most ``max_passengers``; otherwise it starts a new one."""
    if not 0 <= max_wait_minutes <= 60 or max_passengers < 1:
        raise ValueError("max_wait_minutes lies between 0 and 60, and a ride has at least one passenger")
    row = F.struct("place", "taken", "alone", "shared")
    hours = (
        with_ride_from_here(trips, max_wait_minutes, max_passengers)
        .groupBy(*ROUTE, "block")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"), F.count_if("early").alias("early"))
    )

    # `left`: trips at hand that the latest ride still takes up.
    def follow(ride, trip):
        starts = ride["left"] == 0
        return F.struct(
            F.when(starts, trip["taken"] - 1).otherwise(ride["left"] - 1).alias("left"),
            (ride["trips"] + F.when(starts, trip["taken"]).otherwise(0)).alias("trips"),
            (ride["rides"] + starts.cast("int")).alias("rides"),
            (ride["alone"] + F.when(starts, trip["alone"]).otherwise(0.0)).alias("alone"),
            (ride["shared"] + F.when(starts, trip["shared"]).otherwise(0.0)).alias("shared"),
        )

    def entered_with(left):
        zero = F.struct(
            left.alias("left"), F.lit(0).alias("trips"), F.lit(0).alias("rides"), F.lit(0.0).alias("alone"), F.lit(0.0).alias("shared")
        )
        return F.aggregate("rows", zero, follow)

    most = F.least(F.col("early").cast("int"), F.lit(max_passengers - 1))
    ends = F.transform(F.sequence(F.lit(0), most), entered_with)
    # Hours shrink so much when shuffled that Spark, which goes by that size, would
    # put more of them into one task than fit in its memory; a number of tasks is kept.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hours = hours.select(*ROUTE, "block", ends.alias("ends")).repartition(tasks, *ROUTE).withColumn("leaves", F.col("ends.left"))

    # Most hours leave the same number however they are entered; only between
    # those that do not must the numbers be followed from hour to hour.
    route = Window.partitionBy(*ROUTE).orderBy("block")
    follows = F.lag("block").over(route) == F.col("block") - F.expr("INTERVAL 1 HOUR")
    earlier = F.when(follows, F.lag("leaves").over(route))
    hours = hours.withColumn("earlier", earlier).withColumn(
        "known",
        F.when(F.col("earlier").isNull() | (F.size("ends") == 1), F.lit(0)).when(
            F.array_min("earlier") == F.array_max("earlier"), F.col("earlier")[0]
        ),
    )
    hours = hours.withColumn("run", F.count("known").over(route))
    # An hour entered with a known number needs no other.
    unknown = F.col("known").isNull()
    hours = hours.select(
        *ROUTE, "block", "leaves", "known", "run", F.get("ends", F.col("known")).alias("made"), F.when(unknown, F.col("ends")).alias("ends")
    )
    run = Window.partitionBy(*ROUTE, "run").orderBy("block")
    passed = F.collect_list("leaves").over(run.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumns({"passed": passed, "first": F.first("known").over(run)})
    enters = F.aggregate("passed", F.col("first"), lambda left, leaves: F.get(leaves, left))
    return (
        hours.select("taxi_type", F.hour("block").alias("hour"), F.coalesce("made", F.get("ends", enters)).alias("made"))
        .groupBy("taxi_type", "hour")
        .agg(
            F.sum("made.trips").alias("trips"),
            F.sum("made.rides").alias("rides"),
            F.sum("made.alone").alias("miles_alone"),
            F.sum("made.shared").alias("miles_shared"),
        )
        .filter("rides > 0")
    )
