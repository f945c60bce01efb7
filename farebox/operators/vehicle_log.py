"""Trips of single vehicles: the clean log, shifts, waits, overlaps, detours,
usual drives and the zones to wait in.

A vehicle or a driver has a bounded number of trips, however large the log is,
so their trips are put in order by windows over the vehicle or the driver.
Medians of routes come from counts of their different values, so a busy route
has no more rows to order than values.  No operator joins trips with trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.cleanse import filter_non_negative, filter_valid_timestamps, with_trip_times
from farebox.operators.dedup import deduplicate_raw
from farebox.operators.enrich import small_side


def checked_log(raw: DataFrame) -> DataFrame:
    """Log trips with ``pickup_ts`` and ``dropoff_ts``: valid times, distance
    and fare, the end after the start.  ``raw`` may be a stream."""
    timed = with_trip_times(raw, "pickup_datetime", "dropoff_datetime")
    return filter_non_negative(filter_valid_timestamps(timed)).filter(F.col("dropoff_ts") > F.col("pickup_ts"))


def clean_log(raw: DataFrame) -> DataFrame:
    """:func:`checked_log` with records delivered again left out."""
    return checked_log(deduplicate_raw(raw))


def seconds_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def shifts(log: DataFrame, max_gap_hours: float = 4.0) -> DataFrame:
    """One row per driver and shift; more than ``max_gap_hours`` without any
    trip under way end a shift.  Trips without a driver are left out."""
    earlier = Window.partitionBy("driver_id").orderBy("pickup_ts", "dropoff_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    so_far = Window.partitionBy("driver_id").orderBy("pickup_ts", "dropoff_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = seconds_between("busy_until", "pickup_ts")
    trips = (
        log.filter(F.col("driver_id").isNotNull())
        .withColumn("busy_until", F.max("dropoff_ts").over(earlier))
        .withColumn("begins", F.coalesce((gap > F.lit(max_gap_hours * 3600)).cast("int"), F.lit(0)))
        .withColumn("shift", F.sum("begins").over(so_far))
        # Time that an earlier trip already covers is not counted again.
        .withColumn("counted_from", F.greatest("pickup_ts", "busy_until"))
        .withColumn("occupied", F.greatest(seconds_between("counted_from", "dropoff_ts"), F.lit(0)))
    )
    made = trips.groupBy("driver_id", "shift").agg(
        F.min("pickup_ts").alias("shift_start"),
        F.max("dropoff_ts").alias("shift_end"),
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("occupied").alias("occupied"),
        F.sum("fare_amount").alias("fare_total"),
    )
    return made.select(
        "driver_id",
        "shift_start",
        "shift_end",
        "trips",
        "vehicles",
        (F.col("occupied") / F.lit(60.0)).alias("occupied_minutes"),
        (F.lit(100.0) * F.col("occupied") / seconds_between("shift_start", "shift_end")).alias("occupied_pct"),
        "fare_total",
    )


def with_next_pickup(log: DataFrame) -> DataFrame:
    """One row per log trip: ``vehicle_id``, ``location_id`` and ``dropoff_ts``
    of its end, and ``next`` (``at``, ``zone``), the vehicle's first pickup at
    or after it; of pickups at one time, that in the zone of smallest id."""
    ends = log.select("vehicle_id", F.col("dropoff_ts").alias("at"), F.col("DOLocationID").alias("zone"), F.lit(0).alias("starts"))
    begins = log.select("vehicle_id", F.col("pickup_ts").alias("at"), F.col("PULocationID").alias("zone"), F.lit(1).alias("starts"))
    # From the latest moment back, the last pickup seen is the next in time.
    back = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.desc("at"), F.desc("starts"), F.desc_nulls_first("zone"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pickup = F.when(F.col("starts") == 1, F.struct("at", "zone"))
    return (
        ends.union(begins)
        .withColumn("next", F.last(pickup, ignorenulls=True).over(back))
        .filter(F.col("starts") == 0)
        .select("vehicle_id", F.col("zone").alias("location_id"), F.col("at").alias("dropoff_ts"), "next")
    )


def dwell_by_zone_and_hour(log: DataFrame) -> DataFrame:
    """Per drop-off zone and hour: trips that end there, those whose vehicle
    picks up next in the same zone, and the discrete median of their waits.

    Waits are whole seconds, counted by value before anything is put in order,
    so a busy zone costs no more than its number of different waits."""
    stays = F.col("next.zone") == F.col("location_id")
    wait = F.when(stays, F.timestamp_diff("SECOND", F.col("dropoff_ts"), F.col("next.at")))
    counted = (
        with_next_pickup(log)
        .groupBy("location_id", F.hour("dropoff_ts").alias("hour"), wait.alias("wait"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n_stayed", F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(F.lit(0)))
    )
    group = Window.partitionBy("location_id", "hour")
    upto = group.orderBy(F.asc_nulls_last("wait")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"reached": F.sum("n_stayed").over(upto), "stayed": F.sum("n_stayed").over(group)})
    median = F.min(F.when(F.col("reached") * 2 >= F.col("stayed"), F.col("wait")))
    return ranked.groupBy("location_id", "hour").agg(
        F.sum("n").alias("dropoffs"),
        F.sum("n_stayed").alias("stayed"),
        (median / F.lit(60.0)).alias("median_wait_minutes"),
    )


def overlapping_trips(log: DataFrame) -> DataFrame:
    """Log trips that share a moment with others of their vehicle, and with how
    many (``overlapping_trips``).

    Those are the trips that began before this one ended, less those that had
    ended when it began, less itself: two running counts over the vehicle's
    starts and ends in order."""
    columns = log.columns
    moments = log.withColumn("starts", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "at", F.when(F.col("starts") == 1, F.col("pickup_ts")).otherwise(F.col("dropoff_ts"))
    )
    # At one moment ends come first: a trip that starts as another ends does not overlap it.
    upto = (
        Window.partitionBy("vehicle_id").orderBy("at", "starts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    passed = moments.withColumns({"begun": F.sum("starts").over(upto), "ended": F.sum(1 - F.col("starts")).over(upto)})
    counted = F.when(F.col("starts") == 1, -F.col("ended")).otherwise(F.col("begun"))
    # Records are unique as a whole, so their columns bring both moments of a trip together.
    return (
        passed.groupBy(*columns)
        .agg((F.sum(counted) - F.lit(1)).alias("overlapping_trips"))
        .filter(F.col("overlapping_trips") > 0)
    )


ROUTE = ("PULocationID", "DOLocationID")


def ranked_values(trips: DataFrame, value: str) -> DataFrame:
    """The different values of ``value`` on each route, with the ranks they hold
    in ascending order (``from_rank`` to ``to_rank``) and the route's ``total``."""
    counted = trips.groupBy(*ROUTE, value).agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    upto = route.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"to_rank": F.sum("n").over(upto), "total": F.sum("n").over(route)})
    return ranked.withColumn("from_rank", F.col("to_rank") - F.col("n") + F.lit(1))


def driver_detours(log: DataFrame, min_trips: int = 5, times_usual: float = 2.0) -> DataFrame:
    """Per driver: trips with a usual distance to judge them by, and those that
    were more than ``times_usual`` times as long.

    The usual distance is the discrete median of what all other drivers drove on
    the route, ``min_trips`` trips at least.  Leaving out a driver with k trips
    there moves the median's rank by k places at most, so each route keeps only
    its middle values, and every driver finds their own median among them.
    """
    trips = log.filter(F.col("driver_id").isNotNull()).dropna(subset=list(ROUTE))
    own = trips.groupBy("driver_id", *ROUTE).agg(F.sort_array(F.collect_list("trip_distance")).alias("own"))
    most = own.groupBy(*ROUTE).agg(F.max(F.size("own")).alias("most"))
    lowest = F.greatest(F.floor((F.col("total") - F.col("most")) / 2), F.lit(1))
    highest = F.least(F.floor((F.col("total") + F.col("most")) / 2) + F.lit(1), F.col("total"))
    start, end = F.greatest("from_rank", lowest), F.least("to_rank", highest)
    middle = (
        ranked_values(trips, "trip_distance")
        .join(most, list(ROUTE))
        .filter(start <= end)
        .select(*ROUTE, "total", "trip_distance", lowest.alias("lowest"), F.explode(F.sequence(start, end)).alias("rank"))
        .groupBy(*ROUTE, "total", "lowest")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "trip_distance")))["trip_distance"].alias("middle"))
    )
    judged = own.join(small_side(middle), list(ROUTE)).withColumn("others", F.col("total") - F.size("own"))
    # With j of the driver's trips up to the median, it has rank ceil(others / 2) + j on the route.
    at = F.ceil(F.col("others") / 2) - F.col("lowest")

    def median_if(j):
        value = F.get("middle", (at + j).cast("int"))
        return F.when(F.size(F.filter("own", lambda x: x <= value)) <= j, value)

    usual = F.array_min(F.transform(F.sequence(F.lit(0), F.size("own")), median_if))
    judged = judged.filter(F.col("others") >= F.lit(min_trips)).withColumn("usual", usual).filter("usual > 0")
    long = F.filter("own", lambda x: x > F.lit(times_usual) * F.col("usual"))
    extra = F.aggregate(long, F.lit(0.0), lambda total, x: total + x - F.col("usual"))
    return (
        judged.select("driver_id", F.size("own").alias("n"), F.size(long).alias("n_long"), extra.alias("extra"))
        .groupBy("driver_id")
        .agg(F.sum("n").alias("judged_trips"), F.sum("n_long").alias("detours"), F.sum("extra").alias("extra_miles"))
        .select(
            "driver_id",
            "judged_trips",
            "detours",
            (F.lit(100.0) * F.col("detours") / F.col("judged_trips")).alias("detour_pct"),
            "extra_miles",
        )
    )


def zones_in_reach(log: DataFrame, max_minutes: float = 10.0) -> DataFrame:
    """(``location_id``, ``reached``, ``pickups``): each zone with itself and the
    zones it is usually at most ``max_minutes`` away from, and their pickups."""
    pickups = log.groupBy(F.col("PULocationID").alias("reached")).agg(F.count(F.lit(1)).alias("pickups"))
    seconds = log.withColumn("seconds", seconds_between("pickup_ts", "dropoff_ts"))
    middle = F.ceil(F.col("total") / 2)
    near = (
        ranked_values(seconds, "seconds")
        .filter((F.col("from_rank") <= middle) & (middle <= F.col("to_rank")))
        .filter(F.col("seconds") <= F.lit(max_minutes * 60))
        .select(F.col("PULocationID").alias("location_id"), F.col("DOLocationID").alias("reached"))
    )
    itself = pickups.select(F.col("reached").alias("location_id"), "reached")
    return near.union(itself).distinct().join(pickups, "reached").select("location_id", "reached", "pickups")


def standby_zones(log: DataFrame, n: int = 10, max_minutes: float = 10.0) -> list[tuple[int, int, int, float]]:
    """(rank, location_id, added_pickups, reached_pct) of up to ``n`` zones, each
    the one from which waiting cabs reach most pickups that none before it does.

    Pairs of zones are what is searched again for each choice, not trips."""
    reach = zones_in_reach(log, max_minutes).checkpoint()
    total = reach.filter("location_id = reached").agg(F.sum("pickups")).first()[0]
    chosen: list[tuple[int, int, int, float]] = []
    covered = 0
    while len(chosen) < n:
        served = reach.filter(F.col("location_id").isin([c[1] for c in chosen])).select("reached")
        best = (
            reach.join(served, "reached", "left_anti")
            .groupBy("location_id")
            .agg(F.sum("pickups").alias("added"))
            .orderBy(F.desc("added"), "location_id")
            .first()
        )
        if best is None:
            break
        covered += best.added
        chosen.append((len(chosen) + 1, best.location_id, best.added, 100.0 * covered / total))
    return chosen
