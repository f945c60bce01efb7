"""Trips grouped for publication, so that no group gives a driver away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.enrich import small_side

GROUP = ("period_start", "pickup_area", "dropoff_area")


def release_in_levels(log: DataFrame, zones: DataFrame, min_drivers: int = 5) -> DataFrame:
    """Groups of log trips with at least ``min_drivers`` different drivers, in
    as much detail as possible: (1) month and both zones, (2) date and both
    boroughs, (3) month and both boroughs.  A trip is released at the first level
    whose group is large enough, once; the rest is withheld.

    Trips are first summed by date, route and driver; that table is written, and
    each level reads what the levels before it left.
    """
    borough = zones.groupBy("location_id").agg(F.min("borough").alias("borough"))
    summed = log.groupBy(F.to_date("pickup_ts").alias("date"), "PULocationID", "DOLocationID", "driver_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total")
    )
    for key, name in (("PULocationID", "pickup_borough"), ("DOLocationID", "dropoff_borough")):
        side = small_side(borough.select(F.col("location_id").alias(key), F.col("borough").alias(name)))
        summed = summed.join(side, key, "left")
    left = summed.checkpoint()

    month = F.trunc("date", "month")
    levels = [
        (month, F.col("PULocationID").cast("string"), F.col("DOLocationID").cast("string")),
        (F.col("date"), F.col("pickup_borough"), F.col("dropoff_borough")),
        (month, F.col("pickup_borough"), F.col("dropoff_borough")),
    ]
    released = []
    for number, keys in enumerate(levels, 1):
        left = left.withColumns(dict(zip(GROUP, keys)))
        groups = (
            left.groupBy(*GROUP)
            .agg(
                F.count_distinct("driver_id").alias("drivers"),
                F.sum("trips").alias("trips"),
                F.sum("fare_total").alias("fare_total"),
            )
            .filter(F.col("drivers") >= F.lit(min_drivers))
        )
        released.append(groups.select(F.lit(number).alias("level"), *GROUP, "trips", "fare_total"))
        gone = groups.select(*[F.col(c).alias(f"_{c}") for c in GROUP])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
        left = left.join(gone, same, "left_anti")
    return released[0].union(released[1]).union(released[2])
