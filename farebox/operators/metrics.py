"""Aggregations over trips: counts by calendar and zone keys, shares, means.

Every aggregation here is a hash aggregate with a map-side partial step, so a
hot key (one pickup zone holding a tenth of all trips) is reduced inside each
input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.functions import day_of_week, fare_per_mile, pickup_date, weekday_name
from farebox.operators.enrich import small_side


def table_shape(df: DataFrame, by: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """Rows per group and the table's column count."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def borough_counts(trips: DataFrame, zones: DataFrame, roles: Sequence[str] = ("pickup", "dropoff")) -> DataFrame:
    """Trips per fleet, role and borough.

    Trips are counted per pair of location ids first; only these counts are
    dealt to the roles and joined with the zones.  An id without a zone gives a
    null borough, which forms its own group, distinct from 'Unknown'.
    """
    ids = {"pickup": "pu_location_id", "dropoff": "do_location_id"}
    pairs = trips.groupBy("taxi_type", *[ids[r] for r in roles]).agg(F.count(F.lit(1)).alias("_n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(ids[r]).alias("location_id")) for r in roles]))
    places = (
        pairs.select("taxi_type", "_n", each.alias("_p"))
        .groupBy("taxi_type", "_p.role", "_p.location_id")
        .agg(F.sum("_n").alias("_n"))
    )
    return (
        places.join(small_side(zones.select("location_id", "borough")), "location_id", "left")
        .groupBy("taxi_type", "role", "borough")
        .agg(F.sum("_n").alias("trips"))
    )


def weekday_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per day of week of pickup: ``day_of_week`` (1 = Sunday ..
    7 = Saturday), ``day_name`` ('Sunday') and ``trips``."""
    return df.groupBy(
        *by,
        day_of_week("pickup_ts").cast("int").alias("day_of_week"),
        weekday_name("pickup_ts").alias("day_name"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def daily_counts(df: DataFrame, by: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """Trips per pickup date; dates without trips are absent."""
    return df.groupBy(*by, pickup_date("pickup_ts").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))


def monthly_counts(df: DataFrame, by: Sequence[str] = ("taxi_type",), with_year: bool = True) -> DataFrame:
    """Trips per pickup month; ``with_year=False`` folds all years into 1-12."""
    keys = [F.year("pickup_ts").alias("year")] if with_year else []
    keys.append(F.month("pickup_ts").alias("month"))
    return df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("trips"))


def avg_fare_per_mile(df: DataFrame, by: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """Plain mean of per-trip fare per mile (a mean of ratios, not total fare
    over total distance)."""
    return df.groupBy(*by).agg(F.avg(fare_per_mile()).alias("avg_fare_per_mile"))


def solo_condition(passengers: int = 1) -> Column:
    """True for trips with exactly ``passengers`` passengers."""
    return F.coalesce(F.col("passenger_count") == F.lit(passengers), F.lit(False))


def solo_share(df: DataFrame, by: Sequence[str] = ("taxi_type",), passengers: int = 1) -> DataFrame:
    """Solo trips, all trips and the solo percentage rounded to two places.

    Null and zero passenger counts stay in the denominator.  One pass.
    """
    return (
        df.groupBy(*by)
        .agg(
            F.count_if(solo_condition(passengers)).alias("solo_trips"),
            F.count(F.lit(1)).alias("total_trips"),
        )
        .withColumn("solo_pct", percentage("solo_trips", "total_trips", digits=2))
    )


def percentage(part: str | Column, whole: str | Column, digits: int | None = None) -> Column:
    """``100 * part / whole``; null when ``whole`` is zero.

    With ``digits``, ``part`` and ``whole`` must be non-negative counts and the
    result is rounded half away from zero exactly, in integer arithmetic:
    ``floor((2 * 10^(digits+2) * part + whole) / (2 * whole)) / 10^digits``.
    """
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    if digits is None:
        return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    scale = 10 ** (digits + 2)
    num = part.cast("long") * F.lit(2 * scale) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    quotient = F.call_function("div", num, F.nullif(den, F.lit(0)))
    return quotient.cast("double") / F.lit(float(10**digits))


def share_of_group(df: DataFrame, count_col: str, by: Sequence[str], name: str = "share_pct") -> DataFrame:
    """Add each row's percentage of its group's total of ``count_col``.

    Meant for already aggregated rows (a few per group), where a window over
    the group is cheap.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return df.withColumn(name, percentage(F.col(count_col), total))
