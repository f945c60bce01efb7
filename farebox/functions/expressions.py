"""Scalar column expressions: time parsing, calendar keys, ratios, fences."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trip time is valid when, after trimming surrounding white space, it is
# written exactly yyyy-MM-dd HH:mm:ss and names a real calendar instant.
TRIP_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: str | Column) -> Column:
    """Parse a raw trip time to ``timestamp_ntz``; null when it is not valid.

    The regular expression pins the layout (so other orders, separators,
    suffixes such as a zone name, and junk are rejected) and the cast pins the
    calendar (30 February, hour 24 and month 13 become null).  No time zone is
    applied, so daylight-saving gaps cannot shift or drop a trip.
    """
    body = F.regexp_extract(_col(text), TRIP_TIME_PATTERN, 1)
    return body.try_cast("timestamp_ntz")


def is_valid_amount(c: str | Column, lower: float = 0.0, inclusive: bool = True) -> Column:
    """True when a number is non-null, not NaN and above ``lower``.

    ``inclusive`` makes the bound ``>=``.  NaN compares greater than every
    number in Spark, so it is excluded explicitly.  Text that is no number
    fails.
    """
    c = _col(c).try_cast("double")
    bound = c >= F.lit(lower) if inclusive else c > F.lit(lower)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & bound, F.lit(False))


def year_month(ts: str | Column) -> tuple[Column, Column]:
    """Calendar year and month (1-12) of a timestamp, as ints."""
    ts = _col(ts)
    return F.year(ts), F.month(ts)


def pickup_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_of_week(ts_or_date: str | Column) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts_or_date))


def weekday_name(ts_or_date: str | Column) -> Column:
    """Full English weekday name, such as 'Sunday'."""
    return F.date_format(_col(ts_or_date), "EEEE")


def month_name(month: str | Column) -> Column:
    """Full English month name for a month number 1-12, such as 'January'."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")


def fare_per_mile(fare: str | Column = "fare_amount", distance: str | Column = "trip_distance") -> Column:
    """Fare divided by distance; null for a zero distance instead of an error."""
    return F.try_divide(_col(fare), _col(distance))


def duration_minutes(start: str | Column = "pickup_ts", end: str | Column = "dropoff_ts") -> Column:
    """Minutes from ``start`` to ``end``, seconds as a fraction; negative when
    ``end`` precedes ``start``."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return seconds.cast("double") / F.lit(60.0)


def discrete_rank(p: float, n: str | Column) -> Column:
    """Rank ``ceil(p * n)`` of the discrete p-quantile among ``n`` sorted values.

    ``p`` is applied as an exact decimal, so 0.6 * 5 is 3, not 3.0000000000000004
    rounded up to 4.
    """
    return F.ceil(F.lit(Decimal(str(p))) * _col(n).cast("decimal(20,0)")).cast("long")


def outlier_fences(q_lo: str | Column, q_hi: str | Column, k: float = 1.5) -> tuple[Column, Column]:
    """Fences ``q_lo - k*w`` and ``q_hi + k*w`` with ``w = q_hi - q_lo``."""
    q_lo, q_hi = _col(q_lo), _col(q_hi)
    width = q_hi - q_lo
    return q_lo - F.lit(k) * width, q_hi + F.lit(k) * width


def classify_anomaly(value: str | Column, lower: str | Column, upper: str | Column) -> Column:
    """'High' above the upper fence, 'Low' below the lower, else 'Normal'.

    A value exactly on a fence is 'Normal'.
    """
    value = _col(value)
    return (
        F.when(value > _col(upper), F.lit("High"))
        .when(value < _col(lower), F.lit("Low"))
        .otherwise(F.lit("Normal"))
    )


def touches_service_zone(service_zone: str = "Airports") -> Column:
    """True when a trip's pickup or drop-off service zone equals
    ``service_zone`` exactly (case and spaces matter); a null side is not a
    match, but the other side still can be."""
    pick = F.coalesce(F.col("pickup_service_zone") == F.lit(service_zone), F.lit(False))
    drop = F.coalesce(F.col("dropoff_service_zone") == F.lit(service_zone), F.lit(False))
    return pick | drop
