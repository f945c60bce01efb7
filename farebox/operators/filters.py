"""Row filters over clean trips.

Date ranges are written as half-open ranges on ``pickup_ts`` rather than as
``year(...) == y``, so the predicate reaches the Parquet scan and row groups
outside the range are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ts(d: date | datetime | str) -> datetime:
    if isinstance(d, str):
        d = date.fromisoformat(d)
    if isinstance(d, datetime):
        return d
    return datetime(d.year, d.month, d.day)


MONTH_PARTITIONS = ("pickup_year", "pickup_month")


def _in_range(df: DataFrame, lo: datetime, hi: datetime, col: str) -> DataFrame:
    """Rows with ``lo <= col < hi``; on a table stored in pickup year and month
    folders, the months of the range are also tested on the folder columns,
    so Spark lists and reads only those folders."""
    cond = (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(col) < F.lit(hi).cast("timestamp_ntz"))
    if col == "pickup_ts" and all(c in df.columns for c in MONTH_PARTITIONS):
        last = hi - timedelta(microseconds=1)
        month_key = F.col("pickup_year") * F.lit(100) + F.col("pickup_month")
        cond = cond & month_key.between(lo.year * 100 + lo.month, last.year * 100 + last.month)
    return df.filter(cond)


def filter_pickup_between(df: DataFrame, start: date | str, end: date | str, col: str = "pickup_ts") -> DataFrame:
    """Keep pickups on dates ``start`` through ``end``, both inclusive."""
    return _in_range(df, _ts(start), _ts(end) + timedelta(days=1), col)


def filter_year_month(df: DataFrame, year: int, month: int, col: str = "pickup_ts") -> DataFrame:
    """Keep pickups in one calendar month of one year."""
    lo = datetime(year, month, 1)
    hi = datetime(year + (month == 12), month % 12 + 1, 1)
    return _in_range(df, lo, hi, col)


def filter_year(df: DataFrame, year: int, col: str = "pickup_ts", inside: bool = True) -> DataFrame:
    """Keep pickups inside (or, with ``inside=False``, outside) one calendar year."""
    if inside:
        return _in_range(df, datetime(year, 1, 1), datetime(year + 1, 1, 1), col)
    lo = F.lit(datetime(year, 1, 1)).cast("timestamp_ntz")
    hi = F.lit(datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return df.filter(~((F.col(col) >= lo) & (F.col(col) < hi)))


def filter_short_expensive(
    df: DataFrame,
    fare_above: float = 50.0,
    distance_below: float = 1.0,
    start: date | str = "2023-01-01",
    end: date | str = "2023-01-07",
) -> DataFrame:
    """Trips that cost more than ``fare_above`` yet ran under ``distance_below``
    miles (zero included), with pickup dates from ``start`` to ``end``.

    Values are compared as recorded, with no rounding.
    """
    cond = (F.col("fare_amount") > F.lit(fare_above)) & (F.col("trip_distance") < F.lit(distance_below))
    return filter_pickup_between(df.filter(cond), start, end)


def filter_positive_distance(df: DataFrame, truncate: bool = False) -> DataFrame:
    """Keep trips with a distance above zero, guarding a division by distance.

    ``truncate=True`` keeps only trips of at least one mile, the bound an
    integer-truncating comparison applies in effect.
    """
    if truncate:
        return df.filter(F.col("trip_distance") >= F.lit(1.0))
    return df.filter(F.col("trip_distance") > F.lit(0.0))


def filter_solo(df: DataFrame, passengers: int = 1) -> DataFrame:
    """Keep trips with exactly ``passengers`` passengers (the rows that
    :func:`farebox.operators.metrics.solo_share` counts as solo)."""
    return df.filter(F.col("passenger_count") == F.lit(passengers))


def filter_by_label(df: DataFrame, labels: Iterable[str] = ("High", "Low"), col: str = "anomaly") -> DataFrame:
    """Keep rows whose label is one of ``labels`` (exact, case-sensitive)."""
    return df.filter(F.col(col).isin(list(labels)))
