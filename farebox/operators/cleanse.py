"""Validation of raw trip records into clean trips.

The steps are separate functions so that a caller can run them one by one,
but :func:`cleanse_trips` is the usual entry: it unifies the fleet columns,
parses both trip times once, checks distance and fare, and projects the typed
clean columns.  All of it is one narrow stage (no shuffle), so Spark runs it
inside the scan's whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import is_valid_amount, parse_trip_time
from farebox.schema import CLEAN_COLUMNS, TIME_COLUMNS

# Common names given to the fleet-specific raw columns.
COMMON_NAMES = {
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

# Rejection reasons, in the order the checks run.
REJECT_REASONS = ("bad_pickup", "bad_dropoff", "bad_distance", "bad_fare")


def normalize_fleet(raw: DataFrame) -> DataFrame:
    """Rename a fleet's time columns to ``raw_pickup``/``raw_dropoff`` and its
    location ids to ``pu_location_id``/``do_location_id``.

    The fleet is recognised from the column names, so no job runs and an empty
    table stays empty.  Other columns pass through unchanged.
    """
    renames = {}
    for pickup, dropoff in TIME_COLUMNS.values():
        if pickup in raw.columns and dropoff in raw.columns:
            renames = {pickup: "raw_pickup", dropoff: "raw_dropoff"}
            break
    if not renames:
        raise ValueError(f"no known pickup/drop-off time columns among {raw.columns}")
    renames.update({k: v for k, v in COMMON_NAMES.items() if k in raw.columns})
    return raw.withColumnsRenamed(renames)


def union_fleets(*frames: DataFrame) -> DataFrame:
    """Stack per-fleet tables by column name, keeping duplicates.

    Columns one fleet lacks (green has no airport fee, yellow no trip type)
    are filled with nulls.
    """
    if not frames:
        raise ValueError("union_fleets needs at least one table")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, keeping names and column order.

    Uses ``try_cast``, so a value that does not convert becomes null instead of
    failing the job under ANSI mode.  Unnamed columns pass through.
    """
    return df.select(
        *[
            (F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c))
            for c in df.columns
        ]
    )


def with_parsed_times(df: DataFrame, **texts: str) -> DataFrame:
    """Add a column for each of ``texts``, the trip time that it holds, parsed
    once per row.

    They are generated as a list of one entry, because the optimizer copies a
    plain column's expression into every filter and column that uses it, and
    parsing is most of the work of a scan.
    """
    return df.select("*", F.inline(F.array(F.struct(*[parse_trip_time(t).alias(name) for name, t in texts.items()]))))


def with_trip_times(df: DataFrame, pickup: str = "raw_pickup", dropoff: str = "raw_dropoff") -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts``, the parsed trip times (null when
    the text is not a valid time)."""
    return with_parsed_times(df, pickup_ts=pickup, dropoff_ts=dropoff)


def filter_valid_timestamps(df: DataFrame, cols: Iterable[str] = ("pickup_ts", "dropoff_ts")) -> DataFrame:
    """Keep rows whose parsed times are all present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def non_negative(c: str | Column, truncate: bool = False) -> Column:
    """The numeric check of cleansing for one column.

    By default a value passes when it is non-null, not NaN and ``>= 0``.
    ``truncate=True`` reproduces the bound an integer-truncating comparison
    applies in effect: values above -1 pass, so -0.5 passes and -1.0 fails.
    """
    if truncate:
        return is_valid_amount(c, -1.0, inclusive=False)
    return is_valid_amount(c, 0.0, inclusive=True)


def raw_pickup_may_fall_in(start: date, end: date, col: str = "raw_pickup") -> Column:
    """A test on the raw pickup text, true for every row whose valid pickup
    falls on dates ``start`` (inclusive) to ``end`` (exclusive).

    A valid time, once trimmed, starts with its date, so untrimmed text either
    starts with that date (and compares like it) or with white space, which
    sorts below '0'.  The test keeps both and is a plain string comparison,
    so Spark pushes it into the Parquet scan, where row groups holding other
    dates are skipped; the exact test on the parsed time still follows.
    """
    text = F.col(col)
    return (text < F.lit("0")) | ((text >= F.lit(start.isoformat())) & (text < F.lit(end.isoformat())))


def filter_non_negative(
    df: DataFrame, cols: Iterable[str] = ("trip_distance", "fare_amount"), truncate: bool = False
) -> DataFrame:
    """Keep rows where every column in ``cols`` passes :func:`non_negative`."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & non_negative(c, truncate)
    return df.filter(cond)


def clean_projection(extra: Iterable[str] = ()) -> list[Column]:
    """The typed clean-trip columns, plus any raw columns named in ``extra``."""
    cols = [
        F.col("taxi_type"),
        F.col("pickup_ts"),
        F.col("dropoff_ts"),
        F.col("pu_location_id").try_cast("bigint").alias("pu_location_id"),
        F.col("do_location_id").try_cast("bigint").alias("do_location_id"),
        # Text such as 1.0 is a count too; NaN, junk and numbers out of range become null.
        F.col("passenger_count").try_cast("double").try_cast("int").alias("passenger_count"),
        F.col("trip_distance").try_cast("double").alias("trip_distance"),
        F.col("fare_amount").try_cast("double").alias("fare_amount"),
    ]
    return cols + [F.col(c) for c in extra if c not in CLEAN_COLUMNS]


def cleanse_normalized(unified: DataFrame, truncate: bool = False, extra: Iterable[str] = ()) -> DataFrame:
    """Validate rows that already carry the common column names."""
    timed = filter_valid_timestamps(with_trip_times(unified))
    checked = filter_non_negative(timed, truncate=truncate)
    return checked.select(*clean_projection(extra))


def cleanse_trips(
    *raw_fleets: DataFrame,
    truncate: bool = False,
    extra: Iterable[str] = (),
    pickup_dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Clean trips of one or more raw fleet tables.

    A row passes when both trip times are valid (see
    :func:`farebox.functions.parse_trip_time`) and distance and fare pass
    :func:`non_negative`.  Nothing else is checked: zero distance, drop-off
    before pickup, stray years and ids without a zone all pass, and repeated
    raw rows stay repeated.  ``extra`` keeps further raw columns (such as
    ``payment_type``) next to the clean ones.  ``pickup_dates = (start, end)``
    lets the scan skip raw rows that cannot have a pickup on dates ``start``
    to ``end`` (exclusive); callers still filter the parsed pickup exactly.
    """
    unified = union_fleets(*[normalize_fleet(r) for r in raw_fleets])
    if pickup_dates is not None:
        unified = unified.filter(raw_pickup_may_fall_in(*pickup_dates))
    return cleanse_normalized(unified, truncate=truncate, extra=extra)


def reject_reason(truncate: bool = False) -> Column:
    """The first failing check of a normalised raw row with its parsed times, or
    null when it passes."""
    return (
        F.when(F.col("pickup_ts").isNull(), F.lit("bad_pickup"))
        .when(F.col("dropoff_ts").isNull(), F.lit("bad_dropoff"))
        .when(~non_negative("trip_distance", truncate), F.lit("bad_distance"))
        .when(~non_negative("fare_amount", truncate), F.lit("bad_fare"))
    )


def quarantine_trips(*raw_fleets: DataFrame) -> DataFrame:
    """Every raw row that cleansing rejects, with the first reason it failed.

    The time texts are kept untouched (white space and nulls included) so the
    rejected data can be inspected as it arrived.  Together with
    :func:`cleanse_trips` this accounts for every raw row exactly once.
    """
    unified = union_fleets(*[normalize_fleet(r) for r in raw_fleets])
    return (
        with_trip_times(unified)
        .select(
            "taxi_type",
            F.col("raw_pickup"),
            F.col("raw_dropoff"),
            F.col("trip_distance").try_cast("double").alias("trip_distance"),
            F.col("fare_amount").try_cast("double").alias("fare_amount"),
            reject_reason().alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
