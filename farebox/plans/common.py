"""Loading the inputs every job starts from."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.cleanse import cleanse_trips, normalize_fleet, union_fleets
from farebox.operators.enrich import enrich_trips
from farebox.schema import FLEETS
from farebox.sources.raw import read_raw_trips, read_raw_zones
from farebox.sources.zones import load_zone_lookup


def raw_fleets(spark: SparkSession, source_dir: str, fleets: Iterable[str] = FLEETS) -> list[DataFrame]:
    """The raw trip tables of ``fleets``, read with declared schemas."""
    return [read_raw_trips(spark, source_dir, f) for f in fleets]


def unified_raw(spark: SparkSession, source_dir: str, fleets: Iterable[str] = FLEETS) -> DataFrame:
    """Raw rows of all fleets with common column names, unvalidated."""
    return union_fleets(*[normalize_fleet(r) for r in raw_fleets(spark, source_dir, fleets)])


def clean_trips(
    spark: SparkSession,
    source_dir: str,
    fleets: Iterable[str] = FLEETS,
    truncate: bool = False,
    extra: Iterable[str] = (),
    pickup_dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Clean trips of ``fleets`` (a lazy plan over the raw tables).

    ``pickup_dates = (start, end)`` pushes a date range into the raw scan; it
    only drops rows that cannot fall in the range, so callers filter the
    pickup exactly as well.
    """
    return cleanse_trips(
        *raw_fleets(spark, source_dir, fleets), truncate=truncate, extra=extra, pickup_dates=pickup_dates
    )


def zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup under the join names."""
    return load_zone_lookup(read_raw_zones(spark, source_dir))


def enriched_trips(spark: SparkSession, source_dir: str, fleets: Iterable[str] = FLEETS) -> DataFrame:
    """Clean trips with pickup and drop-off zone columns."""
    return enrich_trips(clean_trips(spark, source_dir, fleets), zones(spark, source_dir))
