"""Repeated deliveries of the same raw record.

Raw rows are copies when they are equal in every column: nulls equal nulls,
NaN equals NaN and text compares exactly.  Rows are grouped by all columns;
copies are combined in each task before the shuffle, so a record repeated very
often never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_groups(raw: DataFrame, min_copies: int = 2) -> DataFrame:
    """Every group of identical raw rows with at least ``min_copies`` rows, all
    raw columns plus ``copies``."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= F.lit(min_copies))
    )


def deduplicate_raw(raw: DataFrame) -> DataFrame:
    """One row per group of identical raw rows."""
    return raw.dropDuplicates()
