"""Top-k, arg-max, ordering and previews.

Per-group top-k uses ``row_number`` over a window with a ``<= k`` filter;
Spark plans that as a window group limit that trims each input partition to k
rows per group before the shuffle, so even a table of raw trips sends only
``k x groups x partitions`` rows across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their position.

    ``order`` must break every tie (end it with the row's key) so that the
    result is deterministic.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(k))


def top_boroughs(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` boroughs with most trips per fleet and role, busiest first.

    Ties go to the borough name ascending, the null borough last.  Takes the
    output of :func:`farebox.operators.metrics.borough_counts`.
    """
    ranked = top_k_per_group(
        counts,
        ["taxi_type", "role"],
        [F.desc("trips"), F.asc_nulls_last("borough")],
        k,
    )
    return ranked.select("taxi_type", "role", F.col("rank").cast("int"), "borough", "trips")


def peak_month(monthly: DataFrame, by: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """The month with most trips per group, ties to the smaller month.

    Takes year-less monthly counts (``month``, ``trips``).  ``max_by`` over a
    (trips, -month) struct is a plain aggregate, so no window is needed.
    """
    best = F.max(F.struct(F.col("trips"), (-F.col("month")).alias("neg_month")))
    return (
        monthly.groupBy(*by)
        .agg(best.alias("best"))
        .select(*by, (-F.col("best.neg_month")).cast("int").alias("month"), F.col("best.trips").alias("trips"))
    )


def sort_results(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort by ``keys`` (a range-partitioned sort, no single task)."""
    return df.orderBy(*keys)


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 20, by: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """The first ``n`` rows of each group in a fixed order, with ``row_number``.

    All ``order_by`` columns sort ascending with nulls last.
    """
    order = [F.asc_nulls_last(c) for c in order_by]
    ranked = top_k_per_group(df, by, order, n, rank_col="row_number")
    return ranked.select(F.col("row_number").cast("int"), *[c for c in df.columns])
