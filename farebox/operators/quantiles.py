"""Discrete quantiles and the fence rule for unusual values.

The discrete p-quantile of n values is the value at rank ``ceil(p * n)`` in
ascending order: always an actual value, never an interpolation.

Two operators compute it:

* :func:`small_group_quantiles` for groups known to be small (the daily counts
  of one month hold at most 31 values), with a window over each group;
* :func:`exact_quantiles` for groups of raw trips that may hold a third of a
  very large table.  It never sorts, gathers or shuffles a group: a sketch gives
  each quantile a range of values, and counting narrows it down to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.functions import classify_anomaly, discrete_rank, outlier_fences
from farebox.operators.enrich import BROADCAST_MAX_ROWS, join_on_keys

#: Parts that a range of values is cut into in each round of counting.
CELLS = 1024


def small_group_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact discrete quantiles of ``value`` per group, one row per group.

    Ranks every row of its group with a window, so use it only where a group's
    size has a known small bound.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value))
    ranked = df.select(
        *by,
        F.col(value),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*by)).alias("_n"),
    )
    picks = [
        F.max(F.when(F.col("_rn") == discrete_rank(p, "_n"), F.col(value))).alias(name)
        for p, name in zip(probs, names)
    ]
    return ranked.groupBy(*by).agg(*picks)


def label_by_fences(
    counts: DataFrame,
    by: Sequence[str],
    value: str = "trips",
    probs: tuple[float, float] = (0.4, 0.6),
    k: float = 1.5,
) -> DataFrame:
    """Label each row High, Low or Normal against its group's fences.

    ``q_lo`` and ``q_hi`` are the discrete quantiles at ``probs`` of ``value``
    within the group, ``w = q_hi - q_lo``, and the fences are ``q_lo - k*w`` and
    ``q_hi + k*w``.  A value on a fence is Normal.  Adds ``q_lo``, ``q_hi`` and
    ``anomaly``.  Groups must be small (such as the days of one month).
    """
    q = small_group_quantiles(counts, by, value, probs, ["q_lo", "q_hi"])
    lower, upper = outlier_fences("q_lo", "q_hi", k)
    q = q.select(*by, "q_lo", "q_hi", lower.alias("_lower"), upper.alias("_upper"))
    labelled = join_on_keys(counts, q, list(by))
    return labelled.withColumn("anomaly", classify_anomaly(value, "_lower", "_upper")).drop("_lower", "_upper")


def _magnitude(v: Column) -> Column:
    """A number's place on a scale that rises with it by 1 for each power of two."""
    return F.signum(v) * F.coalesce(F.log2(F.abs(v)) + 1075, F.lit(0.0))


def narrow_ranges(values: DataFrame, ranges: DataFrame, by: Sequence[str], few: bool) -> DataFrame:
    """One round of the search for ranks: count the values of each group by where
    they lie, and give each rank the part of its range that holds it.

    ``ranges`` has a row per group and quantile ``i``: its ``rank``, and the values
    ``lo`` and ``hi`` that it is looked for between.  The range is cut into
    :data:`CELLS` equal cells (of a logarithmic scale, if it spans ten powers of two
    or more); values below and above it make two more, so that a range which misses
    its rank is replaced by one that does not.  The new ``lo`` and ``hi`` are the
    smallest and largest value of the cell with the rank; once they are equal, they
    are the quantile.  ``few`` broadcasts the ranges.
    """
    far = _magnitude(F.col("hi")) - _magnitude(F.col("lo")) > 10
    bands = ranges.groupBy(*by).agg(F.collect_list(F.struct("i", "rank", "lo", "hi", far.alias("far"))).alias("_bands"))
    met = join_on_keys(values, F.broadcast(bands) if few else bands, list(by))
    met = met.select(*by, "_v", F.explode("_bands").alias("_b"))
    v, lo, hi = F.col("_v"), F.col("_b.lo"), F.col("_b.hi")
    low = _magnitude(lo)
    share = F.when(F.col("_b.far"), (_magnitude(v) - low) / (_magnitude(hi) - low)).otherwise((v - lo) / (hi - lo))
    share = F.nanvl(share, F.lit(0.5))
    cell = (
        F.when(v < lo, -1)
        .when(v > hi, CELLS + 1)
        .when(v == lo, 0)
        .when(v == hi, CELLS)  # lo and hi never share a cell, so every round narrows the range
        .otherwise(F.least(F.floor(share * CELLS), F.lit(CELLS - 1)))
    )
    counted = met.groupBy(*by, F.col("_b.i").alias("i"), F.col("_b.rank").alias("rank"), cell.alias("_cell")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    )
    w = Window.partitionBy(*by, "i").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    upto = counted.withColumn("_upto", F.sum("_c").over(w))
    hit = (F.col("_upto") >= F.col("rank")) & (F.col("_upto") - F.col("_c") < F.col("rank"))
    return upto.filter(hit).select(*by, "i", "rank", "lo", "hi")


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 500,
    count_name: str = "n",
    extra_aggs: Sequence = (),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Exact discrete quantiles of ``value`` per group, for groups of any size.

    1. One aggregation gives each group's count ``n`` and, from a sketch, a range
       in which each quantile should lie.
    2. :func:`narrow_ranges` is repeated, for ranks still open, until every range
       is a single value: mostly two or three times.

    Each round reads ``df`` again, so give it few columns and checkpoint it if it
    is costly to compute.  Rows stay where they are: only counts per group and
    cell are shuffled.  With more than ``broadcast_max_rows`` open ranks the ranges
    are too many to send to every task, and rows are shuffled to them by group.

    Null and NaN values are ignored.  The result has one row per group with
    ``n`` and one column per probability, which is null only without any value.

    ``extra_aggs`` are further aggregate columns over ``df``'s rows (all of
    them, including those with a null value) computed in the first pass, so a
    caller needing counts or means next to the quantiles does not read the
    input once more.
    """
    valid = F.col(value).isNotNull() & ~F.isnan(F.col(value))
    v = F.when(valid, F.col(value))
    around = [min(1.0, max(0.0, p + side / accuracy)) for p in probs for side in (-2, 2)]
    stats = df.groupBy(*by).agg(
        F.count(v).alias(count_name), F.percentile_approx(v, around, accuracy).alias("_near"), *extra_aggs
    )
    if not extra_aggs:
        stats = stats.filter(F.col(count_name) > 0)
    stats = stats.checkpoint()
    ranges = [
        F.struct(
            F.lit(i).alias("i"),
            discrete_rank(p, count_name).alias("rank"),
            F.col("_near")[2 * i].alias("lo"),
            F.col("_near")[2 * i + 1].alias("hi"),
        )
        for i, p in enumerate(probs)
    ]
    left = stats.filter(F.col(count_name) > 0).select(*by, F.inline(F.array(*ranges)))
    values = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    found = left.limit(0)
    while number := left.count():
        narrowed = narrow_ranges(values, left, by, number <= broadcast_max_rows).checkpoint()
        found = found.union(narrowed.filter(F.col("lo") == F.col("hi")))
        left = narrowed.filter(F.col("lo") < F.col("hi"))
    picks = [F.max(F.when(F.col("i") == i, F.col("lo"))).alias(name) for i, name in enumerate(names)]
    return join_on_keys(stats.drop("_near"), found.groupBy(*by).agg(*picks), list(by), "left")
