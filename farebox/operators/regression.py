"""Ordinary least squares with two predictors, per group, from moments.

The fit needs only each group's means and population (co)variances, which
Spark computes with mergeable, numerically stable aggregates.  So a fit over
billions of rows is one aggregation with a map-side combine, and the
coefficients are column arithmetic on one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.enrich import join_on_keys, small_side


def linear_fit(df: DataFrame, by: Sequence[str], y: str, x1: str, x2: str, min_rows: int = 3) -> DataFrame:
    """Per group: ``intercept``, ``b1``, ``b2`` of ``y = intercept + b1*x1 + b2*x2``,
    ``n_train`` and ``r2`` (one minus residual over total sum of squares).

    Groups with fewer than ``min_rows`` rows are left out; a group whose
    predictors are collinear gets null coefficients.
    """
    m = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"),
        F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    ).filter(F.col("n_train") >= F.lit(min_rows))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), F.nullif(det, F.lit(0.0)))
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), F.nullif(det, F.lit(0.0)))
    fit = m.withColumns({"b1": b1, "b2": b2})
    return fit.select(
        *by,
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        "b1",
        "b2",
        "n_train",
        F.try_divide(F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y"), F.nullif(F.col("syy"), F.lit(0.0))).alias(
            "r2"
        ),
    )


def residuals(df: DataFrame, fit: DataFrame, by: Sequence[str], y: str, x1: str, x2: str) -> DataFrame:
    """``df`` with ``expected`` (the fitted value) and ``residual``.

    The fit has one row per group.  Unless it is too large, it is sent to the rows:
    a shuffle on a few keys would put a whole group in one task.
    """
    expected = F.col("intercept") + F.col("b1") * F.col(x1) + F.col("b2") * F.col(x2)
    return (
        join_on_keys(df, small_side(fit.select(*by, "intercept", "b1", "b2")), list(by))
        .withColumn("expected", expected)
        .withColumn("residual", F.col(y) - F.col("expected"))
        .drop("intercept", "b1", "b2")
    )


def large_residuals(
    df: DataFrame, fit: DataFrame, by: Sequence[str], y: str, x1: str, x2: str, k: float = 3.0
) -> DataFrame:
    """Rows whose residual exceeds ``k`` times their group's root mean square
    residual.  The fit and the means, a row per group, are checkpointed, so that
    each is worked out once; no group is ever gathered in one task."""
    res = residuals(df, fit.checkpoint(), by, y, x1, x2)
    rms = res.groupBy(*by).agg(F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("_s")).checkpoint()
    return join_on_keys(res, small_side(rms), list(by)).filter(F.abs("residual") > F.lit(k) * F.col("_s")).drop("_s")
