"""Charges that records lost on the way, restored from what their total lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleanse import normalize_fleet, union_fleets
from farebox.operators.enrich import small_side

#: What a total holds besides the congestion surcharge and the airport fee.
OTHER_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")


def cents(amount: Column) -> Column:
    """Whole cents; null for NaN and for amounts out of range."""
    return F.round(F.when(~F.isnan(amount), amount) * F.lit(100.0)).try_cast("bigint")


def with_restored_charges(*raw_fleets: DataFrame) -> DataFrame:
    """All raw records of the fleets, with ``charges``: ``complete``,
    ``restored`` or ``lost``.

    A record is damaged if its surcharge is null, or its airport fee where its
    fleet has one.  It gets the pair of both charges that complete records of its
    fleet carry most often, of those that add up to what its total lacks and agree
    with the charge it kept (ties: the smaller surcharge).  Without such a pair it
    stays as it is.
    """
    raw = union_fleets(*[normalize_fleet(r).withColumn("has_fee", F.lit("airport_fee" in r.columns)) for r in raw_fleets])
    if "airport_fee" not in raw.columns:
        raw = raw.withColumn("airport_fee", F.lit(None).cast("double"))
    surcharge, fee = F.col("congestion_surcharge"), F.col("airport_fee")
    damaged = surcharge.isNull() | (F.col("has_fee") & fee.isNull())

    pairs = (
        raw.filter(~damaged)
        .groupBy("taxi_type", "has_fee", "congestion_surcharge", "airport_fee")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"s": cents(surcharge), "f": cents(F.coalesce(fee, F.lit(0.0)))})
        .filter("s IS NOT NULL AND f IS NOT NULL")
    )
    # What a record may have kept: nothing, its surcharge or its fee.
    nothing = F.lit(None).cast("bigint")
    kept = [(nothing, nothing), (F.col("s"), nothing), (nothing, F.when(F.col("has_fee"), F.col("f")))]
    kept = F.array(*[F.struct(a.alias("kept_surcharge"), b.alias("kept_fee")) for a, b in kept])
    best = (
        pairs.select("*", (F.col("s") + F.col("f")).alias("gap"), F.inline(F.array_distinct(kept)))
        .groupBy("taxi_type", "has_fee", "gap", "kept_surcharge", "kept_fee")
        .agg(F.max_by(F.struct("congestion_surcharge", "airport_fee"), F.struct("n", -F.col("s"))).alias("pair"))
    )

    others = sum((F.col(c) for c in OTHER_CHARGES[1:]), F.col(OTHER_CHARGES[0]))
    readable = ~F.coalesce(F.isnan(surcharge) | F.isnan(fee), F.lit(False))
    keyed = raw.withColumns(
        {
            "_gap": F.when(damaged & readable, cents(F.col("total_amount") - others)),
            "_surcharge": cents(surcharge),
            "_fee": F.when(F.col("has_fee"), cents(fee)),
            "_damaged": damaged,
        }
    )
    side = small_side(best.withColumnsRenamed({"taxi_type": "_type", "has_fee": "_has_fee"}))
    found = keyed.join(
        side,
        (F.col("taxi_type") == F.col("_type"))
        & (F.col("has_fee") == F.col("_has_fee"))
        & (F.col("_gap") == F.col("gap"))
        & F.col("_surcharge").eqNullSafe(F.col("kept_surcharge"))
        & F.col("_fee").eqNullSafe(F.col("kept_fee")),
        "left",
    )
    restored = F.col("pair").isNotNull()
    state = F.when(~F.col("_damaged"), "complete").when(restored, "restored").otherwise("lost")
    changed = {
        name: F.when(restored, F.col("pair")[name]).otherwise(F.col(name)).alias(name)
        for name in ("congestion_surcharge", "airport_fee")
    }
    return found.select(*[changed.get(c, F.col(c)) for c in raw.columns if c != "has_fee"], state.alias("charges"))
