"""Connected components of a large set of links, and large groups in blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sources.workspace import work_dir

#: Keys that the links of one node are dealt to.
SPREAD = 16


def with_smallest(links: DataFrame) -> DataFrame:
    """The links with `m`, the smallest `b` of each `a`.

    A hub may have a third of all links.  They are dealt to SPREAD keys, each with a
    copy of the minimum, so that they meet it in several tasks.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    copies = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int")
    return links.withColumn("part", part).join(copies, ["a", "part"]).drop("part")


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and
    its neighbours, then every smaller neighbour and the node to the smallest."""
    both = links.union(links.select("b", "a"))
    large = with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    small = with_smallest(large.distinct())
    ends = F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
    return small.select(ends.alias("l")).select("l.a", "l.b").where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable from each linked node.

    `links` has two id columns; links of a node to itself and repeated links
    add nothing, and neither do nulls.  Every node ends linked to its smallest
    one after a number of rounds that grows with the logarithm of a chain's
    length; the loop stops when a round changes nothing.
    """
    work_dir(links.sparkSession, "links")  # sets the folder of checkpoints
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    )
    links = links.distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = _toward_smallest(links).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def in_pairs_of_blocks(rows: DataFrame, blocks: Column, spread: Column) -> DataFrame:
    """Deal the rows of each group to `blocks` blocks by a hash of `spread` and
    send every block to its pairings with the others, so that any two rows of a
    group meet and no task needs more than two blocks.

    Adds `block`, and `low` and `high`, which name the pairing.  A group of one
    block is sent once, as pairing (0, 0)."""
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(spread), blocks).cast("int"))
        .withColumn("_other", other)
        .where((F.col("_other") != F.col("block")) | (blocks == 1))
        .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
        .drop("_other")
    )
