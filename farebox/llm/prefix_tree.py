"""The tree of turns that conversations begin with.

Conversations that start alike share the work of reading their start.  A node of
the tree is a sequence of turns with which at least one conversation begins; the
tree shows where conversations part, and how much of their text they share.

1. The turns of a conversation get places, and eight at a time stand side by side
   as columns of a row.  A row's key is the node at which its first turn sets in:
   a 128-bit hash of all turns before.
2. One ROLLUP over these columns gives all prefixes of all rows; grouping_id says
   how many turns each has.  Long conversations need no further pass, as their
   later rows carry the key of the node that they go on from.
3. Every node belongs to its smallest conversation.  What a conversation's own
   nodes save is summed up once, and a second ROLLUP adds up these sums below
   each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.sources.workspace import work_dir

#: Turns that stand side by side in a row.
WIDTH = 8
#: Conversation ids in a piece of the list that is hashed for a node.
IDS_AT_ONCE = 4096

NODE = ["depth", "key1", "key2"]


def _hashes(place: Column, turn: Column) -> tuple[Column, Column]:
    """Two numbers for a turn at a place; XOR over a prefix gives its key."""
    return F.xxhash64(place, turn), F.xxhash64(turn, place)


def side_by_side(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of up to eight turns: conv_id, row, key1 and key2 (the node before
    them), t0 to t7 (id and size of each turn), n, own1 and own2 (their number
    and hashes).  `conversations` adds those that have no turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.struct(turn_id.alias("id"), F.length(text).alias("size")).alias("t")
    )
    if conversations is not None:
        # An end mark behind the last turn stands for the conversation itself.
        marks = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(marks, allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy(F.col("t").isNull(), F.asc_nulls_first("turn"), "t")
    rows = rows.withColumn("place", F.row_number().over(order).cast("long") - 1)
    one, two = _hashes(F.col("place"), F.col("t.id"))
    columns = [F.first(F.when(F.col("place") % WIDTH == i, F.col("t")), ignorenulls=True).alias(f"t{i}") for i in range(WIDTH)]
    there = F.col("t").isNotNull()
    wide = rows.groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("row")).agg(
        *columns,
        F.count("t").alias("n"),
        F.coalesce(F.bit_xor(F.when(there, one)), F.lit(0)).alias("own1"),
        F.coalesce(F.bit_xor(F.when(there, two)), F.lit(0)).alias("own2"),
    )
    before = Window.partitionBy("conv_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return wide.withColumns(
        {f"key{k}": F.coalesce(F.bit_xor(f"own{k}").over(before), F.lit(0)) for k in (1, 2)}
    )


def _prefixes(wide: DataFrame, sums: str) -> DataFrame:
    """`sums` for each node, with its depth and key, its parent's key and the
    size of its last turn."""
    turns = ", ".join(f"t{i}" for i in range(WIDTH))
    found = wide.sparkSession.sql(
        f"""SELECT row, key1, key2, {turns}, grouping_id(row, key1, key2, {turns}) AS left_out, {sums}
            FROM {{wide}} GROUP BY row, key1, key2, ROLLUP({turns})""",
        wide=wide,
    )
    taken = F.lit(WIDTH) - F.bit_count("left_out")
    there = sum(F.col(f"t{i}").isNotNull().cast("int") for i in range(WIDTH))
    # Behind a conversation's end are no nodes, and a later row starts at one that the row before has.
    found = found.where((there == taken) & ((taken > 0) | (F.col("row") == 0)))
    last = F.coalesce(*[F.col(f"t{i}") for i in reversed(range(WIDTH))])
    keys = [F.col("key1"), F.col("key2")]
    for i in range(WIDTH):
        for k, part in enumerate(_hashes(F.col("row") * WIDTH + i, F.col(f"t{i}.id"))):
            keys[k] = keys[k].bitwiseXOR(F.when(F.col(f"t{i}").isNotNull(), part).otherwise(0))
    found = found.select(
        "*", (F.col("row") * WIDTH + taken).alias("depth"), last.alias("last"), keys[0].alias("node1"), keys[1].alias("node2")
    ).drop("key1", "key2")
    up = _hashes(F.col("depth") - 1, F.col("last.id"))
    return found.select(
        "depth",
        F.col("node1").alias("key1"),
        F.col("node2").alias("key2"),
        *[F.when(F.col("depth") > 0, F.col(f"node{k}").bitwiseXOR(up[k - 1])).alias(f"up{k}") for k in (1, 2)],
        F.coalesce("last.size", F.lit(0)).cast("long").alias("size"),
        *found.columns[found.columns.index("left_out") + 1 : found.columns.index("depth")],
    )


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order, a piece at a time."""
    node, digest = None, hashlib.sha256()

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*done)] or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *own, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ids.encode())
        yield rows(done)
    if node:
        yield rows([(*node, digest.hexdigest())])


def ending_ids(wide: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 (lower-case hex) of
    their ids in ascending order, joined by commas."""
    ends = wide.groupBy("conv_id").agg(
        F.sum("n").alias("depth"), F.bit_xor("own1").alias("key1"), F.bit_xor("own2").alias("key2")
    )
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return (
        pieces.repartition(*NODE)
        .sortWithinPartitions(*NODE, "piece")
        .mapInArrow(_id_digests, "depth bigint, key1 bigint, key2 bigint, ends_sha256 string")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree of `turns` (conv_id, turn, role, text).

    conv_id: the smallest conversation that begins with the node's turns; depth:
    their number, 0 at the root; parent_conv_id: the parent's conv_id (null at
    the root); n_convs: conversations that begin so; n_children; n_leaves:
    childless nodes at or below it; saved_tokens: the characters that need not be
    read again at or below it, if each node's last text is read once for all its
    conversations; ends_sha256: see `ending_ids`.

    Turns are in the order of `turn`, null first, and of a hash where it is equal.
    A null role or text is an empty one.  Rows without conv_id are left out.
    `conversations` (conv_id) names conversations that may have no turns; these
    end at the root.  Without any conversation there are no nodes.
    """
    work_dir(turns.sparkSession, "prefix-tree")  # sets the folder of checkpoints
    wide = side_by_side(turns, conversations).checkpoint()
    nodes = _prefixes(wide, "min(conv_id) AS conv_id, count(*) AS n_convs")
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")).checkpoint()
    children = (
        nodes.where("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("key1"), F.col("up2").alias("key2"))
        .agg(F.count("*").alias("n_children"))
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = (
        nodes.join(children, NODE, "left")
        .fillna(0, ["n_children"])
        .withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
        .checkpoint()
    )
    own = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("own_saved"), F.count_if(F.col("n_children") == 0).alias("own_leaves")
    )
    below = _prefixes(
        wide.join(own.where("own_saved > 0 OR own_leaves > 0"), "conv_id"),
        "sum(own_saved) AS all_saved, sum(own_leaves) AS n_leaves",
    ).select(*NODE, "all_saved", "n_leaves")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.join(below, NODE, "left")
        .join(ending_ids(wide), NODE, "left")
        .join(parents, ["depth", "up1", "up2"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
