"""Near-duplicate embeddings by randomly rotated binary codes.

1. Every different vector is coded once: it is rotated at random, of which the signs
   are kept, with the inner product of signs and vector as a correction factor, and
   a byte for each number of the vector.  The codes are written as a table.
2. Vectors of one label whose signs agree in a band share a bucket.  Only buckets
   with several vectors are looked at, and only codes are sent there.  Signs of one
   vector, corrected, and the bytes of the other give an unbiased estimate of their
   cosine.  Where it falls short by more than its error bound, the pair is out.
3. Vectors with a pair left are fetched, and their cosines computed exactly, in
   double precision.

Equal vectors are one class with a count.  Large buckets are compared in pairs of
blocks.  Buckets return counts of links and enough links to hold their groups
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected, in_pairs_of_blocks
from farebox.sources.workspace import work_dir

MIN_COSINE = 0.98
#: 16 bands of 16 signs: a pair of cosine 0.98 meets with probability 0.998.
BANDS, BAND_BITS = 16, 16
SIGNS = BANDS * BAND_BITS
#: Half-width of the confidence interval, in standard deviations of the estimate.
CONFIDENCE = 4.0
SEED = 20
ROWS_AT_ONCE = 512
#: Vectors of a bucket that make a block; a task compares two blocks at a time.
BLOCK_VECTORS = 8192


@lru_cache
def rotations(size: int) -> np.ndarray:
    """Random rotations side by side, as many as give enough signs, and scaled so
    that all together keep a vector's length."""
    rng = np.random.default_rng(SEED)
    number = max(1, -(-SIGNS // size))
    turns = np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(number)])
    return turns[:, :SIGNS] / np.sqrt(number)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector the signs of each band as a number, the correction factor,
    and the vector in bytes."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotations(unit.shape[1])
    signs = turned > 0
    codes = signs.reshape(len(unit), BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS))
    factor = np.abs(turned).sum(axis=1) / np.sqrt(SIGNS)
    return codes, factor, np.rint(unit / np.abs(unit).max(axis=1, keepdims=True) * 127).astype(np.int8)


def meets_earlier(a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
    """Whether pairs of codes also share an earlier bucket, where they count."""
    return (a[:, :band] == b[:, :band]).any(axis=1)


def undecided(codes: np.ndarray, factor: np.ndarray, small: np.ndarray, band: int) -> np.ndarray:
    """Flags for the vectors with a pair whose cosine may reach MIN_COSINE."""
    size = small.shape[1]
    length = np.linalg.norm(small.astype(float), axis=1)
    turned = small / length[:, None] @ rotations(size)
    signs = np.where(codes[:, :, None] >> np.arange(BAND_BITS) & 1, 1.0, -1.0).reshape(len(codes), SIGNS) / np.sqrt(SIGNS)
    # The estimate is off by the part of the other vector that is at right angles to
    # this one, as seen by its signs, and by what the bytes leave out.
    number = max(1, -(-SIGNS // size))
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / max(size * number - 1, 1))
    error = CONFIDENCE * spread * np.sqrt(1 - MIN_COSINE**2)
    rounding = 0.5 * np.sqrt(size) / length
    found = np.zeros(len(codes), bool)
    for at in range(0, len(codes), ROWS_AT_ONCE):
        some = slice(at, at + ROWS_AT_ONCE)
        near = signs[some] @ turned.T + error[some, None] + rounding >= MIN_COSINE * factor[some, None]
        i, j = np.nonzero(near)
        i += at
        for cut in range(0, len(i), 1 << 16):
            a, b = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
            a, b = a[a != b], b[a != b]
            fresh = ~meets_earlier(codes[a], codes[b], band)
            found[a[fresh]] = found[b[fresh]] = True
    return found


def link_bucket(vectors: np.ndarray, copies: np.ndarray, codes: np.ndarray, band: int, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of other vectors for each one (of pairs that meet in no
    earlier band), and the place of the first vector of its group.  Pairs with
    the same number above 0 in `elsewhere` are not counted."""
    n = len(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links, group = np.zeros(n, np.int64), np.arange(n)
    for at in range(0, n, ROWS_AT_ONCE):
        i, j = np.nonzero(unit[at : at + ROWS_AT_ONCE] @ unit.T >= MIN_COSINE - 1e-9)
        i += at
        for cut in range(0, len(i), 1 << 16):
            a, b = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
            a, b = a[a != b], b[a != b]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= MIN_COSINE
            a, b = a[near], b[near]
            counted = ~meets_earlier(codes[a], codes[b], band) & ~((elsewhere[a] > 0) & (elsewhere[a] == elsewhere[b]))
            np.add.at(links, a[counted], copies[b[counted]])
            while len(a):  # groups take the lowest number of their members
                low = np.minimum(group[a], group[b])
                if (group[a] == low).all() and (group[b] == low).all():
                    break
                for end in (a, b):
                    np.minimum.at(group, group[end], low)
                    np.minimum.at(group, end, low)
                group = group[group]
    return links, group


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            own = batch.take(pa.array(np.flatnonzero(sizes == size)))
            vectors = own["vector"].flatten().to_numpy().reshape(-1, size)
            codes, factor, small = encode(vectors.astype(float))
            yield pa.record_batch(
                [
                    *(own[c] for c in ("label", "node", "copies")),
                    pa.array(np.full(own.num_rows, size, np.int32)),
                    pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())),
                    pa.array(factor),
                    pa.array([s.tobytes() for s in small], pa.binary()),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                ],
                ["label", "node", "copies", "size", "codes", "factor", "small", "exact"],
            )


def _numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """A column of packed vectors as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _codes(table: pa.Table) -> np.ndarray:
    return table["codes"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)


def _undecided_rows(table: pa.Table) -> pa.Table:
    found = undecided(_codes(table), table["factor"].to_numpy(), _numbers(table["small"], "i1"), table["band"][0].as_py())
    return table.select(["label", "size", "band", "key", "low", "high", "block", "node"]).filter(pa.array(found))


def near_vectors(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors`
    (vec_id, embedding, label).

    Vectors are compared within a label and length.  Null labels and vectors
    that are null, empty, zero or hold null or non-finite numbers link with
    nothing; neither do rows without vec_id.  Each row of a repeated vec_id is a
    vector of its own.
    """
    spark = vectors.sparkSession
    label, kind, numbers = (vectors.schema[c].dataType.simpleString() for c in ("label", "vec_id", "embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "usable",
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False)),
    )
    # Equal vectors are told by two hashes; a class is named by its smallest id and one of them.
    content = {"hash1": F.xxhash64("embedding"), "hash2": F.xxhash64(F.lit(1), "embedding")}
    usable = rows.where("usable").withColumns(content)
    same = ["label", "hash1", "hash2"]
    classes = usable.groupBy(*same).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")
    )
    node = f"struct<first_id: {kind}, hash1: bigint>"
    path = work_dir(spark, "vector-codes")
    schema = f"label {label}, node {node}, copies bigint, size int, codes array<int>, factor double, small binary, exact binary"
    named = classes.select("label", "copies", "vector", F.struct("first_id", "hash1").alias("node"))
    named.mapInArrow(_encoded, schema).write.parquet(path)
    coded = spark.read.schema(schema).parquet(path)

    bucket = ["label", "size", "band", "key"]
    banded = coded.select("label", "size", "node", F.posexplode("codes").alias("band", "key"))
    shared = banded.groupBy(*bucket).count().where("count > 1")
    met = banded.join(shared, bucket).withColumn("blocks", F.ceil(F.col("count") / block_vectors).cast("int")).drop("count")
    left = (
        in_pairs_of_blocks(met.join(coded.select("node", "codes", "factor", "small"), "node"), F.col("blocks"), F.col("node"))
        .groupBy(*bucket, "low", "high")
        .applyInArrow(_undecided_rows, f"label {label}, size int, band int, key int, low int, high int, block int, node {node}")
    )
    precision = "<f4" if numbers == "array<float>" else "<f8"

    def link(table: pa.Table) -> pa.Table:
        # Two vectors of one block meet in all its pairings and count in the first.
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        first = (low == 0) & ((block == high) | (high == 1))
        links, group = link_bucket(
            _numbers(table["exact"], precision).astype(float),
            table["copies"].to_numpy(),
            _codes(table),
            table["band"][0].as_py(),
            np.where(first, 0, block + 1),
        )
        nodes = table["node"].combine_chunks()
        return pa.table({"node": nodes, "linked": nodes.take(pa.array(group)), "links": pa.array(links)})

    path = work_dir(spark, "vector-links")
    schema = f"node {node}, linked {node}, links bigint"
    fetched = left.join(coded.select("node", "codes", "copies", "exact"), "node")
    fetched.groupBy(*bucket, "low", "high").applyInArrow(link, schema).write.parquet(path)
    linked = spark.read.schema(schema).parquet(path)
    groups = connected(linked.select("node", "linked"))
    links = linked.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
    found = (
        classes.drop("vector")
        .withColumn("node", F.struct("first_id", "hash1"))
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            *same,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component.first_id", "first_id").alias("component_id"),
        )
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return (
        usable.select("vec_id", *same)
        .join(found, same)
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
