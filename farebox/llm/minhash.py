"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each shingle of five words sends arrivals of a Poisson process, at a rate equal
to its count, to random places of the signature; every place keeps its first
visitor.  A text's shingles stop sending once their next arrival comes later
than every place's first.  Two texts agree in a place with the probability
Jaccard similarity of their weighted shingles.  A text that repeats shingles has
a second signature, in which each counts once, so that it also meets texts with
the same shingles in other numbers.

Texts with equal words are one class from the start.  Classes that agree in a
band of places are candidates.  Candidates that hang together are compared
exactly: texts are linked if the Jaccard similarity of their shingle sets
reaches the threshold, and a group grows from text to text, so that each text
is only compared until it has joined.  No pairs are written out.  A large group
is compared in pairs of blocks, and the groups found there are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import id_and_text, text_blocks
from farebox.llm.components import connected, in_pairs_of_blocks
from farebox.sources.workspace import work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 20 bands of 6 places find a pair of similarity 0.8 with probability 0.998.
BANDS, BAND_PLACES = 20, 6
PLACES = BANDS * BAND_PLACES
#: Shingles of a candidate group (8 bytes each) that make a block; a task
#: compares two blocks at a time.
BLOCK_SHINGLES = 4 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b" \t\n\v\f\r")] = True
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words start
    (with the total at the end)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # Eight bytes at a time: each word is hashed over its own chunks.
    out = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left, at = np.arange(len(starts)), starts.copy()
    while len(left):
        size = np.minimum(ends[left] - at, 8)
        piece = np.ascontiguousarray(chunks[at]).view("<u8").ravel()
        piece = piece & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - 8 * size.astype(np.uint64)))
        out[left] = mix(out[left] * _GOLDEN + piece + size.astype(np.uint64))
        more = at + 8 < ends[left]
        left, at = left[more], at[more] + 8
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return out, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; a shorter text is one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        out = mix(out * _GOLDEN + words[k : k + n])
    return out


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of places for each of `n` texts: the element that came first."""
    first = np.full(n * PLACES, np.inf)
    visitor = np.zeros(n * PLACES, np.uint64)
    time, round_ = np.zeros(len(elements)), 0
    while len(elements):
        round_ += 1
        draw = mix(elements + np.uint64(round_ * int(_GOLDEN) % 2**64))
        chance = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        time = time - np.log(chance) / weights
        place = mix(draw + _GOLDEN) % np.uint64(PLACES)
        cell = owner * PLACES + place.astype(np.int64)
        early = np.flatnonzero(time < first[cell])
        early = early[np.argsort(-time[early], kind="stable")]  # the earliest is written last
        first[cell[early]] = time[early]
        visitor[cell[early]] = elements[early]
        texts, where = np.unique(owner, return_inverse=True)
        latest = first.reshape(n, PLACES)[texts].max(axis=1)
        going = time < latest[where]
        elements, weights, owner, time = (x[going] for x in (elements, weights, owner, time))
    return visitor.reshape(n, PLACES)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, `words` (a 128-bit hash of the word sequence, null without
    words), `size` (different shingles) and `bands` (a hash for each band of the
    signature, and of the second one if there is any)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for block in text_blocks(batches, 1 << 20):
            texts = [t or b"" for t in block["text"].cast(pa.binary()).to_pylist()]
            hashes, at = word_hashes(texts)
            own = [hashes[a:b] for a, b in zip(at, at[1:])]
            counted = [np.unique(shingles(w), return_counts=True) for w in own]
            repeating = [i for i, c in enumerate(counted) if (c[1] > 1).any()]
            signed = counted + [(counted[i][0], np.ones(len(counted[i][0]))) for i in repeating]
            found = signatures(
                np.concatenate([c[0] for c in signed]),
                np.concatenate([c[1] for c in signed]).astype(float),
                np.repeat(np.arange(len(signed)), [len(c[0]) for c in signed]),
                len(signed),
            ).reshape(len(signed), BANDS, BAND_PLACES)
            bands = np.zeros((len(signed), BANDS), np.uint64)
            for k in range(BAND_PLACES):
                bands = mix(bands * _GOLDEN + found[:, :, k])
            of_text = list(bands.view(np.int64)[: len(own)])
            for i, second in zip(repeating, bands.view(np.int64)[len(own) :]):
                of_text[i] = np.concatenate([of_text[i], second])
            keys = [xxhash.xxh3_128_digest(w.tobytes()) if len(w) else None for w in own]
            yield pa.record_batch(
                [
                    block["doc_id"],
                    pa.array(keys, pa.binary()),
                    pa.array([len(c[0]) for c in counted], pa.int64()),
                    pa.array(of_text, pa.list_(pa.int64())),
                ],
                ["doc_id", "words", "size", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, words binary, size bigint, bands array<bigint>")


def link_group(sets: list[np.ndarray], threshold: float = MIN_SIMILARITY) -> np.ndarray:
    """Class number of each set of sorted hashes: sets are in one class if a
    chain of pairs with at least that Jaccard similarity joins them."""
    label = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    waiting = np.arange(len(sets))
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(waiting, sizes)
    classes = 0
    while len(waiting):
        grown = [int(waiting[0])]
        label[grown[0]] = classes
        while grown:
            one = grown.pop()
            free = label[owner] < 0
            elements, owner = elements[free], owner[free]
            if not len(owner):
                break
            at = np.minimum(np.searchsorted(sets[one], elements), sizes[one] - 1)
            shared = np.bincount(owner[sets[one][at] == elements], minlength=len(sets))
            near = shared >= threshold * (sizes + sizes[one] - shared)
            near = np.flatnonzero(near & (label < 0))
            label[near] = classes
            grown += near.tolist()
        waiting = waiting[label[waiting] < 0]
        classes += 1
    return label


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, class_id and kept for every row of `docs` (doc_id, text).

    class_id is the smallest doc_id among the near-duplicates that a document
    is linked with, itself included; that document is the one kept.  A text
    without words (also a null one) is alone in its class.  Rows that repeat a
    doc_id repeat its result.  A row without doc_id has a null class and is kept.
    """
    spark = docs.sparkSession
    own = work_dir(spark, "sketches")
    sketch_documents(docs).write.parquet(own)
    sketches = spark.read.schema(sketch_documents(docs).schema).parquet(own)

    texts = (
        sketches.where("words IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("words")
        .agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    )
    banded = texts.select("first_id", F.posexplode("bands").alias("band", "value"))
    banded = banded.withColumn("band", F.col("band") % BANDS)
    shared = banded.groupBy("band", "value").agg(F.min("first_id").alias("least"), F.max("first_id").alias("most"))
    candidates = (
        banded.join(shared.where("least < most").drop("most"), ["band", "value"])
        .where("first_id != least")
        .select("first_id", "least")
    )
    groups = connected(candidates)
    blocks = (
        groups.join(texts.select(F.col("first_id").alias("node"), "size"), "node")
        .groupBy("component")
        .agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    )
    groups = groups.join(blocks, "component")

    kind = docs.schema["doc_id"].dataType.simpleString()

    def shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1 << 20):
            hashes, at = word_hashes(block["text"].cast(pa.binary()).to_pylist())
            sets = [np.unique(shingles(hashes[a:b])).tobytes() for a, b in zip(at, at[1:])]
            yield pa.record_batch(
                [block["doc_id"], block["component"], block["blocks"], pa.array(sets, pa.binary())],
                ["doc_id", "component", "blocks", "shingles"],
            )

    def link(table: pa.Table) -> pa.Table:
        ids = np.array(table["doc_id"].to_pylist())
        order = np.argsort(ids, kind="stable")
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        labels = link_group([sets[i] for i in order])
        _, first = np.unique(labels, return_index=True)
        return pa.table(
            {
                "first_id": pa.array(ids[order], table["doc_id"].type),
                "linked_id": pa.array(ids[order][first][labels], table["doc_id"].type),
            }
        )

    members = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
        .mapInArrow(shingle_sets, f"doc_id {kind}, component {kind}, blocks int, shingles binary")
    )
    paired = in_pairs_of_blocks(members, F.col("blocks"), F.col("doc_id"))
    links = paired.groupBy("component", "low", "high").applyInArrow(link, f"first_id {kind}, linked_id {kind}")
    linked = connected(links).toDF("first_id", "linked_id")

    of_text = texts.select("words", "first_id").join(linked, "first_id", "left")
    class_id = F.coalesce("linked_id", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "words")
        .join(of_text, "words", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), class_id).alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate class, with all its
    columns.  Of rows that share a doc_id all stay; so do rows without one."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
