"""Ranked search by words: for each query, the documents that score highest.

A document's score for a query is the sum, over the query's terms, of the term's
weight (rare terms weigh more) times its impact in the document (which rises with
its occurrences and falls with the document's length).  All of it is integer
arithmetic, so results are the same however documents are dealt to tasks.

1. One pass keeps, of each document, its length and how often it has each term of
   the queries.  Their totals give the weights.
2. Tasks take these vectors a shard at a time.  Each term's list of documents is
   cut into blocks of similar ones, by nearness to some of them in a random
   projection.  A block's summary holds the highest impact of every term in it.
3. A query goes through the lists of its terms, those that can add most first.  The
   weighted sum over a summary is a bound that no document of the block exceeds.
   Blocks are opened from the highest bound on, and those whose bound falls short of
   the query's last hit so far are skipped.

Summaries cover the terms of the queries at hand and live as long as their shard:
for all words of a corpus they would take many times its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from farebox.llm.batches import text_blocks
from farebox.llm.minhash import word_hashes
from farebox.sources.workspace import work_dir

HITS = 50
#: Queries, and different terms in them, that are searched for in one pass (one
#: query with more terms has a pass of its own).
QUERIES_AT_ONCE, TERMS_AT_ONCE = 1024, 1 << 15
#: Documents times terms in a shard.
SHARD_CELLS = 1 << 23
BLOCK_DOCUMENTS = 64
PROJECTED = 32
SEED = 11
#: Stands for a missing doc_id, which comes last among equal scores.
NO_ID = 2**63 - 1

#: ASCII letters in lower case, digits and all bytes from 128 on make terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of a column of texts, and where each text's
    terms start (with the total at the end).  Nulls have none."""
    texts = [(t or b"").translate(TERM_BYTES) for t in column.cast(pa.binary()).to_pylist()]
    return word_hashes(texts)


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id and its different terms.  Rows that share an item_id are one query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, at = term_hashes(block["text"])
            own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(at, at[1:])]
            yield pa.record_batch([block["item_id"], pa.array(own, pa.list_(pa.int64()))], ["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    found = queries.select("item_id", "text").mapInArrow(run, f"item_id {kind}, terms array<bigint>")
    return found.select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def passes(queries: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """The queries (item_id, terms) of each pass."""
    some, terms = [], 0
    for row in query_terms(queries).toLocalIterator():
        if some and (len(some) >= QUERIES_AT_ONCE or terms + len(row.terms) > TERMS_AT_ONCE):
            yield some
            some, terms = [], 0
        some.append((row.item_id, np.array(row.terms, np.int64).view(np.uint64)))
        terms += len(row.terms)
    if some:
        yield some


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n (terms with repeats), and `columns` and `counts`: which of the
    sorted `terms` the document has, and how often."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, at = term_hashes(block["text"])
            column = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = np.flatnonzero(terms[column] == hashes)
            owner = np.searchsorted(at, known, "right") - 1
            cells, counts = np.unique(owner * len(terms) + column[known], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(len(at)) * len(terms)).astype(np.int32))
            yield pa.record_batch(
                [
                    block["doc_id"].cast(pa.int64()),
                    pa.array(np.diff(at).astype(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array((cells % len(terms)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                ],
                ["doc_id", "n", "columns", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, columns array<int>, counts array<int>")


def term_weight(documents: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def impacts(counts: np.ndarray, n: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What occurrences count for in documents of `n` terms."""
    length = 50 + 50 * n * documents // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


class Shard:
    """Some documents, and the blocks of each term's list as they are needed."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, column: np.ndarray, impact: np.ndarray, weights: np.ndarray):
        self.ids = ids
        # All impacts are below a million, so single precision holds them exactly.
        self.impacts = np.zeros((len(ids), len(weights)), np.float32)
        self.impacts[row, column] = impact
        self.most = self.impacts.max(axis=0).astype(float)
        order = np.argsort(column, kind="stable")
        self.rows, self.ends = row[order], np.searchsorted(column[order], np.arange(len(weights) + 1))
        directions = np.random.default_rng(SEED).standard_normal((len(weights), PROJECTED)) * weights[:, None]
        near = self.impacts @ directions.astype(np.float32)
        self.projected = near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
        self.known: dict[int, tuple] = {}

    def blocks(self, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """A term's documents, block by block, the sizes of the blocks and their
        summaries.  A list of one block has none: its few documents are looked at."""
        rows = self.rows[self.ends[column] : self.ends[column + 1]]
        if len(rows) <= BLOCK_DOCUMENTS:
            return rows, np.array([len(rows)]), None
        if column not in self.known:
            number = -(-len(rows) // BLOCK_DOCUMENTS)
            centres = self.projected[rows[np.arange(number) * len(rows) // number]]
            nearest = (self.projected[rows] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            rows, nearest = rows[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
            ends = np.append(starts[1:], len(rows))
            summaries = np.stack([self.impacts[rows[a:b]].max(axis=0) for a, b in zip(starts, ends)])
            self.known[column] = rows, ends - starts, summaries
        return self.known[column]


class Best:
    """The highest scores of a query so far."""

    def __init__(self, hits: int):
        self.hits, self.scores, self.ids = hits, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # a lower score is no hit

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores = np.concatenate([self.scores, scores[good].astype(np.int64)])
        ids = np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.hits]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.hits:
            self.least = int(self.scores[-1])


def search_shard(shard: Shard, columns: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Add a shard's hits for a query's terms; returns how many documents were
    scored."""
    adds = shard.most[columns] * weights
    order = np.argsort(-adds, kind="stable")
    columns, weights, adds = columns[order], weights[order].astype(float), adds[order]
    left = np.cumsum(adds[::-1])[::-1]  # of documents that have only this term and later ones
    seen = np.zeros(len(shard.ids), bool)
    for column, most, add in zip(columns.tolist(), left.tolist(), adds.tolist()):
        if most < best.least or not add:
            break
        listed, sizes, summaries = shard.blocks(column)
        bounds = np.array([most]) if summaries is None else summaries[:, columns] @ weights
        order, at, number = np.argsort(-bounds), 0, 2
        while at < len(order) and bounds[order[at]] >= best.least:
            opened = np.zeros(len(order), bool)
            opened[order[at : at + number]] = True
            rows = listed[np.repeat(opened & (bounds >= best.least), sizes)]
            rows = rows[~seen[rows]]
            seen[rows] = True
            best.add(shard.impacts[rows[:, None], columns] @ weights, shard.ids[rows])
            at, number = at + number, 2 * number
    return int(seen.sum())


def _hits(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, totals: tuple[int, int], hits: int) -> DataFrame:
    """query (its number), doc_id and score: the best of each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(hits) for _ in queries]
        step = max(1, SHARD_CELLS // len(weights))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                sizes = some["columns"].value_lengths().to_numpy()
                row = np.repeat(np.arange(len(sizes)), sizes)
                count = some["counts"].flatten().to_numpy().astype(np.int64)
                shard = Shard(
                    some["doc_id"].fill_null(NO_ID).to_numpy(),
                    row,
                    some["columns"].flatten().to_numpy(),
                    impacts(count, some["n"].to_numpy()[row], *totals),
                    weights,
                )
                for (columns, own), one in zip(queries, best):
                    search_shard(shard, columns, own, one)
        numbers = np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        scores = np.concatenate([b.scores for b in best])
        yield pa.record_batch([pa.array(numbers), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, "query int, doc_id bigint, score bigint")


def _search(docs: DataFrame, queries: list[tuple[object, np.ndarray]], kind: T.DataType, hits: int) -> DataFrame:
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([t for _, t in queries]))
    path = work_dir(spark, "term-vectors")
    term_vectors(docs, terms).write.parquet(path)
    vectors = spark.read.schema("doc_id bigint, n bigint, columns array<int>, counts array<int>").parquet(path)
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for column, count in vectors.select(F.explode("columns").alias("c")).groupBy("c").count().collect():
        weights[column] = term_weight(totals[0], count)
    wanted = []
    for _, own in queries:
        columns = np.searchsorted(terms, own)
        columns = columns[weights[columns] > 0]
        wanted.append((columns, weights[columns]))
    names = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", kind)])
    items = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(queries)], names)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        _hits(vectors.where("size(columns) > 0"), wanted, weights, tuple(totals), hits)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= hits)
        .join(F.broadcast(items), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def search(docs: DataFrame, queries: DataFrame, hits: int = HITS) -> DataFrame:
    """item_id, rank, doc_id and score: for each of `queries` (item_id, text), the
    `hits` rows of `docs` (doc_id, text) that score highest, above 0.

    Equal scores rank by doc_id, a missing one last.  Rows that repeat a doc_id are
    documents of their own.  Null texts have no terms, and queries without terms
    have no hits.  Terms are told apart by 64-bit hashes.
    """
    kind = queries.schema["item_id"].dataType
    found = None
    for some in passes(queries):
        part = _search(docs, some, kind, hits)
        found = part if found is None else found.union(part)
    if found is None:
        return queries.selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score").limit(0)
    return found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest in words to each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
