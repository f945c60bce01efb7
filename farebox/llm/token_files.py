"""Store a corpus as token files: frequency-ranked ids in one to four bytes.

Ids are ranked by how often the whole corpus uses them, so frequent ones fit in
one byte.  Each document keeps its data bytes and, apart from them, its control
bytes: two bits an id that say how many data bytes it takes.  A reader looks a
control byte up in a table and gets the widths of four ids at once.

The files are Parquet, one shard after the other in ascending doc_id order, so
Spark writes, retries and reads them on any store.  A folder holds `tokens`
(the shards) and `ranks` (which id each rank stands for).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farebox.llm.batches import id_and_text, text_blocks, texts_of
from farebox.llm.chunk_encoder import encoder_of, tokenizer_path
from farebox.sources.cleanup import remove_own_table
from farebox.sources.workspace import work_dir

END_ID = 0

#: Byte widths of the four ids that a control byte describes, lowest bits first.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
#: The bits that a value of each width may have.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` numbers behind control and data bytes."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(widths, dtype=np.int64) - widths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = padded[at].astype(np.uint32)
    for k in range(1, int(widths.max(initial=1))):
        ranks |= padded[at + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks & MASKS[widths]


def _ids_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and ids of every document, and from each task one more row whose
    only value is `counts`: how often the task used each id."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        total = np.zeros(max(len(encoder.starts), end_id + 1), np.int64)
        for block in text_blocks(batches):
            ids = [x.tobytes() + end for x in encoder.encode(texts_of(block))]
            total += np.bincount(np.frombuffer(b"".join(ids), encoder.dtype), minlength=len(total))
            none = pa.nulls(len(ids), counts)
            yield pa.record_batch([block["doc_id"], pa.array(ids, pa.binary()), none], ["doc_id", "ids", "counts"])
        seen = np.flatnonzero(total)
        used = pa.StructArray.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])
        yield pa.record_batch(
            [pa.nulls(1, id_type), pa.nulls(1, pa.binary()), pa.ListArray.from_arrays([0, len(seen)], used)],
            ["doc_id", "ids", "counts"],
        )

    counts = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(
        encode, f"doc_id {kind}, ids binary, counts array<struct<id: bigint, n: bigint>>"
    )


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token files of `docs` (doc_id, text) into the new folder `path`.

    A null text is an empty one, whose only token is `end_id`.  Rows that share
    a doc_id, or have none (they come first), are kept and ordered by their ids.
    An empty table gives files without rows.
    """
    spark = docs.sparkSession
    dtype = encoder_of(tokenizer).dtype
    own = work_dir(spark, "token-ids")
    _ids_table(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(own)
    written = spark.read.parquet(own)
    ids = written.where("ids IS NOT NULL").select("doc_id", "ids")
    counts = written.where("counts IS NOT NULL").selectExpr("inline(counts)").groupBy("id").agg(F.sum("n").alias("n"))

    # One row for each id of the vocabulary at most, whatever the corpus.
    ranked = sorted(counts.collect(), key=lambda r: (-r.n, r.id))
    spark.createDataFrame(
        [(k, r.id, r.n) for k, r in enumerate(ranked)], "rank bigint, id bigint, n bigint"
    ).coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max((r.id for r in ranked), default=0) + 1, np.uint32)
    rank_of[[r.id for r in ranked]] = np.arange(len(ranked), dtype=np.uint32)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, column="ids"):
            found = [np.frombuffer(x, dtype) for x in block["ids"].to_pylist()]
            control, data = zip(*(pack_ranks(rank_of[x]) for x in found))
            n = np.array([len(x) for x in found])
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array([shard] * len(n), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(control, pa.binary()),
                    pa.array(data, pa.binary()),
                ],
                ["doc_id", "shard", "shard_start", "n_tokens", "control", "data"],
            )

    # Coding follows the exchange: range partitioning runs what stands before
    # it once more to sample the doc_ids.
    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(
            code,
            f"doc_id {kind}, shard int, shard_start bigint, n_tokens bigint, control binary, data binary",
        )
        .write.option("compression", "zstd")
        .parquet(f"{path}/tokens")
    )
    remove_own_table(spark, own)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start (tokens of all documents
    before it), n_tokens and ids (unsigned 32-bit little-endian)."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()  # vocabulary size at most
    id_of = np.array([r.id for r in ranks], "<u4")
    tokens = spark.read.parquet(f"{path}/tokens")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, column="data"):
            coded = zip(*(block[c].to_pylist() for c in ("control", "data", "n_tokens")))
            ids = [id_of[unpack_ranks(*x)].tobytes() for x in coded]
            yield pa.record_batch(
                [block["doc_id"], block["start"], block["n_tokens"], pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    # One row for each shard: the running total over them is small.
    totals = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (
        tokens.join(F.broadcast(shards), "shard")
        .selectExpr("doc_id", "before + shard_start AS start", "n_tokens", "control", "data")
        .mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
    )


def stored_token_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document to token files, read them back, and return each
    document's place and a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"))
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
