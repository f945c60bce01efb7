"""Pack tokenised documents into training windows of several lengths.

Each document is cut into full windows of the longest size and a remainder.
Remainders are routed to the smallest context tier that holds them.  Tiers are
packed from the longest down: a remainder opens a window of its own tier and
the gap behind it is filled from shorter tiers, whole documents first, the last
one cut to fit.  Windows are thus exactly full, except for one per task that
holds what is left over.  The windows of a tier are then dealt to training
steps so that every step has as many tokens and about the same attention cost.

Packing needs no exchange of rows: every task packs the documents it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.batches import BLOCK_BYTES, id_and_text, text_blocks, texts_of
from farebox.llm.chunk_encoder import STORED_PIECES, encoder_of, tokenizer_path

TIERS = (128, 256, 512, 1024)
END_ID = 0
STEP_TOKENS = 1 << 17


class TierPool:
    """Pieces of documents that wait for a window, by context tier."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers))
        self.longest = self.tiers[-1]
        self.waiting: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.tokens = 0

    def add(self, doc, start: int, length: int) -> None:
        tier = next(t for t in self.tiers if length <= t)
        self.waiting[tier].append((doc, start, length))
        self.tokens += length

    def _take(self, gap: int) -> tuple:
        """A piece of at most `gap` tokens: a whole one of the longest tier
        that surely fits, else the start of the shortest at hand."""
        for tier in reversed(self.tiers):
            if tier <= gap and self.waiting[tier]:
                piece = self.waiting[tier].pop()
                break
        else:
            piece = next(self.waiting[t] for t in self.tiers if self.waiting[t]).pop()
        doc, start, length = piece
        self.tokens -= length
        if length > gap:
            self.add(doc, start + gap, length - gap)
            length = gap
        return doc, start, length

    def windows(self, last: bool = False) -> Iterator[tuple[int, list[tuple]]]:
        """Full windows as (size, pieces), while any window can be filled;
        with `last`, also one window with all that is left."""
        while self.tokens >= self.longest:
            size = next(t for t in reversed(self.tiers) if self.waiting[t])
            pieces, gap = [], size
            first = self.waiting[size].pop()
            self.tokens -= first[2]
            pieces.append(first)
            gap -= first[2]
            while gap:
                pieces.append(self._take(gap))
                gap -= pieces[-1][2]
            yield size, pieces
        if last and self.tokens:
            yield self.longest, [p for t in reversed(self.tiers) for p in self.waiting[t]]


class StepDealer:
    """Deals the windows of each tier to training steps of `step_tokens` tokens.

    Windows wait until they fill a step, so only a tier's last step may be
    smaller.  What waits is less than a step for each tier.
    """

    def __init__(self, step_tokens: int = STEP_TOKENS):
        self.step_tokens = step_tokens
        self.waiting: dict[int, list[list[tuple]]] = {}
        self.steps = 0

    def add(self, size: int, pieces: list[tuple]) -> None:
        self.waiting.setdefault(size, []).append(pieces)

    def dealt(self, last: bool = False) -> Iterator[tuple[int, int, list[tuple]]]:
        """(size, step, pieces) of the windows that fill steps; with `last`, of
        all.  They go to the steps in turns back and forth by attention cost."""
        for size, windows in self.waiting.items():
            each = max(1, self.step_tokens // size)
            steps = len(windows) // each
            ready, rest = windows[: steps * each], windows[steps * each :]
            ready.sort(key=lambda pieces: -sum(p[2] * p[2] for p in pieces))
            for k, pieces in enumerate(ready):
                turn, place = divmod(k, steps)
                yield size, self.steps + (place if turn % 2 == 0 else steps - 1 - place), pieces
            self.steps += steps
            if last and rest:
                yield from ((size, self.steps, pieces) for pieces in rest)
                self.steps += 1
                rest = []
            self.waiting[size] = rest


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    stored_pieces: int = STORED_PIECES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a window.

    `docs` needs doc_id and text; other columns are not read.  A null text is
    an empty one: its only token is `end_id`, which closes every document.
    Repeated rows are packed each for itself, an empty table gives no rows, and
    a text of any length is cut into as many windows as it needs.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids (unsigned 32-bit little-endian), doc_tokens, sequence_id, offset (in the
    sequence), tier (the window's size), step (sequences trained together).
    A sequence that does not fill its tier is the last of its task.

    Fewer `stored_pieces` of words and smaller blocks of text (`block_bytes`) take
    less memory and more time.  The ids are the same; windows may be put together
    from other pieces, since they are filled after each block.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool, dealer = encoder_of(tokenizer, stored_pieces), TierPool(tiers), StepDealer(step_tokens)
        base = TaskContext.get().partitionId() << 33
        made = 0

        def deal(windows: Iterable[tuple[int, list[tuple]]]) -> None:
            # Pieces take their own ids along: those of whole documents need not wait for a step.
            for size, pieces in windows:
                cut = [(d, at, n, ids[at : at + n].astype("<u4").tobytes(), len(ids)) for (d, ids), at, n in pieces]
                dealer.add(size, cut)

        def rows(last: bool = False) -> Iterator[pa.RecordBatch]:
            nonlocal made
            out: list[list] = [[] for _ in arrow]
            for size, step, pieces in dealer.dealt(last):
                offset = 0
                for piece in pieces:
                    for column, value in zip(out, (*piece, base + made, offset, size, base + step)):
                        column.append(value)
                    offset += piece[2]
                made += 1
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, arrow.types)], schema=arrow)

        for block in text_blocks(batches, block_bytes):
            full = []
            for doc_id, ids in zip(block["doc_id"].to_pylist(), encoder.encode(texts_of(block))):
                doc = (doc_id, np.append(ids, ids.dtype.type(end_id)))
                total, longest = len(doc[1]), pool.longest
                whole = total - total % longest
                full += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
                if total > whole:
                    pool.add(doc, whole, total - whole)
            deal(full)
            deal(pool.windows())
            yield from rows()
        deal(pool.windows(last=True))
        yield from rows(last=True)

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("tier", T.IntegerType()),
            T.StructField("step", T.LongType()),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return id_and_text(docs).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into windows of at most 1024 tokens, with a
    checksum of each piece's ids in place of the ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return piece_checksums(pack_documents(docs, tokenizer_path("byte_bpe_50k.json")))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the crc32 of their ids instead of the ids."""
    first = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(*first, "tier", "step")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: all documents as pieces of training windows, with ids.

    The executors still hold memory of the stages before, so this one takes little."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), stored_pieces=250_000, block_bytes=1 << 20)
