"""Remove passages that repeat across or within documents.

A byte goes if it lies in a run of 100 bytes that also starts earlier in the
corpus (smaller doc_id, or the same document further up).

1. Every window of 100 bytes is assigned to its anchor, the place in it whose
   32 bytes hash lowest.  Equal windows have equal anchors, so neighbouring
   windows with one anchor travel as one stretch, and stretches meet by anchor.
2. Whole stretches that occur again are settled at once, first within a block
   of texts, so that of each only one a block travels.  What is left are anchors
   with different surroundings, where copies begin, end or were edited.
3. The texts around those are dealt to shards by anchor.  Each shard sorts its
   suffixes (Larsson-Sadakane refinement) and takes the common prefixes of
   neighbours (Kasai); prefixes of 100 bytes or more give the first occurrence
   of every window.
4. An anchor whose surroundings are too many for one shard is not searched so:
   each of its windows is dealt out by its own hash, and the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.batches import text_blocks
from farebox.llm.minhash import mix
from farebox.sources.workspace import work_dir

WINDOW = 100
ANCHOR = 32
SHARD_BYTES = 1 << 20
#: Packed stretches that a task takes in before it drops those it has settled.
SETTLE_BYTES = 64 << 20

_ODD = 0x9E3779B97F4A7C15
_STRETCH = np.dtype([("doc", "<i8"), ("row", "<u4"), ("at", "<u4"), ("n", "<u2"), ("anchor", "<u4"), ("content", "<u8")])
_SPAN = np.dtype([("at", "<u4"), ("n", "<u4")])


def _running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of bytes times powers, and inverse powers: the hash of data[a:b] is
    (sums[b] - sums[a]) * inverse[a], wherever it stands."""
    power = np.full(len(data) + 1, _ODD, np.uint64)
    inverse = np.full(len(data) + 1, pow(_ODD, -1, 2**64), np.uint64)
    power[0] = inverse[0] = 1
    power, inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return sums, inverse


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, as arrays: first window, number of
    windows, hash of the anchor, hash of all bytes that the windows cover."""
    windows = len(data) - WINDOW + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.uint64) for _ in range(4))
    grams, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < ANCHOR:
        grams = grams[:-width] * np.uint64(_ODD + 2 * width) + grams[width:]
        width *= 2
    grams = mix(grams)
    # Hash above, place below: the smallest is the leftmost of the lowest.
    least = (grams >> np.uint64(31) << np.uint64(31)) | np.arange(len(grams), dtype=np.uint64)
    places, width = WINDOW - ANCHOR + 1, 1
    while width * 2 <= places:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:windows], least[places - width :])
    anchor = (least & np.uint64(2**31 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    n = np.diff(first, append=windows)
    sums, inverse = _running_hash(data)
    content = (sums[first + n + WINDOW - 1] - sums[first]) * inverse[first]
    return first, n, grams[anchor[first]], mix(content + n.astype(np.uint64))


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and each suffix's place among them."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:n])
    keys = keys.view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate([[True], np.diff(keys[order]) != 0])[:n]
    group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = group
    length = 8  # suffixes are in order by this many bytes
    tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
    while len(tied):
        own = order[tied]
        beyond = own + length
        # Behind the end, the shorter suffix comes first.
        after = np.where(beyond < n, rank[np.minimum(beyond, n - 1)], n - 1 - beyond)
        keys = rank[own] * (2 * n + 2 * length) + after + n + length
        sort = np.argsort(keys, kind="stable")
        own, keys = own[sort], keys[sort]
        order[tied] = own
        fresh = np.concatenate([[True], np.diff(keys) != 0])
        rank[own] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~fresh | ~np.append(fresh[1:], True)]
        length *= 2
    return order, rank


def common_prefixes(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most: int
) -> np.ndarray:
    """For each suffix in order, the bytes shared with the one before it, up to
    `most`.  The text is walked in pieces side by side (given by starts and
    sizes); from one place to the next a prefix loses one byte at most."""
    shared = np.zeros(len(data), np.int64)
    padded = np.concatenate([data.astype(np.int16), [-1]])
    lane, at, have = np.arange(len(starts)), starts.copy(), np.zeros(len(starts), np.int64)
    while len(lane):
        place = rank[at]
        other = np.where(place > 0, order[place - 1], len(data))
        have = np.where(place > 0, np.maximum(have - 1, 0), 0)
        going = np.flatnonzero((place > 0) & (have < most))
        while len(going):
            a, b = at[going] + have[going], other[going] + have[going]
            inside = (a < len(data)) & (b < len(data))
            going = going[inside][padded[a[inside]] == padded[b[inside]]]
            have[going] += 1
            going = going[have[going] < most]
        shared[place] = have
        at = at + 1
        on = at < starts[lane] + sizes[lane]
        lane, at, have = lane[on], at[on], have[on]
    return shared


def repeated_windows(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Flags for the windows of all texts, in order (counts[i] of text i): does
    an earlier one hold the same bytes?"""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    order, rank = suffix_array(data)
    shared = common_prefixes(data, order, rank, starts, sizes, WINDOW)
    alike = np.empty(len(data), np.int64)
    alike[order] = np.cumsum(shared < WINDOW)
    ends = np.cumsum(counts)
    windows = np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])
    _, first = np.unique(alike[windows], return_index=True)
    again = np.ones(len(windows), bool)
    again[first] = False
    return again


def _by_document(found: np.ndarray, columns: list[str]) -> Iterator[tuple[int, int, bytes]]:
    """(doc, row, records) for each document in an array of records."""
    found = found[np.lexsort((found["at"], found["row"], found["doc"]))]
    new = (np.diff(found["doc"]) != 0) | (np.diff(found["row"]) != 0)
    cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(found)]
    kept = np.empty(len(found), np.dtype([(c, _STRETCH[c] if c != "n" else "<u4") for c in columns]))
    for c in columns:
        kept[c] = found[c]
    data, size = kept.tobytes(), kept.itemsize
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(found["doc"][a]), int(found["row"][a]), data[a * size : b * size]


#: Anchor 0 stands for all anchors that are too frequent for a shard.
_OPEN = np.dtype([("at", "<u4"), ("n", "<u4"), ("anchor", "<u4")])


def _first_of_each(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first stretch of each anchor and content, in their order, and the
    others.  Rows that are the same document have the same stretches; these are
    one, and no repeats."""
    found = found[np.lexsort((found["at"], found["row"], found["doc"], found["content"], found["anchor"]))]
    if len(found):
        found = found[np.insert(found[1:] != found[:-1], 0, True)]
    again = np.zeros(len(found), bool)
    again[1:] = (found["anchor"][1:] == found["anchor"][:-1]) & (found["content"][1:] == found["content"][:-1])
    return found[~again], found[again]


def _recurring(values: np.ndarray) -> np.ndarray:
    """Flags for the values that occur more than once."""
    order = np.argsort(values, kind="stable")
    same = np.diff(values[order]) == 0
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _joined(again: np.ndarray) -> np.ndarray:
    """Repeated stretches with neighbours made one, as far as `n` can count.
    Anchor and content 0 mark them as settled."""
    again = again[np.lexsort((again["at"], again["row"], again["doc"]))]
    new = np.ones(len(again), bool)
    new[1:] = again["at"][1:] != again["at"][:-1] + again["n"][:-1]
    for part in (again["doc"], again["row"], again["at"] >> 15):
        new[1:] |= part[1:] != part[:-1]
    first = np.flatnonzero(new)
    out = again[first]
    out["n"] = np.add.reduceat(again["n"].astype(np.int64), first)
    out["anchor"] = out["content"] = 0
    return out


def _dealt(found: np.ndarray, buckets: int) -> list[tuple[int, bytes]]:
    """The stretches of each bucket: by anchor the first of each anchor and
    content, by document those known to be repeated."""
    some = _recurring(found["content"])
    if some.any():
        firsts, again = _first_of_each(found[some])
        found = np.concatenate([found[~some], firsts, _joined(again)] if len(again) else [found[~some], firsts])
    bucket = np.where(found["content"] > 0, found["anchor"], found["row"]) % buckets
    found = found[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()
    data, size = found.tobytes(), _STRETCH.itemsize
    return [(k, data[a * size : b * size]) for k, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def _stretch_table(keyed: DataFrame, buckets: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            docs, rows = block["doc"].to_pylist(), block["row"].to_pylist()
            texts = block["text"].cast(pa.binary()).to_pylist()
            parts = []
            for doc, row, text in zip(docs, rows, texts):
                first, n, anchor, content = stretches(np.frombuffer(text, np.uint8))
                own = np.empty(len(first), _STRETCH)
                own["doc"], own["row"], own["at"], own["n"] = doc, row, first, n
                own["anchor"], own["content"] = anchor & np.uint64(0xFFFFFFFF), content
                parts.append(own)
            rows_out = _dealt(np.concatenate(parts), buckets)
            if rows_out:
                k, v = zip(*rows_out)
                yield pa.record_batch([pa.array(k, pa.int32()), pa.array(v, pa.binary())], ["bucket", "stretches"])

    return keyed.mapInArrow(run, "bucket int, stretches binary")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, bool]]:
    """Packed stretches, SETTLE_BYTES or somewhat more at a time, and whether
    they are the last."""
    held, size = [], 0
    for batch in batches:
        for data in batch["stretches"].to_pylist():
            if size >= SETTLE_BYTES:
                yield b"".join(held), False
                held, size = [], 0
            held.append(data)
            size += len(data)
    yield b"".join(held), True


def _records(kind: str, found: np.ndarray, columns: list[str]) -> Iterator[pa.RecordBatch]:
    rows = list(_by_document(found, columns)) if len(found) else []
    for k in range(0, len(rows), 20_000):
        doc, row, records = zip(*rows[k : k + 20_000])
        yield pa.record_batch(
            [pa.array(doc, pa.int64()), pa.array(row, pa.int64()), pa.array([kind] * len(doc)), pa.array(records, pa.binary())],
            ["doc", "row", "kind", "records"],
        )


def _settle(batches: Iterable[pa.RecordBatch], anchor_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (`spans`), and stretches to be looked into (`open`),
    without their anchor where those of one anchor take over `anchor_bytes`."""
    kept, frequent = np.zeros(0, _STRETCH), np.zeros(0, np.uint32)
    for data, last in _pieces(batches):
        found = np.concatenate([kept, np.frombuffer(data, _STRETCH)])
        known = found["content"] == 0
        yield from _records("spans", found[known], ["at", "n"])
        found = found[~known]
        if last:  # only anchors that occur again matter
            found = found[_recurring(found["anchor"]) | np.isin(found["anchor"], frequent)]
        kept, again = _first_of_each(found)
        yield from _records("spans", again, ["at", "n"])
        if not len(kept):
            continue
        start = np.flatnonzero(np.insert(np.diff(kept["anchor"]) != 0, 0, True))
        number = np.diff(start, append=len(kept))
        taken = np.add.reduceat(kept["n"].astype(np.int64) + WINDOW - 1, start)
        large = (number > 1) & (taken > anchor_bytes) | np.isin(kept["anchor"][start], frequent)
        frequent = np.union1d(frequent, kept["anchor"][start[large]])
        large, various = np.repeat(large, number), np.repeat(number > 1, number)
        opened = kept[large]
        opened["anchor"] = 0
        yield from _records("open", opened, ["at", "n", "anchor"])
        if last:
            yield from _records("open", kept[various & ~large], ["at", "n", "anchor"])
        kept = kept[~large]


def _windows(doc: int, row: int, text: bytes, spans: np.ndarray) -> np.ndarray:
    """Each window of the spans as a stretch of its own, with itself as anchor."""
    n = spans["n"].astype(np.int64)
    at = np.repeat(spans["at"] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    sums, inverse = _running_hash(np.frombuffer(text, np.uint8))
    own = np.empty(len(at), _STRETCH)
    own["doc"], own["row"], own["at"], own["n"] = doc, row, at, 1
    own["content"] = mix((sums[at + WINDOW] - sums[at]) * inverse[at])
    own["anchor"] = own["content"] & np.uint64(0xFFFFFFFF)
    return own


def _surroundings(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The texts around anchors.  For frequent anchors, packed windows instead,
    with the numbers of their buckets below 0 in place of an anchor."""
    for block in text_blocks(batches, 1 << 20):
        out: list[list] = [[] for _ in range(6)]
        frequent = []
        texts = block["text"].cast(pa.binary()).to_pylist()
        for doc, row, text, parts in zip(block["doc"].to_pylist(), block["row"].to_pylist(), texts, block["records"].to_pylist()):
            found = np.frombuffer(b"".join(parts), _OPEN)
            rare = found["anchor"] > 0
            for at, n, anchor in found[rare].tolist():
                for column, value in zip(out, (anchor, doc, row, at, n, text[at : at + n + WINDOW - 1])):
                    column.append(value)
            if not rare.all():
                frequent.append(_windows(doc, row, text, found[~rare]))
        for bucket, data in _dealt(np.concatenate(frequent), buckets) if frequent else []:
            for column, value in zip(out, (-1 - bucket, 0, 0, 0, 0, data)):
                column.append(value)
        kinds = [pa.int64()] * 5 + [pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(out, kinds)], ["anchor", "doc", "row", "at", "n", "bytes"])


def shards(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[list[tuple]]:
    """Rows come by anchor.  A shard takes whole anchors, up to `limit` bytes."""
    rows: list[tuple] = []
    own: list[tuple] = []  # of the last anchor
    size = own_size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc", "row", "at", "n", "bytes"))):
            if own and row[0] != own[0][0]:
                rows += own
                size += own_size
                own, own_size = [], 0
            own.append(row)
            own_size += len(row[5])
            if rows and size + own_size > limit:
                yield rows
                rows, size = [], 0
    if own:
        yield rows + own


def _search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows: the packed ones, which come first, by their hashes, and
    those in the texts around anchors by suffix arrays."""
    import pyarrow.compute as pc

    batches, rest = iter(batches), []

    def packed() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frequent = pc.less(batch["anchor"], 0)
            yield pa.record_batch([batch.filter(frequent)["bytes"]], ["stretches"])
            if not pc.all(frequent).as_py():
                rest.append(batch.filter(pc.invert(frequent)))
                return

    for settled in _settle(packed(), SHARD_BYTES):
        # Windows are open only if the short hashes of different ones are equal.
        yield settled.filter(pc.equal(settled["kind"], "spans")).select(["doc", "row", "records"])
    for rows in shards(chain(rest, batches), SHARD_BYTES):
        rows.sort(key=lambda r: r[1:4])
        counts = np.array([r[4] for r in rows])
        again = repeated_windows([r[5] for r in rows], counts)
        found = np.zeros(len(again), _STRETCH)
        for column, i in (("doc", 1), ("row", 2), ("at", 3)):
            found[column] = np.repeat([r[i] for r in rows], counts)
        found["at"] += (np.arange(len(again)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint32)
        found["n"] = 1
        found = found[again]
        if len(found):
            # Neighbouring windows make one span.
            new = np.insert((np.diff(found["at"].astype(np.int64)) != 1) | (np.diff(found["doc"]) != 0) | (np.diff(found["row"].astype(np.int64)) != 0), 0, True)
            first = np.flatnonzero(new)
            lengths = np.diff(first, append=len(found))
            found = found[first]
            spans = np.empty(len(found), _SPAN)
            spans["at"], spans["n"] = found["at"], lengths
            size, data = _SPAN.itemsize, spans.tobytes()
            yield pa.record_batch(
                [pa.array(found["doc"]), pa.array(found["row"].astype(np.int64)), pa.array([data[i : i + size] for i in range(0, len(data), size)], pa.binary())],
                ["doc", "row", "records"],
            )


def cut_spans(text: bytes, records: list[bytes]) -> tuple[bytes, int]:
    """The text without the bytes of all repeated windows, and the runs cut."""
    spans = np.frombuffer(b"".join(records), _SPAN)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, spans["at"].astype(np.int64), 1)
    np.add.at(change, spans["at"].astype(np.int64) + spans["n"] + WINDOW - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs


def _key(docs: DataFrame) -> DataFrame:
    """text, `rest` (all other columns), and _doc and _row, which tell documents
    apart: the id (null before all), and for those that share one a hash of the
    text."""
    return docs.select(
        "text",
        F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_doc"),
        F.xxhash64("text").bitwiseAND(F.lit(2**32 - 1)).alias("_row"),
    )


def repeated_spans(docs: DataFrame, anchor_bytes: int = SHARD_BYTES) -> DataFrame:
    """(_doc, _row, parts): the spans of windows in each document that occur
    earlier in `docs`, as a list of packed records.  Anchors with more than
    `anchor_bytes` of different surroundings are searched window by window."""
    spark = docs.sparkSession
    keyed = _key(docs.where("text IS NOT NULL")).selectExpr("_doc AS doc", "_row AS row", "text")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = work_dir(spark, "repeated-stretches")
    (
        _stretch_table(keyed, 4 * tasks)
        .repartition(tasks, "bucket")
        .mapInArrow(lambda batches: _settle(batches, anchor_bytes), "doc bigint, row bigint, kind string, records binary")
        .write.partitionBy("kind")
        .parquet(own)
    )
    settled = spark.read.schema("doc bigint, row bigint, records binary, kind string").parquet(own)

    def of_kind(kind: str) -> DataFrame:
        return settled.where(F.col("kind") == kind).select("doc", "row", "records")

    opened = of_kind("open").groupBy("doc", "row").agg(F.collect_list("records").alias("records"))
    searched = (
        keyed.dropDuplicates(["doc", "row"])
        .join(opened, ["doc", "row"])
        .mapInArrow(
            lambda batches: _surroundings(batches, 4 * tasks),
            "anchor bigint, doc bigint, row bigint, at bigint, n bigint, bytes binary",
        )
        .repartition(tasks, "anchor")
        .sortWithinPartitions("anchor", "doc", "row", "at")
        .mapInArrow(_search_shards, "doc bigint, row bigint, records binary")
    )
    spans = of_kind("spans").union(searched)
    return spans.groupBy(F.col("doc").alias("_doc"), F.col("row").alias("_row")).agg(
        F.collect_list("records").alias("_parts")
    )


def remove_repeats(docs: DataFrame, anchor_bytes: int = SHARD_BYTES) -> DataFrame:
    """kept_bytes, n_bytes, n_removed and n_spans for every row of `docs`, with its
    columns other than text as `rest`.

    A null text is an empty one.  Rows with the same doc_id and text are one
    document: they get the same result and do not repeat each other.  Other rows
    that share a doc_id are documents of their own, in the order of a hash.  Null
    ids come first.
    """
    both = _key(docs).join(repeated_spans(docs, anchor_bytes), ["_doc", "_row"], "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = [t or b"" for t in block["text"].cast(pa.binary()).to_pylist()]
            cut = [cut_spans(t, p) if p else (t, 0) for t, p in zip(texts, block["_parts"].to_pylist())]
            sizes = np.array([len(t) for t in texts], np.int64)
            left = np.array([len(k) for k, _ in cut], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    block["rest"],
                    block["text"].is_valid(),
                    pa.array([k for k, _ in cut], pa.binary()),
                    pa.array(sizes),
                    pa.array(sizes - left),
                    pa.array([r for _, r in cut], pa.int64()),
                ],
                ["rest", "has_text", "kept_bytes", "n_bytes", "n_removed", "n_spans"],
            )

    rows = both.select("rest", "text", "_parts")
    schema = T.StructType([rows.schema["rest"]]).add("has_text", T.BooleanType()).add("kept_bytes", T.BinaryType())
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, T.LongType())
    return rows.mapInArrow(run, schema)


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to passages that stood earlier in the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "rest.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: all documents, without passages that stood earlier, and
    n_chars adjusted.  Characters that a cut runs through go as a whole."""
    kept = F.col("kept_bytes").cast("string")
    whole = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("has_text"), F.when(F.is_valid_utf8(kept), kept).otherwise(whole))
    cut = remove_repeats(docs).select("rest", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])
