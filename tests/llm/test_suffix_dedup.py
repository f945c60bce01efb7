"""Repeated passages against a direct reading of the rule."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import suffix_dedup as sd
from farebox.llm.quality_rules import keep_good_documents


def plain_removal(rows):
    """rows: (doc_id, bytes), ids distinct."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            window = text[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), runs)
    return out


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=40) | st.text(st.sampled_from("ab\0"), max_size=80).map(str.encode))
def test_suffixes_and_prefixes(text):
    if not text:
        return
    data = np.frombuffer(text, np.uint8)
    order, rank = sd.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = sd.common_prefixes(data, order, rank, np.array([0]), np.array([len(text)]), 100)
    for k in range(1, len(text)):
        a, b = text[order[k - 1] :], text[order[k] :]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [prose(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a = rng.randint(0, 60)
            parts += [passage[a:], prose(rng.randint(0, 5))]
        rows.append((i, " ".join(parts)))
    edited = rows[5][1].split()
    edited[len(edited) // 2 :][:1] = ["changed"]
    rows += [(60, rows[3][1]), (61, " ".join(edited)), (62, "x" * 700), (63, "ab " * 200), (64, "x" * 99)]
    return rows


@pytest.mark.parametrize("shard", [1 << 20, 600])
def test_removed_bytes(monkeypatch, documents, shard):
    """The small shard size makes common anchors span several shards."""
    original = sd._search_shards

    def small(batches):
        sd.SHARD_BYTES = shard
        return original(batches)

    monkeypatch.setattr(sd, "_search_shards", small)
    rows = [*corpus(3), (100, None), (101, "")]
    expected = plain_removal([(i, (t or "").encode()) for i, t in rows])
    got = {r.rest.doc_id: (bytes(r.kept_bytes), r.n_spans) for r in sd.remove_repeats(documents(rows)).collect()}
    assert got == expected


def test_frequent_anchors_are_searched_by_window(documents):
    rows = corpus(4)
    got = sd.remove_repeats(documents(rows), anchor_bytes=600).collect()
    assert {r.rest.doc_id: (bytes(r.kept_bytes), r.n_spans) for r in got} == plain_removal([(i, t.encode()) for i, t in rows])


def test_shards_are_bounded():
    """A large anchor behind small ones gets a shard of its own."""
    sizes = [(1, 100), (2, 100), *[(3, 150)] * 6, (4, 100), (5, 900), (6, 50)]
    columns = {c: [a for a, _ in sizes] for c in ("anchor", "doc", "row", "at", "n")}
    batch = pa.RecordBatch.from_pydict(columns | {"bytes": [b"x" * n for _, n in sizes]})
    got = list(sd.shards([batch.slice(0, 5), batch.slice(5)], 1000))
    assert [r[0] for rows in got for r in rows] == [a for a, _ in sizes]
    assert all(sum(len(r[5]) for r in rows) <= 1000 for rows in got)
    assert len({(r[0], k) for k, rows in enumerate(got) for r in rows}) == 6


def test_large_anchors_are_told_apart():
    """Only the anchor with too many surroundings loses its number."""
    found = np.zeros(12, sd._STRETCH)
    found["doc"], found["n"], found["content"] = np.arange(12), 1, np.arange(1, 13)
    found["anchor"] = [7] * 2 + [9] * 10
    batch = pa.RecordBatch.from_pydict({"stretches": [found.tobytes()]})
    records = b"".join(x for b in sd._settle([batch], 500) for x in b["records"].to_pylist())
    assert sorted(np.frombuffer(records, sd._OPEN)["anchor"].tolist()) == [0] * 10 + [7] * 2


def test_repeats_in_a_block_travel_once():
    """A separator line has a stretch for each of its windows, all alike."""
    lines = 1000
    found = np.zeros(lines * 51, sd._STRETCH)
    found["doc"], found["at"] = np.repeat(np.arange(lines), 51), np.tile(np.arange(51), lines)
    found["row"], found["n"], found["anchor"], found["content"] = found["doc"] * 7, 1, 5, 6
    sent = np.frombuffer(b"".join(data for _, data in sd._dealt(found, 16)), sd._STRETCH)
    assert (sent["content"] > 0).sum() == 1 and len(sent) == lines + 1
    assert sent["n"].sum() == len(found)
    assert max(len(data) for _, data in sd._dealt(found, 16)) < 2 * len(sent) * sent.itemsize / 16


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 600])
def test_settling_piece_by_piece(monkeypatch, anchor_bytes):
    """Stretches that come in small pieces lead to the same repeated spans, and
    all others of an anchor with several contents stay open."""
    rng = np.random.default_rng(2)
    found = np.zeros(3000, sd._STRETCH)
    found["doc"], found["n"] = rng.permutation(3000), 1
    found["anchor"] = rng.choice([3, 4, *range(10, 900)], 3000, p=[0.3, 0.1, *[0.6 / 890] * 890])
    found["content"] = found["anchor"] * 1000 + rng.integers(1, 40, 3000)
    batches = [pa.RecordBatch.from_pydict({"stretches": [found[k : k + 50].tobytes()]}) for k in range(0, 3000, 50)]

    def settled():
        out = {"spans": set(), "open": set()}
        for b in sd._settle(batches, anchor_bytes):
            for kind, doc in zip(b["kind"].to_pylist(), b["doc"].to_pylist()):
                out[kind].add(doc)
        return out

    whole = settled()
    monkeypatch.setattr(sd, "SETTLE_BYTES", 5000)
    pieces = settled()
    first = {}
    for doc, content in sorted(zip(found["doc"].tolist(), found["content"].tolist())):
        first.setdefault(content, doc)
    assert whole["spans"] == set(range(3000)) - set(first.values())
    assert whole["open"] <= pieces["open"] and pieces["spans"] | pieces["open"] >= whole["spans"]
    assert not pieces["spans"] & set(first.values())


def test_a_document_that_is_there_twice_keeps_its_text(documents):
    text = " ".join(str(k * k) for k in range(150))
    rows = [(7, text), (7, text), (8, "new " + text), (9, text + text), (9, text + text), (9, text + text)]
    want = plain_removal({(i, t.encode()) for i, t in rows})
    for anchor_bytes in (1 << 20, 300):
        got = sd.remove_repeats(documents(rows), anchor_bytes).collect()
        assert sorted((r.rest.doc_id, bytes(r.kept_bytes), r.n_spans) for r in got) == sorted((i, *want[i]) for i, _ in rows)


def test_stage_takes_columns_of_any_name(spark, documents):
    names = ("n_bytes", "n_removed", "n_spans", "kept_bytes", "rest", "has_text", "_doc", "_row", "_parts", "_good")
    docs = documents([(1, "a"), (2, "")]).selectExpr("*", *[f"'{n}' AS {n}" for n in names])
    got = sd.cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns and sorted(got.collect(), key=str) == sorted(docs.collect(), key=str)
    assert keep_good_documents(spark, docs, "").columns == docs.columns


def test_stage_keeps_rows_and_columns(spark, documents):
    passage = "é" + " ".join(f"{k * k}é" for k in range(50)) + " a made-up passage"
    rows = [(1, passage), (1, passage), (1, "other"), (None, passage + " end"), (2, "è" + passage[1:]), (3, None)]
    docs = documents(rows)
    got = sd.cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in got.collect()}
    assert (None, passage + " end") in texts and (1, "") in texts and (3, None) in texts
    assert got.count() == 6
    assert sd.remove_repeats(documents([])).count() == 0
