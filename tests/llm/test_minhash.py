"""Near-duplicate classes against all pairs compared directly."""

from __future__ import annotations

import random

import numpy as np

from farebox.llm.components import connected
from farebox.llm.minhash import (
    PLACES,
    keep_one_of_each,
    link_group,
    near_duplicates,
    shingles,
    signatures,
    word_hashes,
)


def words_of(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 11))) for _ in range(n)]


def shingle_set(text):
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_classes(rows):
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = {i: shingle_set(t or "") for i, t in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in parent}


def test_words_are_hashed_alike_everywhere():
    texts = [b"one two  three", b"", b"two\nthree", b"averyveryverylongword one", b" "]
    hashes, at = word_hashes(texts)
    assert np.diff(at).tolist() == [3, 0, 2, 2, 0]
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] and hashes[0] == hashes[6]
    assert len(set(hashes.tolist())) == 4
    assert len(shingles(hashes[:3])) == 1 and len(shingles(hashes[:0])) == 0


def test_agreement_estimates_probability_jaccard():
    a = {k: 1.0 + k % 3 for k in range(60)}
    b = {k: 2.0 + k % 2 for k in range(20, 80)}
    x = np.array([[a.get(k, 0), b.get(k, 0)] for k in range(80)])
    both = [r for r in x if r.all()]
    exact = sum(1 / np.maximum(x[:, 0] / u, x[:, 1] / v).sum() for u, v in both)
    agree = []
    for seed in range(40):
        ids = np.arange(80, dtype=np.uint64) * np.uint64(7919) + np.uint64(seed * 10**6)
        keep_a, keep_b = np.array(list(a)), np.array(list(b))
        got = signatures(
            np.concatenate([ids[keep_a], ids[keep_b]]),
            np.array([*a.values(), *b.values()]),
            np.repeat([0, 1], [len(a), len(b)]),
            2,
        )
        agree.append((got[0] == got[1]).mean())
    assert abs(np.mean(agree) - exact) < 4 * np.sqrt(exact * (1 - exact) / (40 * PLACES))


def test_group_is_linked_through_chains():
    base = np.arange(100, dtype=np.uint64)
    chain = [base + np.uint64(7 * k) for k in range(6)] + [base + np.uint64(1000)]
    assert link_group(chain).tolist() == [0, 0, 0, 0, 0, 0, 1]


def test_classes_equal_all_pairs(spark, documents):
    rng = random.Random(5)
    rows, n = [], 0
    for _ in range(12):
        base = words_of(rng, rng.choice([1, 3, 8, 60, 300]))
        for _ in range(rng.choice([1, 2, 8])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                text[rng.randrange(len(text))] = "changed"
            rows.append((n, " ".join(text)))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, "")]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()}
    in_blocks = near_duplicates(documents(rows), block_shingles=150).collect()
    assert {r.doc_id: r.class_id for r in in_blocks} == got
    assert got == plain_classes(rows)


def test_copies_that_repeat_lines(documents):
    """Equal shingles but for a few, some of them thirty times in one text."""
    rng = random.Random(8)
    rows = []
    for k in range(0, 20, 2):
        text = words_of(rng, 300)
        rows += [(k, " ".join(text)), (k + 1, " ".join(text + text[:40] * 30))]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()}
    assert got == plain_classes(rows) == {k: k - k % 2 for k in range(20)}


def test_odd_rows(spark, documents):
    docs = documents([(1, "same text"), (1, "same text"), (2, "same  text"), (None, "same text"), (3, "z")])
    got = sorted((r.doc_id or 0, r.class_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 4
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (200, 200)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
