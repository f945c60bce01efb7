"""Ranked search against scores worked out one by one.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm import lexical_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def search_by_hand(docs, queries, hits):
    counted = [(d, Counter(terms_of(t))) for d, t in docs]
    documents = sum(bool(c) for _, c in counted)
    all_terms = sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = []
    for item in {q[0] for q in queries}:
        own = {t for i, text in queries if i == item for t in terms_of(text)}
        scores = []
        for doc, count in counted:
            length = 100 - 50 + 50 * count.total() * documents // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 20 * length))
                for t in own
                if count[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scores, key=lambda s: s[:3])[:hits])]
    return sorted(out, key=str)


def queries_table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "item_id int, text string, rank int, doc_id int")


@pytest.fixture
def corpus():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(words[min(int(rng.expovariate(0.03)), 299)] for _ in range(rng.randint(1, 80)))) for i in range(900)]
    docs += [(1000 + i, "Same words, w7 w8 again; É é _w9_") for i in range(300)]
    docs += [(5, "w1 w2"), (None, "w3 w250"), (3000, None), (3001, ""), (3002, " .,- "), (3003, "w4 " * 30_000)]
    queries = [(i, " ".join(rng.sample(words, 12))) for i in range(15)]
    queries += [(20, "É SAME"), (20, "w9"), (21, None), (22, "..."), (23, "never seen"), (24, "w4")]
    return docs, queries


@pytest.mark.parametrize("cells, at_once", [(1 << 23, 1024), (40_000, 4)])
def test_hits_and_scores(spark, documents, corpus, monkeypatch, cells, at_once):
    docs, queries = corpus
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    got = lexical_search.search(documents(docs), queries_table(spark, queries), 10).collect()
    assert sorted((tuple(r) for r in got), key=str) == search_by_hand(docs, queries, 10)


def test_nothing_to_search(spark, documents):
    some, none = [(1, "a b")], [(1, "?")]
    for docs, queries in ((some, none), ([], some), (none, some), (some, [])):
        assert lexical_search.search(documents(docs), queries_table(spark, queries)).count() == 0


def test_blocks_that_cannot_hit_are_skipped():
    """Documents of one kind share words; a query of one kind leaves the others'
    blocks closed though all have its first term."""
    rng = np.random.default_rng(2)
    n, kinds, width = 2000, 10, 20
    kind = rng.integers(kinds, size=n)
    chance = np.repeat(np.eye(kinds) * 0.5, width, axis=1)[kind]
    has = np.hstack([np.ones((n, 1), bool), rng.random(chance.shape) < chance])
    row, column = np.nonzero(has)
    weights = np.full(has.shape[1], 1000)
    shard = lexical_search.Shard(np.arange(n), row, column, rng.integers(4000, 5000, len(row)), weights)
    wanted = np.arange(0, width + 1)
    best = lexical_search.Best(20)
    scored = lexical_search.search_shard(shard, wanted, weights[wanted], best)
    scores = shard.impacts[:, wanted].astype(float) @ weights[wanted]
    assert best.scores.tolist() == sorted(scores.astype(int).tolist(), reverse=True)[:20]
    assert scored < n / 3
