"""Links and groups of vectors against all cosines."""

from __future__ import annotations

import numpy as np

from farebox.llm.embedding_dedup import encode, near_vectors, undecided

KIND = "vec_id long, embedding array<float>, label int, score string"


def plain(rows):
    unit = {}
    for i, v, label, _ in rows:
        a = np.array([np.nan if x is None else x for x in v or []], np.float32).astype(float)
        if label is not None and len(a) and np.isfinite(a).all() and a.any():
            unit[i] = (label, a / np.linalg.norm(a))
    links = {i: set() for i, *_ in rows}
    for i, (label, a) in unit.items():
        links[i] = {j for j, (m, b) in unit.items() if j != i and m == label and len(a) == len(b) and a @ b >= 0.98}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: len(links[i]) for i in links}, group


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(30):
        base = rng.standard_normal(64)
        for _ in range(rng.integers(1, 12)):
            v = base + rng.standard_normal(64) * rng.choice([0, 0.03, 0.1])
            rows.append((len(rows), v.astype(np.float32).tolist(), int(rng.integers(0, 2)), "x"))
    n = len(rows)
    rows += [
        (n, None, 1, "x"), (n + 1, [0.0] * 64, 1, "x"), (n + 2, [], 1, "x"), (n + 3, [None] * 64, 1, "x"),
        (n + 4, [float("nan")] * 64, 1, "x"), (n + 5, rows[0][1], None, "x"), (n + 6, [float("inf")] * 64, 0, "x"),
    ]
    got = near_vectors(spark.createDataFrame(rows, KIND).repartition(3)).collect()
    links, group = plain(rows)
    assert len(got) == len(rows)
    exact, total = sum(links.values()), sum(r.n_links for r in got)
    assert all(r.n_links <= links[r.vec_id] for r in got) and total >= 0.97 * exact
    assert sum(r.component_id == group[r.vec_id] for r in got) >= 0.97 * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    in_blocks = near_vectors(spark.createDataFrame(rows, KIND), block_vectors=2).collect()
    assert sorted(in_blocks) == sorted(got)


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], KIND)).count() == 0


def test_rows_that_share_an_id_are_vectors_of_their_own(spark):
    up, side, near = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [1.0, 0.01, 0.0]
    rows = [(1, up, 1, "x"), (1, side, 1, "x"), (2, near, 1, "x"), (3, side, 1, "x"), (3, side, 1, "x"), (4, None, 1, "x"), (4, up, 2, "x"), (None, up, 1, "x")]
    got = sorted((tuple(r)[:3] for r in near_vectors(spark.createDataFrame(rows, KIND)).collect()), key=str)
    assert got == sorted([(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1), (4, 0, 4), (4, 0, 4), (None, 0, None)], key=str)


def test_estimates_rule_out_only_distant_pairs():
    """Close pairs stay in at every size; nearly all pairs of cosine 0.85 are out."""
    rng = np.random.default_rng(8)
    for size in (8, 64, 100, 384):
        base = rng.standard_normal((300, size))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        away = rng.standard_normal(base.shape)
        away -= (away * base).sum(axis=1, keepdims=True) * base
        away /= np.linalg.norm(away, axis=1, keepdims=True)
        for cosine, least, most in ((0.981, 0.99, 1), (0.85, 0, 0.1 if size >= 64 else 1)):
            other = cosine * base + np.sqrt(1 - cosine**2) * away
            stay = [undecided(*encode(np.stack([a, b])), 0).all() for a, b in zip(base, other)]
            assert least <= np.mean(stay) <= most, (size, cosine, np.mean(stay))
