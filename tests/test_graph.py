"""Graph jobs against brute-force computations on small graphs built here."""

from __future__ import annotations

from collections import deque

import numpy as np

from farebox.operators.graph import connected_components, hop_distance, pagerank, partner_communities
from farebox.plans import flow


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, weight double")


def _dense_pagerank(edges, d=0.85):
    ids = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[pos[v], pos[u]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    # Solve r = (1-d)/n + d M r exactly.
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(ids, r))


def test_pagerank_matches_linear_solve(spark):
    # Made-up routes: a self-loop, a dangling vertex (5) and unequal weights.
    rows = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 4.0), (3, 1, 1.0), (4, 5, 2.0), (1, 4, 1.0)]
    got = {r.id: r.rank for r in pagerank(_edges(spark, rows), tol=1e-13).collect()}
    want = _dense_pagerank(rows)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-10


def test_pagerank_job_on_trip_flows(spark, sf0001):
    got = {r.location_id: r.rank for r in flow.zone_flow_pagerank(spark, sf0001).collect()}
    edges = [(r.src, r.dst, r.weight) for r in flow.flow_edges(spark, sf0001).collect()]
    want = _dense_pagerank(edges)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_match_union_find(spark, sf0001):
    rows = [(1, 2, 1.0), (3, 2, 1.0), (7, 7, 1.0), (8, 9, 2.0), (10, 8, 1.0)]
    got = {r.id: r.component for r in connected_components(_edges(spark, rows)).collect()}
    assert got == _union_find_components([(u, v) for u, v, _ in rows])
    job = {r.location_id: r.component for r in flow.zone_flow_components(spark, sf0001).collect()}
    pairs = [(r.src, r.dst) for r in flow.flow_edges(spark, sf0001).collect()]
    assert job == _union_find_components(pairs)


def _bfs(pairs, source):
    adj = {}
    for u, v in pairs:
        adj.setdefault(u, set()).add(v)
    seen = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in seen:
                seen[v] = seen[u] + 1
                q.append(v)
    return seen


def test_hop_distance_matches_bfs(spark, sf0001):
    rows = [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 4, 1.0), (5, 1, 1.0)]
    got = {r.id: r.hops for r in hop_distance(_edges(spark, rows), 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}
    assert hop_distance(_edges(spark, rows), 42).count() == 0
    job = {r.location_id: r.hops for r in flow.zone_hop_distance(spark, sf0001, source=161).collect()}
    pairs = [(r.src, r.dst) for r in flow.flow_edges(spark, sf0001).collect()]
    assert job == _bfs(pairs, 161)


def test_communities_separate_two_dense_groups(spark):
    # Made-up flows: two tight groups of four zones joined by one thin link.
    rows = []
    for group in ((1, 2, 3, 4), (11, 12, 13, 14)):
        for u in group:
            for v in group:
                if u != v:
                    rows.append((u, v, 50.0))
    rows.append((4, 11, 1.0))
    got = {r.id: r.community for r in partner_communities(_edges(spark, rows)).collect()}
    assert len({got[v] for v in (1, 2, 3, 4)}) == 1
    assert len({got[v] for v in (11, 12, 13, 14)}) == 1
    assert got[1] != got[11]


def test_communities_of_pairs_blocks_and_chains(spark):
    # Made-up flows: two pairs, a block where 21, 22 trade only with 23, 24, and a
    # chain whose zones each trade most with the next.
    rows = [(1, 2, 9.0), (3, 4, 9.0)]
    rows += [(u, v, 5.0) for u in (21, 22) for v in (23, 24)]
    rows += [(u, u + 1, 3.0 ** (u - 40)) for u in range(40, 50)]
    got = {r.id: r.community for r in partner_communities(_edges(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, **dict.fromkeys(range(21, 25), 21), **dict.fromkeys(range(40, 51), 40)}
