"""Groups of linked nodes, and hubs among them."""

from __future__ import annotations

import random

import pytest

from farebox.llm.components import connected, with_smallest


def groups_by_hand(links):
    group = {n: n for link in links for n in link}
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


@pytest.mark.parametrize("kind", ["long", "string"])
def test_groups(spark, kind):
    rng = random.Random(6)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(k, k + 1) for k in range(1000, 1080)] + [(2000, 2001 + k) for k in range(300)] + [(5, 5)]
    if kind == "string":
        links = [(f"{a:05}", f"{b:05}") for a, b in links]
    rng.shuffle(links)
    got = connected(spark.createDataFrame([*links, (None, links[0][0])], f"x {kind}, y {kind}"))
    want = groups_by_hand([link for link in links if link[0] != link[1]])
    assert got.count() == len(want) and {r.node: r.component for r in got.collect()} == want


def test_no_links(spark):
    assert connected(spark.createDataFrame([(1, 1)], "x long, y long")).count() == 0


def test_a_hub_is_split_over_tasks(spark):
    """Half of all links are those of one node; no single task joins them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        links = spark.range(200_000, numPartitions=8).selectExpr("IF(id % 2 = 0, -1, id) AS a", "xxhash64(id) AS b").checkpoint()
        joined = with_smallest(links)
        assert joined.where("m IS NOT NULL").count() == 200_000
        rows = joined.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert max(rows) < 50_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
