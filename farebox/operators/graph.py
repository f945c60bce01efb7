"""Graph algorithms over a trip-flow graph held as DataFrames.

Vertices are location ids; edges are zone-to-zone routes weighted by trip
counts.  Each algorithm is an iteration of joins and aggregations over the
edge table.  Iterations run lazily in rounds; at the end of a round the
current state is written with ``checkpoint()`` (to the session's checkpoint
folder), which cuts the lineage so the plan does not grow with the number of
iterations and an executor loss recomputes at most one round.  Only a scalar
or two per round (a convergence measure) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trip_edges(trips: DataFrame, src: str = "pu_location_id", dst: str = "do_location_id") -> DataFrame:
    """Directed weighted edges ``(src, dst, weight)``: trips per route,
    self-loops included.  Partial aggregation keeps a hot route cheap."""
    return trips.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id used as a source or a destination, once."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, weights of the two directions summed."""
    both = edges.select("src", "dst", "weight").union(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    return both.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _pagerank_step(state: DataFrame, share: DataFrame, damping: float, n: int) -> DataFrame:
    """One power-iteration step over ``state(id, dangling, rank, prev)``; the
    new state keeps the old rank in ``prev`` for the convergence check."""
    # The rank held by vertices without outgoing weight: one row, broadcast.
    mass = state.agg(
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")
    ).withColumn("_k", F.lit(1))
    inflow = (
        state.select(F.col("id").alias("src"), "rank")
        .join(share, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
    )
    rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (
        F.coalesce("inflow", F.lit(0.0)) + F.col("dm") / F.lit(float(n))
    )
    return (
        state.select("id", "dangling", F.col("rank").alias("prev"))
        .join(inflow, "id", "left")
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(mass), "_k")
        .select("id", "dangling", rank.alias("rank"), "prev")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 400,
    round_size: int = 2,
) -> DataFrame:
    """Weighted PageRank ``(id, rank)``; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{W(u)=0} r(u)/N)``:
    a vertex without outgoing weight spreads its rank evenly over all
    vertices.  Steps run lazily in rounds of ``round_size``; each step reads
    the previous state twice (inflow and dangling mass), and Spark computes
    such repeated subplans once, but the plan tree doubles per step, so each
    round ends with a checkpoint.  Iteration stops when the L1 change of a
    round's last step falls below ``tol`` (the remaining error is then at most
    ``tol * d / (1 - d)``); ranks that do not settle within ``max_iter`` steps
    are an error.  Each step shrinks
    the L1 change by at least the factor ``d``, so ``tol = 1e-12`` is reached
    within about 175 steps; ``max_iter`` only guards against rounding noise.
    """
    vertices = graph_vertices(edges).checkpoint(eager=True)
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    share = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .checkpoint(eager=True)
    )
    senders = out_w.select(F.col("src").alias("id"), F.lit(False).alias("dangling"))
    state = (
        vertices.join(senders, "id", "left")
        .select(
            "id",
            F.coalesce("dangling", F.lit(True)).alias("dangling"),
            F.lit(1.0 / n).alias("rank"),
            F.lit(None).cast("double").alias("prev"),
        )
        .checkpoint(eager=True)
    )
    done = 0
    while done < max_iter:
        for _ in range(min(round_size, max_iter - done)):
            state = _pagerank_step(state, share, damping, n)
            done += 1
        state = state.checkpoint(eager=True)
        delta = state.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).collect()[0][0]
        if delta is not None and delta < tol:
            return state.select("id", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {done} steps; raise tol or max_iter")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id of each vertex's weakly connected
    component, by iterated minimum-label propagation over both directions.

    Labels only decrease, so the loop ends after at most the graph's diameter
    plus one steps; there is no step cap that could stop it early."""
    links = undirected(edges).select("src", "dst").filter(F.col("src") != F.col("dst")).checkpoint(eager=True)
    labels = graph_vertices(edges).select("id", F.col("id").alias("component")).checkpoint(eager=True)
    while True:
        offered = (
            labels.select(F.col("id").alias("src"), "component")
            .join(links, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("component").alias("offer"))
        )
        nxt = labels.join(offered, "id", "left").select(
            "id", F.least("component", F.coalesce("offer", "component")).alias("component"), "component"
        ).toDF("id", "component", "was").checkpoint(eager=True)
        changed = nxt.filter(F.col("component") != F.col("was")).count()
        labels = nxt.select("id", "component")
        if changed == 0:
            break
    return labels


def hop_distance(edges: DataFrame, source: int) -> DataFrame:
    """``(id, hops)``: fewest directed edges from ``source`` to each reachable
    vertex, by breadth-first expansion one frontier at a time; every vertex
    joins at most one frontier, so the loop ends when a frontier is empty."""
    links = edges.select("src", "dst").distinct().checkpoint(eager=True)
    start = links.filter((F.col("src") == F.lit(source)) | (F.col("dst") == F.lit(source))).limit(1)
    if start.count() == 0:
        return links.limit(0).select(F.col("src").alias("id"), F.lit(0).alias("hops"))
    reached = links.sparkSession.range(1).select(F.lit(source).cast("long").alias("id"), F.lit(0).alias("hops"))
    reached = reached.checkpoint(eager=True)
    frontier = reached
    level = 0
    while True:
        level += 1
        nxt = (
            frontier.select(F.col("id").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .select("id", F.lit(level).alias("hops"))
            .checkpoint(eager=True)
        )
        if nxt.count() == 0:
            break
        reached = reached.union(nxt).checkpoint(eager=True)
        frontier = nxt
    return reached


def partner_communities(edges: DataFrame) -> DataFrame:
    """``(id, community)``: groups of vertices tied by their strongest links.

    Each vertex joins the one it trades most with beyond chance: the largest
    surplus ``w(u,v) - W(u) W(v) / 2m`` over what the total traffic of both
    would give (ties to the smaller id).  A community is a connected group of
    such links, named by its smallest id, however wide it is.  A vertex without
    a surplus is alone.
    """
    both = undirected(edges)
    strength = both.groupBy("src").agg(F.sum("weight").alias("s"))
    total = strength.agg(F.sum("s").alias("two_m"))  # one row
    surplus = F.col("weight") - F.col("s") * F.col("t") / F.col("two_m")
    partner = (
        both.filter(F.col("src") != F.col("dst"))
        .join(strength, "src")
        .join(strength.select(F.col("src").alias("dst"), F.col("s").alias("t")), "dst")
        .join(F.broadcast(total), F.lit(True))
        .select("src", "dst", surplus.alias("surplus"))
        .filter(F.col("surplus") > F.lit(0.0))
        .groupBy("src")
        .agg(F.max(F.struct("surplus", (-F.col("dst")).alias("neg"))).alias("best"))
        .select("src", (-F.col("best.neg")).alias("dst"), F.lit(1.0).alias("weight"))
    )
    alone = graph_vertices(edges).select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(1.0).alias("weight"))
    return connected_components(partner.unionByName(alone)).withColumnRenamed("component", "community")
