"""The trip-flow graph of both fleets: zone importance, connected groups of
zones, reachability and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.graph import connected_components, hop_distance, pagerank, partner_communities, trip_edges
from farebox.plans.common import clean_trips


def flow_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes of all clean trips of both fleets, weighted by trip count."""
    return trip_edges(clean_trips(spark, source_dir))


def zone_flow_pagerank(spark: SparkSession, source_dir: str, damping: float = 0.85) -> DataFrame:
    """Zone importance in the trip-flow graph by weighted PageRank."""
    ranks = pagerank(flow_edges(spark, source_dir), damping=damping)
    return ranks.select(F.col("id").alias("location_id"), "rank")


def zone_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of zones linked by trips in either direction,
    each named by its smallest location id."""
    comps = connected_components(flow_edges(spark, source_dir))
    return comps.select(F.col("id").alias("location_id"), F.col("component").cast("long"))


def zone_hop_distance(spark: SparkSession, source_dir: str, source: int = 1) -> DataFrame:
    """Fewest trip legs from zone ``source`` to each reachable zone."""
    hops = hop_distance(flow_edges(spark, source_dir), source)
    return hops.select(F.col("id").cast("long").alias("location_id"), F.col("hops").cast("int"))


def zone_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communities of zones that trade many trips: each zone goes with the
    one it trades most with; a community is named by its smallest id, and sized."""
    labels = partner_communities(flow_edges(spark, source_dir))
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community").select(
        F.col("id").alias("location_id"), F.col("community").cast("long"), "community_size"
    )
