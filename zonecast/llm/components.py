"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``. Alternating star contractions hang every
    node under the smallest neighbour known so far, first the larger neighbours, then the
    smaller ones, until nothing moves; long chains halve with each pass. Each pass is written
    to the shared checkpoint folder. Self-loops and rows with a null count for nothing, so a
    table of only those gives no rows. No edge or component reaches the Spark driver."""
    stars = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.union(stars.select("b", "a"))
        larger = _under_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        downward = larger.where("a != b").distinct()
        smaller = _under_smallest(downward)
        stars = cut_lineage(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", F.col("low").alias("b"))).where("a != b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _under_smallest(edges: DataFrame) -> DataFrame:
    """Each edge with ``low``, the smallest of ``a`` and all its neighbours. The minimum is
    taken by partial aggregation, so a node with very many neighbours is no hot group."""
    low = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return edges.join(low, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
