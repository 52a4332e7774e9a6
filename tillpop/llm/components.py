"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpop.session import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); component is its smallest node.

    Each step hangs the neighbours of a node under the smallest of them.  Smallest neighbours
    are found by partial aggregation and joined back, so a node with very many neighbours is
    no group that one task must hold.
    """
    edges = checkpointed(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        for larger_only in (True, False):
            near = _both_ways(edges) if larger_only else edges
            least = near.groupBy("a").agg(F.min("b").alias("low")).select(
                F.col("a").alias("hub"), F.least("a", "low").alias("low"))
            hung = near.join(least, near["a"] == least["hub"])
            if larger_only:
                edges = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            else:
                edges = (hung.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .unionByName(least.select(F.col("hub").alias("a"), F.col("low").alias("b"))))
            edges = edges.where("a != b").distinct()
        edges = checkpointed(edges)
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
