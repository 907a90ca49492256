"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import store


def _hooked(edges: DataFrame) -> DataFrame:
    """Replace each edge (u, v) by (v, smallest neighbour of u), u's own edge included."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge table (a, b) of longs; the root is the smallest node reachable.

    Alternates two steps until nothing changes: every node first links its
    larger neighbours, then its smaller ones, to its smallest neighbour.  The
    number of edges never grows, and a node with very many neighbours costs
    no more than its edges.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state, now = None, store(pairs, "components")
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_hooked(both).where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
                 .where("u != v").distinct())
        small = _hooked(large)
        now = store(small.select("u", F.col("least").alias("v"))
                    .union(small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v")))
                    .distinct(), "components")
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
