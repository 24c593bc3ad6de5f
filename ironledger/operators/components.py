"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per linked node; the component is its least node.

    Alternates two steps until nothing changes: every node passes its least
    neighbour to its greater neighbours, then to its lesser ones. Whole
    components move to their least node together, so rounds grow with the
    logarithm of the graph's size, not with the length of its chains. Minimums
    are combined before the shuffle and joined back, so a node with very many
    links is never gathered in one task. Each round is written to the shared
    folder, which keeps plans short and survives lost executors. Links of a
    node with itself or with null are ignored.
    """
    u, v = F.col("u"), F.col("v")
    pairs = links.select(F.col(a).alias("x"), F.col(b).alias("y")).filter("x <> y")
    edges = materialize(
        pairs.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(u.alias("node"), v.alias("component")).union(
                edges.select(v.alias("node"), v.alias("component")).distinct())
        before = state
        both = edges.union(edges.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upward = both.filter("v > u").join(least, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()
        least = upward.groupBy("u").agg(F.min("v").alias("m"))
        downward = upward.join(least, "u").filter("v <> m").select(v.alias("u"), F.col("m").alias("v"))
        edges = materialize(downward.union(least).distinct(), "links")
