"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``: long); the component
    is its smallest node. Loops and repeated edges are allowed; edges with a null are not
    edges. An empty graph has no rows.

    Works by alternating star steps: every node points its larger neighbours, then its
    smaller ones, at the smallest node known nearby, until only stars are left. Each step
    is a grouped minimum and a join, so a node with very many neighbours is reduced before
    the shuffle and split by the skewed join; nothing is gathered per node. The number of
    steps grows with the logarithm of the longest chain."""
    state = stored(
        edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .where("a IS NOT NULL AND b IS NOT NULL")
        .distinct(),
        "edges",
    )
    loops = state.where("u = v").select(F.col("v").alias("node"), F.col("v").alias("component"))
    state, before = state.where("u < v"), None
    while True:
        summary = state.agg(F.count("*"), F.expr("sum(cast(xxhash64(v, u) as decimal(20)))")).first()
        if summary == before or not summary[0]:
            break
        before = summary
        both = state.union(state.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array("v", "u")).alias("v"), F.col("m").alias("u"))
        state = stored(small.where("u < v").distinct(), "edges")
    stars = state.select(F.col("v").alias("node"), F.col("u").alias("component"))
    centres = state.select("u").distinct().select(F.col("u").alias("node"), F.col("u").alias("component"))
    alone = loops.join(stars.select("node").union(centres.select("node")), "node", "left_anti")
    return stars.union(centres).union(alone)
