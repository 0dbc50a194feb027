"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Both directions of the edges, with the least neighbour of ``a`` or ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges`` (``a``, ``b``), where the
    component is its least node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the least one it knows, then its smaller ones. The number of
    rounds grows with the logarithm of a component's size, so long chains are no
    problem. Rows with a null end are left out.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    nodes, before = edges, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.filter("a > b").distinct()
        small = _with_least(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        edges = materialize(small.filter("a > b").distinct())
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(found, "node", "left_anti")
    return found.unionByName(roots.withColumn("component", F.col("node")))
