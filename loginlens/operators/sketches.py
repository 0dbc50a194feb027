"""Bounded-memory sketches for fleet-scale ranking.

* ``approx_distinct`` uses Spark's built-in Apache DataSketches HLL
  aggregate; small sets stay in its exact list mode, large ones in HLL.
* ``heavy_hitters`` uses Spark's built-in frequent-items aggregate, which keeps
  a bounded number of counters whatever the number of keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str, lg_k: int = 14) -> DataFrame:
    """Per group, an estimate of the number of distinct ``value``s."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(out)
    )


def heavy_hitters(df: DataFrame, key: str, phi: float, epsilon: float, out: str = "est_count") -> DataFrame:
    """Keys with an estimated share of at least ``phi - epsilon`` of all rows.

    Every key with at least ``phi * N`` rows is reported, no key under
    ``(phi - 2 * epsilon) * N`` is, and estimates are within ``epsilon * N``.
    """
    tracked = math.ceil(4 / epsilon)  # the aggregate's error is below 3.5 N / tracked
    top = F.expr(f"approx_top_k(cast(`{key}` as string), {math.ceil(1 / (phi - 2 * epsilon))}, {tracked})")
    totals = df.filter(F.col(key).isNotNull()).agg(F.count("*").alias("_n"), top.alias("_top"))
    return (
        totals.select("_n", F.explode("_top").alias("_top"))
        .select(F.col("_top.item").alias(key), F.col("_top.count").alias(out), "_n")
        .filter(F.col(out) >= (phi - epsilon) * F.col("_n"))
        .drop("_n")
    )
