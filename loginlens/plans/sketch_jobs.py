"""Approximate, bounded-memory views for fleet-scale ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.operators.events import failures
from loginlens.operators.sketches import approx_distinct, heavy_hitters
from loginlens.plans.analytics import delivery_delays
from loginlens.plans.detection import load_events
from loginlens.sources.tables import read_auth_events

# Relative rank error of the delay percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_users_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct accounts tried per failing source."""
    return approx_distinct(failures(load_events(spark, base_dir, reuse=False)), ["source_ip"], "username", "approx_users")


def approx_top_failing_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources with at least 1% of all failures, counts within 0.1% of all failures."""
    return heavy_hitters(
        failures(load_events(spark, base_dir, reuse=False)), "source_ip", phi=0.01, epsilon=0.001, out="est_failures"
    )


def delay_percentiles(events: DataFrame) -> DataFrame:
    x = delivery_delays(events).filter(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return x.groupBy("hostname").agg(q.alias("_q")).select(
        "hostname",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile of delivery delay per host."""
    return delay_percentiles(read_auth_events(spark, base_dir, with_receipt=True))
