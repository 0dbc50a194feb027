"""Campaigns: low-volume sources linked through shared failed targets.

Sources with at most four failures in total (below brute force) are linked
when both failed on the same (host, account) in the same UTC hour.  A
campaign is a connected component of that graph with at least ten sources,
named after its smallest address.

Every target links its sources to the least one of them, so no pairs of
sources are ever materialized, and the components of these links are the
campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.operators.components import connected_components
from loginlens.operators.events import failures
from loginlens.plans.analytics import HOUR_US
from loginlens.plans.detection import load_events

MAX_FAILURES = 4
MIN_SIZE = 10


def campaign_edges(events: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Distinct (source, target) links of low-volume sources."""
    fails = failures(events)
    quiet = fails.groupBy("source_ip").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") <= max_failures)
    hour = F.col("t") - F.pmod(F.col("t"), F.lit(HOUR_US))
    return (
        fails.join(quiet.select("source_ip"), "source_ip", "left_semi")
        .select("source_ip", F.struct("hostname", "username", hour.alias("hour")).alias("target"))
        .dropDuplicates()
    )


def connected_sources(edges: DataFrame) -> DataFrame:
    """``source_ip, label`` of sources that share targets with others, where
    label is the smallest address of the component."""
    least = edges.groupBy("target").agg(F.min("source_ip").alias("b"))
    links = edges.join(least, "target").select(F.col("source_ip").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("source_ip"), F.col("component").alias("label"))


def campaigns_of(events: DataFrame, min_size: int = MIN_SIZE) -> DataFrame:
    labels = connected_sources(campaign_edges(events))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("campaign_size")).filter(
        F.col("campaign_size") >= min_size
    )
    return labels.join(sizes, "label").select(
        "source_ip", F.col("label").alias("campaign"), "campaign_size"
    )


def group_sources_into_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources grouped into campaigns through shared failed targets."""
    return campaigns_of(load_events(spark, base_dir))
