"""Which known networks login attempts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.networks import add_network, add_network_text, with_smallest_network
from loginlens.plans.detection import load_events
from loginlens.session import materialize, run_folder
from loginlens.sources.tables import read_table


def networks_in_force(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The networks of a list and the rows whose text names none.

    A network listed again counts as in its latest row; of rows at one time, one that
    isn't approved goes first, then the least zone.
    """
    parsed = materialize(add_network(listed, "network"))
    latest = F.min(F.struct(-F.unix_micros("listed_at"), "approved", "zone")).alias("_row")
    valid = parsed.filter("prefix is not null").groupBy("width", "length", "prefix").agg(latest)
    known = add_network_text(valid.select("width", "length", "prefix", "_row.zone", "_row.approved"), "network")
    return known, parsed.filter("prefix is null").select(*listed.columns)


def sources_by_network(events: DataFrame, networks: DataFrame) -> DataFrame:
    """Every source with its failures and the smallest known network that holds it."""
    sources = events.groupBy("source_ip").agg(F.count_if("is_failure").alias("failures"))
    return with_smallest_network(sources, networks, "source_ip").select(
        "source_ip", "network", "zone", F.coalesce("approved", F.lit(False)).alias("approved"), "failures"
    )


def allowlist_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each source lies in an approved network. Listed texts that name no
    network are written to a table of their own."""
    known, rejected = networks_in_force(read_table(spark, base_dir, "known_networks"))
    rejected.write.parquet(run_folder(spark, "rejected-networks"))
    return sources_by_network(load_events(spark, base_dir, reuse=False), known)
