"""Incidents: related alerts as one case, and the log lines kept as its evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, DetectionSettings
from loginlens.functions.ip import add_canonical_ip
from loginlens.functions.sshd import words
from loginlens.operators.events import SEQ, prepare_events
from loginlens.operators.spread import join_spread
from loginlens.plans import ingest, rules
from loginlens.plans.analytics import HOUR_US
from loginlens.plans.campaigns import connected_sources
from loginlens.plans.detection import alert_members, load_events, ranked_alerts
from loginlens.plans.log_jobs import classified_lines, line_partitions
from loginlens.session import materialize
from loginlens.sources.tables import read_log_lines

#: How every address begins, whichever way it is written.
ADDRESS_START = r"^[0-9A-Fa-f]*[.:]"


def incidents_of(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every ranked alert with its ``incident``, named after the incident's most urgent
    alert, and the incident's numbers of alerts, sources and hosts.

    Alerts are related if they share their source, or if members of both went for the
    same account of a host in the same UTC hour; chains of related alerts are one
    incident. As a source's alerts always stay together, sources are what is linked,
    through the accounts they tried, and never in pairs.
    """
    alerts = materialize(ranked_alerts(events, settings).select("alert_rank", "rule_id", "source_ip", "hostnames"))
    hour = F.col("t") - F.pmod("t", F.lit(HOUR_US))
    tried = alert_members(events, settings).select(
        F.col("alert_source_ip").alias("source_ip"), F.struct("hostname", "username", hour.alias("hour")).alias("target")
    )
    linked = connected_sources(materialize(tried.distinct()))
    # a source without links to others is a group of its own
    labelled = alerts.join(linked, "source_ip", "left").withColumn("label", F.coalesce("label", "source_ip"))
    sizes = labelled.groupBy("label").agg(
        F.min("alert_rank").alias("incident"),
        F.count(F.lit(1)).alias("incident_alerts"),
        F.count_distinct("source_ip").alias("incident_sources"),
    )
    hosts = labelled.select("label", F.explode("hostnames").alias("_host")).groupBy("label").agg(F.count_distinct("_host").alias("incident_hosts"))
    return labelled.join(sizes, "label").join(hosts, "label").select(
        "alert_rank", "rule_id", "source_ip", "incident", "incident_alerts", "incident_sources", "incident_hosts"
    )


def group_alerts_into_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts of the stored events, grouped into incidents."""
    return incidents_of(load_events(spark, base_dir))


def lines_naming(lines: DataFrame, alerts: DataFrame) -> DataFrame:
    """The ``lines`` with a word that is the address of an alert's source, however it is
    spelled, alone or after ``rhost=``; one row per line and source, with the source's
    ``rules``. Any program may have written the line."""
    sources = alerts.groupBy("source_ip").agg(F.array_sort(F.collect_set("rule_id")).alias("rules"))
    addresses = F.filter(F.transform(words(F.col("raw")), lambda w: F.regexp_replace(w, "^rhost=", "")), lambda w: w.rlike(ADDRESS_START))
    named = lines.select(*SEQ, "raw", F.explode(F.array_distinct(addresses)).alias("_word"))
    found = join_spread(add_canonical_ip(named, "_word", "source_ip"), sources, ["source_ip"], SEQ)
    return found.dropDuplicates([*SEQ, "source_ip"]).select(*SEQ, "source_ip", "raw", "rules")


def evidence_of(lines: DataFrame, events: DataFrame, alerts: DataFrame) -> DataFrame:
    """:func:`lines_naming` with ``is_event``: whether the line is one of the login
    ``events`` (unique by file and line)."""
    known = events.select(*SEQ, F.lit(True).alias("_event"))
    return lines_naming(lines, alerts).join(known, SEQ, "left").select(
        *SEQ, "source_ip", "raw", F.coalesce("_event", F.lit(False)).alias("is_event"), "rules"
    )


def preserve_alert_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save every line that names the source of an alert to a table of its own, so that
    it outlives the rotation of the logs."""
    events = materialize(prepare_events(ingest.events_of(classified_lines(spark, base_dir)), dedupe=False))
    lines, parts = read_log_lines(spark, base_dir), line_partitions(spark)
    return materialize(evidence_of(lines.repartition(parts) if parts else lines, events, rules.detect_all(events)))
