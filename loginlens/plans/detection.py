"""Detection jobs over the stored collector events.

Each job reads ``auth_events`` from a folder of tables, counts repeated
deliveries once, and returns a lazy DataFrame with the job's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, DetectionSettings
from loginlens.operators.events import IDENTITY, SEQ, prepare_events
from loginlens.operators.ordering import dense_positions
from loginlens.plans import rules
from loginlens.session import materialize
from loginlens.sources.tables import read_auth_events

ALERT_OUTPUT = [
    "rule_id",
    "severity",
    "source_ip",
    "hostnames",
    "username",
    "first_seen",
    "last_seen",
    "event_count",
    "unique_users",
    "evidence",
]

RANK_OUTPUT = ["alert_rank", "rule_id", "severity", "source_ip", "username", "first_seen", "event_count"]


def load_events(spark: SparkSession, base_dir: str, reuse: bool = True) -> DataFrame:
    """Prepared, deduplicated login events of a table folder.

    With ``reuse`` (for jobs whose plan reads the events in many branches)
    the deduplicated events are written once to the shared folder, so the
    deduplication shuffle runs once instead of per branch.
    """
    events = prepare_events(read_auth_events(spark, base_dir))
    return materialize(events) if reuse else events


def _alerts_of(hits: DataFrame) -> DataFrame:
    return rules.annotate_alerts(hits).select(*ALERT_OUTPUT)


def detect_brute_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """SSH-BF-001 alerts with default parameters."""
    return _alerts_of(rules.brute_force_hits(load_events(spark, base_dir)))


def detect_password_spray(spark: SparkSession, base_dir: str) -> DataFrame:
    """SSH-PS-002 alerts with default parameters."""
    return _alerts_of(rules.password_spray_hits(load_events(spark, base_dir)))


def detect_success_after_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """SSH-SAF-003 alerts with default parameters."""
    return _alerts_of(rules.success_after_failures_hits(load_events(spark, base_dir)))


def all_alerts(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    return rules.detect_all(events, settings)


def detect_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three rules, default parameters, with titles."""
    return all_alerts(load_events(spark, base_dir)).select(*ALERT_OUTPUT, "title")


def ranked_alerts(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every alert field plus ``alert_rank``."""
    return rules.rank_alerts(rules.detect_all(events, settings))


def rank_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts numbered for analysts: severity, first_seen, rule, generation order."""
    return ranked_alerts(load_events(spark, base_dir)).select(*RANK_OUTPUT)


def annotate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule text added to each raw hit of the three rules."""
    events = load_events(spark, base_dir)
    hits = (
        rules.brute_force_hits(events)
        .unionByName(rules.password_spray_hits(events))
        .unionByName(rules.success_after_failures_hits(events))
    )
    return rules.annotate_alerts(hits).select(
        "rule_id", "source_ip", "username", "title", "severity",
        "mitre_techniques", "description", "recommended_actions",
    )


# ------------------------------------------------------------ building blocks


def failures_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: failures, the seq of its first failure, first/last failure time."""
    return rules.failures_by_source(load_events(spark, base_dir, reuse=False))


def sliding_failure_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each failure with its source's failure count in the trailing 5 minutes."""
    counted = rules.sliding_failure_counts(
        load_events(spark, base_dir, reuse=False), DEFAULT_SETTINGS.brute_force_window_us
    )
    return counted.select(
        *SEQ, "source_ip", F.timestamp_micros("t").alias("timestamp"), "window_count"
    )


def sliding_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each failure with its source's exact distinct usernames in the trailing 10 minutes."""
    counted = rules.sliding_distinct_users(
        load_events(spark, base_dir, reuse=False), DEFAULT_SETTINGS.spray_window_us
    )
    return counted.select(
        *SEQ, "source_ip", F.timestamp_micros("t").alias("timestamp"), "distinct_users", "window_count"
    )


def _busiest(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each source's busiest brute-force window, and the failures in it."""
    window_us = DEFAULT_SETTINGS.brute_force_window_us
    peaks = rules.brute_force_peaks(events, window_us)
    return peaks, rules.peak_members(events, peaks, window_us)


def peak_failure_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source's busiest 5-minute failure window (earliest on ties)."""
    peaks, members = _busiest(load_events(spark, base_dir))
    first = members.groupBy("source_ip").agg(F.min("t").alias("_first"))
    return peaks.join(first, "source_ip").select(
        "source_ip",
        F.timestamp_micros("window_end").alias("window_end"),
        F.timestamp_micros("_first").alias("first_seen"),
        "window_count",
    )


def summarize_peak_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, first/last time, users, hosts and single user of each peak window."""
    events = load_events(spark, base_dir)
    return rules.member_summary(_busiest(events)[1], events, ["source_ip"]).select(
        "source_ip", "event_count", "first_seen", "last_seen", "unique_users", "hostnames", "username"
    )


def window_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten raw lines of each source's peak window."""
    events = load_events(spark, base_dir)
    return rules.evidence_lines(_busiest(events)[1], events, ["source_ip"])


def lookback_failure_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each success with its identity's failures in the 10 minutes before it."""
    found = rules.lookback_failures(load_events(spark, base_dir, reuse=False), DEFAULT_SETTINGS.success_window_us)
    return found.select(
        *SEQ, *IDENTITY, F.timestamp_micros("t").alias("timestamp"), "recent_failures"
    )


def first_match_per_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identity's first success with at least three recent failures."""
    matches = rules.first_qualifying_success(
        load_events(spark, base_dir, reuse=False),
        DEFAULT_SETTINGS.success_window_us,
        DEFAULT_SETTINGS.success_failure_threshold,
    )
    return matches.select(
        *IDENTITY,
        F.col("s_file").alias("source_file"),
        F.col("s_line").alias("line_number"),
        F.timestamp_micros("s_t").alias("timestamp"),
        "recent_failures",
    )


def alert_members(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All member events of all alerts: the alert's ``rule_id``, source, account
    and (success after failures only) ``_host``, then the member's ``seq``,
    ``t``, ``is_failure``, ``hostname`` and ``username``."""
    bf_w, ps_w, sw = settings.brute_force_window_us, settings.spray_window_us, settings.success_window_us
    bf = rules.brute_force_peaks(events, bf_w).filter(
        F.col("window_count") >= settings.brute_force_threshold
    )
    ps = rules.spray_peaks(events, ps_w).filter(F.col("distinct_users") >= settings.spray_user_threshold)
    bf_m = rules.peak_members(events, bf, bf_w)
    bf_user = (
        bf_m.groupBy("source_ip")
        .agg(F.collect_set("username").alias("_u"))
        .select("source_ip", F.when(F.size("_u") == 1, F.col("_u")[0]).alias("alert_username"))
    )
    bf_rows = bf_m.join(bf_user, "source_ip").select(
        F.lit(rules.BRUTE_FORCE).alias("rule_id"),
        F.col("source_ip").alias("alert_source_ip"),
        "alert_username",
        F.lit(None).cast("string").alias("_host"),
        *SEQ, "t", F.lit(True).alias("is_failure"), "hostname", "username",
    )
    ps_rows = rules.peak_members(events, ps, ps_w).select(
        F.lit(rules.PASSWORD_SPRAY).alias("rule_id"),
        F.col("source_ip").alias("alert_source_ip"),
        F.lit(None).cast("string").alias("alert_username"),
        F.lit(None).cast("string").alias("_host"),
        *SEQ, "t", F.lit(True).alias("is_failure"), "hostname", "username",
    )
    matches = rules.first_qualifying_success(events, sw, settings.success_failure_threshold)
    saf_rows = rules.success_members(events, matches, sw).select(
        F.lit(rules.SUCCESS_AFTER_FAILURES).alias("rule_id"),
        F.col("source_ip").alias("alert_source_ip"),
        F.col("username").alias("alert_username"),
        F.col("hostname").alias("_host"),
        *SEQ, "t", "is_failure", "hostname", "username",
    )
    return bf_rows.unionByName(ps_rows).unionByName(saf_rows)


def alert_member_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert's member events, uncapped, in (timestamp, seq) order."""
    members = alert_members(load_events(spark, base_dir)).drop("is_failure", "hostname", "username")
    alert_key = ["rule_id", "alert_source_ip", "alert_username", "_host"]
    positioned = dense_positions(
        members.fillna({"alert_username": "\u0000", "_host": "\u0000"}),
        order_cols=["t", *SEQ],
        coarse_cols=[F.floor(F.col("t") / F.lit(3_600_000_000)).alias("_hour")],
        out="member_position",
        group_cols=alert_key,
    )
    return positioned.select(
        "rule_id",
        "alert_source_ip",
        F.when(F.col("alert_username") != "\u0000", F.col("alert_username")).alias("alert_username"),
        F.col("source_file").alias("member_source_file"),
        F.col("line_number").alias("member_line_number"),
        F.timestamp_micros("t").alias("member_timestamp"),
        "member_position",
    )


def minutes_of_alerts(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failed and successful members of each ranked alert per UTC minute.

    Members are counted per alert and minute before they meet the alerts, so a
    long attack adds one row a minute to the join. A source has one alert of
    each source rule; only success after failures also needs account and host.
    """
    by_login = F.col("rule_id") == rules.SUCCESS_AFTER_FAILURES
    minute = F.timestamp_micros(F.col("t") - F.pmod("t", F.lit(60_000_000)))
    counts = (
        alert_members(events, settings)
        .groupBy(
            F.col("rule_id").alias("_rule"),
            F.col("alert_source_ip").alias("_source"),
            F.when(by_login, F.col("alert_username")).alias("_user"),
            "_host",
            minute.alias("minute"),
        )
        .agg(F.count_if("is_failure").alias("failures"), F.count_if(~F.col("is_failure")).alias("successes"))
    )
    same = (
        (F.col("rule_id") == F.col("_rule"))
        & (F.col("source_ip") == F.col("_source"))
        & F.when(by_login, F.col("username")).eqNullSafe(F.col("_user"))
        & F.when(by_login, F.col("hostnames")[0]).eqNullSafe(F.col("_host"))
    )
    return ranked_alerts(events, settings).join(counts, same).select(
        "alert_rank", "rule_id", "source_ip", "username", "minute", "failures", "successes"
    )


def alert_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each alert unfolded: its member events per minute."""
    return minutes_of_alerts(load_events(spark, base_dir))
