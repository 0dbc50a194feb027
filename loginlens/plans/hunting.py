"""Detections beyond the three built-in rules, built from the same operators.

* distributed attacks: one account on one host failing from many sources
  in a short window, each source possibly below the brute-force threshold;
* low-and-slow sources: many failures over hours that never trip the
  five-minute brute-force rule;
* cross-source success: a login that follows failures for the same account
  and host from *other* addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, MICROS_PER_MINUTE
from loginlens.operators.events import SEQ, failures
from loginlens.operators.windows import (
    lookback_count,
    peak_window,
    trailing_distinct_count,
    window_members,
)
from loginlens.plans import rules
from loginlens.plans.detection import load_events
from loginlens.sources.tables import read_detection_settings

TARGET = ["hostname", "username"]


def distributed_attacks(events: DataFrame, min_sources: int = 10, window_minutes: int = 10) -> DataFrame:
    """Per (host, account): the window with most distinct sources (then most
    failures, earliest end); reported when it reaches ``min_sources``."""
    w = window_minutes * MICROS_PER_MINUTE
    narrow = failures(events).select(*TARGET, "source_ip", "t", *SEQ)
    scored = trailing_distinct_count(narrow, TARGET, "source_ip", w, distinct_out="distinct_sources")
    peaks = peak_window(scored, TARGET, ["distinct_sources", "window_count"]).filter(
        F.col("distinct_sources") >= min_sources
    )
    members = window_members(peaks.select(*TARGET, "window_end"), narrow, TARGET, w)
    summary = members.groupBy(*TARGET).agg(
        F.min("t").alias("_first"),
        F.array_sort(F.collect_set("source_ip")).alias("sources"),
    )
    return peaks.join(summary, TARGET).select(
        *TARGET,
        F.timestamp_micros("window_end").alias("window_end"),
        F.timestamp_micros("_first").alias("first_seen"),
        "distinct_sources",
        F.col("window_count").alias("event_count"),
        "sources",
    )


def detect_distributed_attack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts hit from at least ten sources within ten minutes."""
    return distributed_attacks(load_events(spark, base_dir, reuse=False))


def low_and_slow(events: DataFrame, threshold: int, window_minutes: int) -> DataFrame:
    """Sources whose busiest long window reaches ``threshold`` failures and
    that raise no default brute-force alert."""
    w = window_minutes * MICROS_PER_MINUTE
    peaks = rules.brute_force_peaks(events, w).filter(F.col("window_count") >= threshold)
    fast = rules.brute_force_peaks(events, DEFAULT_SETTINGS.brute_force_window_us).filter(
        F.col("window_count") >= DEFAULT_SETTINGS.brute_force_threshold
    )
    slow = peaks.join(fast.select("source_ip"), "source_ip", "left_anti")
    summary = rules.member_summary(rules.peak_members(events, slow, w), events, ["source_ip"])
    return summary.select("source_ip", "first_seen", "last_seen", "event_count", "hostnames", "unique_users")


def detect_low_and_slow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-and-slow sources, with the threshold and window of the stored
    parameter set named ``low_and_slow``."""
    row = (
        read_detection_settings(spark, base_dir)
        .filter(F.col("name") == "low_and_slow")
        .select("brute_force_threshold", "brute_force_window_minutes")
        .first()
    )
    if row is None:
        raise ValueError("no parameter set named low_and_slow")
    return low_and_slow(load_events(spark, base_dir), row.brute_force_threshold, row.brute_force_window_minutes)


def cross_source_successes(events: DataFrame, threshold: int = 3, window_minutes: int = 10) -> DataFrame:
    """Per (host, account): the first success with at least ``threshold``
    failures from other addresses before it (in time and input order) and at
    most ``W`` earlier."""
    w = window_minutes * MICROS_PER_MINUTE
    narrow = events.select(*TARGET, "source_ip", "t", *SEQ, "is_failure")
    all_recent = lookback_count(narrow, TARGET, w, "is_failure", "_all", SEQ).filter(~F.col("is_failure"))
    same_recent = lookback_count(narrow, [*TARGET, "source_ip"], w, "is_failure", "_same", SEQ).filter(
        ~F.col("is_failure")
    )
    counted = all_recent.join(same_recent.select(*SEQ, "_same"), SEQ).withColumn(
        "foreign", F.col("_all") - F.col("_same")
    )
    first = (
        counted.filter(F.col("foreign") >= threshold)
        .groupBy(*TARGET)
        .agg(F.min(F.struct("t", *SEQ, "source_ip", "foreign")).alias("_s"))
        .select(
            *TARGET,
            F.col("_s.t").alias("s_t"),
            F.col("_s.source_file").alias("s_file"),
            F.col("_s.line_number").alias("s_line"),
            F.col("_s.source_ip").alias("success_ip"),
            F.col("_s.foreign").alias("failures"),
        )
    )
    rows = failures(events).select(*TARGET, "source_ip", "t", *SEQ)
    joined = window_members(first, rows, TARGET, w, end_col="s_t")
    before = (F.col("t") < F.col("s_t")) | (
        (F.col("t") == F.col("s_t"))
        & (
            (F.col("source_file") < F.col("s_file"))
            | ((F.col("source_file") == F.col("s_file")) & (F.col("line_number") < F.col("s_line")))
        )
    )
    foreign = joined.filter(before & (F.col("source_ip") != F.col("success_ip")))
    summary = foreign.groupBy(*TARGET).agg(
        F.array_sort(F.collect_set("source_ip")).alias("failure_sources"),
        F.min("t").alias("_first"),
    )
    return first.join(summary, TARGET).select(
        *TARGET,
        "success_ip",
        F.timestamp_micros("s_t").alias("success_time"),
        "failure_sources",
        F.timestamp_micros("_first").alias("first_seen"),
        "failures",
    )


def detect_cross_source_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that follow three or more failures from other addresses."""
    return cross_source_successes(load_events(spark, base_dir))
