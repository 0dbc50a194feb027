"""How attacks went on: sessions of a source, and what intruders did afterwards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, MICROS_PER_MINUTE, DetectionSettings
from loginlens.operators.events import SEQ, failures, prepare_events
from loginlens.operators.latest import with_latest_event
from loginlens.operators.patterns import match_patterns
from loginlens.operators.sessions import session_cells, within_sessions
from loginlens.operators.windows import bucket_of
from loginlens.plans import ingest, rules
from loginlens.plans.detection import load_events
from loginlens.plans.log_jobs import DEFAULT_YEAR, classified_lines
from loginlens.session import materialize
from loginlens.sources.tables import read_log_files, read_log_lines

#: Guessing that got in, that got in twice, and a key login after a guessed password.
LOGIN_PATTERNS = {"break_in": "F{3,}[KP]", "repeated_break_in": "(F{3,}[KP]){2}", "key_after_guess": "F{2,}P[FP]*K"}


def sessions_of(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each source's failed logins joined into sessions that no gap of more than
    ``gap_minutes`` interrupts: their times, failures, distinct hosts and accounts,
    and the successes from the start until one gap after the end.

    Sessions have no greatest length. ``events`` are prepared login events.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    cell = bucket_of(F.col("t"), gap).alias("cell")
    tried = materialize(
        failures(events)
        .groupBy("source_ip", cell, "hostname", "username")
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("failures"))
    )
    cells = materialize(session_cells(tried, "source_ip", gap))
    successes = within_sessions(events.filter(~F.col("is_failure")).select("source_ip", "t"), cells, "source_ip", gap)
    successes = successes.groupBy("source_ip", "session").agg(F.count(F.lit(1)).alias("successes"))
    found = tried.join(cells.select("source_ip", "cell", "session"), ["source_ip", "cell"]).groupBy("source_ip", "session").agg(
        F.max("last").alias("end"),
        F.sum("failures").alias("failures"),
        F.count_distinct("hostname").alias("hosts"),
        F.count_distinct("username").alias("users"),
    )
    return found.join(successes, ["source_ip", "session"], "left").select(
        "source_ip",
        F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "failures",
        "hosts",
        "users",
        F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
    )


def attack_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the attacks of each source began, paused and got in."""
    return sessions_of(load_events(spark, base_dir))


def commands_after_logins(commands: DataFrame, logins: DataFrame) -> DataFrame:
    """The ``commands`` that an account ran on a host at or after a suspicious login,
    with the time and source of the latest such login.

    ``logins`` has ``hostname, username, t, source_ip``; of logins at one instant the
    one with the least address counts.
    """
    found = with_latest_event(commands, logins, ["hostname", "username"], "login")
    return found.filter("login is not null").select(
        "source_file",
        "line_number",
        "hostname",
        "username",
        F.timestamp_micros("t").alias("command_time"),
        "command",
        F.timestamp_micros("login.t").alias("login_time"),
        F.col("login.source_ip").alias("source_ip"),
    )


def suspicious_logins(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``hostname, username, source_ip, t`` of each login that followed failures."""
    matches = rules.first_qualifying_success(events, settings.success_window_us, settings.success_failure_threshold)
    return matches.select("hostname", "username", "source_ip", F.col("s_t").alias("t"))


def post_login_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """What accounts ran with sudo after a login that may be an intruder's."""
    events = prepare_events(ingest.events_of(classified_lines(spark, base_dir)), dedupe=False)
    commands = ingest.sudo_commands(read_log_lines(spark, base_dir), read_log_files(spark, base_dir), DEFAULT_YEAR)
    return commands_after_logins(commands, materialize(suspicious_logins(events)))


def match_logins(events: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Sources whose login events, in order over all hosts and accounts, fit patterns of
    the letters F (failure), K (success by key) and P (any other success)."""
    letter = F.when(F.col("is_failure"), "F").when(F.col("auth_method") == "publickey", "K").otherwise("P")
    found = match_patterns(events.select("source_ip", "t", *SEQ, letter.alias("letter")), patterns, "FKP", "source_ip", SEQ)
    times = {c: F.timestamp_micros(c) for c in ("first_match", "last_match")}
    return found.withColumns(times)


def match_event_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored events against the library's own patterns."""
    return match_logins(load_events(spark, base_dir), LOGIN_PATTERNS)
