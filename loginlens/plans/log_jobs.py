"""Jobs over the raw log lines and the delivery manifest.

Each job takes a folder of tables.  Year-less syslog times take the
``assumed_year`` of the file's latest manifest row, else ``DEFAULT_YEAR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.ip import add_canonical_ip
from loginlens.plans import ingest
from loginlens.session import run_folder
from loginlens.sources.tables import read_log_files, read_log_lines

# Year for syslog times of files the manifest gives no year for.
DEFAULT_YEAR = 2026


def classified_lines(spark: SparkSession, base_dir: str, default_year: int = DEFAULT_YEAR) -> DataFrame:
    return ingest.classify_lines(
        read_log_lines(spark, base_dir), read_log_files(spark, base_dir), default_year, line_partitions(spark)
    )


def line_partitions(spark: SparkSession) -> int | None:
    """The setting ``spark.loginlens.linePartitions``: into how many parts log lines
    are dealt before they are parsed. Unset, they stay as they are stored."""
    set_to = spark.conf.get("spark.loginlens.linePartitions", None)
    return int(set_to) if set_to else None


def ingest_auth_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every log line into the events table, skipping bad lines, and count them."""
    return ingest.write_events(classified_lines(spark, base_dir), run_folder(spark, "ingested-lines"))


def unknown_accounts_tried(classified: DataFrame, least_users: int = 4) -> DataFrame:
    """Sources that try ``least_users`` or more accounts unknown to a host within
    one UTC hour, with all the names they tried."""
    hour = F.timestamp_micros(F.col("t") - F.pmod("t", F.lit(3_600_000_000)))
    tried = classified.filter("unknown_user").groupBy("source_ip", "hostname", hour.alias("hour"))
    return tried.agg(
        F.array_sort(F.collect_set("username")).alias("usernames"),
        F.count(F.lit(1)).alias("attempts"),
        F.timestamp_micros(F.min("t")).alias("first_seen"),
        F.timestamp_micros(F.max("t")).alias("last_seen"),
    ).filter(F.size("usernames") >= least_users).select(
        "source_ip", "hostname", "hour", F.size("usernames").cast("long").alias("unknown_users"), "attempts", "first_seen", "last_seen", "usernames"
    )


def detect_username_enumeration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources that guess account names, per host and hour."""
    return unknown_accounts_tried(classified_lines(spark, base_dir))


def ingestion_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, events parsed, lines skipped and empty lines."""
    return ingest.stats_of(classified_lines(spark, base_dir)).select(
        "total_lines", "parsed_events", "skipped_lines", "empty_lines"
    )


def ingestion_stats_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same counts per log file, with its first and last parsed instant."""
    return ingest.stats_of(classified_lines(spark, base_dir), by=["source_file"])


def quarantine_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty line that yields no event, with its first failing check, in a
    table beside the events."""
    return ingest.write_quarantine(classified_lines(spark, base_dir), run_folder(spark, "ingested-lines"))


def drop_blank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without their terminators, empty ones removed."""
    return ingest.drop_blank_lines(read_log_lines(spark, base_dir))


def extract_sshd_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """sshd lines split into time text, host and message."""
    return ingest.sshd_records(read_log_lines(spark, base_dir))


def extract_auth_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three login forms, split into action, user, address and port text."""
    return ingest.auth_attempts(read_log_lines(spark, base_dir))


def normalize_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading time token of each line as an instant and written offset."""
    return ingest.time_tokens(read_log_lines(spark, base_dir), read_log_files(spark, base_dir), DEFAULT_YEAR)


def canonicalize_source_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The address of each login line and its canonical spelling (null if invalid)."""
    attempts = ingest.auth_attempts(read_log_lines(spark, base_dir))
    return add_canonical_ip(attempts.select("source_file", "line_number", "ip_text"), "ip_text", "source_ip")


def filter_valid_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The port of each login line as a number, null outside 1..65535."""
    attempts = ingest.auth_attempts(read_log_lines(spark, base_dir))
    return attempts.select(
        "source_file", "line_number", "port_text", ingest.port_value(F.col("port_text")).alias("source_port")
    )


def classify_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and method of each login line from its action text."""
    attempts = ingest.auth_attempts(read_log_lines(spark, base_dir))
    return attempts.select(
        "source_file",
        "line_number",
        "action",
        ingest.outcome(F.col("action")).alias("status"),
        ingest.auth_method(F.col("action")).alias("auth_method"),
    )


def reconcile_manifest(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files listed in the manifest against files that have lines."""
    listed = manifest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("received_at").alias("last_received")
    )
    present = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"))
    both = listed.join(present, "source_file", "full_outer")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    has_lines = line_count > 0
    state = (
        F.when((deliveries > 0) & ~has_lines, F.lit("missing"))
        .when(has_lines & (deliveries == 0), F.lit("unlisted"))
        .when(has_lines & (deliveries > 1), F.lit("redelivered"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "source_file",
        deliveries.alias("deliveries"),
        has_lines.alias("present"),
        line_count.alias("line_count"),
        "last_received",
        state.alias("state"),
    )


def reconcile_log_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, unlisted and re-delivered log files."""
    return reconcile_manifest(read_log_lines(spark, base_dir), read_log_files(spark, base_dir))
