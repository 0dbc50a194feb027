"""Readers for the stored tables the jobs work on.

Every table lives as Parquet under one folder, one file or directory per
table name.  Readers select only the columns the schema names, so column
pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINE_COLUMNS = ["source_file", "line_number", "raw"]

EVENT_COLUMNS = [
    "source_file",
    "line_number",
    "timestamp",
    "utc_offset_minutes",
    "hostname",
    "username",
    "source_ip",
    "source_port",
    "status",
    "auth_method",
    "raw",
]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines: ``source_file, line_number, raw``."""
    return read_table(spark, base_dir, "auth_log_lines").select(*LOG_LINE_COLUMNS)


def read_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery manifest of log files."""
    return read_table(spark, base_dir, "log_files")


def read_auth_events(spark: SparkSession, base_dir: str, with_receipt: bool = False) -> DataFrame:
    """Collector-delivered login events, as stored (repeated deliveries kept)."""
    cols = EVENT_COLUMNS + (["received_at"] if with_receipt else [])
    return read_table(spark, base_dir, "auth_events").select(*cols)


def read_detection_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detection_settings")


def read_allowlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "address_allowlist")


def read_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "analyst_verdicts")
