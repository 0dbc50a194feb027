"""Event-table preparation shared by every rule.

Login events carry their position in the input, ``seq`` =
``(source_file, line_number)``.  Rows that agree on ``seq`` are repeated
deliveries of one event and are identical, so deduplication on ``seq`` is
exact.  The rules compare instants as integer microseconds (``t``), which
keeps every window bound exact and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ = ["source_file", "line_number"]
IDENTITY = ["hostname", "source_ip", "username"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_number)``; all columns unchanged."""
    return events.dropDuplicates(SEQ)


def with_instant(events: DataFrame, ts_col: str = "timestamp", out: str = "t") -> DataFrame:
    """Add the instant of ``ts_col`` as microseconds since the epoch."""
    return events.withColumn(out, F.unix_micros(F.col(ts_col)))


def is_failure(status: Column | None = None) -> Column:
    """Only ``failure`` is a failure; every other status acts as a success."""
    status = F.col("status") if status is None else status
    return F.coalesce(status == F.lit("failure"), F.lit(False))


def prepare_events(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events with ``t`` and ``is_failure`` columns, deduplicated on ``seq``
    unless the caller knows them unique (as the ingestion job's output is)."""
    events = dedupe_events(events) if dedupe else events
    return with_instant(events).withColumn("is_failure", is_failure())


def failures(events: DataFrame) -> DataFrame:
    """The failed logins of prepared events."""
    return events.filter(F.col("is_failure"))


def micros_to_timestamp(col: Column) -> Column:
    return F.timestamp_micros(col)
