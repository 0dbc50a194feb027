"""Incremental ingestion: each run parses only log files not ingested before.

A run writes one committed batch folder holding both the parsed events of
its files and one marker row per file it took.  Because events and markers
commit together in a single write, the set of ingested files is exactly the
markers of committed runs: a run stopped at any point leaves nothing
visible, and the next run takes its files again.  A file delivered twice is
taken once, and files with no lines add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.plans import ingest
from loginlens.streaming import storage

LEDGER_SCHEMA = (
    "kind string, source_file string, line_number long, timestamp timestamp, utc_offset_minutes int, "
    "hostname string, username string, source_ip string, source_port int, status string, "
    "auth_method string, raw string"
)


def _table(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_batches(spark, root, LEDGER_SCHEMA)


def ingested_files(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root).filter(F.col("kind") == "file").select("source_file").distinct()


def next_run_id(spark: SparkSession, root: str) -> int:
    last = _table(spark, root).agg(F.max("batch")).first()[0]
    return 0 if last is None else int(last) + 1


def ingest_new_files(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame | None,
    root: str,
    default_year: int | None = None,
    run_id: int | None = None,
) -> int:
    """Parse the files of ``lines`` that no committed run has taken and
    commit them as one run; returns the run id used."""
    run_id = next_run_id(spark, root) if run_id is None else run_id
    done = ingested_files(spark, root)
    todo = lines.select("source_file").distinct().join(done, "source_file", "left_anti")
    new_lines = lines.join(todo, "source_file", "left_semi")
    events = ingest.events_of(ingest.classify_lines(new_lines, manifest, default_year))
    rows = events.select(F.lit("event").alias("kind"), *ingest.EVENT_COLUMNS)
    markers = todo.select(F.lit("file").alias("kind"), "source_file")
    storage.write_batch(rows.unionByName(markers, allowMissingColumns=True), root, run_id)
    return run_id


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """The events table: events of every committed run."""
    return _table(spark, root).filter(F.col("kind") == "event").select(*ingest.EVENT_COLUMNS)
