"""Structured Streaming jobs over live log lines and collector events.

Every job takes a streaming DataFrame, writes to a table folder and keeps
its progress in a checkpoint folder, so a stopped query restarted with the
same checkpoint resumes exactly where it stopped.  Deduplication on
``(source_file, line_number)`` is stateful with no watermark: a repeated
delivery is dropped however late it arrives, so the state grows with the
number of distinct events (use the RocksDB state store provider at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginlens.config import DEFAULT_SETTINGS, DetectionSettings
from loginlens.operators.events import SEQ, is_failure, with_instant
from loginlens.plans import ingest
from loginlens.session import materialize
from loginlens.sources.tables import EVENT_COLUMNS
from loginlens.streaming import storage
from loginlens.streaming.alert_store import AlertStore

HOUR_US = 3_600_000_000


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_line_ingestion(
    lines: DataFrame,
    manifest: DataFrame | None,
    events_path: str,
    checkpoint: str,
    default_year: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse streaming log lines and append their events to a Parquet table.

    The file sink commits each micro-batch atomically in its log, so after a
    restart no row is lost or written twice.
    """
    events = ingest.events_of(ingest.classify_lines(lines, manifest, default_year))
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(events_path)


def start_event_dedupe(
    events: DataFrame, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Emit each event once, however late a repeated delivery arrives."""
    unique = events.dropDuplicates(SEQ)
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(out_path)


HOURLY_SCHEMA = "hostname string, hour timestamp, failures long, successes long"


def hourly_deltas(events: DataFrame) -> DataFrame:
    """Per (host, UTC hour): failures and successes among ``events``."""
    x = with_instant(events).withColumn("is_failure", is_failure())
    t = F.col("t")
    return x.groupBy("hostname", F.timestamp_micros(t - F.pmod(t, F.lit(HOUR_US))).alias("hour")).agg(
        F.count_if(F.col("is_failure")).alias("failures"),
        F.count_if(~F.col("is_failure")).alias("successes"),
    )


def start_hourly_counts(
    events: DataFrame, table_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep hourly failure/success counts per host current.

    Each micro-batch appends the counts of its new events as one committed
    batch folder; counts are additive, so a late event simply adds to its
    own hour.  Replayed micro-batches are skipped by their batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_batch(hourly_deltas(batch), table_root, batch_id)

    unique = events.dropDuplicates(SEQ)
    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def hourly_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The current hourly counts: the sum of all committed batches."""
    deltas = storage.read_batches(spark, table_root, HOURLY_SCHEMA)
    return deltas.groupBy("hostname", "hour").agg(
        F.sum("failures").cast("long").alias("failures"),
        F.sum("successes").cast("long").alias("successes"),
    )


def start_alert_stream(
    events: DataFrame,
    store_root: str,
    checkpoint: str,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    available_now: bool = False,
) -> StreamingQuery:
    """Upsert the rules' alerts per source and identity after every micro-batch.

    Each micro-batch is merged into an :class:`AlertStore` under its batch
    id, so the alert table always equals the rules over all events seen so
    far, late events included, and a replayed micro-batch changes nothing.
    """
    spark = events.sparkSession
    store = AlertStore(spark, store_root, settings)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch's own session keeps all shuffle partitions in every step, however
        # few rows they hold. Read back in the caller's session, steps fit their data.
        store.merge(materialize(batch.select(*EVENT_COLUMNS), spark), batch_id)

    unique = events.dropDuplicates(SEQ)
    writer = unique.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
