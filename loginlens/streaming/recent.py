"""Dropping repeated deliveries of a live stream with bounded state.

An event is remembered only while another delivery of it could still be on time.
Deliveries later than that can't be checked and are set aside in full instead of
entering the main table.

Both streams read deliveries with an ``arrived_at`` time, in order of arrival. Event
times may be ahead of their arrival by less than the horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginlens.operators.events import SEQ

HORIZON_HOURS = 24
HOUR_US = 3_600_000_000


def is_late(horizon_hours: int = HORIZON_HOURS) -> Column:
    """Whether a delivery arrived more than the horizon after its event."""
    return F.unix_micros("arrived_at") - F.unix_micros("timestamp") > horizon_hours * HOUR_US


def _append(rows: DataFrame, path: str, checkpoint: str, available_now: bool, *partition_by: str) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").partitionBy(*partition_by)
    return (writer.trigger(availableNow=True) if available_now else writer).start(path)


def start_recent_dedupe(
    deliveries: DataFrame, out_path: str, checkpoint: str, horizon_hours: int = HORIZON_HOURS, available_now: bool = False
) -> StreamingQuery:
    """Append each event to the main table at its first delivery, unless that is late."""
    on_time = deliveries.filter(~is_late(horizon_hours)).withWatermark("arrived_at", f"{horizon_hours} hours")
    return _append(on_time.dropDuplicatesWithinWatermark(SEQ), out_path, checkpoint, available_now)


def start_delivery_log(
    deliveries: DataFrame, out_path: str, checkpoint: str, horizon_hours: int = HORIZON_HOURS, available_now: bool = False
) -> StreamingQuery:
    """Log every delivery, partitioned by ``late``. Late ones keep all their columns;
    of the others only the event's position and the arrival are noted."""
    noted = [*SEQ, "arrived_at"]
    rest = [F.when(F.col("late"), F.col(c)).alias(c) for c in deliveries.columns if c not in noted]
    log = deliveries.withColumn("late", is_late(horizon_hours)).select(*noted, *rest, "late")
    return _append(log, out_path, checkpoint, available_now, "late")


def delivery_outcomes(spark: SparkSession, emitted_path: str, log_path: str) -> DataFrame:
    """``source_file, line_number, outcome, deliveries``: how many deliveries of each event
    were ``emitted`` to the main table, a ``repeat`` of one that was, or ``late``."""
    position = "source_file string, line_number long"
    emitted = spark.read.schema(position).parquet(emitted_path).select(*SEQ, F.lit("emitted").alias("kind"))
    log = spark.read.schema(f"{position}, late boolean").parquet(log_path).select(*SEQ, F.when(F.col("late"), "late").otherwise("on time").alias("kind"))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    counts = {"emitted": count("emitted"), "repeat": count("on time") - count("emitted"), "late": count("late")}
    found = emitted.unionByName(log).groupBy(*SEQ).agg(
        F.array(*[F.struct(F.lit(name).alias("outcome"), n.alias("deliveries")) for name, n in counts.items()]).alias("_all")
    )
    return found.select(*SEQ, F.inline("_all")).filter("deliveries != 0")
