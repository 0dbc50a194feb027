"""Schema checks of ready-made collector events before detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.ip import add_canonical_ip
from loginlens.operators.events import SEQ
from loginlens.session import run_folder
from loginlens.sources.tables import EVENT_COLUMNS, read_auth_events

REQUIRED = EVENT_COLUMNS


def with_rejection_reason(events: DataFrame) -> DataFrame:
    """Each row with ``reason``: the first failing check, or null.

    Checks, in order: a missing field (any column but ``received_at``), a
    status other than ``failure``/``success``, a method other than
    ``password``/``publickey``, a port outside 1..65535, and an address not
    in canonical spelling.
    """
    x = add_canonical_ip(events, "source_ip", "_canonical_ip")
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(~F.col("status").isin("failure", "success"), F.lit("bad_status"))
        .when(~F.col("auth_method").isin("password", "publickey"), F.lit("bad_method"))
        .when(~F.col("source_port").between(1, 65535), F.lit("bad_port"))
        .when(
            F.col("_canonical_ip").isNull() | (F.col("_canonical_ip") != F.col("source_ip")),
            F.lit("bad_address"),
        )
    )
    return x.withColumn("reason", reason).drop("_canonical_ip")


def split_ready_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every check, unchanged; one rejection row per seq)."""
    checked = with_rejection_reason(events)
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    rejected = checked.filter(F.col("reason").isNotNull()).select(*SEQ, "reason").dropDuplicates(SEQ)
    return valid, rejected


def validate_ready_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected collector rows with their reason. They are also written to a
    quarantine table, and the valid rows, unchanged, to a table for detection."""
    valid, rejected = split_ready_events(read_auth_events(spark, base_dir, with_receipt=True))
    valid.write.parquet(run_folder(spark, "checked-events"))
    path = run_folder(spark, "event-quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)
