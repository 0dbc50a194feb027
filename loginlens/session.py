"""Shared storage for checkpoints, state and output tables of a run.

Jobs that keep state (incremental ingestion, the alert store, streams) or
cut lineage write under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting (or the context's checkpoint directory).
Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session. Where none is set, it lies in
    the warehouse, which all executors share too."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    )


def ensure_context_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once for several readers: write it to the shared folder and
    read it back. This cuts the lineage and outlives the executors, and each
    reader scans only the columns and rows that it needs. ``reader`` is the session
    that reads it, if not the one of ``df``."""
    path = run_folder(df.sparkSession, "shared")
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
