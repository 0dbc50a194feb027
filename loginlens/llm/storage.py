"""Intermediate tables and files in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loginlens.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later readers
    neither recompute it nor depend on the executors that made it, and the
    planner knows its size."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write themselves, as a URI that
    ``pyarrow.fs`` opens on every executor."""
    path = run_folder(spark, name)
    return path if "://" in path else "file://" + path.removeprefix("file:")


def task_file(folder: str, ending: str) -> str:
    """A file name that no other attempt of the task uses. A file counts only
    once the stored manifest of the job names it."""
    task = TaskContext.get()
    return f"{folder}/part-{task.partitionId() if task else 0:05d}-{uuid.uuid4().hex}{ending}"


def open_new(uri: str):
    """A stream that writes the new file ``uri``."""
    from pyarrow import fs

    files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def one_task_each(manifest: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a stored manifest out, one to a task."""
    rows = manifest.count()
    return manifest.repartitionByRange(max(rows, 1), key)
