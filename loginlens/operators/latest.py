"""For every row, the latest event of its key at or before its time.

Keys are cut into time buckets, so a busy key is spread over many tasks. Every
bucket starts with the last event of the buckets before it, and one sorted pass
over a bucket's rows and events then serves all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.operators.windows import HOUR_US, bucket_of


def with_latest_event(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], out: str, t_col: str = "t", bucket_us: int = HOUR_US
) -> DataFrame:
    """Add ``out``, a struct of the latest event's ``t_col`` and further columns (null
    where no event came before). Of events at one instant, that with the least
    further columns counts."""
    values = [c for c in events.columns if c not in {*keys, t_col}]
    bucket = bucket_of(F.col(t_col), bucket_us).alias("_bucket")
    found = events.groupBy(*keys, t_col, bucket).agg(F.min(F.struct(*values)).alias("_values"))
    found = found.select(*keys, "_bucket", F.struct(t_col, "_values.*").alias(out))
    placed = rows.select("*", bucket, F.lit(True).alias("_row"))
    # What each bucket with rows inherits: one event a bucket, however many rows it has.
    ends = found.groupBy(*keys, "_bucket").agg(F.max(out).alias("_last"))
    wanted = placed.select(*keys, "_bucket").distinct().withColumn("_wanted", F.lit(True))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        wanted.join(ends, [*keys, "_bucket"], "full_outer")
        .withColumn(out, F.last("_last", ignorenulls=True).over(earlier))
        .filter(F.col("_wanted") & F.col(out).isNotNull())
        .select(*keys, "_bucket", out)
    )
    both = placed.unionByName(found.unionByName(inherited).withColumn(t_col, F.col(f"{out}.{t_col}")), allowMissingColumns=True)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(t_col, F.col("_row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(out, F.last(out, ignorenulls=True).over(upto)).filter("_row").select(*rows.columns, out)
