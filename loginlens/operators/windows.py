"""Trailing time-window operators that stay linear on a hot key.

A trailing window of length ``W`` ends at each event ``t`` and holds every
row of the same key with ``t - W <= t' <= t`` (both ends included).  These
windows are not aligned buckets, so ``F.window`` and session windows do not
apply.

Two ideas keep the work linear and spread out:

* **Running sums instead of bounded frames.**  Spark re-aggregates a bounded
  ``RANGE`` frame whenever its contents change, which is quadratic on a dense
  key.  A frame that starts at ``UNBOUNDED PRECEDING`` is incremental, so a
  window count is written as ``count(<= t) - count(<= t - W - 1)``, and an
  exact distinct count as a running sum of +1/-1 deltas.
* **Time buckets with a carried-over tail.**  Rows are partitioned by
  ``(key, bucket)`` where buckets are ``B >= W`` long.  Each row whose time
  lies in the last ``W`` of its bucket is also copied, as context, into the
  next bucket.  Every window ending inside a bucket is then complete within
  that bucket's partition, so one attacking source is split into many
  independent tasks instead of one.  Copies cost at most ``W / B`` extra rows.

Peaks are picked with ``min(struct(...))`` aggregations, which combine
partially on the map side and so never gather a key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
MIN_BUCKET_US = 2 * HOUR_US
BUCKET_FACTOR = 16

BUCKET = "_bucket"
HOME = "_home"


def bucket_length(window_us: int) -> int:
    """Bucket length for a window: at least ``16 W`` and two hours.

    This bounds the carried-over copies to 1/16 of the rows while splitting
    a week of one key's activity into dozens of partitions.
    """
    return max(BUCKET_FACTOR * window_us, MIN_BUCKET_US)


def bucket_of(t: Column, bucket_us: int) -> Column:
    """Exact ``floor(t / B)`` for integer microseconds."""
    return F.floor((t - F.pmod(t, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")


def with_time_buckets(
    rows: DataFrame,
    window_us: int,
    bucket_us: int,
    t_col: str = "t",
    carry: Column | None = None,
) -> DataFrame:
    """Explode each row into its home bucket and, for rows in the last ``W``
    of their bucket, a context copy in the next one.

    ``carry`` optionally limits which rows are copied (for example only
    failures, when only failures are ever counted).  Adds ``_bucket`` and
    ``_home`` (true for the original row).
    """
    t = F.col(t_col)
    home = bucket_of(t, bucket_us)
    in_tail = t >= (home + 1) * F.lit(bucket_us) - F.lit(window_us)
    if carry is not None:
        in_tail = in_tail & carry
    buckets = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    return (
        rows.withColumn("_home_bucket", home)
        .withColumn(BUCKET, F.explode(buckets))
        .withColumn(HOME, F.col(BUCKET) == F.col("_home_bucket"))
        .drop("_home_bucket")
    )


def trailing_count(
    rows: DataFrame,
    keys: Sequence[str],
    window_us: int,
    out: str = "window_count",
    t_col: str = "t",
    bucket_us: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """For each row, the number of rows of its key in ``[t - W, t]``.

    Rows at equal times all count, the row itself included.  With ``weight``
    each row stands for that many.
    """
    bucket_us = bucket_us or bucket_length(window_us)
    x = with_time_buckets(rows, window_us, bucket_us, t_col)
    spec = Window.partitionBy(*keys, BUCKET).orderBy(t_col)
    number = F.sum(weight) if weight else F.count(F.lit(1))
    upto = number.over(spec.rangeBetween(Window.unboundedPreceding, 0))
    before = number.over(spec.rangeBetween(Window.unboundedPreceding, -(window_us + 1)))
    return x.withColumn(out, upto - F.coalesce(before, F.lit(0))).filter(F.col(HOME)).drop(HOME, BUCKET)


def trailing_distinct_count(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    window_us: int,
    distinct_out: str = "distinct_count",
    count_out: str = "window_count",
    t_col: str = "t",
    bucket_us: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """For each row, the exact number of distinct ``value_col`` values and of
    rows of its key in ``[t - W, t]``; with ``weight`` each row stands for that many.

    Each row adds its value at ``t`` and removes it at the earlier of the
    next row with the same key and value and ``t + W + 1``; it adds one row
    at ``t`` and removes it at ``t + W + 1``.  Running sums of these deltas,
    read at the real rows, are the two scores.  Exact, no sketch.
    """
    bucket_us = bucket_us or bucket_length(window_us)
    x = with_time_buckets(rows, window_us, bucket_us, t_col)
    t = F.col(t_col)
    gone = t + F.lit(window_us + 1)
    number = (F.col(weight) if weight else F.lit(1)).cast("long")
    nxt = F.lead(t_col).over(Window.partitionBy(*keys, BUCKET, value_col).orderBy(t_col))
    x = x.withColumn("_value_gone", F.least(F.coalesce(nxt, gone), gone))
    deltas = F.array(
        F.struct(t.alias("_at"), F.lit(1).alias("_dv"), number.alias("_dc"), F.lit(True).alias("_real")),
        F.struct(F.col("_value_gone").alias("_at"), F.lit(-1).alias("_dv"), F.lit(0).cast("long").alias("_dc"), F.lit(False).alias("_real")),
        F.struct(gone.alias("_at"), F.lit(0).alias("_dv"), (-number).alias("_dc"), F.lit(False).alias("_real")),
    )
    y = x.withColumn("_d", F.explode(deltas)).select("*", "_d.*").drop("_d", "_value_gone")
    spec = Window.partitionBy(*keys, BUCKET).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    return (
        y.withColumn(distinct_out, F.sum("_dv").over(spec).cast("long"))
        .withColumn(count_out, F.sum("_dc").over(spec).cast("long"))
        .filter(F.col("_real") & F.col(HOME))
        .drop("_at", "_dv", "_dc", "_real", HOME, BUCKET)
    )


def peak_window(
    scored: DataFrame,
    keys: Sequence[str],
    score_cols: Sequence[str],
    t_col: str = "t",
    extra_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Each key's best window end: highest scores (lexicographic), then the
    earliest ``t``.

    Returns ``keys``, ``window_end`` (micros), the score columns and any
    ``extra_aggs`` computed in the same pass.  The choice is an aggregation
    of ``min(struct(-scores..., t))``, which runs partially before the
    shuffle and so is safe on a hot key.
    """
    parts = [(-F.col(c)).alias(c) for c in score_cols] + [F.col(t_col).alias("window_end")]
    parts += [F.col(c) for c in extra_cols]
    best = scored.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"), *extra_aggs)
    out = [F.col(k) for k in keys] + [F.col("_best.window_end").alias("window_end")]
    out += [(-F.col(f"_best.{c}")).alias(c) for c in score_cols]
    out += [F.col(f"_best.{c}").alias(c) for c in extra_cols]
    out += [c for c in best.columns if c not in set(keys) | {"_best"}]
    return best.select(*out)


def window_members(
    windows: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    window_us: int,
    end_col: str = "window_end",
    t_col: str = "t",
    bucket_us: int | None = None,
) -> DataFrame:
    """Join each window ``[end - W, end]`` back to the rows of its key.

    Windows are exploded over the (at most two) buckets they touch and rows
    carry their home bucket, so the equi-join is on ``(key, bucket)``: a hot
    key is spread over its buckets, and each member is matched exactly once.
    Adaptive execution turns this into a broadcast join when the windows
    turn out small at run time.
    """
    bucket_us = bucket_us or bucket_length(window_us)
    end = F.col(end_col)
    first = bucket_of(end - F.lit(window_us), bucket_us)
    last = bucket_of(end, bucket_us)
    w = windows.withColumn(BUCKET, F.explode(F.sequence(first, last)))
    # Rows that come out of a bucketed window pass already carry their home
    # bucket and its partitioning, so only the windows are shuffled.
    r = rows if BUCKET in rows.columns else rows.withColumn(BUCKET, bucket_of(F.col(t_col), bucket_us))
    joined = r.join(w, on=[*keys, BUCKET], how="inner")
    return joined.filter(
        (F.col(t_col) >= end - F.lit(window_us)) & (F.col(t_col) <= end)
    ).drop(BUCKET)


def lookback_count(
    rows: DataFrame,
    keys: Sequence[str],
    window_us: int,
    counted: str,
    out: str,
    order_cols: Sequence[str],
    t_col: str = "t",
    bucket_us: int | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """For each row, the number of earlier ``counted`` rows of its key within
    ``W`` before it.

    "Earlier" is strict in ``(t, order_cols)`` order, so a counted row at the
    same instant counts only if it comes first.  Written as a running
    ``ROWS`` sum minus a running ``RANGE`` sum of rows older than ``t - W``.
    Only ``counted`` rows are carried into the next bucket.
    """
    bucket_us = bucket_us or bucket_length(window_us)
    x = with_time_buckets(rows, window_us, bucket_us, t_col, carry=F.col(counted))
    c = F.col(counted).cast("long")
    by_order = Window.partitionBy(*keys, BUCKET).orderBy(t_col, *order_cols)
    upto = F.sum(c).over(by_order.rowsBetween(Window.unboundedPreceding, -1))
    old = F.sum(c).over(
        Window.partitionBy(*keys, BUCKET)
        .orderBy(t_col)
        .rangeBetween(Window.unboundedPreceding, -(window_us + 1))
    )
    result = x.withColumn(out, F.coalesce(upto, F.lit(0)) - F.coalesce(old, F.lit(0))).filter(F.col(HOME)).drop(HOME)
    return result if keep_bucket else result.drop(BUCKET)
