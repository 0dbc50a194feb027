"""Sessions: runs of a key's events that no longer gap interrupts.

Two events in one time cell as long as the gap always share a session. Events are
therefore counted per cell first, which combines before the shuffle however busy a
key is, and only the cells (at most one for each gap of time) are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.operators.windows import bucket_of


def session_cells(events: DataFrame, key: str, gap_us: int, first: str = "first", last: str = "last") -> DataFrame:
    """``key, cell, first, last, session`` for each cell with events, where ``session``
    is the time of the session's earliest event.

    ``events`` has the ``key``, its ``cell`` and the times ``first`` and ``last`` of one
    or several events in it. Events exactly one gap apart belong together.
    """
    cells = events.groupBy(key, "cell").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    order = Window.partitionBy(key).orderBy("cell")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_us, F.lit(True))
    return cells.withColumn("_begins", F.when(begins, F.col("first"))).withColumn(
        "session", F.max("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_begins")


def within_sessions(rows: DataFrame, cells: DataFrame, key: str, gap_us: int, t_col: str = "t") -> DataFrame:
    """The ``rows`` that come during a session or at most one gap after it, with its
    ``session``. Such a row follows an event of its own cell or of the one before."""
    own = F.struct(F.col("first").alias("since"), F.lit(None).cast("long").alias("until"), "session")
    next_ = F.struct(F.lit(None).cast("long").alias("since"), (F.col("last") + gap_us).alias("until"), "session")
    reach = cells.select(F.col(key).alias("_key"), F.inline(F.array(F.struct(F.col("cell").alias("_cell"), own.alias("x")), F.struct((F.col("cell") + 1).alias("_cell"), next_.alias("x")))))
    reach = reach.groupBy("_key", "_cell").agg(
        F.max("x.since").alias("_since"), F.max("x.until").alias("_until"),
        F.max(F.when(F.col("x.since").isNotNull(), F.col("x.session"))).alias("_own"), F.max(F.when(F.col("x.until").isNotNull(), F.col("x.session"))).alias("_before"),
    )
    joined = rows.join(reach, (F.col(key) == F.col("_key")) & (bucket_of(F.col(t_col), gap_us) == F.col("_cell")))
    session = F.when(F.col(t_col) >= F.col("_since"), F.col("_own")).when(F.col(t_col) <= F.col("_until"), F.col("_before"))
    return joined.withColumn("session", session).filter("session is not null").select(*rows.columns, "session")
