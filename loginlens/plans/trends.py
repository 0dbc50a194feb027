"""Failed logins over time: hourly summaries that add up to any span, and hours that
stand out against the same hour of other days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.operators.events import failures
from loginlens.operators.windows import HOUR_US, bucket_of
from loginlens.plans.detection import load_events
from loginlens.session import materialize

DAY_US = 24 * HOUR_US

#: 1970 began on a Thursday; the first Monday was the fifth of January.
FIRST_MONDAY_US = 4 * DAY_US

#: Sketches of 4096 counters have a standard error of 1.6 %.
SKETCH_BITS = 12


def hourly_summaries(events: DataFrame) -> DataFrame:
    """``hostname, hour, failures, sources, users`` for each host and hour with failed
    logins. ``sources`` and ``users`` are sketches of the distinct values; sketches of
    several hours or hosts merge into one that counts each value once."""
    hour = (bucket_of(F.col("t"), HOUR_US) * HOUR_US).alias("hour")
    return failures(events).groupBy("hostname", hour).agg(
        F.count(F.lit(1)).alias("failures"),
        F.hll_sketch_agg("source_ip", SKETCH_BITS).alias("sources"),
        F.hll_sketch_agg("username", SKETCH_BITS).alias("users"),
    )


def rolled_up(summaries: DataFrame) -> DataFrame:
    """Days and weeks (from Monday, UTC) of each host and of the fleet, from hourly
    summaries alone: exact failures, estimated sources and accounts."""
    hour = F.col("hour")
    span = lambda name, length, first: F.struct(F.lit(name).alias("span"), (hour - F.pmod(hour - first, F.lit(length))).alias("start"))
    spans = F.array(span("day", DAY_US, 0), span("week", 7 * DAY_US, FIRST_MONDAY_US))
    levels = F.array(F.struct(F.lit("host").alias("level"), F.col("hostname").alias("host")), F.struct(F.lit("fleet").alias("level"), F.lit(None).cast("string").alias("host")))
    rows = summaries.select("*", F.inline(spans)).select("*", F.inline(levels))
    return rows.groupBy("level", "span", "start", "host").agg(
        F.sum("failures").alias("failures"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("approx_sources"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    ).select("level", "span", F.timestamp_micros("start").alias("span_start"), F.col("host").alias("hostname"), "failures", "approx_sources", "approx_users")


def activity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store hourly summaries and answer days and weeks from them."""
    return rolled_up(materialize(hourly_summaries(load_events(spark, base_dir, reuse=False))))


def _median(ordered: Column) -> Column:
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2.0


def unusual_hours(events: DataFrame, season_hours: int = 24, limit: float = 5.0) -> DataFrame:
    """Hours in which a host has far more failed logins than at the same time of other
    seasons (days, or weeks with ``season_hours=168``).

    ``typical`` is the median of the host's counts at that time, quiet hours included,
    ``spread`` the median distance from it, and ``score`` how many spreads (of at least
    one login) the hour lies above. The watch goes from the first to the last event.
    """
    hour = bucket_of(F.col("t"), HOUR_US)
    watch = events.agg(F.min(hour).alias("_from"), F.max(hour).alias("_to"))  # one row
    counts = failures(events).groupBy("hostname", hour.alias("hour")).agg(F.count(F.lit(1)).alias("failures"))
    slot = F.pmod("hour", F.lit(season_hours)).alias("_slot")
    seasons = counts.groupBy("hostname", slot).agg(F.collect_list(F.struct("hour", "failures")).alias("_hours")).crossJoin(F.broadcast(watch))
    to_first = F.pmod(F.col("_slot") - F.col("_from"), F.lit(season_hours))
    watched = F.floor((F.col("_to") - F.col("_from") - to_first) / season_hours) + 1
    quiet = F.array_repeat(F.lit(0).cast("long"), (watched - F.size("_hours")).cast("int"))
    x = seasons.withColumn("_counts", F.array_sort(F.concat(F.col("_hours.failures"), quiet)))
    x = x.withColumn("typical", _median(F.col("_counts")))
    x = x.withColumn("_apart", F.array_sort(F.transform("_counts", lambda n: F.abs(n - F.col("typical")))))
    x = x.withColumn("spread", _median(F.col("_apart"))).select("hostname", F.inline("_hours"), "typical", "spread")
    score = (F.col("failures") - F.col("typical")) / F.greatest(F.col("spread"), F.lit(1.0))
    return x.withColumn("score", score).filter(F.col("score") >= limit).withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR_US))


def unusual_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of failed logins, by host and time of day."""
    return unusual_hours(load_events(spark, base_dir)).select("hostname", "hour", "failures", "typical", "spread", "score")
