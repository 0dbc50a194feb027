"""Activity summaries per source, account, host and hour, and collector delay.

All are grouped aggregations that combine partially before the shuffle, so
a hot source or host never gathers its rows in one task.  Distinct counts
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginlens.operators.events import SEQ, dedupe_events, with_instant
from loginlens.operators.ordering import dense_positions
from loginlens.plans import rules
from loginlens.plans.detection import load_events
from loginlens.sources.tables import read_auth_events

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
LATE_SECONDS = 3600


def _fail():
    return F.col("is_failure")


def top_sources(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sources with most failures (ties by address), with distinct
    users and hosts among their failures."""
    stats = (
        events.filter(_fail())
        .groupBy("source_ip")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("username").alias("distinct_users"),
            F.count_distinct("hostname").alias("distinct_hosts"),
            F.min("t").alias("_t0"),
            F.max("t").alias("_t1"),
        )
    )
    top = stats.orderBy(F.col("failures").desc(), F.col("source_ip")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("failures").desc(), F.col("source_ip"))).cast("int").alias("rank"),
        "source_ip",
        "failures",
        "distinct_users",
        "distinct_hosts",
        F.timestamp_micros("_t0").alias("first_seen"),
        F.timestamp_micros("_t1").alias("last_seen"),
    )


def top_failing_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty sources with the most failed logins."""
    return top_sources(load_events(spark, base_dir, reuse=False), 20)


def source_activity(events: DataFrame) -> DataFrame:
    fails = F.count_if(_fail())
    succ = F.count_if(~_fail())
    return events.groupBy("source_ip").agg(
        fails.alias("failures"),
        succ.alias("successes"),
        F.count_distinct("username").alias("distinct_users"),
        F.count_distinct("hostname").alias("distinct_hosts"),
        F.timestamp_micros(F.min("t")).alias("first_seen"),
        F.timestamp_micros(F.max("t")).alias("last_seen"),
        (succ / (fails + succ)).cast("double").alias("success_rate"),
    )


def source_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: failures, successes, accounts, hosts, first/last activity."""
    return source_activity(load_events(spark, base_dir, reuse=False))


def account_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("username").agg(
        F.count_if(_fail()).alias("failures"),
        F.count_if(~_fail()).alias("successes"),
        F.count_distinct(F.when(_fail(), F.col("source_ip"))).alias("failing_sources"),
        F.count_distinct("hostname").alias("hosts"),
        F.timestamp_micros(F.max(F.when(_fail(), F.col("t")))).alias("last_failure"),
    )


def targeted_account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exact account name: attacks, sources, hosts and logins."""
    return account_summary(load_events(spark, base_dir, reuse=False))


def host_exposure(events: DataFrame, alerts: DataFrame) -> DataFrame:
    per_host = events.groupBy("hostname").agg(
        F.count_if(_fail()).alias("failures"),
        F.count_if(~_fail()).alias("successes"),
        F.count_distinct(F.when(_fail(), F.col("source_ip"))).alias("failing_sources"),
        F.count_distinct(F.when(_fail(), F.col("username"))).alias("failing_users"),
    )
    alert_hosts = (
        alerts.select(F.explode(F.array_distinct("hostnames")).alias("hostname"))
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    return per_host.join(alert_hosts, "hostname", "left").select(
        "hostname",
        "failures",
        "successes",
        "failing_sources",
        "failing_users",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
    )


def host_exposure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: failed/successful logins, attacking sources and accounts, alerts."""
    events = load_events(spark, base_dir)
    return host_exposure(events, rules.detect_all(events))


def utc_hour(t_col: str = "t"):
    t = F.col(t_col)
    return F.timestamp_micros(t - F.pmod(t, F.lit(HOUR_US)))


def hourly_outcomes(events: DataFrame) -> DataFrame:
    return events.groupBy("hostname", utc_hour().alias("hour")).agg(
        F.count_if(_fail()).alias("failures"),
        F.count_if(~_fail()).alias("successes"),
        F.count_distinct("source_ip").alias("distinct_sources"),
    )


def hourly_auth_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed and successful logins per host and UTC hour."""
    return hourly_outcomes(load_events(spark, base_dir, reuse=False))


def delivery_delays(events: DataFrame) -> DataFrame:
    """Events counted once with ``delay`` = received_at - timestamp in whole
    seconds (floor); null when there is no receipt time."""
    x = with_instant(dedupe_events(events))
    received = F.unix_micros("received_at")
    return x.withColumn("delay", F.floor((received - F.col("t")) / F.lit(1_000_000)).cast("long"))


def forwarding_delays(events: DataFrame) -> DataFrame:
    x = delivery_delays(events)
    day = F.date_from_unix_date(F.floor(F.col("t") / F.lit(DAY_US)).cast("int"))
    return x.groupBy("hostname", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("received_at").isNull()).alias("no_receipt"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") > LATE_SECONDS).alias("late_events"),
        F.avg("delay").alias("mean_delay_seconds"),
    )


def forwarding_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late events reach the collectors, per host and UTC day."""
    return forwarding_delays(read_auth_events(spark, base_dir, with_receipt=True))


def dedupe_delivered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered event, repeated deliveries removed."""
    return dedupe_events(read_auth_events(spark, base_dir, with_receipt=True)).select(
        *SEQ, "timestamp", "hostname", "username", "source_ip", "status", "received_at"
    )


def first_time_sources(events: DataFrame) -> DataFrame:
    """Each account's first success from every source new to it (the
    account's very first success is its baseline and is not reported)."""
    firsts = (
        events.filter(~_fail())
        .groupBy("username", "source_ip")
        .agg(F.min(F.struct("t", *SEQ, "hostname")).alias("_f"))
        .select("username", "source_ip", "_f.*")
    )
    ordered = dense_positions(
        firsts,
        order_cols=["t", *SEQ],
        coarse_cols=[F.floor(F.col("t") / F.lit(DAY_US)).alias("_day")],
        out="_pos",
        group_cols=["username"],
    )
    return ordered.filter(F.col("_pos") > 1).select(
        "username",
        "source_ip",
        F.timestamp_micros("t").alias("first_success"),
        "hostname",
        (F.col("_pos") - 1).alias("prior_sources"),
    )


def first_time_source_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """First successful login of each account from each new source address."""
    return first_time_sources(load_events(spark, base_dir, reuse=False))



def first_contacts(events: DataFrame) -> DataFrame:
    """The first login event of every source on every host, and since when the
    host has any; sources that come later than that are new to it."""
    firsts = (
        events.groupBy("hostname", "source_ip")
        .agg(F.min(F.struct("t", *SEQ, "username", "status")).alias("_f"))
        .select("hostname", "source_ip", "_f.*")
    )
    since = firsts.groupBy("hostname").agg(F.min("t").alias("_since"))
    return firsts.join(since, "hostname").select(
        "hostname",
        "source_ip",
        F.timestamp_micros("t").alias("first_seen"),
        F.col("username").alias("first_username"),
        F.col("status").alias("first_status"),
        F.timestamp_micros("_since").alias("host_since"),
    )


def source_first_seen_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """First contact of every source address with every host."""
    return first_contacts(load_events(spark, base_dir, reuse=False))


def silences(events: DataFrame) -> DataFrame:
    """Runs of whole UTC hours without any event of a host, between the first and
    the last hour of all events. Repeated deliveries don't matter."""
    hours = events.groupBy("hostname", F.floor(F.col("t") / F.lit(HOUR_US)).alias("_hour")).agg(F.max("t").alias("_last"))
    watch = hours.agg(F.min("_hour").alias("_from"), F.max("_hour").alias("_to"))
    own = Window.partitionBy("hostname").orderBy("_hour")  # a row for each hour with events
    hour = F.col("_hour")
    after = F.struct(
        (hour + 1).alias("start"), F.coalesce(F.lead("_hour").over(own), F.col("_to") + 1).alias("end"), F.col("_last").alias("last")
    )
    before = F.struct(
        F.col("_from").alias("start"),
        F.when(F.lag("_hour").over(own).isNull(), hour).otherwise(F.col("_from")).alias("end"),
        F.lit(None).cast("long").alias("last"),
    )
    gaps = hours.join(F.broadcast(watch)).select("hostname", F.array(before, after).alias("_gaps"))  # watch is one row
    return gaps.select("hostname", F.inline("_gaps")).filter("start < end").select(
        "hostname",
        F.timestamp_micros(F.col("start") * HOUR_US).alias("silent_from"),
        F.timestamp_micros(F.col("end") * HOUR_US).alias("silent_until"),
        (F.col("end") - F.col("start")).alias("silent_hours"),
        F.timestamp_micros("last").alias("last_event"),
    )


def find_silent_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a host logged nothing: its log may be lost or switched off."""
    return silences(with_instant(read_auth_events(spark, base_dir)))
