"""Analyst feedback and tuning: verdicts, allow-lists and threshold choice.

Verdicts: the verdict in force for a source is its latest decided review
(pending reviews never override a decision; on equal review times
``malicious`` wins).  Allow-list entries are matched by canonical address
and must cover the whole alert in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, MICROS_PER_MINUTE
from loginlens.functions.ip import add_canonical_ip
from loginlens.plans import rules
from loginlens.plans.detection import load_events
from loginlens.session import run_folder
from loginlens.sources.tables import read_allowlist, read_verdicts

MAX_THRESHOLD = 30
TUNING_WINDOWS = (1, 5, 10, 30, 60)


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    decided = F.col("verdict").isNotNull()
    latest = F.max(
        F.when(
            decided,
            F.struct(
                F.col("reviewed_at"),
                (F.col("verdict") == "malicious").alias("_mal"),
                F.col("verdict"),
                F.col("analyst"),
            ),
        )
    )
    return verdicts.groupBy("source_ip").agg(latest.alias("_v"), F.count(F.lit(1)).alias("reviews")).select(
        "source_ip",
        F.col("_v.verdict").alias("verdict"),
        F.col("_v.reviewed_at").alias("decided_at"),
        F.col("_v.analyst").alias("analyst"),
        "reviews",
    )


def latest_verdict_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analyst verdict in force for each reviewed source."""
    return latest_verdicts(read_verdicts(spark, base_dir))


def alerts_with_verdicts(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every alert with its source's verdict in force (null if none)."""
    v = latest_verdicts(verdicts).select("source_ip", "verdict")
    return alerts.join(v, "source_ip", "left")


def enrich_alerts_with_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = rules.detect_all(load_events(spark, base_dir))
    return alerts_with_verdicts(alerts, read_verdicts(spark, base_dir)).select(
        "rule_id", "source_ip", "username", "first_seen", "event_count", "verdict"
    )


def precision_by_rule(enriched: DataFrame) -> DataFrame:
    labelled = F.count_if(F.col("verdict").isNotNull())
    malicious = F.count_if(F.col("verdict") == "malicious")
    return enriched.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        labelled.alias("labelled"),
        malicious.alias("malicious"),
        F.when(labelled > 0, malicious / labelled).cast("double").alias("precision"),
    )


def alert_precision_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: alerts, labelled alerts, malicious ones and precision."""
    alerts = rules.detect_all(load_events(spark, base_dir))
    return precision_by_rule(alerts_with_verdicts(alerts, read_verdicts(spark, base_dir)))


def canonical_allowlist(allowlist: DataFrame) -> DataFrame:
    """Entries with a canonical ``address``; invalid addresses and repeated
    entries dropped."""
    x = add_canonical_ip(allowlist, "address", "_canon")
    return (
        x.filter(F.col("_canon").isNotNull())
        .select(F.col("_canon").alias("allow_ip"), "reason", "owner", "added_at", "expires_at")
        .dropDuplicates()
    )


def split_allowlisted(alerts: DataFrame, allowlist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(alerts not covered, covered alerts with the covering entry's reason)."""
    entries = canonical_allowlist(allowlist)
    a = alerts.withColumn("_alert_id", F.xxhash64("rule_id", "source_ip", "username", "first_seen", "hostnames"))
    matched = a.join(entries.withColumnRenamed("allow_ip", "source_ip"), "source_ip", "inner")
    covered = matched.filter(
        (F.col("added_at") <= F.col("first_seen"))
        & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("last_seen")))
    )
    suppressed = covered.groupBy(*[c for c in a.columns]).agg(F.min("reason").alias("reason"))
    kept = a.join(suppressed.select("_alert_id", "rule_id", "source_ip"), ["_alert_id", "rule_id", "source_ip"], "left_anti")
    return kept.drop("_alert_id"), suppressed.drop("_alert_id")


def suppress_allowlisted_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts not covered by the allow-list; the suppressed ones are written
    beside them with the covering entry's reason."""
    alerts = rules.detect_all(load_events(spark, base_dir))
    kept, suppressed = split_allowlisted(alerts, read_allowlist(spark, base_dir))
    suppressed.select(
        "rule_id", "source_ip", "username", "first_seen", "last_seen", "event_count", "reason"
    ).write.parquet(run_folder(spark, "suppressed-alerts"))
    return kept.select("rule_id", "source_ip", "username", "first_seen", "event_count")


def _threshold_counts(peak_scores: DataFrame, score: str, rule_id: str, spark: SparkSession) -> DataFrame:
    """Number of keys whose score reaches each threshold 1..30."""
    reached = peak_scores.select(
        F.explode(F.sequence(F.lit(1), F.least(F.col(score), F.lit(MAX_THRESHOLD)).cast("int"))).alias("threshold")
    )
    counts = reached.groupBy("threshold").agg(F.count(F.lit(1)).alias("alerts"))
    grid = spark.range(1, MAX_THRESHOLD + 1).select(F.col("id").cast("int").alias("threshold"))
    return grid.join(counts, "threshold", "left").select(
        F.lit(rule_id).alias("rule_id"),
        "threshold",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
    )


def alert_volume_by_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many brute-force and spray alerts each threshold 1..30 would raise."""
    events = load_events(spark, base_dir)
    bf = rules.brute_force_peaks(events, DEFAULT_SETTINGS.brute_force_window_us)
    ps = rules.spray_peaks(events, DEFAULT_SETTINGS.spray_window_us)
    return _threshold_counts(bf, "window_count", rules.BRUTE_FORCE, spark).unionByName(
        _threshold_counts(ps, "distinct_users", rules.PASSWORD_SPRAY, spark)
    )


def tune_thresholds(events: DataFrame, verdicts: DataFrame, spark: SparkSession) -> DataFrame:
    """F1 of brute-force flagging against analyst verdicts for thresholds
    2..30 and windows of 1, 5, 10, 30 and 60 minutes; ``best`` marks the
    highest F1 (ties: higher threshold, then smaller window)."""
    labels = (
        latest_verdicts(verdicts)
        .filter(F.col("verdict").isNotNull())
        .select("source_ip", (F.col("verdict") == "malicious").alias("positive"))
    )
    peaks = None
    for minutes in TUNING_WINDOWS:
        p = rules.brute_force_peaks(events, minutes * MICROS_PER_MINUTE).select(
            "source_ip", F.lit(minutes).alias("window_minutes"), "window_count"
        )
        peaks = p if peaks is None else peaks.unionByName(p)
    labelled = peaks.join(labels, "source_ip", "inner").filter(F.col("window_count") >= 2)
    flagged = labelled.select(
        "window_minutes",
        "positive",
        F.explode(F.sequence(F.lit(2), F.least(F.col("window_count"), F.lit(MAX_THRESHOLD)).cast("int"))).alias(
            "threshold"
        ),
    )
    counts = flagged.groupBy("window_minutes", "threshold").agg(
        F.count_if(F.col("positive")).alias("tp"), F.count_if(~F.col("positive")).alias("fp")
    )
    positives = labels.agg(F.count_if(F.col("positive")).alias("_pos")).withColumn("_one", F.lit(1))
    windows = F.array(*[F.lit(m) for m in TUNING_WINDOWS])
    grid = spark.range(2, MAX_THRESHOLD + 1).select(
        F.col("id").cast("int").alias("threshold"),
        F.explode(windows).alias("window_minutes"),
        F.lit(1).alias("_one"),
    )
    scored = (
        grid.join(counts, ["window_minutes", "threshold"], "left")
        .join(F.broadcast(positives), "_one")
        .select(
            "threshold",
            "window_minutes",
            F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
            F.coalesce("fp", F.lit(0)).cast("long").alias("fp"),
            (F.col("_pos") - F.coalesce("tp", F.lit(0))).cast("long").alias("fn"),
        )
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = scored.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)).cast("double"))
    order = Window.orderBy(F.col("f1").desc(), F.col("threshold").desc(), F.col("window_minutes").asc())
    return scored.withColumn("best", F.row_number().over(order) == 1)


def tune_thresholds_from_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brute-force threshold and window that best separate analyst verdicts."""
    return tune_thresholds(load_events(spark, base_dir), read_verdicts(spark, base_dir), spark)
