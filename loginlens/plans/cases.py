"""Working alerts as cases, and what changed between two detection runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, PARAMETER_FIELDS, DetectionSettings
from loginlens.operators.events import prepare_events
from loginlens.plans import rules
from loginlens.plans.detection import load_events, ranked_alerts
from loginlens.plans.verdicts import alerts_with_verdicts, canonical_allowlist
from loginlens.session import materialize
from loginlens.sources.tables import read_allowlist, read_auth_events, read_verdicts

#: What to do about each finding.
NEXT_STEPS = {
    "benign_positive": "Record the approval and tune the alert.",
    "attempted_intrusion": "Block or rate-limit the source and keep watching the accounts.",
    "suspicious": "Ask the account's owner and review what ran after the login.",
    "confirmed_incident": "Contain the host, disable the account and keep all evidence.",
}

COMPARED = ["hostnames", "username", "first_seen", "last_seen", "event_count", "unique_users", "evidence"]


def covering_entries(alerts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """``alert_rank`` and the ``owner`` of an allow-list entry that names the alert's
    source and was in force during all of it."""
    entries = canonical_allowlist(allowlist).withColumnRenamed("allow_ip", "source_ip")
    in_force = (F.col("added_at") <= F.col("first_seen")) & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("last_seen")))
    return alerts.join(entries, "source_ip").filter(in_force).groupBy("alert_rank").agg(F.min("owner").alias("owner"))


def open_cases(
    events: DataFrame, allowlist: DataFrame, verdicts: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every ranked alert with what an analyst looks up first: approval, verdict, other
    hosts of the source, its later logins to the same accounts, the finding that
    follows and the next step, beside the alert's evidence and the thresholds used."""
    alerts = materialize(ranked_alerts(events, settings))
    hosts = events.groupBy("source_ip").agg(F.count_distinct("hostname").alias("_hosts"))
    users = alerts.select("alert_rank", "source_ip", "last_seen", F.explode("unique_users").alias("username"))
    successes = events.filter(~F.col("is_failure")).select("source_ip", "username", "timestamp")
    later = users.join(successes, ["source_ip", "username"]).filter("timestamp >= last_seen").groupBy("alert_rank").agg(F.count(F.lit(1)).alias("_later"))
    cases = (
        alerts_with_verdicts(alerts, verdicts)
        .join(hosts, "source_ip", "left")
        .join(later, "alert_rank", "left")
        .join(covering_entries(alerts, allowlist), "alert_rank", "left")
        # an alert's hosts are all hosts of its source
        .withColumns({"allowlisted": F.col("owner").isNotNull(), "other_hosts": F.col("_hosts") - F.size("hostnames"), "later_successes": F.coalesce("_later", F.lit(0)).cast("long")})
    )
    benign = F.col("allowlisted") | F.coalesce(F.col("verdict") == "benign", F.lit(False))
    finding = (
        F.when(benign, "benign_positive")
        .when(F.col("later_successes") == 0, "attempted_intrusion")
        .when(F.col("verdict") == "malicious", "confirmed_incident")
        .otherwise("suspicious")
    )
    steps = F.create_map(*[F.lit(x) for pair in NEXT_STEPS.items() for x in pair])
    return cases.withColumn("finding", finding).select(
        "alert_rank", "rule_id", "source_ip", "username", "allowlisted", "verdict", "other_hosts", "later_successes", "finding",
        "owner", steps[F.col("finding")].alias("next_step"), "hostnames", "first_seen", "last_seen", "event_count", "evidence",
        *[F.lit(getattr(settings, name)).alias(name) for name in PARAMETER_FIELDS],
    )


def investigate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the case table of all alerts and return its findings."""
    cases = materialize(open_cases(load_events(spark, base_dir), read_allowlist(spark, base_dir), read_verdicts(spark, base_dir)))
    return cases.select(*cases.columns[:9])


def changed_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Alerts that only one of two runs has, or that differ in some field.

    Alerts are the same by rule and source; logins after failures also by their host
    and account. ``changed_fields`` names what differs, in a fixed order.
    """
    by_login = F.col("rule_id") == rules.SUCCESS_AFTER_FAILURES
    key = ["rule_id", "source_ip", "_host", "_user"]

    def keyed(alerts: DataFrame, side: str) -> DataFrame:
        # an account may be named like nothing, so only its presence tells rules apart
        host, user = (F.when(by_login, x) for x in (F.col("hostnames")[0], F.col("username")))
        return alerts.select("rule_id", "source_ip", F.struct(host.alias("name")).alias("_host"), F.struct(user.alias("name")).alias("_user"), F.struct(*COMPARED).alias(side))

    both = keyed(old, "old").join(keyed(new, "new"), key, "full_outer")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    fields = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (
        both.withColumn("change", change)
        .withColumn("changed_fields", fields)
        .filter("change != 'changed' or size(changed_fields) > 0")
        .select(
            "change", "rule_id", "source_ip", F.col("_host.name").alias("hostname"), F.col("_user.name").alias("username"),
            "changed_fields", F.col("old.event_count").alias("old_event_count"), F.col("new.event_count").alias("new_event_count"),
        )
    )


def compare_alert_runs(
    spark: SparkSession,
    base_dir: str,
    received_before: dt.datetime = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc),
    tuned: DetectionSettings = DetectionSettings(brute_force_threshold=8, spray_user_threshold=6, spray_window_minutes=15),
) -> DataFrame:
    """What newer events and tuned thresholds change: default rules over the events
    received before an instant against ``tuned`` ones over all. Both alert tables stay."""
    events = materialize(prepare_events(read_auth_events(spark, base_dir, with_receipt=True)))
    earlier = events.filter(F.col("received_at").isNull() | (F.col("received_at") < F.lit(received_before)))
    return changed_alerts(materialize(rules.detect_all(earlier)), materialize(rules.detect_all(events, tuned)))
