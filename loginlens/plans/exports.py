"""Output projections and sinks for events and alerts.

Times are exported as ISO 8601 text in the offset the event was written in
(``+00:00`` for UTC, a six-digit fraction only when non-zero).  Writers never
delete an existing target: they fail if it exists unless ``mode`` says
otherwise, and the report job writes into a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.times import iso_text, iso_text_of

JSON_ALERT_FIELDS = [
    "rule_id",
    "title",
    "severity",
    "mitre_techniques",
    "source_ip",
    "hostnames",
    "username",
    "first_seen",
    "last_seen",
    "event_count",
    "unique_users",
    "description",
    "recommended_actions",
    "evidence",
]

CSV_ALERT_FIELDS = JSON_ALERT_FIELDS[:12]


def alerts_with_iso_times(alerts: DataFrame) -> DataFrame:
    """Alerts with ``first_seen``/``last_seen`` as ISO text in their members' offsets."""
    return alerts.withColumns(
        {
            "first_seen": iso_text_of(F.col("first_seen"), F.col("first_offset")),
            "last_seen": iso_text_of(F.col("last_seen"), F.col("last_offset")),
        }
    )


def alert_json_records(ranked: DataFrame) -> DataFrame:
    """All fourteen alert fields (arrays as arrays), plus ``alert_rank``."""
    return alerts_with_iso_times(ranked).select("alert_rank", *JSON_ALERT_FIELDS)


def write_alerts_json(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, one alert per line in rank order; null fields are written."""
    (
        alert_json_records(ranked)
        .orderBy("alert_rank")
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def _joined(col: str) -> Column:
    return F.array_join(F.col(col), ";")


def alert_csv_fields(ranked: DataFrame) -> DataFrame:
    """The twelve CSV fields as text: arrays joined by ``;``, null as empty."""
    iso = alerts_with_iso_times(ranked)
    return iso.select(
        "alert_rank",
        "rule_id",
        "title",
        "severity",
        _joined("mitre_techniques").alias("mitre_techniques"),
        "source_ip",
        _joined("hostnames").alias("hostnames"),
        F.coalesce(F.col("username"), F.lit("")).alias("username"),
        "first_seen",
        "last_seen",
        F.col("event_count").cast("string").alias("event_count"),
        _joined("unique_users").alias("unique_users"),
        "description",
    )


def write_alerts_csv(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header; fields with a comma, quote or line break are quoted
    and inner quotes doubled."""
    (
        alert_csv_fields(ranked)
        .orderBy("alert_rank")
        .drop("alert_rank")
        .write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def event_records(events: DataFrame) -> DataFrame:
    """Eight event fields with ISO time; ``raw`` left out; key kept alongside."""
    return events.select(
        "source_file",
        "line_number",
        iso_text(F.unix_micros("timestamp"), F.col("utc_offset_minutes")).alias("timestamp"),
        "hostname",
        "username",
        "source_ip",
        "source_port",
        "status",
        "auth_method",
    )


def write_events_json(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    event_records(events).write.mode(mode).option("ignoreNullFields", "false").json(path)


def triage_rows(ranked: DataFrame) -> DataFrame:
    """Compact analyst view: rule, upper-case severity, host or host count,
    source, user or ``-``, event count and title."""
    host = F.when(F.size("hostnames") == 1, F.col("hostnames")[0]).otherwise(
        F.concat(F.size("hostnames").cast("string"), F.lit(" hosts"))
    )
    return ranked.select(
        "alert_rank",
        "rule_id",
        F.upper("severity").alias("severity"),
        host.alias("host"),
        "source_ip",
        F.coalesce(F.col("username"), F.lit("-")).alias("user"),
        "event_count",
        "title",
    )


def rendered_lines(events: DataFrame) -> DataFrame:
    """Each event rendered back as the sshd line the ingestion job accepts:
    ``{time} {host} sshd[{line_number}]: {action} for {user} from {ip} port
    {port} ssh2``, the time in the event's own offset."""
    action = F.when(F.col("status") == "failure", F.lit("Failed password")).otherwise(
        F.concat(F.lit("Accepted "), F.col("auth_method"))
    )
    line = F.concat(
        iso_text(F.unix_micros("timestamp"), F.col("utc_offset_minutes")),
        F.lit(" "),
        F.col("hostname"),
        F.lit(" sshd["),
        F.col("line_number").cast("string"),
        F.lit("]: "),
        action,
        F.lit(" for "),
        F.col("username"),
        F.lit(" from "),
        F.col("source_ip"),
        F.lit(" port "),
        F.col("source_port").cast("string"),
        F.lit(" ssh2"),
    )
    return events.select("source_file", "line_number", line.alias("line"))
