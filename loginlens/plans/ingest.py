"""Ingestion: raw sshd log lines to typed login events.

One pass over the lines classifies every line.  Empty lines (after removing
the CR/LF terminators) are read but neither parsed nor skipped; every other
line either yields one event or is skipped with the first reason it failed:

``not_sshd``            the line is not ``time host sshd[pid]: message``
``unsupported_message`` the message is not one of the three login forms
``bad_address``         the address is not a valid IPv4/IPv6 address
``bad_time``            the time is not a real instant
``bad_port``            the port is outside 1..65535

Nothing raises on a bad line.  The classified lines feed the events table,
the quarantine table and the counts, so callers persist or write them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loginlens.functions.ip import add_canonical_ip
from loginlens.functions.sshd import (
    TIME_TOKEN,
    add_event_time,
    split_grammar,
    strip_terminators,
)
from loginlens.operators.fence import fence
from loginlens.session import materialize

EVENT_COLUMNS = [
    "source_file",
    "line_number",
    "timestamp",
    "utc_offset_minutes",
    "hostname",
    "username",
    "source_ip",
    "source_port",
    "status",
    "auth_method",
    "raw",
]

PARSED = "parsed"
EMPTY = "empty"


def file_years(manifest: DataFrame, default_year: int | None = None) -> DataFrame:
    """Year for year-less syslog times per file: the ``assumed_year`` of the
    file's latest manifest row, else ``default_year`` (the current UTC year
    when not given)."""
    year = default_year or dt.datetime.now(dt.timezone.utc).year
    return manifest.groupBy("source_file").agg(
        F.coalesce(F.max_by("assumed_year", "received_at"), F.lit(year)).cast("int").alias("_year")
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_number, line`` for every line not empty after
    removing trailing CR/LF (white-space-only lines stay)."""
    return lines.select(
        "source_file", "line_number", strip_terminators(F.col("raw")).alias("line")
    ).filter(F.length("line") > 0)


def sshd_records(lines: DataFrame) -> DataFrame:
    """Lines written by sshd, split into ``time_text``, ``hostname``, ``message``."""
    stripped = lines.select("source_file", "line_number", strip_terminators(F.col("raw")).alias("line"))
    stripped = stripped.filter(F.col("line").contains("sshd"))
    # fenced, as the filter would otherwise match the pattern again
    rec = fence(stripped.withColumn("_rec", split_grammar(F.col("line"), "record", 3)), ["_rec"])
    return rec.filter(F.col("_rec").isNotNull()).select(
        "source_file",
        "line_number",
        F.col("_rec")[0].alias("time_text"),
        F.col("_rec")[1].alias("hostname"),
        F.col("_rec")[2].alias("message"),
    )


def auth_attempts(lines: DataFrame) -> DataFrame:
    """sshd login messages split into action, username, address and port text."""
    messages = sshd_records(lines).filter(F.col("message").contains(" port "))
    att = fence(messages.withColumn("_att", split_grammar(F.col("message"), "attempt", 4)), ["_att"])
    return att.filter(F.col("_att").isNotNull()).select(
        "source_file",
        "line_number",
        F.col("_att")[0].alias("action"),
        F.col("_att")[1].alias("username"),
        F.col("_att")[2].alias("ip_text"),
        F.col("_att")[3].alias("port_text"),
    )


def sudo_commands(lines: DataFrame, manifest: DataFrame | None = None, default_year: int | None = None) -> DataFrame:
    """``source_file, line_number, hostname, username, t, command`` of every line in
    which sudo notes a command. Lines with impossible times are left out."""
    year = default_year or dt.datetime.now(dt.timezone.utc).year
    x = lines.select("source_file", "line_number", strip_terminators(F.col("raw")).alias("line"))
    x = x.filter(F.col("line").contains("COMMAND=")).withColumn("_run", split_grammar(F.col("line"), "sudo", 4))
    x = x.filter(F.col("_run").isNotNull()).withColumns(
        {"_time_text": F.col("_run")[0], "hostname": F.col("_run")[1], "username": F.col("_run")[2], "command": F.col("_run")[3]}
    )
    if manifest is not None:
        x = x.join(file_years(manifest, year), "source_file", "left")
    else:
        x = x.withColumn("_year", F.lit(None).cast("int"))
    x = add_event_time(x.withColumn("_year", F.coalesce("_year", F.lit(year))), "_time_text", "_year", "t", "_offset")
    return fence(x.select("source_file", "line_number", "hostname", "username", "t", "command"), ["t"]).filter("t is not null")


def port_value(port_text) -> F.Column:
    """Decimal value of a digit string when it is 1..65535, else null; any
    length is handled without overflow."""
    digits = F.regexp_replace(port_text, r"^0+(?=[0-9])", "")
    value = F.when(F.length(digits) <= 5, digits.try_cast("int"))
    return F.when(value.between(1, 65535), value)


def outcome(action) -> F.Column:
    return F.when(action == "Failed password", F.lit("failure")).otherwise(F.lit("success"))


def auth_method(action) -> F.Column:
    return F.substring_index(action, " ", -1)


def classify_lines(
    lines: DataFrame, manifest: DataFrame | None = None, default_year: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Every input line with its parse outcome.

    Columns: the event columns (null unless parsed), ``line`` (the stripped
    text), ``line_status`` (``parsed``, ``empty`` or a skip reason), ``t``
    (epoch microseconds) and ``unknown_user`` (sshd knew no such account).  ``raw`` of an event is its stripped line.

    ``partitions`` deals the lines out anew before they are parsed, for tables
    stored in fewer row groups than there are cores.
    """
    lines = lines.repartition(partitions) if partitions else lines
    year = default_year or dt.datetime.now(dt.timezone.utc).year
    x = lines.select("source_file", "line_number", strip_terminators(F.col("raw")).alias("line"))
    if manifest is not None:
        x = x.join(file_years(manifest, year), "source_file", "left")
        x = x.withColumn("_year", F.coalesce(F.col("_year"), F.lit(year)))
    else:
        x = x.withColumn("_year", F.lit(year))

    line = F.col("line")
    x = x.withColumn("_rec", split_grammar(line, "record", 3))
    rec = F.col("_rec")
    x = x.withColumns(
        {
            "_is_sshd": rec.isNotNull(),
            "_time_text": rec[0],
            "hostname": rec[1],
            "_message": rec[2],
        }
    )
    sshd = F.col("_is_sshd")
    x = x.withColumn("_att", split_grammar(F.col("_message"), "attempt", 4))
    att = F.col("_att")
    x = x.withColumns(
        {
            "_is_auth": att.isNotNull(),
            "_action": att[0],
            "username": att[1],
            "_ip_text": att[2],
            "_port_text": att[3],
        }
    )
    auth = F.col("_is_auth")
    x = add_canonical_ip(x, "_ip_text", "source_ip")
    # most lines are no login attempts, and their times aren't needed
    x = x.withColumn("_time_text", F.when(auth, F.col("_time_text")))
    x = add_event_time(x, "_time_text", "_year", t_out="t", offset_out="utc_offset_minutes")
    x = x.withColumn("source_port", port_value(F.col("_port_text")))
    status = (
        F.when(F.length(line) == 0, F.lit(EMPTY))
        .when(~sshd, F.lit("not_sshd"))
        .when(~auth, F.lit("unsupported_message"))
        .when(F.col("source_ip").isNull(), F.lit("bad_address"))
        .when(F.col("t").isNull(), F.lit("bad_time"))
        .when(F.col("source_port").isNull(), F.lit("bad_port"))
        .otherwise(F.lit(PARSED))
    )
    x = x.withColumn("line_status", status)
    ok = F.col("line_status") == PARSED
    derived = {
        "timestamp": F.when(ok, F.timestamp_micros("t")),
        "utc_offset_minutes": F.when(ok, F.col("utc_offset_minutes")),
        "hostname": F.when(ok, F.col("hostname")),
        "username": F.when(ok, F.col("username")),
        "source_ip": F.when(ok, F.col("source_ip")),
        "source_port": F.when(ok, F.col("source_port")),
        "status": F.when(ok, outcome(F.col("_action"))),
        "auth_method": F.when(ok, auth_method(F.col("_action"))),
        "raw": F.when(ok, line),
        "line_status": F.col("line_status"),
        "t": F.when(ok, F.col("t")),
        "unknown_user": F.when(ok, F.col("_message").startswith(F.concat("_action", F.lit(" for invalid user ")))),
    }
    out = x.select("source_file", "line_number", "line", *[e.alias(n) for n, e in derived.items()])
    out = fence(out, list(derived))
    return out.select(*EVENT_COLUMNS, "line", "line_status", "t", "unknown_user")


def events_of(classified: DataFrame) -> DataFrame:
    """The parsed events of classified lines, in the event schema."""
    return classified.filter(F.col("line_status") == PARSED).select(*EVENT_COLUMNS)


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Non-empty lines that yield no event, with the first failing check."""
    return classified.filter(~F.col("line_status").isin(PARSED, EMPTY)).select(
        "source_file", "line_number", F.col("line").alias("raw"), F.col("line_status").alias("reason")
    )


def write_events(classified: DataFrame, root: str) -> DataFrame:
    """Write the parsed events to ``root/events`` and return them read back. The lines
    are counted on the way, for the one row of ``root/counts``."""
    spark, seen = classified.sparkSession, Observation()
    events = events_of(classified.observe(seen, *line_counts()))
    events.write.parquet(f"{root}/events")
    counts = {name: seen.get[name] for name in ("total_lines", "parsed_events", "skipped_lines", "empty_lines")}
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts)).write.parquet(f"{root}/counts")
    return spark.read.schema(events.schema).parquet(f"{root}/events")


def write_quarantine(classified: DataFrame, root: str) -> DataFrame:
    """Write the events and, beside them, the rejected lines to ``root/quarantine``;
    returns the latter read back."""
    classified = materialize(classified)
    write_events(classified, root)
    rejected = quarantine_of(classified)
    rejected.write.parquet(f"{root}/quarantine")
    return classified.sparkSession.read.schema(rejected.schema).parquet(f"{root}/quarantine")


def line_counts() -> list[Column]:
    """Lines read, parsed, skipped and empty, as aggregates of classified lines."""
    status = F.col("line_status")
    return [
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(status == PARSED).alias("parsed_events"),
        F.count_if(~status.isin(PARSED, EMPTY)).alias("skipped_lines"),
        F.count_if(status == EMPTY).alias("empty_lines"),
    ]


def stats_of(classified: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Lines read, parsed, skipped and empty (optionally per ``by``)."""
    aggs = line_counts()
    if by:
        aggs += [F.timestamp_micros(F.min("t")).alias("first_event"), F.timestamp_micros(F.max("t")).alias("last_event")]
        return classified.groupBy(*by).agg(*aggs)
    return classified.agg(*aggs)


def time_tokens(lines: DataFrame, manifest: DataFrame | None, default_year: int | None = None) -> DataFrame:
    """Each non-empty line that starts with a time token: the token, its
    instant (null when impossible) and written offset."""
    year = default_year or dt.datetime.now(dt.timezone.utc).year
    x = lines.select("source_file", "line_number", strip_terminators(F.col("raw")).alias("line"))
    x = x.filter(F.col("line").rlike(TIME_TOKEN)).withColumn(
        "time_text", F.regexp_extract("line", TIME_TOKEN, 1)
    )
    if manifest is not None:
        x = x.join(file_years(manifest, year), "source_file", "left")
        x = x.withColumn("_year", F.coalesce(F.col("_year"), F.lit(year)))
    else:
        x = x.withColumn("_year", F.lit(year))
    x = add_event_time(x, "time_text", "_year", t_out="_t", offset_out="utc_offset_minutes")
    return x.select(
        "source_file",
        "line_number",
        "time_text",
        F.timestamp_micros("_t").alias("event_time"),
        F.when(F.col("_t").isNotNull(), F.col("utc_offset_minutes")).alias("utc_offset_minutes"),
    )
