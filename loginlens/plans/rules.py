"""The three detection rules, their annotation, union and ranking.

* ``SSH-BF-001`` brute force: per source, the busiest trailing window of
  failures, if it holds at least the threshold.
* ``SSH-PS-002`` password spray: per source, the trailing window with the
  most distinct usernames (then most failures), if it reaches the threshold.
* ``SSH-SAF-003`` success after failures: per (host, source, user) identity,
  the first success preceded by enough failures of that identity within the
  look-back window.

Scoring runs on narrow rows; the raw lines are fetched only for the winning
windows (late materialization).  All functions take prepared events
(see :func:`loginlens.operators.events.prepare_events`) and return lazy
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, DetectionSettings
from loginlens.functions.text import python_repr
from loginlens.operators.events import IDENTITY, SEQ, failures
from loginlens.operators.ordering import dense_positions
from loginlens.operators.windows import (
    lookback_count,
    peak_window,
    trailing_count,
    trailing_distinct_count,
    window_members,
)
from loginlens.session import materialize

BRUTE_FORCE = "SSH-BF-001"
PASSWORD_SPRAY = "SSH-PS-002"
SUCCESS_AFTER_FAILURES = "SSH-SAF-003"

EVIDENCE_LIMIT = 10

# Fixed text of each rule: title, severity, ATT&CK technique ids and the
# three recommended analyst actions, as the alerts report them.
RULE_TEXT = {
    BRUTE_FORCE: {
        "title": "Repeated SSH authentication failures",
        "severity": "high",
        "mitre_techniques": ["T1110", "T1110.001"],
        "recommended_actions": [
            "Validate whether the source address is expected.",
            "Review the targeted accounts and adjacent authentication events.",
            "Block or rate-limit the source if the activity is unauthorized.",
        ],
    },
    PASSWORD_SPRAY: {
        "title": "Possible SSH password spraying",
        "severity": "high",
        "mitre_techniques": ["T1110.003"],
        "recommended_actions": [
            "Confirm whether the source is an approved scanner or jump host.",
            "Check the targeted accounts for later successful authentication.",
            "Review MFA, lockout, and source-blocking controls.",
        ],
    },
    SUCCESS_AFTER_FAILURES: {
        "title": "Successful SSH login after repeated failures",
        "severity": "critical",
        "mitre_techniques": ["T1110", "T1078"],
        "recommended_actions": [
            "Contact the account owner and validate the successful login.",
            "Review the resulting session, commands, and privilege changes.",
            "Contain the source and reset credentials if the login is unauthorized.",
        ],
    },
}

# Severity order used for ranking, most urgent first.
SEVERITY_ORDER = ["critical", "high", "medium", "low"]

ALERT_COLUMNS = [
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

# Columns kept beside the alert fields: the written offsets of the first and
# last member (for ISO export) and the generation-order tie key.
ALERT_EXTRA = ["first_offset", "last_offset", "tie_t", "tie_file", "tie_line"]

HIT_COLUMNS = [
    "rule_id",
    "source_ip",
    "hostnames",
    "username",
    "first_seen",
    "last_seen",
    "event_count",
    "unique_users",
    "evidence",
    "window_minutes",
    "score",
    *ALERT_EXTRA,
]

_NARROW = ["source_ip", "t", "username", *SEQ]
_MEMBER = ["source_ip", "t", "username", "hostname", "utc_offset_minutes", *SEQ]


# ---------------------------------------------------------------- source rules


def failures_by_source(events: DataFrame) -> DataFrame:
    """Per source with failures: count, first failure seq, first/last time."""
    return (
        failures(events)
        .groupBy("source_ip")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min(F.struct(*SEQ)).alias("_first"),
            F.min("t").alias("_t0"),
            F.max("t").alias("_t1"),
        )
        .select(
            "source_ip",
            "failures",
            F.col("_first.source_file").alias("first_failure_seq_file"),
            F.col("_first.line_number").alias("first_failure_seq_line"),
            F.timestamp_micros("_t0").alias("first_failure"),
            F.timestamp_micros("_t1").alias("last_failure"),
        )
    )


def sliding_failure_counts(events: DataFrame, window_us: int) -> DataFrame:
    """Every failure with the count of its source's failures in ``[t-W, t]``."""
    return trailing_count(failures(events).select(*_NARROW), ["source_ip"], window_us)


def sliding_distinct_users(events: DataFrame, window_us: int) -> DataFrame:
    """Every failure with its source's distinct usernames and failures in ``[t-W, t]``."""
    return trailing_distinct_count(
        failures(events).select(*_NARROW),
        ["source_ip"],
        "username",
        window_us,
        distinct_out="distinct_users",
    )


def scored_instants(events: DataFrame, window_us: int, spray: bool = False) -> DataFrame:
    """Failures of each source per instant (for spraying also per account), with their
    trailing-window scores and the seq of the first of them.

    All failures of one instant have the same window. Counting them before the shuffle
    keeps a burst within one second a single row, however many failures it has.
    """
    by = ["source_ip", "t", "username"] if spray else ["source_ip", "t"]
    instants = failures(events).groupBy(*by).agg(F.count(F.lit(1)).alias("_failures"), F.min(F.struct(*SEQ)).alias("_first_seq"))
    if spray:
        return trailing_distinct_count(instants, ["source_ip"], "username", window_us, distinct_out="distinct_users", weight="_failures")
    return trailing_count(instants, ["source_ip"], window_us, weight="_failures")


def _peaks(scored: DataFrame, score_cols: list[str]) -> DataFrame:
    peaks = peak_window(scored, ["source_ip"], score_cols, extra_aggs=[F.min("_first_seq").alias("_first_seq")])
    return peaks.withColumns({"tie_file": F.col("_first_seq.source_file"), "tie_line": F.col("_first_seq.line_number")}).drop("_first_seq")


def brute_force_peaks(events: DataFrame, window_us: int) -> DataFrame:
    """Per source: ``window_end`` (micros) and ``window_count`` of its busiest window,
    and the seq of its first failure (``tie_file``, ``tie_line``)."""
    return _peaks(scored_instants(events, window_us), ["window_count"])


def spray_peaks(events: DataFrame, window_us: int) -> DataFrame:
    """Per source: the window with most distinct users, then most failures, and the
    seq of its first failure."""
    return _peaks(scored_instants(events, window_us, spray=True), ["distinct_users", "window_count"])


def peak_members(events: DataFrame, peaks: DataFrame, window_us: int) -> DataFrame:
    """The failures inside each source's chosen window, without their raw text."""
    return window_members(peaks.select("source_ip", "window_end"), failures(events).select(*_MEMBER), ["source_ip"], window_us)


def evidence_lines(members: DataFrame, events: DataFrame, keys: list[str], k: int = EVIDENCE_LIMIT) -> DataFrame:
    """The raw text of each group's first ``k`` members in ``(t, seq)`` order.

    Members are narrow rows; only the chosen ``k`` per group are joined back
    to the events for their text (adaptive execution broadcasts them when
    they are few, so the events are scanned without a shuffle).
    """
    spec = Window.partitionBy(*keys).orderBy("t", *SEQ)
    top = members.withColumn("_rn", F.row_number().over(spec)).filter(F.col("_rn") <= k)
    with_raw = top.select(*keys, *SEQ, "_rn").join(events.select(*SEQ, "raw"), SEQ)
    return with_raw.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", "raw"))), lambda s: s["raw"]
        ).alias("evidence")
    )


def member_summary(members: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Count, first/last member (time and offset), sorted distinct users and
    hosts, the single user if there is one, and the first ten raw lines, whose
    text alone is fetched from ``events``."""
    first = F.min(F.struct("t", *SEQ, "utc_offset_minutes"))
    last = F.max(F.struct("t", *SEQ, "utc_offset_minutes"))
    summary = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        first.alias("_first"),
        last.alias("_last"),
        F.array_sort(F.collect_set("username")).alias("unique_users"),
        F.array_sort(F.collect_set("hostname")).alias("hostnames"),
    )
    return summary.join(evidence_lines(members, events, keys), on=keys, how="inner").select(
        *keys,
        "event_count",
        F.timestamp_micros("_first.t").alias("first_seen"),
        F.timestamp_micros("_last.t").alias("last_seen"),
        F.col("_first.utc_offset_minutes").alias("first_offset"),
        F.col("_last.utc_offset_minutes").alias("last_offset"),
        "unique_users",
        "hostnames",
        F.when(F.size("unique_users") == 1, F.col("unique_users")[0]).alias("username"),
        "evidence",
    )


def source_hits(events: DataFrame, peaks: DataFrame, window_us: int, rule_id: str, minutes: int, score: Column) -> DataFrame:
    """Alert rows for chosen peaks (``source_ip, window_end, tie_file, tie_line``)."""
    summary = member_summary(peak_members(events, peaks, window_us), events, ["source_ip"])
    username = F.col("username") if rule_id == BRUTE_FORCE else F.lit(None).cast("string")
    return peaks.select("source_ip", "tie_file", "tie_line").join(summary, "source_ip").select(
        F.lit(rule_id).alias("rule_id"),
        "source_ip",
        "hostnames",
        username.alias("username"),
        "first_seen",
        "last_seen",
        "event_count",
        "unique_users",
        "evidence",
        F.lit(minutes).alias("window_minutes"),
        score.alias("score"),
        "first_offset",
        "last_offset",
        F.lit(None).cast("long").alias("tie_t"),
        "tie_file",
        "tie_line",
    )


def brute_force_hits(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw SSH-BF-001 hits (before annotation)."""
    w = settings.brute_force_window_us
    peaks = brute_force_peaks(events, w).filter(F.col("window_count") >= settings.brute_force_threshold)
    return source_hits(events, peaks, w, BRUTE_FORCE, settings.brute_force_window_minutes, F.col("event_count"))


def password_spray_hits(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw SSH-PS-002 hits (before annotation)."""
    w = settings.spray_window_us
    peaks = spray_peaks(events, w).filter(F.col("distinct_users") >= settings.spray_user_threshold)
    return source_hits(events, peaks, w, PASSWORD_SPRAY, settings.spray_window_minutes, F.size("unique_users"))


# --------------------------------------------------------------- identity rule


def counted_events(events: DataFrame, window_us: int) -> DataFrame:
    """Every event with ``recent_failures``: its identity's failures earlier
    in ``(t, seq)`` order and at most ``W`` before it.  The result stays
    partitioned by ``(identity, _bucket)``."""
    narrow = events.select(*IDENTITY, "t", *SEQ, "utc_offset_minutes", "is_failure")
    return lookback_count(
        narrow, IDENTITY, window_us, counted="is_failure", out="recent_failures", order_cols=SEQ,
        keep_bucket=True,
    )


def lookback_failures(events: DataFrame, window_us: int) -> DataFrame:
    """Every success with its identity's recent failures (``recent_failures``)."""
    counted = counted_events(events, window_us)
    return counted.filter(~F.col("is_failure")).drop("is_failure", "_bucket")


def _first_qualifying(counted: DataFrame, threshold: int) -> DataFrame:
    qualifying = counted.filter(~F.col("is_failure") & (F.col("recent_failures") >= threshold))
    best = qualifying.groupBy(*IDENTITY).agg(
        F.min(F.struct("t", *SEQ, "recent_failures", "utc_offset_minutes")).alias("_s")
    )
    return best.select(
        *IDENTITY,
        F.col("_s.t").alias("s_t"),
        F.col("_s.source_file").alias("s_file"),
        F.col("_s.line_number").alias("s_line"),
        F.col("_s.recent_failures").alias("recent_failures"),
        F.col("_s.utc_offset_minutes").alias("s_offset"),
    )


def first_qualifying_success(events: DataFrame, window_us: int, threshold: int) -> DataFrame:
    """Per identity, its first success (in ``(t, seq)`` order) with at least
    ``threshold`` recent failures; later successes never alert."""
    return _first_qualifying(counted_events(events, window_us), threshold)


def _success_member_filter(joined: DataFrame) -> DataFrame:
    before = (F.col("t") < F.col("s_t")) | (
        (F.col("t") == F.col("s_t"))
        & (
            (F.col("source_file") < F.col("s_file"))
            | ((F.col("source_file") == F.col("s_file")) & (F.col("line_number") < F.col("s_line")))
        )
    )
    itself = (F.col("source_file") == F.col("s_file")) & (F.col("line_number") == F.col("s_line"))
    return joined.filter((F.col("is_failure") & before) | itself)


def success_members(
    events: DataFrame, matches: DataFrame, window_us: int, counted: DataFrame | None = None
) -> DataFrame:
    """The recent failures of each alerting success, then the success itself.

    With ``counted`` (the bucketed output of :func:`counted_events`) the
    members come from it without shuffling the events again; otherwise
    from ``events``.
    """
    if counted is not None:
        rows = counted.select(*IDENTITY, "t", *SEQ, "utc_offset_minutes", "is_failure", "_bucket")
    else:
        rows = events.select(*IDENTITY, "t", *SEQ, "raw", "utc_offset_minutes", "is_failure")
    joined = window_members(matches, rows, IDENTITY, window_us, end_col="s_t")
    return _success_member_filter(joined)


def success_after_failures_hits(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Raw SSH-SAF-003 hits (before annotation)."""
    w = settings.success_window_us
    counted = counted_events(events, w)
    matches = _first_qualifying(counted, settings.success_failure_threshold)
    return success_hits_for(events, matches, settings, counted=counted)


def success_hits_for(
    events: DataFrame, matches: DataFrame, settings: DetectionSettings, counted: DataFrame | None = None
) -> DataFrame:
    """SSH-SAF-003 hits for chosen successes (one row per identity with
    ``s_t, s_file, s_line, recent_failures, s_offset``)."""
    w = settings.success_window_us
    members = success_members(events, matches, w, counted)
    first = F.min(F.struct("t", *SEQ, "utc_offset_minutes"))
    summary = members.groupBy(*IDENTITY).agg(first.alias("_first"))
    evidence = evidence_lines(members, events, IDENTITY)
    return (
        matches.join(summary, IDENTITY)
        .join(evidence, IDENTITY)
        .select(
            F.lit(SUCCESS_AFTER_FAILURES).alias("rule_id"),
            "source_ip",
            F.array("hostname").alias("hostnames"),
            "username",
            F.timestamp_micros("_first.t").alias("first_seen"),
            F.timestamp_micros("s_t").alias("last_seen"),
            (F.col("recent_failures") + 1).alias("event_count"),
            F.array("username").alias("unique_users"),
            "evidence",
            F.lit(settings.success_window_minutes).alias("window_minutes"),
            F.col("recent_failures").alias("score"),
            F.col("_first.utc_offset_minutes").alias("first_offset"),
            F.col("s_offset").alias("last_offset"),
            F.col("s_t").alias("tie_t"),
            F.col("s_file").alias("tie_file"),
            F.col("s_line").alias("tie_line"),
        )
    )


# ------------------------------------------------------------ annotate & union


def _by_rule(field: str) -> Column:
    expr = None
    for rule_id, text in RULE_TEXT.items():
        value = text[field]
        lit = F.array(*[F.lit(v) for v in value]) if isinstance(value, list) else F.lit(value)
        cond = F.col("rule_id") == rule_id
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr


def describe(rule_id: Column | None = None) -> Column:
    """The alert sentence; ``m`` is the configured window, not the observed span."""
    rid = F.col("rule_id") if rule_id is None else rule_id
    m = F.col("window_minutes").cast("string")
    ip = F.col("source_ip")
    return (
        F.when(
            rid == BRUTE_FORCE,
            F.concat(F.col("score").cast("string"), F.lit(" failed SSH logins from "), ip,
                     F.lit(" occurred within "), m, F.lit(" minutes.")),
        )
        .when(
            rid == PASSWORD_SPRAY,
            F.concat(ip, F.lit(" failed authentication against "), F.col("score").cast("string"),
                     F.lit(" distinct accounts within "), m, F.lit(" minutes.")),
        )
        .when(
            rid == SUCCESS_AFTER_FAILURES,
            F.concat(F.lit("User "), python_repr(F.col("username")), F.lit(" successfully authenticated from "),
                     ip, F.lit(" after "), F.col("score").cast("string"), F.lit(" failures within "), m,
                     F.lit(" minutes. This is a correlation signal, not proof of compromise.")),
        )
    )


def annotate_alerts(hits: DataFrame) -> DataFrame:
    """Add title, severity, technique ids, description and actions to hits."""
    return hits.select(
        "rule_id",
        _by_rule("title").alias("title"),
        _by_rule("severity").alias("severity"),
        _by_rule("mitre_techniques").alias("mitre_techniques"),
        "source_ip",
        "hostnames",
        "username",
        "first_seen",
        "last_seen",
        "event_count",
        "unique_users",
        describe().alias("description"),
        _by_rule("recommended_actions").alias("recommended_actions"),
        "evidence",
        *ALERT_EXTRA,
    )


def detect_all(events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All three rules over prepared events, annotated; no rule suppresses another."""
    hits = (
        brute_force_hits(events, settings)
        .unionByName(password_spray_hits(events, settings))
        .unionByName(success_after_failures_hits(events, settings))
    )
    return annotate_alerts(hits)


def severity_rank(severity: Column) -> Column:
    expr = F.lit(len(SEVERITY_ORDER))
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(severity == name, F.lit(i)).otherwise(expr)
    return expr


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Number alerts from 1 by severity, first_seen, rule_id, then generation
    order (a source's first failure for the source rules, the success's
    ``(t, seq)`` for success-after-failures).

    The numbering is computed without gathering all alerts in one task:
    positions are counted per severity and hour, offset by the sizes of the
    earlier groups. The alerts are stored first, since counting and numbering
    both read them.
    """
    keyed = materialize(alerts).withColumn("_sev", severity_rank(F.col("severity"))).withColumn(
        "_fs", F.unix_micros("first_seen")
    )
    return dense_positions(
        keyed,
        order_cols=["_sev", "_fs", "rule_id", "tie_t", "tie_file", "tie_line"],
        coarse_cols=["_sev", F.floor(F.col("_fs") / F.lit(3_600_000_000)).alias("_hour")],
        out="alert_rank",
    ).drop("_sev", "_fs")
