"""A persistent alert table kept current as event batches arrive.

``AlertStore.merge(batch, batch_id)`` adds a batch of events and upserts the
alerts it changes, so that after any sequence of batches the current alerts
equal the three rules over all events seen, whatever the split or order.

Why recomputing a little is enough:

* Source rules (brute force, spray): adding events only raises window
  scores, and only windows ending within ``W`` after a new event change.
  The new peak of a source is therefore the better of its stored peak and
  the best window ending at or after its earliest new event; those windows
  are complete within ``[first new - W, last new + W]``.  Sources whose
  peak stays below the threshold need no stored state.
* Success after failures: successes never reset failures, so a qualifying
  success keeps qualifying.  The first qualifying success of an identity is
  the earlier of the stored one and the first qualifying success at or
  after the identity's earliest new event.

Layout under ``root``: ``events/batch=<id>/day=<d>/`` (deduplicated events,
pruned by day) and ``alerts/batch=<id>/`` (upserted alert rows; the current
table is the latest batch per key).  Events are written before alerts, and
both writes are skipped when already committed, so replaying a batch after
a crash neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import DEFAULT_SETTINGS, DetectionSettings
from loginlens.operators.events import IDENTITY, SEQ, is_failure, with_instant
from loginlens.operators.spread import join_spread
from loginlens.operators.windows import (
    lookback_count,
    peak_window,
    trailing_count,
    trailing_distinct_count,
)
from loginlens.plans import rules
from loginlens.sources.tables import EVENT_COLUMNS
from loginlens.streaming import storage

DAY_US = 86_400_000_000

# Among how many files a batch's events of one day are dealt, however many tasks there are.
FILES_A_DAY = 8

EVENT_SCHEMA = (
    "source_file string, line_number long, timestamp timestamp, utc_offset_minutes int, "
    "hostname string, username string, source_ip string, source_port int, status string, "
    "auth_method string, raw string, day date"
)

ALERT_SCHEMA = (
    "rule_id string, source_ip string, hostnames array<string>, username string, "
    "first_seen timestamp, last_seen timestamp, event_count long, unique_users array<string>, "
    "evidence array<string>, window_minutes int, score long, first_offset int, last_offset int, "
    "tie_t long, tie_file string, tie_line long, peak_end long, peak_score1 long, peak_score2 long"
)

FIRSTS_SCHEMA = "source_ip string, tie_file string, tie_line long"

# Source rules keep one alert per (rule_id, source_ip); success after
# failures one per (rule_id, hostnames, source_ip, username).


def _day(t):
    return F.date_from_unix_date(F.floor(t / F.lit(DAY_US)).cast("int"))


class AlertStore:
    """Incrementally maintained alerts of the three rules."""

    def __init__(self, spark: SparkSession, root: str, settings: DetectionSettings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.events_root = os.path.join(root, "events")
        self.alerts_root = os.path.join(root, "alerts")
        self.firsts_root = os.path.join(root, "first_failures")

    # ------------------------------------------------------------- reading

    def stored_events(self) -> DataFrame:
        ev = storage.read_batches(self.spark, self.events_root, EVENT_SCHEMA)
        return ev

    def alert_rows(self) -> DataFrame:
        return storage.read_batches(self.spark, self.alerts_root, ALERT_SCHEMA)

    def current_alerts(self) -> DataFrame:
        """The alert table: the latest upserted row of each alert key."""
        rows = self.alert_rows()
        per_identity = F.col("rule_id") == rules.SUCCESS_AFTER_FAILURES
        key = [
            F.col("rule_id").alias("_k1"),
            F.col("source_ip").alias("_k2"),
            F.when(per_identity, F.col("hostnames")).alias("_k3"),
            F.when(per_identity, F.col("username")).alias("_k4"),
        ]
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), "batch").alias("_r"))
        return latest.select("_r.*").drop("batch")

    def annotated_alerts(self) -> DataFrame:
        return rules.annotate_alerts(self.current_alerts())

    # ------------------------------------------------------------- merging

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of events (the event schema) and upsert its alerts."""
        if storage.is_committed(self.spark, self.alerts_root, batch_id):
            return
        stored = self.stored_events()
        others = stored.filter(F.col("batch") != batch_id)
        incoming = with_instant(batch.select(*EVENT_COLUMNS).dropDuplicates(SEQ)).withColumn("day", _day(F.col("t")))
        days = [r.day for r in incoming.select("day").distinct().collect()]
        known = others.filter(F.col("day").isin(days)).select(*SEQ) if days else None
        new = incoming if known is None else incoming.join(known, SEQ, "left_anti")
        # every later merge reads these files several times, so there should be few
        new = new.drop("t").repartition("day", F.pmod(F.xxhash64(*SEQ), F.lit(FILES_A_DAY)))
        storage.write_batch(new, self.events_root, batch_id, partition_by=["day"])

        new_events = self._prepared(
            storage.read_batches(self.spark, self.events_root, EVENT_SCHEMA).filter(F.col("batch") == batch_id)
        )
        bounds = new_events.agg(F.min("t"), F.max("t")).first()
        if bounds[0] is None:
            storage.write_batch(self.spark.createDataFrame([], ALERT_SCHEMA), self.alerts_root, batch_id)
            return
        firsts = new_events.filter(F.col("is_failure")).groupBy("source_ip").agg(
            F.min(F.struct(*SEQ)).alias("_f")
        ).select("source_ip", F.col("_f.source_file").alias("tie_file"), F.col("_f.line_number").alias("tie_line"))
        storage.write_batch(firsts, self.firsts_root, batch_id)

        # Only windows within the longest window of the new events can change.
        span = max(self.settings.brute_force_window_us, self.settings.spray_window_us,
                   self.settings.success_window_us)
        lo = dt.date(1970, 1, 1) + dt.timedelta(days=(bounds[0] - span) // DAY_US)
        hi = dt.date(1970, 1, 1) + dt.timedelta(days=(bounds[1] + span) // DAY_US)
        recent = self._prepared(self.stored_events().filter(F.col("day").between(lo, hi)))
        updates = self._updates(new_events, recent)
        storage.write_batch(updates.select(*[c.split()[0] for c in ALERT_SCHEMA.split(", ")]), self.alerts_root, batch_id)

    def first_failures(self) -> DataFrame:
        """Each source's first failure in input order, over all batches."""
        rows = storage.read_batches(self.spark, self.firsts_root, FIRSTS_SCHEMA)
        return rows.groupBy("source_ip").agg(F.min(F.struct("tie_file", "tie_line")).alias("_f")).select(
            "source_ip", "_f.tie_file", "_f.tie_line"
        )

    def _prepared(self, events: DataFrame) -> DataFrame:
        return with_instant(events).withColumn("is_failure", is_failure())

    def _hull(self, new: DataFrame, keys: list[str], window_us: int) -> DataFrame:
        return new.groupBy(*keys).agg(
            F.min("t").alias("_first_new"), F.max("t").alias("_last_new")
        ).withColumns(
            {"_from": F.col("_first_new") - F.lit(window_us), "_to": F.col("_last_new") + F.lit(window_us)}
        )

    def _context(self, rows: DataFrame, hull: DataFrame, keys: list[str]) -> DataFrame:
        return join_spread(rows, hull, keys, SEQ).filter((F.col("t") >= F.col("_from")) & (F.col("t") <= F.col("_to")))

    def _updates(self, new: DataFrame, events: DataFrame) -> DataFrame:
        """Alert rows changed by the ``new`` events; ``events`` are all stored
        events in the days those changes can reach."""
        s = self.settings
        current = self.current_alerts()
        out = [
            self._source_rule(new, events, current, rules.BRUTE_FORCE, s.brute_force_window_us,
                              s.brute_force_window_minutes, s.brute_force_threshold),
            self._source_rule(new, events, current, rules.PASSWORD_SPRAY, s.spray_window_us,
                              s.spray_window_minutes, s.spray_user_threshold),
            self._identity_rule(new, events, current),
        ]
        return out[0].unionByName(out[1]).unionByName(out[2])

    def _source_rule(
        self, new, events, current, rule_id: str, window_us: int, minutes: int, threshold: int
    ) -> DataFrame:
        fails = events.filter(F.col("is_failure"))
        new_fails = new.filter(F.col("is_failure"))
        hull = self._hull(new_fails, ["source_ip"], window_us)
        ctx = self._context(fails.select("source_ip", "t", "username", *SEQ), hull, ["source_ip"])
        if rule_id == rules.BRUTE_FORCE:
            scored = trailing_count(ctx, ["source_ip"], window_us)
            scored = scored.withColumn("distinct_users", F.lit(0).cast("long"))
            score_cols = ["window_count", "distinct_users"]
        else:
            scored = trailing_distinct_count(ctx, ["source_ip"], "username", window_us, distinct_out="distinct_users")
            score_cols = ["distinct_users", "window_count"]
        complete = scored.filter(F.col("t") >= F.col("_first_new"))
        old = current.filter(F.col("rule_id") == rule_id).select(
            "source_ip",
            F.col("peak_end").alias("t"),
            F.col("peak_score1").alias(score_cols[0]),
            F.col("peak_score2").alias(score_cols[1]),
            F.lit(1).alias("_stale"),
        )
        candidates = complete.select("source_ip", "t", *score_cols, F.lit(0).alias("_stale")).unionByName(
            old.join(hull.select("source_ip"), "source_ip", "left_semi")
        )
        # On an exact tie the recomputed window wins; a stored peak that
        # stays best is unchanged and needs no new row.
        peaks = peak_window(candidates, ["source_ip"], score_cols, extra_cols=["_stale"])
        gate = "window_count" if rule_id == rules.BRUTE_FORCE else "distinct_users"
        peaks = peaks.filter((F.col(gate) >= threshold) & (F.col("_stale") == 0))
        hits = rules.source_hits(
            events, peaks.join(self.first_failures(), "source_ip"), window_us, rule_id, minutes,
            F.col("event_count") if rule_id == rules.BRUTE_FORCE else F.size("unique_users").cast("long"),
        )
        return hits.join(
            peaks.select(
                "source_ip",
                F.col("window_end").alias("peak_end"),
                F.col(score_cols[0]).cast("long").alias("peak_score1"),
                F.col(score_cols[1]).cast("long").alias("peak_score2"),
            ),
            "source_ip",
        ).withColumn("score", F.col("score").cast("long"))

    def _identity_rule(self, new, events, current) -> DataFrame:
        s = self.settings
        w = s.success_window_us
        hull = self._hull(new, IDENTITY, w)
        ctx = self._context(events.select(*IDENTITY, "t", *SEQ, "utc_offset_minutes", "is_failure"), hull, IDENTITY)
        counted = lookback_count(ctx, IDENTITY, w, "is_failure", "recent_failures", SEQ)
        fresh = counted.filter(
            ~F.col("is_failure") & (F.col("t") >= F.col("_first_new")) & (F.col("recent_failures") >= s.success_failure_threshold)
        ).select(*IDENTITY, "t", *SEQ, F.lit(0).alias("_stale"), "recent_failures", "utc_offset_minutes")
        old = current.filter(F.col("rule_id") == rules.SUCCESS_AFTER_FAILURES).select(
            F.col("hostnames")[0].alias("hostname"),
            "source_ip",
            "username",
            F.col("tie_t").alias("t"),
            F.col("tie_file").alias("source_file"),
            F.col("tie_line").alias("line_number"),
            F.lit(1).alias("_stale"),
            F.col("score").alias("recent_failures"),
            F.col("last_offset").alias("utc_offset_minutes"),
        )
        old = old.join(hull.select(*IDENTITY), IDENTITY, "left_semi")
        best = (
            fresh.unionByName(old)
            .groupBy(*IDENTITY)
            # A success recomputed from this batch replaces its stored count;
            # a stored alert that stays first is unchanged.
            .agg(F.min(F.struct("t", *SEQ, "_stale", "recent_failures", "utc_offset_minutes")).alias("_s"))
            .filter(F.col("_s._stale") == 0)
            .select(
                *IDENTITY,
                F.col("_s.t").alias("s_t"),
                F.col("_s.source_file").alias("s_file"),
                F.col("_s.line_number").alias("s_line"),
                F.col("_s.recent_failures").alias("recent_failures"),
                F.col("_s.utc_offset_minutes").alias("s_offset"),
            )
        )
        hits = rules.success_hits_for(events, best, s)
        return hits.withColumns(
            {
                "score": F.col("score").cast("long"),
                "peak_end": F.lit(None).cast("long"),
                "peak_score1": F.lit(None).cast("long"),
                "peak_score2": F.lit(None).cast("long"),
            }
        )
