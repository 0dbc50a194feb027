"""Alert timelines, guessed account names and what checks set aside."""

from __future__ import annotations

from pyspark.sql import functions as F

from events_factory import frame, timeline
from loginlens.plans import detection, ingest, log_jobs


def test_minutes_add_up_to_each_alert(spark, sf001):
    events = detection.load_events(spark, sf001)
    minutes = detection.minutes_of_alerts(events).groupBy("alert_rank").agg(
        F.sum(F.col("failures") + F.col("successes")).alias("members"), F.sum("successes").alias("successes")
    )
    got = {r.alert_rank: (r.members, r.successes) for r in minutes.collect()}
    alerts = detection.ranked_alerts(events).collect()
    assert alerts
    assert got == {a.alert_rank: (a.event_count, int(a.rule_id == "SSH-SAF-003")) for a in alerts}


def test_a_timeline_by_minute(spark):
    rows = detection.minutes_of_alerts(frame(spark, timeline("aa.aA"))).orderBy("minute").collect()
    assert [(r.rule_id, r.minute.minute, r.failures, r.successes) for r in rows] == [
        ("SSH-SAF-003", 0, 1, 0), ("SSH-SAF-003", 1, 1, 0), ("SSH-SAF-003", 3, 1, 0), ("SSH-SAF-003", 4, 0, 1),
    ]


def test_only_unknown_accounts_count_as_guesses(spark):
    # lines made up for this test
    line = "2031-03-14T{}:00Z gate sshd[7]: Failed password for {} from 192.0.2.9 port 22 ssh2{}"
    tries = [("09:00", "invalid user b", ""), ("09:10", "invalid user B", ""), ("09:10", "invalid user B", ""), ("09:59", "invalid user a", "")]
    others = [("09:20", "known", " for invalid user x"), ("10:00", "invalid user c", "")]
    rows = [("f", n, line.format(*x)) for n, x in enumerate(tries + others)]
    lines = ingest.classify_lines(spark.createDataFrame(rows, "source_file string, line_number long, raw string"), None, 2031)
    got = log_jobs.unknown_accounts_tried(lines, least_users=3).collect()
    assert [(r.unknown_users, r.attempts, r.usernames) for r in got] == [(3, 4, ["B", "a", "b"])]
    assert log_jobs.unknown_accounts_tried(lines).count() == 0
