"""Cases of made-up attacks, and differences between two sets of alerts."""

from __future__ import annotations

import datetime as dt

from events_factory import START, event, frame

from loginlens.config import DetectionSettings
from loginlens.plans import rules
from loginlens.plans.cases import changed_alerts, open_cases


def burst(first, ip, start=0, count=5, **values):
    return [event(first + n, start + n, ip=ip, **values) for n in range(count)]


def test_each_finding(spark):
    day = dt.timedelta(days=1)
    rows = burst(10, "10.0.0.1") + burst(20, "10.0.0.2") + burst(30, "10.0.0.3") + burst(40, "10.0.0.4") + burst(50, "10.0.0.5")
    # logins at the very end of the failures count, earlier ones and other accounts' don't
    rows += [event(n, 4, "success", ip=ip, host="db") for n, ip in ((60, "10.0.0.3"), (61, "10.0.0.4"), (62, "10.0.0.1"))]
    rows += [event(70, 3, "success", ip="10.0.0.2", host="x"), event(71, 9, "success", user="other", ip="10.0.0.2", host="y")]
    allowed = [("10.0.0.1", "scan", "ana", START - day, None), ("10.0.0.4", "late", "ben", START + day, None), ("10.0.0.2", "over", "ben", START - day, START)]
    verdicts = [("10.0.0.4", "malicious", "eve", START, None), ("10.0.0.5", "benign", "eve", START, None), ("10.0.0.3", None, "eve", START, None)]
    cases = open_cases(
        frame(spark, rows),
        spark.createDataFrame(allowed, "address string, reason string, owner string, added_at timestamp, expires_at timestamp"),
        spark.createDataFrame(verdicts, "source_ip string, verdict string, analyst string, reviewed_at timestamp, note string"),
    )
    found = {r.source_ip: r for r in cases.filter("rule_id = 'SSH-BF-001'").collect()}
    want = {
        "10.0.0.1": (True, None, 1, 1, "benign_positive", "ana"), "10.0.0.2": (False, None, 2, 0, "attempted_intrusion", None),
        "10.0.0.3": (False, None, 1, 1, "suspicious", None), "10.0.0.4": (False, "malicious", 1, 1, "confirmed_incident", None),
        "10.0.0.5": (False, "benign", 0, 0, "benign_positive", None),
    }
    assert {ip: (r.allowlisted, r.verdict, r.other_hosts, r.later_successes, r.finding, r.owner) for ip, r in found.items()} == want
    assert all(len(r.evidence) == 5 and r.brute_force_threshold == 5 and r.next_step for r in found.values())


def test_runs_differ_as_a_plain_comparison_says(spark):
    login = [event(90 + n, 600 + n, "failure" if n < 3 else "success", ip="10.0.0.9") for n in range(4)]
    shared = burst(10, "10.0.0.1") + burst(20, "10.0.0.2", count=9) + login
    old = rules.detect_all(frame(spark, shared))
    new = rules.detect_all(frame(spark, shared + burst(40, "10.0.0.2", 20, 2, host="db") + burst(50, "10.0.0.3", count=8)), DetectionSettings(brute_force_threshold=8))
    found = {(r.change, r.source_ip): r for r in changed_alerts(old, new).collect()}
    assert found.keys() == {("removed", "10.0.0.1"), ("changed", "10.0.0.2"), ("added", "10.0.0.3")}
    changed = found["changed", "10.0.0.2"]
    assert changed.changed_fields == ["hostnames", "last_seen", "event_count", "evidence"]
    assert (changed.old_event_count, changed.new_event_count) == (9, 11) and changed.hostname is None
    assert {(r.change, r.source_ip) for r in changed_alerts(new, old).collect()} == {("added", "10.0.0.1"), ("changed", "10.0.0.2"), ("removed", "10.0.0.3")}
    only = changed_alerts(old.limit(0), old).filter("rule_id = 'SSH-SAF-003'").first()
    assert (only.change, only.hostname, only.username, only.changed_fields) == ("added", "web-3", "deploy", [])
