"""Incidents against a plain grouping, and the log lines saved for made-up alerts."""

from __future__ import annotations

import random

from events_factory import event, frame

from loginlens.plans import detection, incidents


def plain_incidents(alerts, members):
    """Merge alerts until none shares a source or a tried account with another group."""
    groups = []
    for a in alerts:
        marks = {a.source_ip} | members[a.source_ip]
        joined = [g for g in groups if g[1] & marks]
        groups = [g for g in groups if not g[1] & marks]
        groups.append(([a] + [x for g in joined for x in g[0]], marks.union(*[g[1] for g in joined])))
    out = set()
    for own, _ in groups:
        sizes = (min(a.alert_rank for a in own), len(own), len({a.source_ip for a in own}), len({h for a in own for h in a.hostnames}))
        out |= {(a.alert_rank, a.rule_id, a.source_ip, *sizes) for a in own}
    return out


def test_incidents_equal_a_plain_grouping(spark):
    pick = random.Random(4)
    rows = []
    for source in range(40):  # each fails six times at one of many hosts, a few get in
        host, start = f"h{pick.randrange(12)}", 3600 * pick.randrange(3) + pick.randrange(3500)
        for n in range(7):
            status = "success" if n == 6 and source % 5 == 0 else "failure"
            rows.append(event(len(rows), start + 20 * n, status, pick.choice("abcd"), f"192.0.2.{source}", host))
    events = frame(spark, rows)
    by_position = {(r[0], r[1]): r for r in rows}
    members = {}
    for m in detection.alert_members(events).collect():
        r = by_position[m.source_file, m.line_number]
        assert (m.hostname, m.username) == (r[4], r[5])
        members.setdefault(m.alert_source_ip, set()).add((r[4], r[5], r[2].hour))
    want = plain_incidents(detection.ranked_alerts(events).collect(), members)
    assert {tuple(r) for r in incidents.incidents_of(events).collect()} == want
    assert 1 < len({w[3] for w in want}) < len({w[2] for w in want})


def test_a_long_chain_is_one_incident(spark):
    # source n tries the accounts n and n + 1, so only neighbours share one
    rows = [event(100 * s + n, n, user=f"u{s + n % 2}", ip=f"10.0.0.{s}") for s in range(30) for n in range(6)]
    rows += [event(9000 + n, n, user="alone", ip="10.0.1.1", host="far") for n in range(5)]
    found = incidents.incidents_of(frame(spark, rows)).collect()
    assert sorted((r.incident_alerts, r.incident_sources, r.incident_hosts) for r in found) == [(1, 1, 1)] + [(30, 30, 1)] * 30
    assert incidents.incidents_of(frame(spark, rows[:3])).count() == 0


def test_lines_that_name_a_source(spark):
    # log lines made up for this test
    texts = [
        "cron[1]: from 2001:DB8:0:0::7 to 192.0.2.1",
        "pam: failure rhost=192.0.2.1  user=root\r",
        "192.0.2.1 192.0.2.1 2001:db8::7 2001:0db8::0007",
        "not these: 192.0.2.10 (192.0.2.1) RHOST=192.0.2.1 192.0.2.1: 192.0.2.01",
        "",
        "other 198.51.100.9",
    ]
    lines = spark.createDataFrame([("a.log", n, text) for n, text in enumerate(texts)], "source_file string, line_number long, raw string")
    alerts = spark.createDataFrame([("B", "192.0.2.1"), ("A", "192.0.2.1"), ("B", "192.0.2.1"), ("C", "2001:db8::7")], "rule_id string, source_ip string")
    events = lines.filter("line_number = 1")
    found = incidents.evidence_of(lines, events, alerts).collect()
    v4, v6 = ("192.0.2.1", ("A", "B")), ("2001:db8::7", ("C",))
    assert sorted((r.line_number, r.source_ip, tuple(r.rules)) for r in found) == [(0, *v4), (0, *v6), (1, *v4), (2, *v4), (2, *v6)]
    assert all(r.raw == texts[r.line_number] and r.is_event == (r.line_number == 1) for r in found)
