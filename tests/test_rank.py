"""Alert ranking against an order computed in plain Python from the events."""

from __future__ import annotations

import collections
import datetime as dt

from loginlens.plans import rules
from loginlens.plans.detection import load_events, ranked_alerts

SEVERITY = {"critical": 0, "high": 1, "medium": 2, "low": 3}


def test_rank_order_matches_python(spark, sf01):
    events = load_events(spark, sf01, reuse=False)
    ev = events.select("source_file", "line_number", "t", "status", "source_ip", "hostname", "username").collect()
    first_failure = {}
    successes = collections.defaultdict(list)
    for r in ev:
        if r.status == "failure":
            key = (r.source_file, r.line_number)
            if r.source_ip not in first_failure or key < first_failure[r.source_ip]:
                first_failure[r.source_ip] = key
        else:
            successes[(r.hostname, r.source_ip, r.username)].append((r.t, r.source_file, r.line_number))
    alerts = ranked_alerts(events).collect()
    assert sorted(a.alert_rank for a in alerts) == list(range(1, len(alerts) + 1))

    def key(a):
        fs = a.first_seen
        if a.rule_id == rules.SUCCESS_AFTER_FAILURES:
            # Session time zone is UTC in tests, so naive times are UTC.
            last = round(a.last_seen.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
            cands = successes[(a.hostnames[0], a.source_ip, a.username)]
            tie = min(c for c in cands if c[0] == last)
        else:
            tie = (0, *first_failure[a.source_ip])
        return (SEVERITY[a.severity], fs, a.rule_id, tie)

    want = [a.alert_rank for a in sorted(alerts, key=key)]
    assert want == list(range(1, len(alerts) + 1))
