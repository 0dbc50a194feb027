"""The jobs on each source's busiest window against a plain search over all windows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from loginlens.plans import detection, hunting

MINUTES = dt.timedelta(minutes=5)


def test_peak_jobs_equal_a_plain_search(spark, sf001):
    rows = defaultdict(list)
    for r in detection.load_events(spark, sf001).filter("is_failure").collect():
        rows[r.source_ip].append(r)
    want = {}
    for ip, own in rows.items():
        own.sort(key=lambda r: (r.timestamp, r.source_file, r.line_number))
        start, best = 0, []
        for n, r in enumerate(own):
            while own[start].timestamp < r.timestamp - MINUTES:
                start += 1
            best = own[start : n + 1] if n + 1 - start > len(best) else best
        want[ip] = best
    peaks = {r.source_ip: (r.window_end, r.first_seen, r.window_count) for r in detection.peak_failure_window(spark, sf001).collect()}
    assert peaks == {ip: (m[-1].timestamp, m[0].timestamp, len(m)) for ip, m in want.items()}
    evidence = {r.source_ip: r.evidence for r in detection.window_evidence(spark, sf001).collect()}
    assert evidence == {ip: [r.raw for r in m[:10]] for ip, m in want.items()}
    for r in detection.summarize_peak_window(spark, sf001).collect():
        m = want.pop(r.source_ip)
        users, hosts = sorted({x.username for x in m}), sorted({x.hostname for x in m})
        assert (r.event_count, r.first_seen, r.last_seen, r.unique_users, r.hostnames) == (len(m), m[0].timestamp, m[-1].timestamp, users, hosts)
        assert r.username == (users[0] if len(users) == 1 else None)
    assert not want


def test_slow_sources_raise_no_fast_alert(spark, sf001):
    events = detection.load_events(spark, sf001)
    slow = {r.source_ip: r.event_count for r in hunting.low_and_slow(events, 8, 720).collect()}
    fast = {r.source_ip for r in detection.ranked_alerts(events).filter("rule_id = 'SSH-BF-001'").collect()}
    assert all(n >= 8 for n in slow.values()) and not fast & slow.keys()
