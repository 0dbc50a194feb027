"""Window, sketch, graph and rendering operators against brute-force versions."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from events_factory import event, frame
from loginlens.operators.sketches import approx_distinct, heavy_hitters
from loginlens.operators.windows import trailing_count, trailing_distinct_count
from loginlens.plans import campaigns, exports, ingest, rules
from loginlens.plans.detection import load_events


def _brute_windows(rows, w):
    by_key = collections.defaultdict(list)
    for k, t, u in rows:
        by_key[k].append((t, u))
    out = {}
    for k, t, u in rows:
        inside = [(t2, u2) for t2, u2 in by_key[k] if t - w <= t2 <= t]
        out[(k, t, u)] = (len(inside), len({u2 for _, u2 in inside}))
    return out


def test_trailing_windows_match_brute_force_with_ties_and_bucket_edges(spark):
    rnd = random.Random(5)
    w, bucket = 50, 200
    rows = [(rnd.choice("ab"), rnd.choice([0, 149, 150, 151, 199, 200, 201]) + rnd.randint(0, 400), rnd.choice("xyz"))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, u string")
    want = _brute_windows(rows, w)
    counted = trailing_count(df, ["k"], w, bucket_us=bucket).collect()
    distinct = trailing_distinct_count(df, ["k"], "u", w, distinct_out="d", bucket_us=bucket).collect()
    assert sorted((r.k, r.t, r.u, r.window_count) for r in counted) == sorted(
        (k, t, u, want[(k, t, u)][0]) for k, t, u in rows
    )
    assert sorted((r.k, r.t, r.u, r.d, r.window_count) for r in distinct) == sorted(
        (k, t, u, want[(k, t, u)][1], want[(k, t, u)][0]) for k, t, u in rows
    )


def test_hot_source_is_split_over_buckets_and_stays_exact(spark):
    # One source with many failures spread over a day, plus a quiet one.
    rows = [event(i, i * 4, user=f"u{i % 7}") for i in range(1, 20001)]
    rows += [event(30000 + i, i * 60, ip="10.9.9.9") for i in range(3)]
    events = frame(spark, rows)
    peaks = {r.source_ip: r for r in rules.brute_force_peaks(events, 300_000_000).collect()}
    assert peaks["192.0.2.77"].window_count == 76  # failures 4 s apart in 300 s, ends included
    assert peaks["10.9.9.9"].window_count == 3
    plan = rules.sliding_failure_counts(events, 300_000_000)._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan


def test_a_burst_within_one_second_is_one_row(spark):
    rows = [event(n, n // 5000, user=f"u{n % 3}") for n in range(20000)]
    events = frame(spark, rows + [event(30000, 3600, user="late")])
    assert rules.scored_instants(events, 300_000_000).count() == 5
    assert rules.scored_instants(events, 300_000_000, spray=True).count() == 13
    peak = rules.spray_peaks(events, 300_000_000).first()
    assert (peak.distinct_users, peak.window_count, peak.tie_line) == (3, 20000, 0)
    # the first instant at which all three seconds' failures are in the window
    assert peak.window_end == rules.brute_force_peaks(events, 300_000_000).first().window_end
    hit = rules.brute_force_hits(events).first()
    assert hit.event_count == 20000 and len(hit.evidence) == 10 and hit.evidence[0].startswith("#0 ")


def test_rule_plans_have_no_python_or_cartesian_steps(spark, sf001):
    plan = rules.detect_all(load_events(spark, sf001, reuse=False))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    keys = ["hot"] * 3000 + [f"k{i}" for i in range(200) for _ in range(rnd.randint(1, 60))]
    keys += [f"mid{i}" for i in range(5) for _ in range(400)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    n = len(keys)
    true = collections.Counter(keys)
    got = {r.key: r.est for r in heavy_hitters(df, "key", phi=0.01, epsilon=0.001, out="est").collect()}
    for k, c in true.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert true[k] >= 0.005 * n
        assert abs(est - true[k]) <= 0.001 * n


def test_approx_distinct_is_exact_for_small_sets(spark):
    rows = [("s1", f"u{i}") for i in range(7)] + [("s2", "a"), ("s2", "a"), ("s2", "b")]
    got = {r.k: r.n for r in approx_distinct(spark.createDataFrame(rows, "k string, v string"), ["k"], "v", "n").collect()}
    assert got == {"s1": 7, "s2": 2}


def test_campaigns_match_union_find(spark, sf01):
    events = load_events(spark, sf01, reuse=False)
    got = {r.source_ip: (r.campaign, r.campaign_size) for r in campaigns.campaigns_of(events).collect()}
    edges = campaigns.campaign_edges(events).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_target = collections.defaultdict(list)
    for e in edges:
        by_target[e.target].append(e.source_ip)
        find(e.source_ip)
    for members in by_target.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for s in parent:
        comps[find(s)].append(s)
    want = {}
    for members in comps.values():
        if len(members) >= 10:
            for s in members:
                want[s] = (min(members), len(members))
    assert got == want


def test_rendered_lines_parse_back(spark, sf001):
    from loginlens.operators.events import dedupe_events
    from loginlens.sources.tables import read_auth_events

    events = dedupe_events(read_auth_events(spark, sf001))
    lines = exports.rendered_lines(events).select("source_file", "line_number", F.col("line").alias("raw"))
    parsed = ingest.events_of(ingest.classify_lines(lines, None, 2026))
    cols = ["source_file", "line_number", "timestamp", "utc_offset_minutes", "hostname", "username",
            "source_ip", "source_port", "status", "auth_method"]
    clean = events.filter(~F.col("hostname").rlike(r"\s") & ~F.col("username").rlike(r"\s"))
    want = {tuple(r) for r in clean.select(*cols).collect()}
    got = {tuple(r) for r in parsed.select(*cols).collect()}
    assert want and want <= got
