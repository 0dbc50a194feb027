"""Rule behaviour on small hand-built event sets: timelines, and the
window, tie and ordering edge cases."""

from __future__ import annotations

import pytest

from events_factory import event, frame, seq_events, timeline
from loginlens.config import DetectionSettings
from loginlens.plans import rules


def run(spark, rows, settings=None):
    events = frame(spark, rows)
    alerts = rules.rank_alerts(rules.detect_all(events, settings or DetectionSettings()))
    return sorted(alerts.collect(), key=lambda r: r.alert_rank)


def by_rule(alerts, rule_id):
    return [a for a in alerts if a.rule_id == rule_id]


@pytest.mark.parametrize(
    "minutes, changes, found",
    [
        ("aaaaa", {}, {rules.BRUTE_FORCE: 5}),
        ("a..aa..a....a..a", {}, {}),
        ("dcba", {}, {rules.PASSWORD_SPRAY: 4}),
        ("d.....c.....b.....a", {}, {}),
        ("a.a..a.A", {}, {rules.SUCCESS_AFTER_FAILURES: 4}),
        ("aaabB", {"brute_force_threshold": 9}, {}),
        ("bb", {"brute_force_threshold": 2}, {rules.BRUTE_FORCE: 2}),
        ("abA", {"spray_user_threshold": 2, "success_failure_threshold": 1}, {rules.PASSWORD_SPRAY: 2, rules.SUCCESS_AFTER_FAILURES: 2}),
    ],
)
def test_timelines(spark, minutes, changes, found):
    alerts = run(spark, timeline(minutes), DetectionSettings(**changes))
    assert {a.rule_id: a.event_count for a in alerts} == found


@pytest.mark.parametrize("name", ["spray_window_minutes", "success_failure_threshold"])
def test_settings_start_at_one(name):
    assert getattr(DetectionSettings(**{name: 1}), name) == 1
    with pytest.raises(ValueError, match=name):
        DetectionSettings(**{name: 0})


def test_window_includes_both_ends(spark):
    alerts = run(spark, seq_events([(s, {}) for s in (0, 60, 120, 180, 300)]))
    assert [a.event_count for a in by_rule(alerts, rules.BRUTE_FORCE)] == [5]


def test_one_microsecond_outside_the_window(spark):
    rows = seq_events([(s, {}) for s in (0, 60, 120, 180, 300.000001)])
    assert by_rule(run(spark, rows), rules.BRUTE_FORCE) == []


def test_best_window_wins_not_first(spark):
    rows = seq_events([(3600 + s, {}) for s in range(6)] + [(s, {}) for s in range(5)])
    bf = by_rule(run(spark, rows), rules.BRUTE_FORCE)
    assert len(bf) == 1 and bf[0].event_count == 6
    assert bf[0].first_seen.hour == 10


def test_earliest_peak_wins_ties(spark):
    rows = seq_events([(s, {}) for s in range(5)] + [(3600 + s, {}) for s in range(5)])
    bf = by_rule(run(spark, rows), rules.BRUTE_FORCE)
    assert len(bf) == 1 and bf[0].first_seen.hour == 9


def test_equal_times_keep_input_order_in_evidence(spark):
    rows = seq_events([(0, {"user": f"u{i}"}) for i in range(5)])
    bf = by_rule(run(spark, rows), rules.BRUTE_FORCE)
    assert bf[0].evidence == [r[-1] for r in rows]
    assert bf[0].username is None


def test_spray_ranks_by_users_then_failures(spark):
    first = [(i, {"user": u}) for i, u in enumerate("abcde")]
    later = [(3600 + i, {"user": u}) for i, u in enumerate("abcdab")]
    alerts = run(spark, seq_events(first + later))
    ps = by_rule(alerts, rules.PASSWORD_SPRAY)[0]
    bf = by_rule(alerts, rules.BRUTE_FORCE)[0]
    assert ps.event_count == 5 and ps.first_seen.hour == 9
    assert bf.event_count == 6 and bf.first_seen.hour == 10


def test_same_instant_failure_counts_only_if_earlier(spark):
    rows = seq_events([(0, {}), (1, {}), (2, {"status": "success"}), (2, {})])
    assert by_rule(run(spark, rows), rules.SUCCESS_AFTER_FAILURES) == []
    swapped = seq_events([(0, {}), (1, {}), (2, {}), (2, {"status": "success"})])
    saf = by_rule(run(spark, swapped), rules.SUCCESS_AFTER_FAILURES)
    assert [a.event_count for a in saf] == [4]


def test_success_does_not_reset_and_alerts_once(spark):
    rows = seq_events([(0, {}), (1, {}), (2, {"status": "success"}), (3, {}), (4, {"status": "success"})])
    saf = by_rule(run(spark, rows), rules.SUCCESS_AFTER_FAILURES)
    assert len(saf) == 1 and saf[0].event_count == 4 and saf[0].last_seen.second == 4


def test_identity_alerts_only_once(spark):
    block = [(0, {}), (1, {}), (2, {}), (600, {"status": "success"})]
    rows = seq_events(block + [(7200 + s, kw) for s, kw in block])
    saf = by_rule(run(spark, rows), rules.SUCCESS_AFTER_FAILURES)
    assert len(saf) == 1 and saf[0].last_seen.minute == 10


def test_evidence_is_capped_but_count_is_not(spark):
    rows = seq_events([(s, {}) for s in range(12)] + [(12, {"status": "success"})])
    alerts = run(spark, rows)
    saf = by_rule(alerts, rules.SUCCESS_AFTER_FAILURES)[0]
    assert saf.event_count == 13 and len(saf.evidence) == 10
    assert rows[-1][-1] not in saf.evidence
    assert by_rule(alerts, rules.BRUTE_FORCE)[0].event_count == 12


def test_rank_breaks_ties_by_first_failure_in_input(spark):
    rows = [event(1, 5000, ip="10.0.0.2")]
    rows += [event(2 + i, i, ip="10.0.0.1") for i in range(5)]
    rows += [event(10 + i, i, ip="10.0.0.2") for i in range(5)]
    bf = by_rule(run(spark, rows), rules.BRUTE_FORCE)
    assert [a.source_ip for a in bf] == ["10.0.0.2", "10.0.0.1"]


def test_empty_input_gives_no_alerts(spark):
    events = frame(spark, [])
    assert rules.detect_all(events).count() == 0


def test_unsorted_input_and_repartitioning_do_not_change_results(spark):
    rows = seq_events([((i * 37) % 11 * 30, {"user": f"u{i % 3}"}) for i in range(30)])
    want = run(spark, rows)
    events = frame(spark, list(reversed(rows))).repartition(7)
    got = sorted(rules.rank_alerts(rules.detect_all(events)).collect(), key=lambda r: r.alert_rank)
    assert got == want


def test_repr_quoting_in_description(spark):
    rows = seq_events([(0, {"user": "o'x"}), (1, {"user": "o'x"}), (2, {"user": "o'x"}),
                       (3, {"user": "o'x", "status": "success"})])
    saf = by_rule(run(spark, rows), rules.SUCCESS_AFTER_FAILURES)[0]
    assert saf.description.startswith("User \"o'x\" successfully authenticated from 192.0.2.77 after 3 failures")
