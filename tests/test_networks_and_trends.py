"""Known networks, rollups, unusual hours and dated syslog times against plain versions."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from collections import Counter, defaultdict
from statistics import median

from events_factory import START, event, frame

from loginlens.functions.sshd import add_dated_time
from loginlens.plans.networks import networks_in_force, sources_by_network
from loginlens.plans.trends import hourly_summaries, rolled_up, unusual_hours

UTC = dt.timezone.utc

NETWORKS = [
    "10.0.0.0/8", "10.0.9.77/22", "10.0.9.77", "10.0.8.0/022", "0.0.0.0/0", "10.0.0.0/33", "10.0.0.0/", "fleet-lan", "", "010.0.0.1/8", "10.0.0.0/8/8",
    "2001:DB8::/32", "2001:db8:0:0:1::/80", "2001:db8::1%eth0/64", "::/0", "::ffff:10.0.0.0/104", "2001:db8::/129", "fe80::1", "10.0.0.0/+8", "10.0.0.0/99999999999",
]
SOURCES = ["10.0.9.77", "10.0.9.78", "10.0.12.1", "10.255.0.1", "11.0.0.1", "2001:db8::5", "2001:db8::1:0:0:7", "fe80::1%eth0", "::ffff:10.1.2.3", "::", "not-an-address"]


def plain_network(text):
    address, _, length = text.partition("/")
    if "%" in text or ("/" in text and not length.isdecimal()):
        return None
    try:
        return ipaddress.ip_network(f"{address}/{int(length)}" if length else address, strict=False)
    except ValueError:
        return None


def test_smallest_network_equals_ipaddress(spark):
    listed = [(text, f"zone {i}", i % 2 == 0, "me", START) for i, text in enumerate(NETWORKS)]
    listed += [("10.0.0.0/8", "newer", True, "me", START + dt.timedelta(1)), ("10.1.1.1/8", "also newer", False, "me", START + dt.timedelta(1))]
    table = spark.createDataFrame(listed, "network string, zone string, approved boolean, owner string, listed_at timestamp")
    known, rejected = networks_in_force(table)
    assert {r.network for r in rejected.collect()} == {text for text in NETWORKS if plain_network(text) is None}
    found = {r.source_ip: r for r in sources_by_network(frame(spark, [event(i, i, ip=ip) for i, ip in enumerate(SOURCES)]), known).collect()}
    best = {}
    for text, zone, approved, _, at in listed:
        if plain_network(text) is not None:
            best[plain_network(text)] = min(best.get(plain_network(text), (9e9, False, "")), (-at.timestamp(), approved, zone))
    for source in SOURCES:
        try:
            address = ipaddress.ip_address(source.partition("%")[0])
            holding = max((n for n in best if n.version == address.version and address in n), key=lambda n: n.prefixlen, default=None)
        except ValueError:
            holding = None
        row = found[source]
        want = (str(holding), best[holding][2], best[holding][1]) if holding else (None, None, False)
        # the library spells mapped addresses with a dotted end
        got = str(ipaddress.ip_network(row.network)) if row.network else None
        assert (got, row.zone, row.approved, row.failures) == (*want, 1), source


def made_up_week(seed: int):
    pick = random.Random(seed)
    rows = [event(n, pick.randrange(9 * 86400), pick.choice(["failure"] * 5 + ["success"]), f"u{pick.randrange(300)}", f"10.0.0.{pick.randrange(200)}", pick.choice("abc")) for n in range(3000)]
    burst = [event(3000 + n, 5 * 86400 + 7200 + n, user="root", host="b") for n in range(400)]
    return rows + burst


def test_rollups_count_each_value_once(spark):
    rows = made_up_week(1)
    want = defaultdict(list)
    for r in rows:
        if r[8] == "failure":
            day = r[2].replace(hour=0, minute=0, second=0)
            for host in (r[4], None):
                for span, start in (("day", day), ("week", day - dt.timedelta(day.weekday()))):
                    want[("fleet" if host is None else "host", span, start, host)].append(r)
    found = {(r.level, r.span, r.span_start.astimezone(UTC), r.hostname): r for r in rolled_up(hourly_summaries(frame(spark, rows))).collect()}
    assert found.keys() == want.keys()
    for key, own in want.items():
        assert found[key].failures == len(own)
        for estimate, exact in ((found[key].approx_sources, len({r[6] for r in own})), (found[key].approx_users, len({r[5] for r in own}))):
            assert abs(estimate - exact) <= (0 if exact <= 10 else 0.1 * exact)


def test_unusual_hours_equal_a_plain_version(spark):
    rows = made_up_week(2)
    hour = lambda r: int(r[2].timestamp()) // 3600
    watch = range(min(map(hour, rows)), max(map(hour, rows)) + 1)
    counts = Counter((r[4], hour(r)) for r in rows if r[8] == "failure")
    want = []
    for host in "abc":
        for h in watch:
            same = [counts[host, x] for x in watch if (x - h) % 24 == 0]
            typical = median(same)
            spread = median(abs(x - typical) for x in same)
            score = (counts[host, h] - typical) / max(spread, 1)
            if score >= 5:
                want.append((host, h, counts[host, h], typical, spread, score))
    found = unusual_hours(frame(spark, rows + rows[:99])).select("hostname", "hour", "failures", "typical", "spread", "score").collect()
    assert sorted((r[0], int(r[1].timestamp()) // 3600, *r[2:]) for r in found) == want
    assert any(r.hostname == "b" and r.failures >= 400 for r in found)


def test_syslog_times_are_dated_by_their_receipt(spark):
    at = lambda *x: dt.datetime(*x, tzinfo=UTC)
    cases = [
        ("Dec 31 23:59:59", at(2032, 1, 1), at(2031, 12, 31, 23, 59, 59)),
        ("Jan  1 00:00:00", at(2031, 12, 31), at(2032, 1, 1)),  # a day ahead, to the second
        ("Jan  1 00:00:01", at(2031, 12, 31), at(2031, 1, 1, 0, 0, 1)),
        ("Feb 29 12:00:00", at(2032, 2, 28, 12), at(2032, 2, 29, 12)),
        ("Feb 29 12:00:00", at(2032, 2, 28, 11, 59), at(2028, 2, 29, 12)),
        ("Feb 29 12:00:00", at(2031, 6, 1), at(2028, 2, 29, 12)),
        ("Feb 29 12:00:00", at(2103, 6, 1), at(2096, 2, 29, 12)),
        ("Feb 28 12:00:00", at(2031, 6, 1), at(2031, 2, 28, 12)),
        ("Feb 30 12:00:00", at(2032, 6, 1), None),
        ("Mar  1 00:00:00", None, None),
    ]
    rows = spark.createDataFrame([(n, *c[:2]) for n, c in enumerate(cases)], "n long, time_text string, received_at timestamp")
    found = {r.n: r.t for r in add_dated_time(rows, "time_text", "received_at", "t").collect()}
    assert found == {n: want and int(want.timestamp()) * 1_000_000 for n, (_, _, want) in enumerate(cases)}
