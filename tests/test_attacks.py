"""Sessions, patterns and commands after logins against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import groupby

import pytest
from events_factory import START, event, frame

from loginlens.operators.latest import with_latest_event
from loginlens.operators.patterns import compile_pattern
from loginlens.plans import ingest
from loginlens.plans.attacks import commands_after_logins, match_logins, sessions_of

GAP = 1800


def made_up_events(seed: int, count: int, hot: int = 0):
    """Attempts of four sources at random times; ``hot`` more of one source in one minute."""
    pick = random.Random(seed)
    rows, now = [], 0
    for n in range(count):
        now += pick.choice([0, 1, 60, 600, GAP - 1, GAP, GAP + 1, 4 * GAP])
        rows.append(event(n, now, pick.choice(["failure"] * 3 + ["success"]), pick.choice("abc"), f"192.0.2.{pick.randrange(4)}", pick.choice(["x", "y"])))
    rows += [event(count + n, 90 + n // 40, "failure", f"u{n % 7}", "192.0.2.0") for n in range(hot)]
    return rows


def by_source(rows):
    return {ip: list(own) for ip, own in groupby(sorted(rows, key=lambda r: (r[6], r[2], r[0], r[1])), key=lambda r: r[6])}


def plain_sessions(rows):
    out = []
    for ip, own in by_source(rows).items():
        sessions = []
        for r in (r for r in own if r[8] == "failure"):
            if sessions and (r[2] - sessions[-1][-1][2]).total_seconds() <= GAP:
                sessions[-1].append(r)
            else:
                sessions.append([r])
        for s in sessions:
            first, last = s[0][2], s[-1][2]
            later = sum(r[8] != "failure" and first <= r[2] <= last + dt.timedelta(seconds=GAP) for r in own)
            out.append((ip, first, last, len(s), len({r[4] for r in s}), len({r[5] for r in s}), later))
    return sorted(out)


def in_utc(rows):
    return sorted(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


@pytest.mark.parametrize("seed, hot", [(1, 0), (2, 0), (3, 3000)])
def test_sessions_equal_a_plain_version(spark, seed, hot):
    rows = made_up_events(seed, 300, hot)
    found = sessions_of(frame(spark, rows + rows[:50]))
    assert in_utc(found.collect()) == plain_sessions(rows)


PATTERNS = {"in": "F{3,}[KP]", "twice": "(F{2,}[KP]){2}", "key": "F{2,}P[FP]*K", "all": "F*|K", "pair": "F?P|K."}


def test_patterns_equal_a_plain_matcher(spark):
    pick = random.Random(4)
    rows = [(*r[:9], pick.choice(["publickey", "password"]), r[10]) for r in made_up_events(5, 240)]
    # one source's events fill several ranges
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = match_logins(frame(spark, rows), PATTERNS).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = []
    for ip, own in by_source(rows).items():
        word = "".join("F" if r[8] == "failure" else "K" if r[9] == "publickey" else "P" for r in own)
        for name, pattern in PATTERNS.items():
            fits = re.compile(pattern).fullmatch
            ends = [own[i][2] for i in range(len(word)) if any(fits(word, s, i + 1) for s in range(i + 1))]
            want += [(name, ip, len(ends), ends[0], ends[-1])] if ends else []
    assert in_utc(found) == sorted(want)


@pytest.mark.parametrize("pattern", ["F{3,}[KP]", "F*|K", "(F|KP)+", "F?K{0}P", "(F*K)*P", "[^F]{2,3}", "F.(K|P?F)", "(F{2}){2,}", "(F|FK)*P"])
def test_automaton_accepts_what_the_expression_does(pattern):
    automaton, fits, pick = compile_pattern(pattern, "FKP"), re.compile(pattern).fullmatch, random.Random(pattern)
    for _ in range(200):
        word, state = "".join(pick.choices("FFFKP", k=12)), 0
        for at, letter in enumerate(word, 1):
            state = automaton.steps[state]["FKP".index(letter)]
            assert automaton.matching[state] == any(fits(word, start, at) for start in range(at))


@pytest.mark.parametrize("pattern", ["F{", "(F", "F)", "[FK", "X", "F{2,1}", "[]"])
def test_broken_patterns_are_named(pattern):
    with pytest.raises(ValueError, match="position"):
        compile_pattern(pattern, "FKP")


def test_latest_event_equals_a_plain_search(spark):
    pick = random.Random(6)
    rows = [(pick.choice("ab"), pick.randrange(4000), n) for n in range(400)] + [("c", 5, -1)]
    events = [(pick.choice("ab"), pick.randrange(4000), pick.choice("xyz")) for _ in range(60)] + [("d", 1, "x")]
    found = with_latest_event(
        spark.createDataFrame(rows, "k string, t long, n long"), spark.createDataFrame(events, "k string, t long, v string"), ["k"], "e", bucket_us=97
    )

    def latest(k, t):
        times = [e[1] for e in events if e[0] == k and e[1] <= t]
        return (max(times), min(e[2] for e in events if e[:2] == (k, max(times)))) if times else None

    assert {r.n: r.e and tuple(r.e) for r in found.collect()} == {n: latest(k, t) for k, t, n in rows}
    assert found.count() == len(rows)


def test_commands_are_read_and_follow_their_login(spark):
    # log lines made up for this test
    texts = [
        "2031-03-14T09:00:10Z web-3 sudo[7]:  deploy : TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/bin/sh -c COMMAND=x\r",
        "Mar 14 09:00:05 web-3 sudo: deploy : USER=root ; COMMAND=/bin/ls",
        "2031-03-14T10:00:04+01:00 web-3 sudo: deploy : USER=root ; COMMAND=/bin/early",
        "2031-02-30T09:00:10Z web-3 sudo: deploy : COMMAND=/bin/never",
        "2031-03-14T09:00:10Z web-3 sudo: deploy : 3 incorrect password attempts",
        "2031-03-14T09:00:10Z web-3 sshd[7]: deploy : COMMAND=/bin/other",
        "2031-03-14T09:00:10Z web-3 sudo: other : COMMAND=",
    ]
    lines = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], "source_file string, line_number long, raw string")
    commands = ingest.sudo_commands(lines, default_year=2031)
    assert {r.line_number: (r.username, r.command) for r in commands.collect()} == {
        0: ("deploy", "/bin/sh -c COMMAND=x"), 1: ("deploy", "/bin/ls"), 2: ("deploy", "/bin/early"), 6: ("other", "")
    }
    at = lambda s: int((START + dt.timedelta(seconds=s)).timestamp()) * 1_000_000
    logins = [("web-3", "deploy", "b", at(5)), ("web-3", "deploy", "a", at(5)), ("web-3", "deploy", "c", at(11)), ("db", "other", "d", at(0))]
    found = commands_after_logins(commands, spark.createDataFrame(logins, "hostname string, username string, source_ip string, t long"))
    assert {(r.line_number, r.source_ip) for r in found.collect()} == {(0, "a"), (1, "a")}
