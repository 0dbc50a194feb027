"""Ingestion of lines made from known values, and of lines with one fault each."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from loginlens.plans import ingest, log_jobs
from loginlens.sources.tables import read_log_files, read_log_lines

# written time, its instant, its offset in minutes; years are 2028 where none is written
TIMES = [
    ("2028-02-29T23:59:59Z", dt.datetime(2028, 2, 29, 23, 59, 59), 0),
    ("2027-12-31T22:00:00.123456+05:30", dt.datetime(2027, 12, 31, 16, 30, 0, 123456), 330),
    ("2027-06-01T00:15:00.5-08:00", dt.datetime(2027, 6, 1, 8, 15, 0, 500000), -480),
    ("2027-06-01T00:15:00", dt.datetime(2027, 6, 1, 0, 15), 0),
    ("Feb 29 07:08:09", dt.datetime(2028, 2, 29, 7, 8, 9), 0),
    ("Nov  3 10:00:00", dt.datetime(2028, 11, 3, 10), 0),
]
ADDRESSES = {"198.51.100.4": "198.51.100.4", "2001:DB8:0:0::00AF": "2001:db8::af", "0:0:0:0:0:0:0:1": "::1"}
ACTIONS = {"Failed password": ("failure", "password"), "Accepted password": ("success", "password"), "Accepted publickey": ("success", "publickey")}

FAULTS = {
    "": "empty",
    "\r": "empty",
    "# rotated": "not_sshd",
    "2027-06-01T00:15:00Z gate sudo[4]: Failed password for eve from 198.51.100.4 port 22 ssh2": "not_sshd",
    "2027-06-01T00:15:00Z gate sshd[4]: Connection closed by 198.51.100.4 port 22": "unsupported_message",
    "2027-06-01T00:15:00Z gate sshd[4]: Failed publickey for eve from 198.51.100.4 port 22 ssh2": "unsupported_message",
    "2027-06-01T00:15:00Z gate sshd[4]: Failed password for eve from 198.51.100.256 port 22 ssh2": "bad_address",
    "2027-06-01T00:15:00Z gate sshd[4]: Failed password for eve from 1::2::3 port 22 ssh2": "bad_address",
    "2027-06-31T00:15:00Z gate sshd[4]: Failed password for eve from 198.51.100.4 port 22 ssh2": "bad_time",
    "2027-06-01T00:15:00Z gate sshd[4]: Failed password for eve from 198.51.100.4 port 0 ssh2": "bad_port",
    "2027-06-01T00:15:00Z gate sshd[4]: Failed password for eve from 198.51.100.4 port 65536 ssh2": "bad_port",
}


def classify(spark, lines):
    rows = [("auth.log", n, line) for n, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "source_file string, line_number long, raw string")
    return sorted(ingest.classify_lines(frame, None, 2028).collect(), key=lambda r: r.line_number)


def test_fields_come_back_as_they_were_written(spark):
    lines, wanted = [], []
    known = itertools.product(TIMES, ADDRESSES.items(), ACTIONS.items(), ["", "invalid user "], ['o"hara', "ünal​"])
    for port, ((time, instant, offset), (written, address), (action, outcome), unknown, user) in enumerate(known, 1):
        lines.append(f"{time} Gate-{port} sshd[{port}]: {action} for {unknown}{user} from {written} port {port} ssh2" + "\r" * (port % 2))
        micros = (instant - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        wanted.append((micros, offset, f"Gate-{port}", user, address, port, *outcome))
    got = classify(spark, lines)
    assert {r.line_status for r in got} == {"parsed"}
    assert [(r.t, r.utc_offset_minutes, r.hostname, r.username, r.source_ip, r.source_port, r.status, r.auth_method) for r in got] == wanted


def test_each_fault_has_its_reason(spark):
    assert [r.line_status for r in classify(spark, FAULTS)] == list(FAULTS.values())


def test_ingestion_counts_add_up(spark, sf01):
    classified = ingest.classify_lines(read_log_lines(spark, sf01), read_log_files(spark, sf01), 2026)
    s = ingest.stats_of(classified).collect()[0]
    assert s.total_lines == s.parsed_events + s.skipped_lines + s.empty_lines
    assert s.parsed_events > 0 and s.skipped_lines > 0


@pytest.mark.parametrize("job", ["filter_valid_ports", "classify_outcomes", "extract_auth_attempts", "canonicalize_source_ips"])
def test_each_line_is_matched_once(spark, sf001, job):
    plan = getattr(log_jobs, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sshd(?:") == 2  # the forms of the pattern for ASCII and for other lines


def test_only_times_of_login_attempts_are_parsed(spark, monkeypatch):
    lines = [(line, n, line) for n, line in enumerate(FAULTS)]
    parse, timed = ingest.add_event_time, []

    def recorded(x, time_col, *args, **kwargs):
        timed.extend(r.line for r in x.filter(f"{time_col} is not null").select("line").collect())
        return parse(x, time_col, *args, **kwargs)

    monkeypatch.setattr(ingest, "add_event_time", recorded)
    ingest.classify_lines(spark.createDataFrame(lines, "source_file string, line_number long, raw string"))
    assert sorted(timed) == sorted(line for line, fault in FAULTS.items() if fault.startswith("bad_"))
