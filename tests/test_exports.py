"""Every field of the alert and event exports, and each parsing stage, on input made up for it."""

from __future__ import annotations

import csv
import json

import pytest
from events_factory import event, frame, seq_events
from pyspark.sql import functions as F

from loginlens.functions.ip import add_canonical_ip
from loginlens.plans import detection, exports, ingest


@pytest.fixture(scope="module")
def ranked(spark):
    """A login after four failures, with the alerts of its source: ``o'x`` fails at two hosts."""
    rows = seq_events((n * 10, {"user": "o'x", "host": "web-3"}) for n in range(4))
    rows += [event(10, 50, "success", user="o'x"), event(11, 60, user="o'x", host="db")]
    rows += [event(20 + n, 300 + n, user=u, ip="2001:db8::7") for n, u in enumerate("dcba")]
    return detection.ranked_alerts(frame(spark, rows)).withColumn("first_offset", F.lit(90)).persist()


def files(path, ending):
    return [line for part in sorted(path.glob(f"*.{ending}")) for line in part.read_text().splitlines()]


def test_alerts_as_json(ranked, tmp_path):
    exports.write_alerts_json(ranked, str(tmp_path / "alerts"))
    login, burst, spray = map(json.loads, files(tmp_path / "alerts", "json"))
    assert [a.pop("alert_rank") for a in (login, burst, spray)] == [1, 2, 3]
    actions = [a.pop("recommended_actions") for a in (login, burst, spray)]
    assert all(len(x) == 3 for x in actions) and len({y for x in actions for y in x}) == 9
    assert actions[2][0] == "Confirm whether the source is an approved scanner or jump host."
    assert login == {
        "rule_id": "SSH-SAF-003", "title": "Successful SSH login after repeated failures", "severity": "critical",
        "mitre_techniques": ["T1110", "T1078"], "source_ip": "192.0.2.77", "hostnames": ["web-3"], "username": "o'x",
        "first_seen": "2031-03-14T10:30:00+01:30", "last_seen": "2031-03-14T09:00:50+00:00", "event_count": 5, "unique_users": ["o'x"],
        "description": "User \"o'x\" successfully authenticated from 192.0.2.77 after 4 failures within 10 minutes. "
        "This is a correlation signal, not proof of compromise.",
        "evidence": [f"#{n} failure of o'x at web-3 by 192.0.2.77" for n in range(1, 5)] + ["#10 success of o'x at web-3 by 192.0.2.77"],
    }
    assert (burst["rule_id"], burst["hostnames"], burst["username"], burst["event_count"]) == ("SSH-BF-001", ["db", "web-3"], "o'x", 5)
    assert burst["description"] == "5 failed SSH logins from 192.0.2.77 occurred within 5 minutes."
    assert (spray["rule_id"], spray["username"], spray["unique_users"]) == ("SSH-PS-002", None, ["a", "b", "c", "d"])
    assert (spray["title"], spray["severity"], spray["mitre_techniques"]) == ("Possible SSH password spraying", "high", ["T1110.003"])
    assert spray["description"] == "2001:db8::7 failed authentication against 4 distinct accounts within 10 minutes."


def test_alerts_as_csv_and_for_triage(ranked, tmp_path):
    exports.write_alerts_csv(ranked, str(tmp_path / "alerts"))
    login, burst, spray = csv.DictReader(files(tmp_path / "alerts", "csv"))
    assert list(login) == exports.CSV_ALERT_FIELDS
    assert login["description"].startswith("User \"o'x\" successfully") and login["mitre_techniques"] == "T1110;T1078"
    assert (burst["hostnames"], burst["event_count"], burst["last_seen"]) == ("db;web-3", "5", "2031-03-14T09:01:00+00:00")
    assert (spray["username"], spray["unique_users"], spray["first_seen"]) == ("", "a;b;c;d", "2031-03-14T10:35:00+01:30")
    rows = [tuple(r) for r in exports.triage_rows(ranked).orderBy("alert_rank").collect()]
    assert rows == [
        (1, "SSH-SAF-003", "CRITICAL", "web-3", "192.0.2.77", "o'x", 5, "Successful SSH login after repeated failures"),
        (2, "SSH-BF-001", "HIGH", "2 hosts", "192.0.2.77", "o'x", 5, "Repeated SSH authentication failures"),
        (3, "SSH-PS-002", "HIGH", "web-3", "2001:db8::7", "-", 4, "Possible SSH password spraying"),
    ]


def test_events_as_json(spark, tmp_path):
    events = frame(spark, [event(7, 1.5, "success", "ann", "::1", "db")]).withColumn("utc_offset_minutes", F.lit(-210))
    exports.write_events_json(events, str(tmp_path / "events"))
    (record,) = map(json.loads, files(tmp_path / "events", "json"))
    assert record == {
        "source_file": "stream-a", "line_number": 7, "timestamp": "2031-03-14T05:30:01.500000-03:30", "hostname": "db", "username": "ann",
        "source_ip": "::1", "source_port": 1031, "status": "success", "auth_method": "password",
    }


def test_each_parsing_stage(spark):
    # log lines made up for this test
    texts = [
        "", "\r\r", " ", "Mar  5 09:21:23 Gate sshd: Failed password for invalid user bob from ::1 port 007 ssh2\r",
        "2031-02-30T00:00:00Z gate sshd[1]: Accepted publickey for from from 192.0.2.1 port 70000",
        "2031-02-28T00:00:00.25+02:00 gate cron[1]: tick",
    ]
    lines = spark.createDataFrame([("a.log", n, x) for n, x in enumerate(texts)], "source_file string, line_number long, raw string")
    rows = lambda df: [tuple(r)[1:] for r in df.orderBy("line_number").collect()]
    assert rows(ingest.drop_blank_lines(lines)) == [(2, " ")] + [(n, texts[n].rstrip("\r")) for n in (3, 4, 5)]
    failed, accepted = texts[3].rstrip("\r").split("sshd: ")[1], texts[4].split("]: ")[1]
    assert rows(ingest.sshd_records(lines)) == [(3, "Mar  5 09:21:23", "Gate", failed), (4, "2031-02-30T00:00:00Z", "gate", accepted)]
    attempts = ingest.auth_attempts(lines)
    assert rows(attempts) == [(3, "Failed password", "bob", "::1", "007"), (4, "Accepted publickey", "from", "192.0.2.1", "70000")]
    stages = add_canonical_ip(attempts, "ip_text", "ip").select(
        "source_file", "line_number", "ip", ingest.port_value(F.col("port_text")), ingest.outcome(F.col("action")), ingest.auth_method(F.col("action"))
    )
    assert rows(stages) == [(3, "::1", 7, "failure", "password"), (4, "192.0.2.1", None, "success", "publickey")]
    times = ingest.time_tokens(lines, None, 2031).withColumn("event_time", F.unix_micros("event_time") - F.lit(1_930_000_000_000_000))
    assert rows(times) == [
        (3, "Mar  5 09:21:23", 1_930_468_883_000_000 - 1_930_000_000_000_000, 0), (4, "2031-02-30T00:00:00Z", None, None),
        (5, "2031-02-28T00:00:00.25+02:00", 1_929_996_000_250_000 - 1_930_000_000_000_000, 120),
    ]
