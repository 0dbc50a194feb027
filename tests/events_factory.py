"""Login events for rule tests, all made up for them."""

from __future__ import annotations

import datetime as dt

from loginlens.operators.events import prepare_events

START = dt.datetime(2031, 3, 14, 9, tzinfo=dt.timezone.utc)

COLUMNS = {
    "source_file": "string", "line_number": "long", "timestamp": "timestamp", "utc_offset_minutes": "int", "hostname": "string",
    "username": "string", "source_ip": "string", "source_port": "int", "status": "string", "auth_method": "string", "raw": "string",
}
SCHEMA = ", ".join(map(" ".join, COLUMNS.items()))


def event(n, seconds, status="failure", user="deploy", ip="192.0.2.77", host="web-3", file="stream-a"):
    """The ``n``-th event of a stream, ``seconds`` after ``START``."""
    when = START + dt.timedelta(seconds=seconds)
    return (file, n, when, 0, host, user, ip, 1024 + n, status, "password", f"#{n} {status} of {user} at {host} by {ip}")


def frame(spark, rows):
    return prepare_events(spark.createDataFrame(rows, SCHEMA))


def seq_events(moments):
    """Events of one stream from pairs of seconds and other values of ``event``."""
    return [event(n, seconds, **values) for n, (seconds, values) in enumerate(moments, 1)]


def timeline(minutes: str):
    """One character a minute: a small letter is a failed login of the account
    of that name, a capital one its success, a point a quiet minute."""
    return seq_events(
        (60 * m, {"user": x.lower(), "status": "success" if x.isupper() else "failure"}) for m, x in enumerate(minutes) if x != "."
    )
