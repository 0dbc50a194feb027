"""Column functions against Python's standard library."""

from __future__ import annotations

import datetime as dt
import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loginlens.functions.ip import add_canonical_ip
from loginlens.functions.sshd import add_event_time
from loginlens.functions.text import python_repr


def _py_ip(text):
    try:
        return str(ipaddress.ip_address(text))
    except ValueError:
        return None


FIXED = [
    "010.0.0.1", "1.2.3", "1.2.3.4/32", "1::2::3", "[::1]", "fe80::1%", "2001:DB8:0:0:1:0:0:1",
    "1:2:3:4:5:6:7::", "::ffff:102:304", "64:ff9b::1.2.3.4", "fe80::0001%Eth0", "2001:0db8:0:0:0:0:0:1",
    "::", "::1", "999.0.0.1", "0.0.0.0", "::ffff:1.2.3.4", "1:0:0:2:0:0:0:3", "12345::1", "",
]

hextet = st.one_of(st.just(""), st.just("0"), st.text("0123456789abcdefABCDEF", min_size=1, max_size=5))
v6_text = st.builds(
    lambda parts, tail, zone: ":".join(parts) + tail + zone,
    st.lists(hextet, min_size=1, max_size=9),
    st.one_of(st.just(""), st.builds(lambda q: ":" + ".".join(map(str, q)), st.lists(st.integers(0, 300), min_size=4, max_size=4))),
    st.sampled_from(["", "", "%eth0", "%", "%a%b"]),
)
v4_text = st.builds(lambda q: ".".join(q), st.lists(st.sampled_from(["0", "1", "01", "255", "256", "99", "100"]), min_size=3, max_size=5))


def test_fixed_addresses(spark):
    df = add_canonical_ip(spark.createDataFrame([(a,) for a in FIXED], "a string"), "a", "c")
    for r in df.collect():
        assert r.c == _py_ip(r.a), r.a


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(v6_text, v4_text), min_size=20, max_size=60))
def test_random_addresses(spark, texts):
    df = add_canonical_ip(spark.createDataFrame([(a,) for a in texts], "a string"), "a", "c")
    for r in df.collect():
        assert r.c == _py_ip(r.a), r.a
        if r.c is not None:
            assert _py_ip(r.c) == r.c


TIMES = [
    ("2026-03-01T09:00:00+02:00", dt.datetime(2026, 3, 1, 7, tzinfo=dt.timezone.utc), 120),
    ("2026-03-01T09:00:00.1234569Z", dt.datetime(2026, 3, 1, 9, 0, 0, 123456, tzinfo=dt.timezone.utc), 0),
    ("2026-03-01T09:00:00.5", dt.datetime(2026, 3, 1, 9, 0, 0, 500000, tzinfo=dt.timezone.utc), 0),
    ("2026-03-01T09:00:00-05:99", dt.datetime(2026, 3, 1, 15, 39, tzinfo=dt.timezone.utc), -399),
    ("May  4 01:14:35", dt.datetime(2025, 5, 4, 1, 14, 35, tzinfo=dt.timezone.utc), 0),
    ("Feb 29 01:00:00", None, None),
    ("2026-02-30T10:00:00Z", None, None),
    ("2026-03-03T24:00:00Z", None, None),
    ("2026-03-03T10:00:60Z", None, None),
    ("0000-03-03T10:00:00Z", None, None),
    ("Foo  3 10:00:00", None, None),
    ("2026-03-03T10:00:00+24:00", None, None),
]


def test_time_parsing(spark):
    df = spark.createDataFrame([(t, 2025) for t, _, _ in TIMES], "tt string, yr int")
    rows = {r.tt: r for r in add_event_time(df, "tt", "yr").collect()}
    for text, want, offset in TIMES:
        r = rows[text]
        if want is None:
            assert r.t is None, text
        else:
            assert r.t == (want - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1), text
            assert r.utc_offset_minutes == offset, text


def test_leap_day_syslog_year(spark):
    df = spark.createDataFrame([("Feb 29 01:00:00", 2024)], "tt string, yr int")
    assert add_event_time(df, "tt", "yr").first().t is not None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=5, max_size=20))
def test_python_repr(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "u string").select("u", python_repr(F.col("u")).alias("r"))
    for r in df.collect():
        if all(ord(c) < 0x10000 for c in r.u):
            assert r.r == repr(r.u), r.u
