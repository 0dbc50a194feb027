"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = [
    "auth_log_lines",
    "auth_events",
    "log_files",
    "detection_settings",
    "address_allowlist",
    "analyst_verdicts",
    "events",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalize(rows, columns) -> Counter:
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def duck(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, sql: str, base_dir: str, columns=None):
    cols, rows = duck(sql, base_dir)
    columns = columns or df.columns
    got = normalize(df.collect(), columns)
    want = normalize([dict(zip(cols, r)) for r in rows], columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
    return sum(got.values())
