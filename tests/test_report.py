"""The end-to-end report job writes consistent tables."""

from __future__ import annotations

import os
import uuid

import pytest

from loginlens.config import DetectionSettings
from loginlens.plans import ingest, rules


def test_bad_parameters_fail_before_reading():
    with pytest.raises(ValueError, match="spray_window_minutes must be at least 1"):
        DetectionSettings(spray_window_minutes=0)


def test_written_events_and_rejected_lines(spark):
    good = "2031-03-14T09:00:00Z web-3 sshd[7]: Accepted publickey for ana from 2001:DB8::1 port 22 ssh2\r"  # made up
    lines = spark.createDataFrame([("f", n, x) for n, x in enumerate([good, "", "\r", " ", good])], "source_file string, line_number long, raw string")
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"lines-{uuid.uuid4().hex[:8]}")
    rejected = ingest.write_quarantine(ingest.classify_lines(lines, partitions=3), root)
    assert [tuple(r) for r in rejected.collect()] == [("f", 3, " ", "not_sshd")]
    assert sorted(r.line_number for r in spark.read.parquet(f"{root}/events").collect()) == [0, 4]
    assert tuple(spark.read.parquet(f"{root}/counts").first()) == (5, 2, 1, 2)
