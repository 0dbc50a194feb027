"""A busy source's rows are joined in many tasks, not in one."""

from __future__ import annotations

import pytest
from events_factory import event, frame
from pyspark.sql import functions as F

from loginlens.operators.events import SEQ
from loginlens.operators.spread import join_spread
from loginlens.streaming.alert_store import AlertStore


@pytest.fixture
def shuffled_joins(spark):
    """Small tables are joined as large ones are."""
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in held}
    for name, value in held.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def busy_events(spark):
    rows = [event(n, n, ip="192.0.2.1") for n in range(400)] + [event(1000 + n, n, ip=f"10.0.0.{n}") for n in range(9)]
    return frame(spark, rows)


def tasks_of_busy_source(joined):
    counts = joined.filter("source_ip = '192.0.2.1'").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in counts) == 400
    return len(counts)


def test_a_busy_key_is_spread_and_no_row_is_lost(spark, shuffled_joins):
    events = busy_events(spark)
    sources = events.groupBy("source_ip").agg(F.count(F.lit(1)).alias("n")).filter("source_ip != '10.0.0.3'")
    joined = join_spread(events, sources, ["source_ip"], SEQ)
    assert tasks_of_busy_source(joined) > 2
    plain = events.join(sources, "source_ip")
    assert joined.columns == plain.columns
    assert sorted(joined.collect()) == sorted(plain.collect())


def test_the_alert_store_spreads_a_busy_source(spark, shuffled_joins):
    events = busy_events(spark)
    store = AlertStore(spark, "unused")
    context = store._context(events, store._hull(events, ["source_ip"], 60_000_000), ["source_ip"])
    assert tasks_of_busy_source(context) > 2
