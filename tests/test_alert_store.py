"""The incremental alert store equals batch detection for any batch split."""

from __future__ import annotations

import os
import uuid

from events_factory import SCHEMA, seq_events
from loginlens.operators.events import prepare_events
from loginlens.plans import rules
from loginlens.streaming import streams
from loginlens.streaming.alert_store import FILES_A_DAY, AlertStore

COLS = ["rule_id", "source_ip", "username", "first_seen", "last_seen", "event_count"]


def _rows(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.collect())


def _store(spark):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"store-{uuid.uuid4().hex[:8]}")
    return AlertStore(spark, root)


def _scenario():
    spec = [(s, {}) for s in range(5)]                                   # burst at 0..4
    spec += [(3600 + s, {}) for s in range(5)]                           # equal burst later
    spec += [(7200 + s, {"user": u}) for s, u in enumerate("abcd")]      # spray
    spec += [(9000, {"ip": "10.1.1.1"}), (9001, {"ip": "10.1.1.1"}), (9002, {"ip": "10.1.1.1"}),
             (9003, {"ip": "10.1.1.1", "status": "success"}), (9004, {"ip": "10.1.1.1", "status": "success"})]
    return seq_events(spec)


def test_store_equals_batch_for_several_splits(spark):
    rows = _scenario()
    want = _rows(rules.detect_all(prepare_events(spark.createDataFrame(rows, SCHEMA))))
    splits = [
        [rows],
        [rows[5:10], rows[0:5], rows[10:]],                 # the later burst arrives first
        [rows[i::3] for i in range(3)],                     # interleaved
        [list(reversed(rows[16:])), rows[:16]],             # success before its failures
    ]
    for batches in splits:
        store = _store(spark)
        for i, b in enumerate(batches):
            store.merge(spark.createDataFrame(b, SCHEMA), i)
        assert _rows(store.current_alerts()) == want


def test_replayed_batches_change_nothing(spark):
    rows = _scenario()
    store = _store(spark)
    store.merge(spark.createDataFrame(rows[:10], SCHEMA), 0)
    store.merge(spark.createDataFrame(rows[10:], SCHEMA), 1)
    before = _rows(store.current_alerts())
    store.merge(spark.createDataFrame(rows[:10], SCHEMA), 1)   # same id: skipped
    store.merge(spark.createDataFrame(rows[:10], SCHEMA), 2)   # new id, known events
    assert _rows(store.current_alerts()) == before


def test_files_of_a_day_do_not_grow_with_the_tasks(spark):
    events = spark.createDataFrame(seq_events((s, {}) for s in range(300)), SCHEMA)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}  # as in micro-batches
    before = {name: spark.conf.get(name) for name in settings}
    store = _store(spark)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        store.merge(events, 0)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert store.stored_events().count() == 300
    assert len(store.stored_events().inputFiles()) <= FILES_A_DAY


def test_micro_batches_are_merged_with_adaptive_plans(spark, monkeypatch):
    rows, root = _scenario(), _store(spark).root
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}-incoming")
    merge, adaptive = AlertStore.merge, []

    def recorded(store, batch, batch_id):
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        merge(store, batch, batch_id)

    monkeypatch.setattr(AlertStore, "merge", recorded)
    incoming = spark.readStream.schema(SCHEMA).parquet(f"{root}-incoming")
    streams.start_alert_stream(incoming, root, f"{root}-progress", available_now=True).awaitTermination()
    assert adaptive == ["true"]
    want = _rows(rules.detect_all(prepare_events(spark.createDataFrame(rows, SCHEMA))))
    assert _rows(AlertStore(spark, root).current_alerts()) == want
