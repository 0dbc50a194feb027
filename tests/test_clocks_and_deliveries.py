"""Clock drift, and repeated deliveries on a stream, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from loginlens.plans.clocks import correct_clocks
from loginlens.streaming import recent

START = dt.datetime(2031, 3, 14, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def test_clocks_are_measured_by_the_quickest_delivery(spark):
    second = dt.timedelta(seconds=1)
    rows = [
        ("fast", START + 90 * second, START),  # clock ahead
        ("fast", START + 200 * second, START + 150 * second),
        ("fast", START + 2 * HOUR, None),
        ("slow", START + HOUR, START + HOUR + 300 * second),
        ("slow", START + HOUR, START + 2 * HOUR),  # exactly an hour still counts
        ("slow", START - second, START + 9 * HOUR),  # the day before, held up
        (None, START, START + second),
    ]
    leads, corrected = correct_clocks(spark.createDataFrame(rows, "hostname string, timestamp timestamp, received_at timestamp"))
    found = {(r.hostname, r.day.day): (r.events, r.clock_ahead_us) for r in leads.collect()}
    assert found == {("fast", 14): (3, 90_000_000), ("slow", 14): (2, -300_000_000), ("slow", 13): (1, None), (None, 14): (1, -1_000_000)}
    times = corrected.selectExpr("unix_micros(corrected_time) - unix_micros(received_at) as late", "unix_micros(corrected_time) - unix_micros(timestamp) as moved").collect()
    assert len(times) == len(rows) and all(r.late is None or r.late <= 0 for r in times)
    assert Counter(r.moved // 1_000_000 for r in times) == {-90: 3, 300: 2, 0: 1, 1: 1}


def test_a_stream_forgets_events_that_can_only_come_late(spark, tmp_path):
    pick = random.Random(8)
    rows = []
    for n in range(300):
        when = START + pick.randrange(200) * HOUR
        for _ in range(pick.choice([1, 1, 2, 3])):
            rows.append(("s", n, when, when + pick.choice([0, 1, 5, 23, 24, 25, 40]) * HOUR, f"text {n}"))
    rows.sort(key=lambda r: r[3])
    schema = "source_file string, line_number long, timestamp timestamp, arrived_at timestamp, raw string"
    state, cuts = [], [0, 100, 101, 280, 400, len(rows)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(rows[a:b], schema).write.parquet(f"{tmp_path}/in/{part}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        for start, name in ((recent.start_recent_dedupe, "main"), (recent.start_delivery_log, "log")):
            query = start(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}-state", available_now=True)
            query.awaitTermination()
            if name == "main":
                state.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])

    want, seen = Counter(), set()
    for file, n, when, arrived, _ in rows:
        outcome = "late" if arrived - when > 24 * HOUR else "repeat" if n in seen else "emitted"
        seen |= {n} if outcome == "emitted" else set()
        want[file, n, outcome] += 1
    found = recent.delivery_outcomes(spark, f"{tmp_path}/main", f"{tmp_path}/log").collect()
    assert {(r.source_file, r.line_number, r.outcome): r.deliveries for r in found} == want
    late = spark.read.parquet(f"{tmp_path}/log").filter("late = 'true'")
    assert late.filter("raw is null").count() == 0 and late.count() == sum(v for k, v in want.items() if k[2] == "late")
    assert max(state) < len(seen) / 1.5 and state[-1] < len(seen) / 3
