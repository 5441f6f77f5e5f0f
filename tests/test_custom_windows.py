"""A caller's own functions and accumulators over windows, and the thinning of histories."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.operators.custom import accumulate_windows, process_windows
from sluice.operators.thinning import register_thinning, thinned

ROWS = [(key, t, (t * 7919) % 1009) for key in ("a", "b", None) for t in range(0, 4000, 3)]
TIME = lambda: F.timestamp_seconds("t")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(random.Random(1).sample(ROWS, len(ROWS)), "key string, t long, v long").repartition(6)


def test_a_function_sees_a_whole_window_in_order_and_in_parts(spark, rows):
    def changes(batches):
        last, turns, parts = None, 0, 0
        for batch in batches:
            parts += 1
            for v in batch["v"].to_pylist():
                turns += last is not None and v < last
                last = v
        yield pa.RecordBatch.from_pydict({"turns": [turns], "parts": [parts]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = process_windows(rows, ["key"], TIME(), "1 hour", ["t"], changes, "turns int, parts int").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 6 and max(r.parts for r in got) > 1
    for r in got:
        levels = [v for key, t, v in ROWS if key == r.key and t // 3600 == r.window_start.timestamp() // 3600]
        assert r.turns == sum(b < a for a, b in zip(levels, levels[1:]))
    assert process_windows(rows.limit(0), ["key"], TIME(), "1 hour", ["t"], changes, "turns int, parts int").count() == 0


class Spread:
    """Distance between the largest and the smallest value, which takes two numbers to keep."""

    def create(self):
        return None

    def add(self, state, rows):
        return self.merge(state, (min(rows["v"].to_pylist()), max(rows["v"].to_pylist())))

    def merge(self, one, other):
        return (min(one[0], other[0]), max(one[1], other[1])) if one and other else one or other

    def result(self, state):
        return {"spread": state[1] - state[0]}


@pytest.mark.parametrize("parts", [1, 13])
def test_an_accumulator_gives_the_same_for_any_partitioning(rows, parts):
    got = accumulate_windows(rows.repartition(parts), ["key"], TIME(), "10 minutes", Spread(), "spread long").collect()
    want = {}
    for key, t, v in ROWS:
        want.setdefault((key, t // 600 * 600), []).append(v)
    assert {(r.key, int(r.window_start.timestamp())): r.spread for r in got} == {k: max(v) - min(v) for k, v in want.items()}


@pytest.mark.parametrize("rows_per_bucket", [3, 40, None])
def test_histories_are_thinned_alike_whole_and_in_slices(spark, rows_per_bucket):
    draw, level, history = random.Random(5), 50, []
    for seq in range(600):
        level += draw.choice([-9, -4, -1, 0, 1, 3, 8])
        history.append((seq, draw.choice("ab"), seq // 2, level if draw.random() > 0.05 else None))
    want = []
    for sensor in "ab":
        kept, seen = [], set()
        for seq, name, ts, vc in history:
            if name != sensor or vc is None or (ts, vc) in seen:
                continue
            seen.add((ts, vc))
            if not kept or abs(vc - kept[-1][3]) >= 10:
                kept.append([seq, sensor, ts, vc, 0, ts])
            kept[-1][4:] = kept[-1][4] + 1, ts
        want += map(tuple, kept)
    readings = spark.createDataFrame(history, "seq long, sensor_id string, ts long, vc int")
    assert sorted(map(tuple, thinned(readings, 10, rows_per_bucket).collect())) == sorted(want)


def test_thinning_is_called_from_sql(spark):
    name = register_thinning(spark, 10)
    spark.createDataFrame([(i, "s", i, vc) for i, vc in enumerate([10, 15, 19, 20, 11, 10])], "seq long, sensor_id string, ts long, vc int").createOrReplaceTempView("levels")
    got = spark.sql(f"SELECT vc, n FROM {name}(TABLE(levels) PARTITION BY sensor_id ORDER BY (ts, seq))").collect()
    assert [tuple(r) for r in got] == [(10, 3), (20, 2), (10, 1)]
