"""Rising alarms against a direct Python model of the rule."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators.alarms import rising_alarms
from sluice.plans import sensors
from sluice.sources.tables import SENSOR_READINGS


def model(rows, mode, delay=5):
    """rows: (sensor, ts, seq, vc) with vc not null. Returns sorted (sensor, alarm)."""
    by_key = defaultdict(list)
    for s, ts, seq, vc in rows:
        by_key[s].append((ts, seq, vc))
    out = []
    for s, items in by_key.items():
        last = deadline = None
        for ts, _, vc in sorted(items):
            if deadline is not None and ts > deadline:
                out.append((s, deadline))
                deadline = None
                if mode == "cancel":
                    last = None
            if last is None or vc > last:
                if deadline is None:
                    deadline = ts + delay
            elif mode == "cancel":
                deadline = None
            else:
                deadline = ts + delay
            last = vc
        if deadline is not None:
            out.append((s, deadline))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alarms_match_model_on_table(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = [(r.sensor_id, r.ts, r.seq, r.vc) for r in sensors.readings(spark, folder).collect() if r.vc is not None]
    for mode, plan in (("cancel", sensors.rising_alarm), ("restart", sensors.rising_alarm_restart)):
        got = sorted((r.sensor_id, r.alarm_ts) for r in plan(spark, folder).collect())
        assert got == model(rows, mode)
        sliced = rising_alarms(sensors.readings(spark, folder), mode, rows_per_bucket=500).collect()
        assert sorted((r.sensor_id, r.alarm_ts) for r in sliced) == model(rows, mode)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 6))),
                min_size=1, max_size=40), st.sampled_from([1, 2, 4, 1000]))
def test_alarms_match_model_on_random_rows(spark, raw, rpb):
    t0 = datetime.datetime(2026, 5, 4)
    data = [(i, s, ts, vc, t0) for i, (s, ts, vc) in enumerate(raw)]
    df = spark.createDataFrame(data, SENSOR_READINGS)
    rows = [(s, ts, seq, vc) for seq, s, ts, vc, _ in data if vc is not None]
    for mode in ("cancel", "restart"):
        got = sorted((r.sensor_id, r.alarm_ts) for r in rising_alarms(df, mode, rows_per_bucket=rpb).collect())
        assert got == model(rows, mode)
