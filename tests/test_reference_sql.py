"""Every plan with reference SQL beside it must return exactly what DuckDB
returns for that SQL, on regular tables and on tables with odd rows (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from sluice.plans import feeds, history, payments, sensors, shop, sinks, streams
from tests.compare import as_bag, diff, duck

MODULES = [feeds, history, payments, sensors, shop, sinks, streams]


def _pairs():
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, attr), id=fn.__name__)


PAIRS = list(_pairs())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", PAIRS)
def test_plan_matches_reference_sql(spark, data_dir, scale, plan, sql):
    folder = f"{data_dir}/{scale}"
    got = as_bag(plan(spark, folder).collect())
    want = as_bag(duck(folder).execute(sql).fetchall())
    assert got == want, diff(got, want)


def test_every_plan_with_sql_is_covered():
    assert len(PAIRS) >= 55


SLICED = ["running_max", "running_max_by", "running_count", "running_reduce", "jump_alert", "count_window_sliding",
          "count_window_tumbling", "top_values", "lateness_audit", "allowed_lateness", "late_rows",
          "lateness_by_sensor", "watermark_in_order", "watermark_bounded", "session_event_time",
          "session_dynamic_gap", "session_ingest_time", "user_sessions", "word_count_running", "page_views_running",
          "unique_visitors_running", "sensor_silence", "rising_alarm", "rising_alarm_restart",
          "high_water_episodes", "sensor_history_archive", "next_item_suggestions"]


@pytest.mark.parametrize("plan,sql", [p for p in PAIRS if p.id in SLICED])
def test_sliced_scans_match_reference_sql(spark, data_dir, plan, sql):
    """The same plans with slices of at most 400 rows, so that busy keys are
    cut into many slices and the stitching across slices is exercised."""
    folder = f"{data_dir}/odd"
    spark.conf.set("spark.sluice.scan.rowsPerBucket", "400")
    try:
        got = as_bag(plan(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sluice.scan.rowsPerBucket")
    want = as_bag(duck(folder).execute(sql).fetchall())
    assert got == want, diff(got, want)


def test_sliced_list_is_covered():
    assert {p.id for p in PAIRS} >= set(SLICED)
