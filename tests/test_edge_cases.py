"""Small hand-worked inputs: ties, window bounds, late rows and split rules."""

from __future__ import annotations

import collections
import datetime
import random

import pytest
from pyspark.sql import functions as F

from sluice.functions.text import split_keep_leading
from sluice.operators import alarms, joins, lateness, running, traffic, windows, words
from sluice.operators.routing import route_thresholds
from sluice.sources.tables import CONTROL_EVENTS, SENSOR_READINGS
from tests.compare import as_bag

T0 = datetime.datetime(2026, 5, 4)


def readings(spark, rows, sensor="s1"):
    """rows: (ts, vc) in arrival order; seq follows the list order."""
    data = [(i + 1, sensor, ts, vc, T0 + datetime.timedelta(seconds=ts)) for i, (ts, vc) in enumerate(rows)]
    return spark.createDataFrame(data, SENSOR_READINGS)


def test_split_keeps_leading_and_inner_empties(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x",), (None,), ("\ta b",)], "value string")
    got = [r[0] for r in df.select(split_keep_leading("value")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x"], None, ["\ta", "b"]]


def test_tokens_positions(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, "  "), (3, "")], "line_id long, value string")
    got = sorted(tuple(r) for r in words.tokens(df).collect())
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (3, 0, "")]


def test_route_thresholds(spark):
    df = readings(spark, [(1, 1), (2, 2), (3, 5), (4, 6), (5, None)])
    got = sorted((r.vc if r.vc is not None else -1, r.route) for r in route_thresholds(df).collect())
    assert got == [(-1, "main"), (1, "low"), (1, "main"), (2, "main"), (5, "main"), (6, "high"), (6, "main")]


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1000])
def test_running_max_and_max_by(spark, rows_per_bucket):
    df = readings(spark, [(1, 5), (2, 9), (3, 9), (4, 7)])
    got = sorted((r.seq, r.ts, r.vc) for r in running.running_max(df, rows_per_bucket=rows_per_bucket).collect())
    assert got == [(1, 1, 5), (2, 1, 9), (3, 1, 9), (4, 1, 9)]
    by = running.running_max_by(df, rows_per_bucket=rows_per_bucket).collect()
    assert sorted((r.seq, r.best.ts, r.best.vc) for r in by) == [(1, 1, 5), (2, 2, 9), (3, 2, 9), (4, 2, 9)]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1000])
def test_count_windows(spark, rows_per_bucket):
    df = readings(spark, [(i, i) for i in range(1, 8)])
    tumble = running.count_window_tumbling(df, 5, rows_per_bucket=rows_per_bucket).collect()
    assert [(r.win_no, r.ts, r.vc_sum) for r in tumble] == [(0, 1, 15)]
    slide = running.count_window_sliding(df, 5, 2, rows_per_bucket=rows_per_bucket).collect()
    assert sorted((r.row_no, r.ts, r.vc_sum) for r in slide) == [(2, 1, 3), (4, 1, 10), (6, 2, 20)]


@pytest.mark.parametrize("rows_per_bucket", [1, 1000])
def test_jump_alert_previous_starts_at_zero(spark, rows_per_bucket):
    df = readings(spark, [(1, 10), (2, 19), (3, 9), (4, 9)])
    got = sorted((r.seq, r.prev_vc) for r in running.jump_alerts(df, rows_per_bucket=rows_per_bucket).collect())
    assert got == [(1, 0), (3, 19)]


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1000])
def test_top_values_running(spark, rows_per_bucket):
    df = readings(spark, [(1, 5), (2, 9), (3, 9), (4, 7)])
    got = sorted((r.seq, r.top3) for r in running.top_values_running(df, 3, rows_per_bucket=rows_per_bucket).collect())
    assert got == [(1, [5]), (2, [9, 5]), (3, [9, 9, 5]), (4, [9, 9, 7])]
    final = running.top_values_final(df, 3).collect()
    assert [r.top3 for r in final] == [[9, 9, 7]]


def test_longer_top_lists_shuffle_a_hot_sensor_no_more_often(spark):
    df = readings(spark, [(i, i * 7 % 11) for i in range(1, 40)])
    plans = [running.top_values_running(df, k, rows_per_bucket=5)._jdf.queryExecution().executedPlan().toString() for k in (1, 4)]
    assert plans[0].count("Exchange hashpartitioning") == plans[1].count("Exchange hashpartitioning") > 0


def test_top_values_of_a_hot_sensor_reach_over_slices(spark):
    levels = [(i, i * 37 % 101) for i in range(1, 61)]
    got = {r.seq: r.top3 for r in running.top_values_running(readings(spark, levels), 3, rows_per_bucket=4).collect()}
    assert got == {seq: sorted((v for s, v in levels if s <= seq), reverse=True)[:3] for seq, _ in levels}


def _bounds(rows):
    return sorted((int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.cnt) for r in rows)


def test_sliding_event_time_windows(spark):
    df = readings(spark, [(3, 1), (5, 1), (6, 1)])
    got = _bounds(windows.window_counts(df, ["sensor_id"], F.timestamp_seconds("ts"), "6 seconds", "3 seconds").collect())
    assert got == [(0, 6, 2), (3, 9, 3), (6, 12, 1)]


@pytest.mark.parametrize("rows_per_bucket", [1, 1000])
def test_event_time_sessions(spark, rows_per_bucket):
    df = readings(spark, [(1, 1), (3, 1), (6, 1)])
    s = windows.sessions(df, ["sensor_id"], F.col("ts"), F.col("ts") + 2, {"cnt": F.lit(1).cast("long")},
                         rows_per_bucket=rows_per_bucket).collect()
    assert sorted((r.session_start, r.session_end, r.cnt) for r in s) == [(1, 5, 2), (6, 8, 1)]


@pytest.mark.parametrize("rows_per_bucket", [1, 1000])
def test_dynamic_gap_sessions(spark, rows_per_bucket):
    df = readings(spark, [(1, 10), (3, 1), (8, 1), (20, 2)])
    s = windows.sessions(df, ["sensor_id"], F.col("ts"), F.col("ts") + F.col("vc"), {"cnt": F.lit(1).cast("long")},
                         rows_per_bucket=rows_per_bucket).collect()
    assert sorted((r.session_start, r.session_end, r.cnt) for r in s) == [(1, 11, 3), (20, 22, 1)]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1000])
def test_allowed_lateness_classes(spark, rows_per_bucket):
    df = readings(spark, [(t, 1) for t in (1, 4, 7, 2, 8, 3, 11, 4)])
    audited = lateness.lateness_audit(df, rows_per_bucket=rows_per_bucket)
    status = {r.seq: r.status for r in audited.collect()}
    assert status[4] == "on_time" and status[6] == "late_update" and status[8] == "too_late"
    counts = _bounds(lateness.counted_windows(audited).collect())
    assert counts == [(0, 5, 4), (5, 10, 2), (10, 15, 1)]


def test_follow_up_event_time_fires_once_per_second(spark):
    df = readings(spark, [(1, 1), (1, 2), (2, 3)])
    got = sorted(r[0] for r in df.select((F.col("ts") + 5).alias("f")).distinct().collect())
    assert got == [6, 7]


ALARM_ROWS = [(1, 10), (2, 20), (4, 30), (7, 40), (8, 35), (9, 36), (10, 36)]


def test_rising_alarm_cancel(spark):
    got = sorted(r.alarm_ts for r in alarms.rising_alarms(readings(spark, ALARM_ROWS), "cancel").collect())
    assert got == [6]


def test_rising_alarm_restart(spark):
    got = sorted(r.alarm_ts for r in alarms.rising_alarms(readings(spark, ALARM_ROWS), "restart").collect())
    assert got == [6, 15]


def test_single_reading_alarms_at_end(spark):
    got = [r.alarm_ts for r in alarms.rising_alarms(readings(spark, [(3, 1)]), "cancel").collect()]
    assert got == [8]


def test_reconcile_drops_empty_ids(spark):
    orders = spark.createDataFrame([(1, "pay", "", 1), (2, "pay", "a", 2), (3, "pay", "b", 3), (4, "create", None, 1)],
                                   "order_id long, event_type string, tx_id string, ts long")
    receipts = spark.createDataFrame([("a", "card", 5), ("c", "bank", 6)], "tx_id string, pay_channel string, ts long")
    assert [r.tx_id for r in joins.matched_payments(joins.payment_rows(orders, receipts)).collect()] == ["a"]
    un = sorted((r.tx_id, r.side) for r in joins.unmatched(orders, receipts).collect())
    assert un == [("b", "order"), ("c", "receipt")]


@pytest.mark.parametrize("rows_per_bucket", [1, None])
def test_apply_control_from_its_own_instant(spark, rows_per_bucket):
    ctl = spark.createDataFrame([(1, 2, "1"), (2, 4, "0"), (3, 6, "x")], CONTROL_EVENTS)
    data = readings(spark, [(1, 0), (2, 0), (5, 0), (7, 0)])
    got = joins.apply_controls(data, ctl, rows_per_bucket=rows_per_bucket).collect()
    assert [r.mode for r in sorted(got, key=lambda r: r.seq)] == ["other", "1", "0", "other"]


def test_apply_control_same_instant_larger_id_wins(spark):
    ctl = spark.createDataFrame([(1, 2, "0"), (2, 2, "1"), (3, 3, None), (4, 5, " 1")], CONTROL_EVENTS)
    data = readings(spark, [(2, 0), (4, 0), (9, 0)])
    got = joins.apply_controls(data, ctl).collect()
    assert [r.mode for r in sorted(got, key=lambda r: r.seq)] == ["1", "other", "other"]


def test_apply_control_without_controls(spark):
    ctl = spark.createDataFrame([], CONTROL_EVENTS)
    data = readings(spark, [(1, 0), (5, 0)])
    assert {r.mode for r in joins.apply_controls(data, ctl).collect()} == {"other"}


def test_running_views_and_visitors(spark):
    from sluice.sources.tables import USER_BEHAVIOR

    rows = [(1, 10, 1, "pv", 1), (2, 10, 1, "buy", 2), (1, 10, 1, "pv", 3), (3, 10, 1, "pv", 4), (4, 10, 1, "PV", 5)]
    df = spark.createDataFrame(rows, USER_BEHAVIOR)
    assert sorted(tuple(r) for r in traffic.page_views_running(df).collect()) == [(1, 1), (3, 2), (4, 3)]
    assert sorted(tuple(r) for r in traffic.unique_visitors_running(df).collect()) == [(1, 1), (3, 1), (4, 2)]
    assert traffic.page_views(df).first().pv == 3 and traffic.unique_visitors(df).first().uv == 2


def test_window_sums_do_not_carry_over(spark):
    df = readings(spark, [(1, 1), (4, 2), (5, 4)])
    got = windows.window_counts(df, ["sensor_id"], F.timestamp_seconds("ts"), "5 seconds",
                                aggs=[F.sum(F.col("vc").cast("long")).alias("vc_sum")]).collect()
    assert sorted((int(r.window_start.timestamp()), r.vc_sum) for r in got) == [(0, 3), (5, 4)]


def test_views_on_empty_log_are_zero(spark):
    from sluice.sources.tables import USER_BEHAVIOR

    empty = spark.createDataFrame([], USER_BEHAVIOR)
    assert traffic.page_views(empty).first().pv == 0
    assert traffic.unique_visitors(empty).first().uv == 0


def test_utc_dates_ignore_session_zone(spark):
    from sluice.functions.time import utc_date, utc_hour

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(utc_date(F.lit(1777852800 + 3600 * 23)).alias("d"),
                                    utc_hour(F.lit(1777852800 + 3600 * 23)).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (str(row.d), row.h) == ("2026-05-04", 23)


def test_registered_length_same_from_sql_and_columns(spark):
    from sluice.functions.sql import register_length

    # Made-up lines for the test: an emoji, a decomposed accent, a zero-width space, tabs, empty and null.
    df = spark.createDataFrame([(1, "a😀"), (2, "é"), (3, "x​y"), (4, "\t \t"), (5, ""), (6, None)],
                               "line_id long, value string")
    name = register_length(spark)
    df.createOrReplaceTempView("length_probe")
    from_sql = {r.line_id: r.n for r in spark.sql(f"SELECT line_id, {name}(value) AS n FROM length_probe").collect()}
    from_cols = {r.line_id: r.n for r in df.select("line_id", F.call_function(name, "value").alias("n")).collect()}
    assert from_sql == from_cols == {1: 2, 2: 2, 3: 3, 4: 3, 5: 0, 6: None}


@pytest.mark.parametrize("end", ["\r", "\n", " "])
def test_line_ends_are_no_separators(spark, end):
    from sluice.functions.parse import parsed_reading
    from sluice.functions.sql import register_split
    from sluice.functions.text import split_keep_leading

    df = spark.createDataFrame([(f"a  {end}", f"b__{end}", f"s1,12,5{end}")], "spaces string, scores string, line string")
    row = df.select(split_keep_leading("spaces").alias("words"), parsed_reading("line").alias("reading")).first()
    assert row.words == ["a", "", end] and row.reading is None
    name = register_split(spark)
    df.createOrReplaceTempView("line_ends")
    pieces = spark.sql(f"SELECT p.word FROM line_ends, LATERAL {name}(scores) p ORDER BY p.pos").collect()
    assert [r.word for r in pieces] == ["b", "", end]


def test_slices_hold_equal_rows_despite_an_outlier(spark):
    from sluice.operators.scan import BUCKET, bucket_hot_keys

    df = spark.range(20_000).select(F.lit("a").alias("k"), F.when(F.col("id") == 0, 0).otherwise(F.col("id") + 10**9).alias("ts"))
    cut, sliced = bucket_hot_keys(df, ["k"], F.col("ts"), 1_000)
    sizes = [r["count"] for r in cut.groupBy(BUCKET).count().collect()]
    assert sliced and sum(sizes) == 20_000 and max(sizes) <= 2_000 and len(sizes) >= 15


def test_null_keys_survive_slicing(spark):
    df = spark.createDataFrame([(i, None if i % 2 else "a", i) for i in range(8)], "seq long, sensor_id string, vc int")
    for operator in (running.top_values_running, running.running_count):
        whole, cut = (sorted(map(str, operator(df, rows_per_bucket=n).collect())) for n in (None, 1))
        assert whole == cut and len(cut) == 8


def test_click_bill_corrects_a_day_and_leaves_others(spark, tmp_path):
    from sluice.plans.shop import users_over_click_limit, write_click_bill

    # Made-up clicks: user 1 goes beyond a limit of 2 on the first day; one click is sent twice.
    schema = "click_seq long, user_id long, ad_id long, province string, city string, ts long"
    clicks = [(1, 1, 7, "p", "c", 10), (2, 1, 7, "p", "c", 10), (3, 1, 7, None, "c", 11), (4, 1, 7, "q", "c", 12), (5, 2, 7, "p", "c", 90_000)]
    bill, over = f"{tmp_path}/bill", f"{tmp_path}/over"
    read = lambda: sorted((str(r.day), r.province or "", r.clicks, r.billable) for r in spark.read.parquet(bill).collect())
    write_click_bill(spark.createDataFrame(clicks, schema), bill, over, limit=2)
    assert read() == [("1970-01-01", "", 1, 1), ("1970-01-01", "p", 1, 1), ("1970-01-01", "q", 1, 0), ("1970-01-02", "p", 1, 1)]
    assert [(str(r.day), r.user_id, r.ad_id, r.clicks) for r in users_over_click_limit(spark, over).collect()] == [("1970-01-01", 1, 7, 3)]
    write_click_bill(spark.createDataFrame([*clicks[4:], (6, 3, 7, "p", "c", 90_001)], schema), bill, over, limit=2)
    assert read()[-1] == ("1970-01-02", "p", 2, 2) and len(read()) == 4


def test_top_items_sliding_fans_out_only_likely_items(spark):
    """Few popular items, many rare ones, and rows without an item or a time, against a count of every window."""
    rng = random.Random(5)
    rows = [(rng.choice([None, *[n for n in range(1, 8) for _ in range(40 // n)], *range(10, 60)]),
             rng.choice([None, *range(-900, 6000, 7)])) for _ in range(3000)]
    views = collections.Counter()
    for item, ts in rows:
        for off in range(3):
            views[None if ts is None else ts // 300 * 300 - off * 300, item] += 1
    want = []
    for start in {start for start, _ in views}:
        found = sorted((-n, item is not None, item or 0) for (s, item), n in views.items() if s == start)[:3]
        want += [(start, rank, item if given else None, -n) for rank, (n, given, item) in enumerate(found, 1)]
    df = spark.createDataFrame(rows, "item_id long, ts long").withColumn("behavior", F.lit("pv"))
    top = traffic.top_items_sliding(df, 3, 900, 300)
    got = top.select(F.unix_seconds("window_start"), "item_rank", "item_id", "views").collect()
    assert as_bag(got) == as_bag(want)
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "__mark" in plan[plan.index("Generate explode"):]
