"""Streaming jobs: stream equals batch, restarts lose and duplicate nothing."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import joins, running
from sluice.plans import feeds, payments, streams
from sluice.sources.tables import SCHEMAS, read_table, stream_table
from sluice.sources.text import text_stream
from sluice.streaming import jobs
from sluice.streaming.count_windows import TAIL, count_windows, level_shifts, windows_of_rows
from sluice.streaming.runs import CarriedState, latest_rows, replaced_folders
from tests.compare import as_bag


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="sluice-stream-")


def test_reconcile_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = as_bag(streams.reconcile_payments_stream(spark, folder).collect())
    assert got == as_bag(payments.reconcile_payments(spark, folder).collect())


def test_clean_feed_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = as_bag(streams.clean_sensor_feed_stream(spark, folder).collect())
    assert got == as_bag(feeds.clean_sensor_feed(spark, folder).collect())


def test_ingest_stream_quarantines_the_rest(spark, data_dir):
    folder = f"{data_dir}/odd"
    d = _scratch()
    q = jobs.ingest_lines(stream_table(spark, folder, "sensor_lines"), f"{d}/ok", f"{d}/bad", f"{d}/ck")
    q.awaitTermination()
    ok = spark.read.parquet(f"{d}/ok").drop("batch_id")
    bad = spark.read.parquet(f"{d}/bad").drop("batch_id")
    assert as_bag(ok.collect()) == as_bag(feeds.ingest_sensor_lines(spark, folder).collect())
    total = read_table(spark, folder, "sensor_lines").count()
    assert ok.count() + bad.count() == total
    assert ok.join(bad, "line_id").count() == 0


def test_word_totals_survive_restart(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = read_table(spark, folder, "text_lines")
    d = _scratch()
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    lines.where(F.col("line_id") <= cut).select("value").write.text(f"{d}/in/a")
    q = jobs.word_totals(text_stream(spark, f"{d}/in/*"), f"{d}/out", f"{d}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    lines.where(F.col("line_id") > cut).select("value").write.text(f"{d}/in/b")
    q = jobs.word_totals(text_stream(spark, f"{d}/in/*"), f"{d}/out", f"{d}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    got = latest_rows(spark, f"{d}/out", streams.WORD_COUNTS, ["word"])
    assert as_bag(got.collect()) == as_bag(feeds.word_count_batch(spark, folder).collect())


def test_file_sink_commits_each_batch_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    d = _scratch()
    for _ in range(2):
        q = jobs.readings_by_hour(stream_table(spark, folder, "sensor_readings"), f"{d}/out", f"{d}/ck")
        q.awaitTermination()
    out = spark.read.parquet(f"{d}/out")
    assert out.count() == read_table(spark, folder, "sensor_readings").count()
    assert {f.name for f in out.schema.fields} >= {"dt", "hr"}
    assert any(p.startswith("dt=") for p in os.listdir(f"{d}/out"))


def test_windowed_counts_stream_counts_late_rows(spark):
    d = _scratch()
    t0 = 1_777_852_800
    rows = [(1, 10, "p", "c", t0 + 10), (2, 10, "p", "c", t0 + 4000), (3, 10, "p", "c", t0 + 20)]
    table = f"{d}/in/ad_click_log.parquet"
    spark.createDataFrame(rows[:2], SCHEMAS["ad_click_log"]).coalesce(1).write.parquet(table)
    spark.createDataFrame(rows[2:], SCHEMAS["ad_click_log"]).coalesce(1).write.mode("append").parquet(table)
    stream = stream_table(spark, f"{d}/in", "ad_click_log", max_files_per_trigger=1)
    q = jobs.windowed_counts(stream, ["province", "ad_id"], F.timestamp_seconds("ts"), "1 hour", f"{d}/out", f"{d}/ck",
                             out="clicks")
    q.awaitTermination()
    got = sorted((r.window_start, r.clicks) for r in latest_rows(spark, f"{d}/out", streams.HOURLY_CLICKS,
                                                                  ["window_start", "province", "ad_id"]).collect())
    hour0 = datetime.datetime.fromtimestamp(t0, datetime.UTC).replace(tzinfo=None)
    assert got == [(hour0, 2), (hour0 + datetime.timedelta(hours=1), 1)]


def _one_row_files(spark, rows, folder):
    """Write each reading to its own file so a stream takes one row per batch."""
    table = f"{folder}/sensor_readings.parquet"
    for i, (ts, vc) in enumerate(rows):
        data = [(i + 1, "s1", ts, vc, datetime.datetime(2026, 5, 4) + datetime.timedelta(seconds=ts))]
        spark.createDataFrame(data, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(table)
    return folder


def test_allowed_lateness_stream_matches_batch_rule(spark):
    from sluice.streaming import lateness as live

    d = _scratch()
    folder = _one_row_files(spark, [(t, 1) for t in (1, 4, 7, 2, 8, 3, 11, 4)], f"{d}/in")
    stream = stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1)
    live.allowed_lateness_stream(stream, f"{d}/out", f"{d}/ck").awaitTermination()
    emitted = spark.read.parquet(f"{d}/out")
    status = {r.seq: r.status for r in emitted.collect()}
    assert status[6] == "late_update" and status[8] == "too_late"
    got = sorted((int(r.window_start.timestamp()), r.cnt) for r in live.final_counts(emitted).collect())
    assert got == [(0, 4), (5, 2), (10, 1)]


def test_event_time_counts_close_windows(spark):
    d = _scratch()
    folder = _one_row_files(spark, [(1, 1), (2, 1), (6, 1), (30, 1)], f"{d}/in")
    stream = stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1)
    jobs.event_time_counts(stream, ["sensor_id"], "ts", "5 seconds", "3 seconds", f"{d}/out", f"{d}/ck").awaitTermination()
    got = sorted((int(r.window_start.timestamp()), r.cnt) for r in spark.read.parquet(f"{d}/out").collect())
    assert got == [(0, 2), (5, 1)]


def test_controlled_readings_stream(spark, data_dir):
    from sluice.plans import sensors

    folder = f"{data_dir}/sf0.001"
    d = _scratch()
    q = jobs.controlled_readings(stream_table(spark, folder, "sensor_readings").select("seq", "sensor_id", "ts", "vc"),
                                 lambda: read_table(spark, folder, "control_events"), f"{d}/out", f"{d}/ck")
    q.awaitTermination()
    got = as_bag(spark.read.parquet(f"{d}/out").drop("batch_id").collect())
    assert got == as_bag(sensors.apply_control(spark, folder).collect())


def test_event_time_follow_ups_fire_once_per_instant(spark):
    from sluice.streaming.timers import follow_ups

    d = _scratch()
    folder = _one_row_files(spark, [(1, 1), (1, 2), (2, 3), (40, 1)], f"{d}/in")
    stream = stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1)
    follow_ups(stream, "sensor_id", F.timestamp_seconds("ts"), 5, f"{d}/out", f"{d}/ck").awaitTermination()
    got = sorted(r.fire_ms // 1000 for r in spark.read.parquet(f"{d}/out").collect())
    assert got == [6, 7]


def test_processing_time_follow_ups_fire_by_the_clock(spark):
    import time

    from sluice.streaming.timers import follow_ups

    d = _scratch()
    folder = _one_row_files(spark, [(1, 1), (2, 1)], f"{d}/in")
    stream = stream_table(spark, folder, "sensor_readings")
    q = follow_ups(stream, "sensor_id", None, 1, f"{d}/out", f"{d}/ck", trigger={"processingTime": "1 second"})
    schema = "sensor_id string, fire_ms long"
    fired = []
    deadline = time.time() + 90
    while time.time() < deadline and not fired:
        time.sleep(1)
        if os.path.exists(f"{d}/out/_spark_metadata"):
            fired = spark.read.schema(schema).parquet(f"{d}/out").collect()
    q.stop()
    assert [r.sensor_id for r in fired] == ["s1"]


def test_windowed_counts_with_retention_matches_when_nothing_is_late(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    d = _scratch()
    q = jobs.windowed_counts(stream_table(spark, folder, "ad_click_log"), ["province", "ad_id"],
                             F.timestamp_seconds("ts"), "1 hour", f"{d}/out", f"{d}/ck", out="clicks",
                             retention="2 days")
    q.awaitTermination()
    got = latest_rows(spark, f"{d}/out", streams.HOURLY_CLICKS, ["window_start", "province", "ad_id"])
    assert as_bag(got.select(*streams.HOURLY_CLICKS.fieldNames()).collect()) == as_bag(
        streams.ad_clicks_hourly(spark, folder).collect())


def test_clean_feed_with_retention(spark, data_dir):
    folder = f"{data_dir}/odd"
    d = _scratch()
    for q in jobs.clean_feed(stream_table(spark, folder, "sensor_lines"), f"{d}/ok", f"{d}/bad", f"{d}/ck",
                             retention="2 days"):
        q.awaitTermination()
    got = latest_rows(spark, f"{d}/ok", streams.CLEAN_READINGS, ["sensor_id", "ts", "vc"])
    assert as_bag(got.select(*streams.CLEAN_READINGS.fieldNames()).collect()) == as_bag(
        feeds.clean_sensor_feed(spark, folder).collect())


def test_session_counts_stream(spark):
    d = _scratch()
    folder = _one_row_files(spark, [(1, 1), (3, 1), (6, 1), (30, 1)], f"{d}/in")
    stream = stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1)
    jobs.session_counts(stream, ["sensor_id"], F.timestamp_seconds("ts"), "2 seconds", "0 seconds", f"{d}/out",
                        f"{d}/ck").awaitTermination()
    got = sorted((int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.cnt)
                 for r in spark.read.parquet(f"{d}/out").collect())
    assert got == [(1, 5, 2), (6, 8, 1)]


def test_running_values_stream_equals_batch(spark, data_dir):
    from sluice.plans import sensors
    from sluice.streaming import running as live

    folder = f"{data_dir}/odd"
    table = read_table(spark, folder, "sensor_readings")
    d = _scratch()
    cut = table.approxQuantile("seq", [0.5], 0.0)[0]
    table.where(F.col("seq") <= cut).coalesce(1).write.parquet(f"{d}/in/sensor_readings.parquet")
    table.where(F.col("seq") > cut).coalesce(1).write.mode("append").parquet(f"{d}/in/sensor_readings.parquet")
    stream = stream_table(spark, f"{d}/in", "sensor_readings", max_files_per_trigger=1)
    live.running_readings(stream, f"{d}/out", f"{d}/ck").awaitTermination()
    got = spark.read.schema(live.RUNNING).parquet(f"{d}/out")
    assert as_bag(got.select("seq", "sensor_id", "n").collect()) == as_bag(
        sensors.running_count(spark, folder).collect())
    levels = got.where(F.col("vc").isNotNull())
    assert as_bag(levels.select("seq", "sensor_id", "first_ts", "max_vc").collect()) == as_bag(
        sensors.running_max(spark, folder).collect())
    assert as_bag(levels.select("seq", "sensor_id", "top3").collect()) == as_bag(
        sensors.top_values(spark, folder).collect())
    assert as_bag(live.jump_alerts(got).collect()) == as_bag(sensors.jump_alert(spark, folder).collect())


def test_rising_alarm_stream_equals_batch_when_nothing_is_late(spark):
    from sluice.operators.alarms import rising_alarms
    from sluice.streaming.alarms import rising_alarm_stream

    rows = [(1, 10), (2, 20), (4, 30), (7, 40), (8, 35), (9, 36), (10, 36), (12, 37), (12, 38), (20, 1), (21, 5)]
    for mode in ("cancel", "restart"):
        d = _scratch()
        folder = _one_row_files(spark, rows, f"{d}/in")
        # A far-future reading moves the watermark past every real reading.
        _one_row_files(spark, [(10_000, 0)], f"{d}/sentinel")
        stream = stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1)
        q = rising_alarm_stream(stream, f"{d}/out", f"{d}/ck", mode, disorder="0 seconds")
        q.awaitTermination()
        sentinel = spark.read.parquet(f"{d}/sentinel/sensor_readings.parquet").withColumn("seq", F.lit(999))
        sentinel.write.mode("append").parquet(f"{folder}/sensor_readings.parquet")
        stream = stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1)
        rising_alarm_stream(stream, f"{d}/out", f"{d}/ck", mode, disorder="0 seconds").awaitTermination()
        got = sorted(r.alarm_ts for r in spark.read.parquet(f"{d}/out").collect())
        batch = sorted(r.alarm_ts for r in rising_alarms(readings_df(spark, rows), mode).collect())
        assert got == batch, mode


def readings_df(spark, rows):
    data = [(i + 1, "s1", ts, vc, datetime.datetime(2026, 5, 4)) for i, (ts, vc) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["sensor_readings"])


def test_rising_alarm_stream_on_table(spark, data_dir):
    from sluice.plans import sensors
    from sluice.streaming.alarms import rising_alarm_stream

    folder = f"{data_dir}/odd"
    d = _scratch()
    table = f"{d}/in/sensor_readings.parquet"
    read_table(spark, folder, "sensor_readings").coalesce(1).write.parquet(table)
    q = rising_alarm_stream(stream_table(spark, f"{d}/in", "sensor_readings", max_files_per_trigger=1),
                            f"{d}/out", f"{d}/ck", "cancel", disorder="365 days")
    q.awaitTermination()
    # A far-future reading of a made-up sensor moves the watermark past every real reading.
    sentinel = [(2**62, "zz_sentinel", 4_000_000_000, 1, datetime.datetime(2026, 5, 4))]
    spark.createDataFrame(sentinel, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(table)
    q = rising_alarm_stream(stream_table(spark, f"{d}/in", "sensor_readings", max_files_per_trigger=1),
                            f"{d}/out", f"{d}/ck", "cancel", disorder="365 days")
    q.awaitTermination()
    got = as_bag(spark.read.parquet(f"{d}/out").where("sensor_id != 'zz_sentinel'").collect())
    assert got == as_bag(sensors.rising_alarm(spark, folder).collect())


def test_drop_copies_stream_equals_distinct(spark, data_dir):
    folder = f"{data_dir}/odd"
    d = _scratch()
    jobs.drop_copies(stream_table(spark, folder, "ad_click_log"), "ts", "2 days", f"{d}/out", f"{d}/ck").awaitTermination()
    got = as_bag(spark.read.schema(SCHEMAS["ad_click_log"]).parquet(f"{d}/out").collect())
    assert got == as_bag(read_table(spark, folder, "ad_click_log").distinct().collect())


def test_bounded_reconcile_stream_equals_batch(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        got = as_bag(streams.reconcile_payments_bounded_stream(spark, f"{data_dir}/{scale}").collect())
        assert got == as_bag(payments.reconcile_payments_bounded(spark, f"{data_dir}/{scale}").collect())


def test_payments_match_across_batches_by_run_and_expire(spark):
    d = _scratch()
    # Made-up payments: "a" matches across batches, "b" twice in separate runs, "c" never; copies change nothing.
    waves = [([("a", 1, 100), ("a", 2, 100), ("b", 3, 100), ("c", 4, 100)], [("b", "x", 90), ("b", "x", 90)]),
             ([("b", 5, 90_000)], [("a", None, 150), ("a", "y", 150), ("b", "z", 90_050), ("c", "y", 90_000)]),
             ([("d", 6, 200_000)], [("e", "y", 200_000)])]
    for orders, receipts in waves:
        spark.createDataFrame([(i, "pay", tx, ts) for tx, i, ts in orders], "order_id long, event_type string, tx_id string, ts long") \
            .coalesce(1).write.mode("append").parquet(f"{d}/order_log.parquet")
        spark.createDataFrame(receipts, "tx_id string, pay_channel string, ts long").coalesce(1).write.mode("append").parquet(
            f"{d}/receipt_log.parquet")
        q = jobs.payment_sides(stream_table(spark, d, "order_log"), stream_table(spark, d, "receipt_log"), f"{d}/out", f"{d}/ck", 100)
        q.awaitTermination()
    sides = spark.read.parquet(f"{d}/out").drop("batch_id")
    got = sorted(tuple(r) for r in joins.matched_payments(sides, 100).collect())
    assert got == [("a", 1, 100, "y", 150), ("b", 3, 100, "x", 90), ("b", 5, 90_000, "z", 90_050)]
    # Only the last wave is still waiting.
    assert q.lastProgress.stateOperators[0].numRowsTotal == 2


def test_count_windows_survive_restart(spark, data_dir):
    """Stopped and restarted twice, the stream gives the windows of one pass over all readings."""
    levels = read_table(spark, f"{data_dir}/sf0.001", "sensor_readings").where("vc is not null")
    d = _scratch()
    cuts = [-1, *levels.approxQuantile("seq", [0.3, 0.31], 0.0), float("inf")]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        levels.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.parquet(f"{d}/in/part={i}")
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(f"{d}/in/*")
        count_windows(stream, {"vc_sum": (0, 5), "prev_sum": (5, 5)}, 2, f"{d}/out", f"{d}/tail", f"{d}/ck").awaitTermination()
    windows = spark.read.parquet(f"{d}/out")
    assert windows.select("batch_id").distinct().count() == 3
    want = running.count_window_sliding(levels, size=5, slide=2).select("sensor_id", "row_no", "vc_sum")
    assert as_bag(windows.select("sensor_id", "row_no", "vc_sum").collect()) == as_bag(want.collect())
    want = streams.level_shift_alert(spark, f"{data_dir}/sf0.001")
    assert as_bag(level_shifts(windows).collect()) == as_bag(want.collect())


def test_windows_of_rows_sort_each_reading_once(spark, monkeypatch):
    """Windows across the ends of short stretches, with missing sensors, levels and times, in one pass without grouping."""
    monkeypatch.setattr("sluice.streaming.count_windows.STRETCH", 4)
    levels = {"a": [3, None, 5, 8, 1, 9, 2, 7, 4, 6, 11], None: [2, 4], "b": [None, None, 1]}
    rows = [(sensor, 100 * n, None if n == 3 else n, vc, n, n > 2) for sensor, own in levels.items() for n, vc in enumerate(own, 1)]
    found = windows_of_rows(spark.createDataFrame(rows, f"{TAIL}, new boolean"), {"near": (0, 2), "far": (2, 3)}, 2)
    total = lambda part: sum(v for v in part if v is not None) if any(v is not None for v in part) else None
    want = []
    for sensor, own in levels.items():
        for n in range(4, len(own) + 1, 2):
            first = max(1, n - 4)
            want.append((sensor, n, None if first == 3 else first, total(own[n - 2:n]), total(own[max(0, n - 5):n - 2])))
    assert as_bag(found.where("ends").select("sensor_id", "n", "first_ts", "near", "far").collect()) == as_bag(want)
    late = {(r.sensor_id, r.n) for r in found.where("late").collect()}
    assert late >= {(sensor, n) for sensor, own in levels.items() for n in range(max(1, len(own) - 4), len(own) + 1)}
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_first_batch_joins_nothing_carried(spark):
    before = CarriedState("unused", "k long, n long").before(spark, 0)
    joined = spark.range(3).join(before, F.col("id").eqNullSafe(F.col("k")), "left")
    assert joined.count() == 3 and "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()


def _lines(spark, folder: str, *lines: str) -> None:
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(folder)


def test_silent_words_give_their_sessions_by_the_clock(spark):
    d = _scratch()
    _lines(spark, f"{d}/in", "a b a", "a")
    q = jobs.word_sessions(text_stream(spark, f"{d}/in"), "2 seconds", f"{d}/out", f"{d}/ck")
    found, deadline = [], time.time() + 90
    while time.time() < deadline and len(found) < 2:
        time.sleep(1)
        if os.path.exists(f"{d}/out/_spark_metadata"):
            found = spark.read.schema("word string, window_start timestamp, window_end timestamp, cnt long").parquet(f"{d}/out").collect()
    q.stop()
    assert sorted((r.word, r.cnt) for r in found) == [("a", 3), ("b", 1)]
    assert all(r.window_end - r.window_start == datetime.timedelta(seconds=2) for r in found)


def test_compacted_log_survives_restarts_and_crashes(spark):
    d = _scratch()
    total = lambda: {r.word: r.cnt for r in latest_rows(spark, f"{d}/out", streams.WORD_COUNTS, ["word"]).collect()}
    run = lambda: jobs.word_totals(text_stream(spark, f"{d}/in", max_files_per_trigger=1), f"{d}/out", f"{d}/ck", {"availableNow": True}, 3).awaitTermination()
    for i in range(7):
        _lines(spark, f"{d}/in", "a", f"w{i}")
    run()
    want = {"a": 7} | {f"w{i}": 1 for i in range(7)}
    batches = lambda: {name for name in os.listdir(f"{d}/out") if name.startswith("batch_id=")}
    assert total() == want and batches() == {f"batch_id={i}" for i in (3, 4, 5, 6)}
    assert {path.rsplit("/", 1)[1] for path in replaced_folders(spark, f"{d}/out")} >= {f"batch_id={i}" for i in (3, 4, 5)}
    # A snapshot that a crash cut short has no mark and does not count.
    spark.createDataFrame([("a", 99, 9)], "word string, cnt long, batch_id long").write.parquet(f"{d}/out/_snapshots/upto=8")
    os.remove(f"{d}/out/_snapshots/upto=8/_SUCCESS")
    assert total() == want
    for _ in range(2):
        _lines(spark, f"{d}/in", "a")
    run()
    assert total() == want | {"a": 9} and os.path.exists(f"{d}/out/_snapshots/upto=8/_SUCCESS")


def test_state_of_silent_sensors_expires_and_late_rows_still_come_out(spark):
    from sluice.streaming import lateness as live

    d = _scratch()
    rows = lambda name, *readings: spark.createDataFrame(
        [(seq, sensor, ts, 1, None) for seq, sensor, ts in readings], SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(f"{d}/in/{name}")
    rows("a", (1, "silent", 1), (2, "busy", 1))
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(f"{d}/in/*")
    q = live.allowed_lateness_stream(stream, f"{d}/out", f"{d}/ck", trigger={"processingTime": "1 second"}, look_again_s=1)

    def until(done) -> None:
        deadline = time.time() + 90
        while not done():
            assert time.time() < deadline and q.exception() is None
            time.sleep(0.5)

    kept = lambda: q.lastProgress.stateOperators[0].numRowsTotal if q.lastProgress and q.lastProgress.stateOperators else None
    until(lambda: kept() == 2)
    rows("b", (3, "busy", 1000))
    until(lambda: kept() == 1)
    rows("c", (4, "silent", 2))
    emitted = lambda: {r.seq: r.status for r in spark.read.schema(live.EMISSIONS).parquet(f"{d}/out").collect()}
    until(lambda: 4 in emitted())
    q.stop()
    assert emitted() == {1: "on_time", 2: "on_time", 3: "on_time", 4: "too_late"} and kept() == 1


def _behavior(spark, folder: str, *rows) -> None:
    """Add made-up rows of one user: item, second and what was done."""
    data = [(1, item, 0, done, ts) for item, ts, done in rows]
    spark.createDataFrame(data, "user_id long, item_id long, category_id int, behavior string, ts long").coalesce(1).write.mode("append").parquet(folder)


def test_cart_reminders_across_restarts(spark):
    """Run after every few rows, the job sends each reminder once, when its time has passed."""
    from sluice.streaming.reminders import cart_reminders, waiting_reminders

    d = _scratch()
    waves = [([(1, 100, "cart"), (2, 100, "buy"), (3, 100, "cart"), (4, 100, "cart")], set()),
             ([(2, 100, "cart"), (4, 100, "buy"), (3, 110, "buy"), (5, 105, "cart")], set()),
             ([(5, 115, "cart"), (6, 110, "pv"), (1, 110, "pv"), (1, 111, "pv")], {(1, 100)}),
             ([(1, 100, "cart"), (7, 125, "pv")], {(1, 100)}),
             ([(7, 126, "cart")], {(1, 100), (5, 115)})]
    for rows, want in waves:
        _behavior(spark, f"{d}/in", *rows)
        stream = spark.readStream.schema(spark.read.parquet(f"{d}/in").schema).parquet(f"{d}/in")
        cart_reminders(stream, f"{d}/out", f"{d}/state", f"{d}/ck", wait_s=10).awaitTermination()
        got = [(r.item_id, r.cart_ts) for r in spark.read.parquet(f"{d}/out").collect()]
        assert sorted(got) == sorted(want)
    assert [tuple(r) for r in waiting_reminders(spark, f"{d}/state", 10).collect()] == [(1, 7, 126, 136)]


def test_cart_reminders_come_by_the_clock(spark):
    from sluice.streaming.reminders import cart_reminders

    d = _scratch()
    now = int(time.time())
    _behavior(spark, f"{d}/in", (1, now, "cart"), (2, now, "cart"), (2, now + 1, "buy"))
    stream = spark.readStream.schema(spark.read.parquet(f"{d}/in").schema).parquet(f"{d}/in")
    q = cart_reminders(stream, f"{d}/out", f"{d}/state", f"{d}/ck", wait_s=3, disorder_s=60, by_clock=True, trigger={"processingTime": "1 second"})
    sent, deadline = [], time.time() + 150
    while time.time() < deadline and not sent:
        time.sleep(1)
        assert q.exception() is None
        sent = latest_rows(spark, f"{d}/out", T.StructType.fromDDL("user_id long, item_id long, cart_ts long, remind_ts long"),
                           ["user_id", "item_id", "cart_ts"]).collect() if os.path.exists(f"{d}/out/batch_id=0/_SUCCESS") else []
    q.stop()
    assert [tuple(r) for r in sent] == [(1, 1, now, now + 3)]


def test_running_values_of_a_hot_sensor_are_sliced(spark, data_dir):
    """Cut into slices, over several batches, the running values stay those of one pass."""
    from sluice.streaming import running as live

    spark.conf.set("spark.sluice.scan.rowsPerBucket", "100")
    try:
        test_running_values_stream_equals_batch(spark, data_dir)
    finally:
        spark.conf.unset("spark.sluice.scan.rowsPerBucket")
    hot = spark.range(1000).selectExpr("id as seq", "'s1' as sensor_id", "id as ts", "cast(id % 7 as int) as vc")
    rows = live.running_values(hot, spark.createDataFrame([("s1", 5, 9, 3, 8, [9, 1])], live.CARRIED)).orderBy("seq").collect()
    assert [tuple(r)[3:] for r in (rows[0], rows[-1])] == [(0, 6, 9, 3, 8, [9, 1, 0]), (5, 1005, 9, 3, 4, [9, 6, 6])]
