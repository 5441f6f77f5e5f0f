"""Jobs over the typed sensor readings: running values, windows, lateness,
alarms, controls and routing.

Readings are ``seq, sensor_id, ts, vc, ingest_ts``: ``seq`` is the arrival
order, ``ts`` event time in seconds, ``vc`` the water level (null on a
sensor fault) and ``ingest_ts`` the arrival instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import reading_payload
from sluice.functions.sql import register_split
from sluice.operators import alarms, joins, lateness, running, windows
from sluice.operators.routing import route_thresholds as _route
from sluice.operators.scan import Running, running_over
from sluice.operators.sketches import approx_quantiles
from sluice.sources.tables import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def _levels(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that carry a water level."""
    return readings(spark, folder).where(F.col("vc").isNotNull())


# --- running values in arrival order -------------------------------------------------

def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the sensor's largest level so far, with the ts of the
    sensor's first reading (a rolling max keeps the other fields of the first row)."""
    res = running.running_max(_levels(spark, folder), "sensor_id", "seq", "vc", ("ts",))
    return res.select("seq", "sensor_id", "ts", "vc")


RUNNING_MAX_SQL = """
SELECT seq, sensor_id,
       first_value(ts) OVER w AS ts,
       max(vc) OVER w AS vc
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Fold each sensor's readings into (id, first ts, largest level), emitted
    after every reading; the fold is associative, so it runs as a running scan."""
    res = running.running_max(_levels(spark, folder), "sensor_id", "seq", "vc", ("ts",))
    return res.select("seq", "sensor_id", "ts", "vc")


RUNNING_REDUCE_SQL = RUNNING_MAX_SQL


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the whole reading holding the sensor's largest level
    so far; the earliest arrival wins ties."""
    res = running.running_max_by(_levels(spark, folder), "sensor_id", "seq", "vc", ("ts",))
    return res.select("seq", "sensor_id", F.col("best.seq").alias("max_seq"),
                      F.col("best.ts").alias("ts"), F.col("best.vc").alias("vc"))


RUNNING_MAX_BY_SQL = """
WITH m AS (
  SELECT seq, sensor_id, ts, vc,
         max(vc) OVER (PARTITION BY sensor_id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mv
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id,
       min(seq) OVER (PARTITION BY sensor_id, mv) AS max_seq,
       arg_min(ts, seq) OVER (PARTITION BY sensor_id, mv) AS ts,
       mv AS vc
FROM m
"""


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number each sensor's readings 1, 2, 3 in arrival order."""
    res = running.running_count(readings(spark, folder), "sensor_id", "seq", "n")
    return res.select("seq", "sensor_id", "n")


RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
FROM sensor_readings
"""


def max_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's reading with its highest level; the earliest arrival wins ties."""
    return running.max_row_per_key(readings(spark, folder), "sensor_id", "seq", "vc", ("ts",)).select(
        "sensor_id", "seq", "ts", "vc")


MAX_READING_PER_SENSOR_SQL = """
SELECT sensor_id, arg_max(seq, (vc, -seq)) AS seq, arg_max(ts, (vc, -seq)) AS ts, max(vc) AS vc
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id
"""


def count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the level over each run of 5 consecutive readings per sensor."""
    return running.count_window_tumbling(_levels(spark, folder), 5)


COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT sensor_id, ts, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT sensor_id, (rn - 1) // 5 AS win_no, arg_min(ts, rn) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5
"""


def count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """On every second reading per sensor, the level sum of the last 5 readings or fewer."""
    return running.count_window_sliding(_levels(spark, folder), 5, 2)


COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (
  SELECT sensor_id, ts, vc, row_number() OVER w AS rn,
         CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum,
         first_value(ts) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS first_ts
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT sensor_id, rn AS row_no, first_ts AS ts, vc_sum FROM n WHERE rn % 2 = 0
"""


def jump_alert(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Readings whose level moved by ``threshold`` or more from the sensor's
    previous reading (0 before the first)."""
    res = running.jump_alerts(_levels(spark, folder), "sensor_id", "seq", "vc", threshold)
    return res.select("seq", "sensor_id", "ts", "vc", "prev_vc")


JUMP_ALERT_SQL = """
WITH p AS (SELECT seq, sensor_id, ts, vc,
                  CAST(lag(vc, 1, 0) OVER (PARTITION BY sensor_id ORDER BY seq) AS INTEGER) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT * FROM p WHERE abs(vc - prev_vc) >= 10
"""


def top_values(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """After each reading, the sensor's ``k`` highest levels so far, descending."""
    return running.top_values_running(_levels(spark, folder), k).select("seq", "sensor_id", "top3")


TOP_VALUES_SQL = """
SELECT seq, sensor_id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL
"""


def top_values_final(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each sensor's ``k`` highest levels over all its readings, descending."""
    return running.top_values_final(_levels(spark, folder), k)


TOP_VALUES_FINAL_SQL = """
SELECT sensor_id, list_slice(list_reverse_sort(list(vc)), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id
"""


# --- watermarks and late data --------------------------------------------------------

def _audited(spark: SparkSession, folder: str, delay: int, lateness_s: int) -> DataFrame:
    return lateness.lateness_audit(readings(spark, folder), "seq", "ts", 5, delay, lateness_s)


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the watermark it met, its lag behind it and its lateness class."""
    return _audited(spark, folder, 3, 3).select(
        "seq", "sensor_id", "ts", "max_before", "watermark_ms", "lag_s", "status")


_MAX_BEFORE = "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

LATENESS_AUDIT_SQL = f"""
WITH a AS (SELECT seq, sensor_id, ts, vc, {_MAX_BEFORE} AS m, ts - ts % 5 + 5 AS e FROM sensor_readings)
SELECT seq, sensor_id, ts, m AS max_before, m * 1000 - 3000 - 1 AS watermark_ms, m - ts AS lag_s,
       CASE WHEN m IS NULL OR m < e + 3 THEN 'on_time' WHEN m < e + 6 THEN 'late_update' ELSE 'too_late' END AS status
FROM a
"""


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Final count per sensor and 5 s event-time window with a 3 s watermark
    delay and 3 s allowed lateness; too-late readings are not counted."""
    return lateness.counted_windows(_audited(spark, folder, 3, 3))


ALLOWED_LATENESS_SQL = f"""
WITH a AS (SELECT sensor_id, ts - ts % 5 AS ws, {_MAX_BEFORE} AS m FROM sensor_readings)
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS cnt
FROM a WHERE m IS NULL OR m < ws + 5 + 6 GROUP BY sensor_id, ws
"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for their window even with allowed lateness."""
    a = _audited(spark, folder, 3, 3).where(F.col("status") == lateness.TOO_LATE)
    return a.select("seq", "sensor_id", "ts", "vc", F.timestamp_seconds("window_start_s").alias("window_start"))


LATE_ROWS_SQL = f"""
WITH a AS (SELECT seq, sensor_id, ts, vc, ts - ts % 5 AS ws, {_MAX_BEFORE} AS m FROM sensor_readings)
SELECT seq, sensor_id, ts, vc, to_timestamp(ws) AS window_start FROM a WHERE m >= ws + 5 + 6
"""


def lateness_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, how many readings were on time, late updates or too late."""
    a = _audited(spark, folder, 3, 3)
    return a.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == lateness.ON_TIME).alias("on_time"),
        F.count_if(F.col("status") == lateness.LATE_UPDATE).alias("late_update"),
        F.count_if(F.col("status") == lateness.TOO_LATE).alias("too_late"))


LATENESS_BY_SENSOR_SQL = f"""
WITH a AS (SELECT sensor_id, ts - ts % 5 + 5 AS e, {_MAX_BEFORE} AS m FROM sensor_readings)
SELECT sensor_id, count(*) AS n,
       count(*) FILTER (WHERE m IS NULL OR m < e + 3) AS on_time,
       count(*) FILTER (WHERE m >= e + 3 AND m < e + 6) AS late_update,
       count(*) FILTER (WHERE m >= e + 6) AS too_late
FROM a GROUP BY sensor_id
"""


def watermark_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """5 s event-time window counts on a stream declared in order: a reading
    whose window the watermark has passed is dropped."""
    return lateness.counted_windows(_audited(spark, folder, 0, 0), accept=(lateness.ON_TIME,))


WATERMARK_IN_ORDER_SQL = f"""
WITH a AS (SELECT sensor_id, ts - ts % 5 AS ws, {_MAX_BEFORE} AS m FROM sensor_readings)
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS cnt
FROM a WHERE m IS NULL OR m < ws + 5 GROUP BY sensor_id, ws
"""


def watermark_bounded(spark: SparkSession, folder: str, delay: int = 3) -> DataFrame:
    """5 s event-time window counts tolerating ``delay`` seconds of disorder."""
    return lateness.counted_windows(_audited(spark, folder, delay, 0), accept=(lateness.ON_TIME,))


WATERMARK_BOUNDED_SQL = f"""
WITH a AS (SELECT sensor_id, ts - ts % 5 AS ws, {_MAX_BEFORE} AS m FROM sensor_readings)
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS cnt
FROM a WHERE m IS NULL OR m < ws + 5 + 3 GROUP BY sensor_id, ws
"""


# --- timers and alarms ---------------------------------------------------------------

def follow_up_ingest_time(spark: SparkSession, folder: str, delay_s: int = 5) -> DataFrame:
    """One follow-up per sensor at each distinct arrival instant plus ``delay_s``."""
    r = readings(spark, folder)
    return r.select("sensor_id", (F.col("ingest_ts") + F.make_interval(secs=F.lit(delay_s))).alias("fire_at")).distinct()


FOLLOW_UP_INGEST_TIME_SQL = """
SELECT DISTINCT sensor_id, (to_timestamp(0) + to_microseconds(epoch_us(ingest_ts) + 5000000)) AS fire_at FROM sensor_readings
"""


def follow_up_event_time(spark: SparkSession, folder: str, delay_s: int = 5) -> DataFrame:
    """One follow-up per sensor at each distinct event second plus ``delay_s``."""
    return readings(spark, folder).select("sensor_id", (F.col("ts") + delay_s).alias("fire_ts")).distinct()


FOLLOW_UP_EVENT_TIME_SQL = "SELECT DISTINCT sensor_id, ts + 5 AS fire_ts FROM sensor_readings"


def rising_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm when a sensor's level keeps rising for 5 s; a flat or falling
    reading cancels the pending alarm."""
    return alarms.rising_alarms(readings(spark, folder), "cancel", 5)


def rising_alarm_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm 5 s after a rise; a flat or falling reading restarts the deadline."""
    return alarms.rising_alarms(readings(spark, folder), "restart", 5)


# The alarm rule as a recursive query: one step per reading of each sensor,
# carrying (last, deadline); {rise} and {other} differ between the two modes.
_RISING_ALARM_SQL = """
WITH RECURSIVE r AS (
  SELECT sensor_id, ts, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM sensor_readings WHERE vc IS NOT NULL),
s AS (
  SELECT sensor_id, rn, n, vc AS last, ts + 5 AS deadline, CAST(NULL AS BIGINT) AS alarm FROM r WHERE rn = 1
  UNION ALL
  SELECT sensor_id, rn, n, vc,
         CASE WHEN {rise} THEN coalesce(CASE WHEN fired THEN NULL ELSE s_deadline END, ts + 5) ELSE {other} END,
         CASE WHEN fired THEN s_deadline END
  FROM (SELECT r.sensor_id, r.rn, r.n, r.ts, r.vc, s.last AS s_last, s.deadline AS s_deadline,
               (s.deadline IS NOT NULL AND r.ts > s.deadline) AS fired
        FROM s JOIN r ON r.sensor_id = s.sensor_id AND r.rn = s.rn + 1))
SELECT sensor_id, alarm AS alarm_ts FROM s WHERE alarm IS NOT NULL
UNION ALL SELECT sensor_id, deadline FROM s WHERE rn = n AND deadline IS NOT NULL
"""

RISING_ALARM_SQL = _RISING_ALARM_SQL.format(
    rise="(CASE WHEN fired THEN TRUE ELSE (s_last IS NULL OR vc > s_last) END)", other="NULL")

RISING_ALARM_RESTART_SQL = _RISING_ALARM_SQL.format(rise="(s_last IS NULL OR vc > s_last)", other="ts + 5")


# --- patterns, controls, table functions ---------------------------------------------

def match_pattern(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """One-step pattern ``start``: each reading of ``sensor`` is a match."""
    r = readings(spark, folder).where(F.col("sensor_id") == sensor)
    return r.select("seq", F.lit("start").alias("step"), F.col("sensor_id").alias("id"), "ts", "vc")


MATCH_PATTERN_SQL = """
SELECT seq, 'start' AS step, sensor_id AS id, ts, vc FROM sensor_readings WHERE sensor_id = 'sensor_1'
"""


def apply_control(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading with the control value in force at its event time."""
    r = readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    return joins.apply_controls(r, read_table(spark, folder, "control_events"))


APPLY_CONTROL_SQL = """
WITH c AS (SELECT ts, max_by(value, ctl_id) AS value FROM control_events GROUP BY ts)
SELECT r.seq, r.sensor_id, r.ts, r.vc,
       CASE WHEN c.value = '1' THEN '1' WHEN c.value = '0' THEN '0' ELSE 'other' END AS mode
FROM sensor_readings r ASOF LEFT JOIN c ON r.ts >= c.ts
"""


def lateral_udtf(spark: SparkSession, folder: str) -> DataFrame:
    """Split each sensor id on underscores with a registered table function and
    join every piece back to its reading, in SQL."""
    fn = register_split(spark)
    return spark.sql(
        f"SELECT r.seq, r.sensor_id, r.ts, r.vc, p.pos, p.word FROM {{readings}} r, LATERAL {fn}(r.sensor_id) p",
        readings=readings(spark, folder))


LATERAL_UDTF_SQL = """
WITH s AS (
  SELECT seq, sensor_id, ts, vc,
         CASE WHEN sensor_id = '' THEN [''] WHEN rtrim(sensor_id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(sensor_id, '_'), '_') END AS parts
  FROM sensor_readings)
SELECT seq, sensor_id, ts, vc, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word
FROM s, range(1, len(parts) + 1) t(i)
"""


def route_thresholds(spark: SparkSession, folder: str, high: int = 5, low: int = 2) -> DataFrame:
    """Every reading on route ``main``; high and low levels also on their own route."""
    return _route(readings(spark, folder), "vc", high, low).select("seq", "sensor_id", "ts", "vc", "route")


ROUTE_THRESHOLDS_SQL = """
SELECT seq, sensor_id, ts, vc, 'main' AS route FROM sensor_readings
UNION ALL SELECT seq, sensor_id, ts, vc, 'high' FROM sensor_readings WHERE vc > 5
UNION ALL SELECT seq, sensor_id, ts, vc, 'low' FROM sensor_readings WHERE vc < 2
"""


# --- event-time and arrival-time windows ---------------------------------------------

def tumbling_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor per 5 s window of event time."""
    r = readings(spark, folder)
    return windows.window_counts(r, ["sensor_id"], F.timestamp_seconds("ts"), "5 seconds")


TUMBLING_EVENT_TIME_SQL = """
SELECT sensor_id, to_timestamp(ts - ts % 5) AS window_start, to_timestamp(ts - ts % 5 + 5) AS window_end,
       count(*) AS cnt
FROM sensor_readings GROUP BY sensor_id, ts - ts % 5
"""


def sliding_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in 6 s event-time windows starting every 3 s."""
    r = readings(spark, folder)
    return windows.window_counts(r, ["sensor_id"], F.timestamp_seconds("ts"), "6 seconds", "3 seconds")


SLIDING_EVENT_TIME_SQL = """
WITH w AS (SELECT sensor_id, ts - ts % 3 AS ws FROM sensor_readings
           UNION ALL SELECT sensor_id, ts - ts % 3 - 3 FROM sensor_readings)
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 6) AS window_end, count(*) AS cnt
FROM w GROUP BY sensor_id, ws
"""


def session_event_time(spark: SparkSession, folder: str, gap_s: int = 2) -> DataFrame:
    """Readings per sensor per event-time session closed by ``gap_s`` of silence."""
    r = readings(spark, folder)
    s = windows.sessions(r, ["sensor_id"], F.col("ts"), F.col("ts") + gap_s, {"cnt": F.lit(1).cast("long")})
    return s.select("sensor_id", F.timestamp_seconds("session_start").alias("window_start"),
                    F.timestamp_seconds("session_end").alias("window_end"), "cnt")


SESSION_EVENT_TIME_SQL = """
WITH g AS (SELECT sensor_id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) <= 2
                                      THEN 0 ELSE 1 END AS head FROM sensor_readings),
     s AS (SELECT sensor_id, ts, sum(head) OVER (PARTITION BY sensor_id ORDER BY ts, head DESC
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT sensor_id, to_timestamp(min(ts)) AS window_start, to_timestamp(max(ts) + 2) AS window_end, count(*) AS cnt
FROM s GROUP BY sensor_id, sid
"""


def session_dynamic_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-time sessions per sensor where each reading's level gives its own
    inactivity gap in seconds; readings without a positive gap are dropped."""
    r = readings(spark, folder).where(F.col("vc") > 0)
    start = windows.micros("ingest_ts")
    end = start + F.col("vc").cast("long") * 1_000_000
    s = windows.sessions(r, ["sensor_id"], start, end, {"cnt": F.lit(1).cast("long")})
    return s.select("sensor_id", F.timestamp_micros("session_start").alias("window_start"),
                    F.timestamp_micros("session_end").alias("window_end"), "cnt")


SESSION_DYNAMIC_GAP_SQL = """
WITH r AS (SELECT sensor_id, epoch_us(ingest_ts) AS s, epoch_us(ingest_ts) + CAST(vc AS BIGINT) * 1000000 AS e
           FROM sensor_readings WHERE vc > 0),
     p AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY s, e
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r),
     h AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                       OVER (PARTITION BY sensor_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
           FROM p)
SELECT sensor_id, (to_timestamp(0) + to_microseconds(min(s))) AS window_start, (to_timestamp(0) + to_microseconds(max(e))) AS window_end, count(*) AS cnt
FROM h GROUP BY sensor_id, sid
"""


def _arrival_windows(spark: SparkSession, folder: str, aggs) -> DataFrame:
    r = _levels(spark, folder)
    return windows.window_counts(r, ["sensor_id"], F.col("ingest_ts"), "5 seconds", aggs=aggs)


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s arrival-time window: first reading's ts and level sum."""
    return _arrival_windows(spark, folder, [F.min_by("ts", "seq").alias("ts"),
                                            F.sum(F.col("vc").cast("long")).alias("vc_sum")])


_ARRIVAL_WINDOW = "epoch_us(ingest_ts) // 5000000 * 5000000"

WINDOW_REDUCE_SQL = f"""
SELECT sensor_id, (to_timestamp(0) + to_microseconds({_ARRIVAL_WINDOW})) AS window_start,
       (to_timestamp(0) + to_microseconds({_ARRIVAL_WINDOW} + 5000000)) AS window_end,
       arg_min(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id, {_ARRIVAL_WINDOW}
"""


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s arrival-time window, the level sum from a mergeable
    accumulator (partial sums per task, merged after the shuffle)."""
    return _arrival_windows(spark, folder, [F.sum(F.col("vc").cast("long")).alias("vc_sum")])


WINDOW_AGGREGATE_SQL = f"""
SELECT sensor_id, (to_timestamp(0) + to_microseconds({_ARRIVAL_WINDOW})) AS window_start,
       (to_timestamp(0) + to_microseconds({_ARRIVAL_WINDOW} + 5000000)) AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id, {_ARRIVAL_WINDOW}
"""


def window_process(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s arrival-time window, a function of all its readings:
    here their count and level sum."""
    return _arrival_windows(spark, folder, [F.count(F.lit(1)).alias("n"),
                                            F.sum(F.col("vc").cast("long")).alias("vc_sum")])


WINDOW_PROCESS_SQL = f"""
SELECT sensor_id, (to_timestamp(0) + to_microseconds({_ARRIVAL_WINDOW})) AS window_start,
       (to_timestamp(0) + to_microseconds({_ARRIVAL_WINDOW} + 5000000)) AS window_end, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id, {_ARRIVAL_WINDOW}
"""


# --- summaries and cleaning ----------------------------------------------------------

def sensor_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and hour of event time: readings, null levels, min, max, mean."""
    r = readings(spark, folder)
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    g = r.groupBy("sensor_id", hour.alias("__h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("vc").isNull()).alias("n_null"),
        F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc"))
    return g.select("sensor_id", F.timestamp_seconds("__h").alias("window_start"),
                    "n", "n_null", "min_vc", "max_vc", "avg_vc")


SENSOR_HOURLY_STATS_SQL = """
SELECT sensor_id, to_timestamp(ts - ts % 3600) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE vc IS NULL) AS n_null, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM sensor_readings GROUP BY sensor_id, ts - ts % 3600
"""


def reading_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile level per sensor and hour."""
    r = _levels(spark, folder).withColumn("__h", F.col("ts") - F.pmod(F.col("ts"), F.lit(3600)))
    # Relative rank error 1/1000: within 1% of n, and exact for groups of up to
    # 500 readings; one small sketch per sensor and hour.
    q = approx_quantiles(r, ["sensor_id", "__h"], "vc", {"p50": 0.5, "p95": 0.95}, accuracy=1000)
    return q.select("sensor_id", F.timestamp_seconds("__h").alias("window_start"), "p50", "p95")


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop re-sent readings: one row per (sensor, ts, level), the first arrival."""
    r = readings(spark, folder)
    first = F.min_by(F.struct("seq", "ingest_ts"), "seq")
    g = r.groupBy("sensor_id", "ts", "vc").agg(first.alias("__f"))
    return g.select(F.col("__f.seq").alias("seq"), "sensor_id", "ts", "vc", F.col("__f.ingest_ts").alias("ingest_ts"))


DEDUP_READINGS_SQL = """
SELECT min(seq) AS seq, sensor_id, ts, vc, arg_min(ingest_ts, seq) AS ingest_ts
FROM sensor_readings GROUP BY sensor_id, ts, vc
"""


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as the JSON payload the sinks send."""
    return readings(spark, folder).select("seq", reading_payload().alias("payload"))


EXPORT_JSON_SQL = """
SELECT seq, '{"id":' || to_json(sensor_id) || ',"ts":' || ts || coalesce(',"vc":' || vc, '') || '}' AS payload
FROM sensor_readings
"""


def co_map(spark: SparkSession, folder: str) -> DataFrame:
    """Two differently typed inputs mapped to one string column: raw lines get
    the suffix ``aaaa``, water levels are squared."""
    lines = read_table(spark, folder, "sensor_lines").select(F.concat("value", F.lit("aaaa")).alias("value"))
    squares = _levels(spark, folder).select((F.col("vc").cast("long") * F.col("vc")).cast("string").alias("value"))
    return lines.unionByName(squares)


CO_MAP_SQL = """
SELECT value || 'aaaa' AS value FROM sensor_lines
UNION ALL SELECT CAST(CAST(vc AS BIGINT) * vc AS VARCHAR) FROM sensor_readings WHERE vc IS NOT NULL
"""


# --- gaps ------------------------------------------------------------------------------

def sensor_silence(spark: SparkSession, folder: str, gap_s: int = 60) -> DataFrame:
    """Every stretch of more than ``gap_s`` seconds of event time in which a
    sensor sent nothing: the readings before and after the gap, by ``(ts, seq)``.
    The per-key look-back runs as a sliced scan, so a busy sensor is spread
    over many tasks."""
    r = readings(spark, folder).select("sensor_id", "ts", "seq")
    prev = running_over(r, ["sensor_id"], ["ts", "seq"], F.col("ts"), [Running("silent_from", "prev", F.col("ts"))])
    gaps = prev.where(F.col("ts") - F.col("silent_from") > gap_s)
    return gaps.select("sensor_id", "silent_from", F.col("ts").alias("silent_until"),
                       (F.col("ts") - F.col("silent_from")).alias("gap_s"))


SENSOR_SILENCE_SQL = """
WITH p AS (SELECT sensor_id, ts, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS prev FROM sensor_readings)
SELECT sensor_id, prev AS silent_from, ts AS silent_until, ts - prev AS gap_s FROM p WHERE ts - prev > 60
"""
