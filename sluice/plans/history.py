"""Jobs over each sensor's history: rises, uptime, high water and a thinned archive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.custom import accumulate_windows, process_windows
from sluice.operators.episodes import episodes
from sluice.operators.thinning import thinned
from sluice.plans.sensors import dedup_readings, readings
from sluice.session import stored


def longest_rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest run of readings (``seq, vc``, in order) in which each level is above the one before; the first of equal ones."""
    best = last = (0, None, None, None, None)
    for batch in batches:
        seq, vc = batch["seq"].to_numpy(), batch["vc"].to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff(vc, prepend=vc[:1]) <= 0)
        ends = np.append(starts[1:], len(vc)) - 1
        runs = list(zip((ends - starts + 1).tolist(), seq[starts].tolist(), vc[starts].tolist(), seq[ends].tolist(), vc[ends].tolist()))
        if last[0] and runs and runs[0][2] > last[4]:
            runs[0] = (last[0] + runs[0][0], *last[1:3], *runs[0][3:])
        best, last = max([best, *runs], key=lambda run: run[0]), runs[-1] if runs else last
    n, first_seq, low, last_seq, high = best
    yield pa.RecordBatch.from_pydict({"n": [n], "first_seq": [first_seq], "last_seq": [last_seq], "climb": [high - low]})


def longest_rise_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's longest unbroken rise in every hour of event time, by a function over all readings of the hour."""
    levels = dedup_readings(spark, folder).where("vc is not null").select("sensor_id", "ts", "seq", "vc")
    return process_windows(levels, ["sensor_id"], F.timestamp_seconds("ts"), "1 hour", ["ts", "seq"], longest_rise,
                           "n bigint, first_seq bigint, last_seq bigint, climb bigint")


LONGEST_RISE_HOURLY_SQL = """
WITH d AS (SELECT sensor_id, ts, vc, min(seq) AS seq, ts - ts % 3600 AS h FROM sensor_readings WHERE vc IS NOT NULL GROUP BY ALL),
     b AS (SELECT *, CASE WHEN vc > lag(vc) OVER w THEN 0 ELSE 1 END AS head FROM d WINDOW w AS (PARTITION BY sensor_id, h ORDER BY ts, seq)),
     r AS (SELECT *, sum(head) OVER (PARTITION BY sensor_id, h ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run FROM b),
     g AS (SELECT sensor_id, h, run, count(*) AS n, arg_min(seq, (ts, seq)) AS first_seq, arg_max(seq, (ts, seq)) AS last_seq,
                  CAST(max(vc) - min(vc) AS BIGINT) AS climb FROM r GROUP BY ALL)
SELECT sensor_id, to_timestamp(h) AS window_start, to_timestamp(h + 3600) AS window_end, n, first_seq, last_seq, climb
FROM g QUALIFY row_number() OVER (PARTITION BY sensor_id, h ORDER BY n DESC, run) = 1
"""


class Uptime:
    """Folds readings of one day into the minutes that hold a level."""

    def create(self) -> np.ndarray:
        return np.zeros(1440, dtype=bool)

    def add(self, up: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        up[rows["ts"].filter(rows["vc"].is_valid()).to_numpy() % 86400 // 60] = True
        return up

    def merge(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return one | other

    def result(self, up: np.ndarray) -> dict:
        edges = np.flatnonzero(np.diff(~up, prepend=False, append=False))
        outages = edges[1::2] - edges[::2]
        return {"minutes_up": int(up.sum()), "outages": len(outages), "longest_outage": int(outages.max(initial=0))}


def sensor_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: minutes with a reading that holds a level, runs of other minutes, and the longest of these."""
    rows = readings(spark, folder).select("sensor_id", "ts", "vc")
    found = accumulate_windows(rows, ["sensor_id"], F.timestamp_seconds("ts"), "1 day", Uptime(), "minutes_up int, outages int, longest_outage int")
    return found.select("sensor_id", F.to_date("window_start").alias("day"), "minutes_up", "outages", "longest_outage")


SENSOR_UPTIME_DAILY_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, ts - ts % 86400 AS d FROM sensor_readings),
     u AS (SELECT DISTINCT sensor_id, ts - ts % 86400 AS d, ts % 86400 // 60 AS m FROM sensor_readings WHERE vc IS NOT NULL),
     e AS (SELECT * FROM u UNION ALL SELECT sensor_id, d, x FROM d, (VALUES (-1), (1440)) t(x)),
     g AS (SELECT sensor_id, d, m, m - lag(m) OVER (PARTITION BY sensor_id, d ORDER BY m) - 1 AS gap FROM e)
SELECT sensor_id, CAST(to_timestamp(d) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) - 2 AS INTEGER) AS minutes_up,
       CAST(count(*) FILTER (WHERE gap > 0) AS INTEGER) AS outages, CAST(max(gap) AS INTEGER) AS longest_outage
FROM g GROUP BY sensor_id, d
"""


def high_water_episodes(spark: SparkSession, folder: str, high: int = 5, low: int = 2) -> DataFrame:
    """Incidents: from a reading above ``high`` to the sensor's next one below ``low``, with the peak in between."""
    levels = dedup_readings(spark, folder).where("vc is not null").select("sensor_id", "ts", "seq", "vc")
    return episodes(levels, F.col("vc") > high, F.col("vc") < low)


HIGH_WATER_EPISODES_SQL = """
WITH d AS (SELECT sensor_id, ts, vc, min(seq) AS seq FROM sensor_readings WHERE vc IS NOT NULL GROUP BY ALL),
     m AS (SELECT *, CASE WHEN vc > 5 THEN 1 WHEN vc < 2 THEN 0 END AS mark FROM d),
     s AS (SELECT *, coalesce(last_value(mark IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS now,
                  coalesce(last_value(mark IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM m WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
     e AS (SELECT *, sum(CASE WHEN now = 1 AND before = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS no
           FROM s WHERE now = 1 OR before = 1)
SELECT arg_min(seq, (ts, seq)) AS start_seq, sensor_id, min(ts) AS start_ts, max(ts) FILTER (WHERE now = 0) AS end_ts,
       count(*) FILTER (WHERE now = 1) AS n, max(vc) FILTER (WHERE now = 1) AS peak_vc, arg_max(ts, (vc, -ts)) FILTER (WHERE now = 1) AS peak_ts
FROM e GROUP BY sensor_id, no
"""


def sensor_history_archive(spark: SparkSession, folder: str, step: int = 10) -> DataFrame:
    """Each sensor's history thinned to readings ``step`` or more apart in level by a table function, written as a table and read back."""
    return stored(thinned(readings(spark, folder).select("seq", "sensor_id", "ts", "vc"), step), "history-archive")


#: Steps from kept reading to kept reading, since each depends on the last.
SENSOR_HISTORY_ARCHIVE_SQL = """
WITH RECURSIVE d AS (SELECT sensor_id, ts, vc, min(seq) AS seq FROM sensor_readings WHERE vc IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS rn FROM d),
     s AS (SELECT sensor_id, rn, seq, ts, vc, vc AS held, rn AS no FROM r WHERE rn = 1
           UNION ALL
           SELECT r.sensor_id, r.rn, r.seq, r.ts, r.vc, CASE WHEN abs(r.vc - s.held) >= 10 THEN r.vc ELSE s.held END,
                  CASE WHEN abs(r.vc - s.held) >= 10 THEN r.rn ELSE s.no END
           FROM s JOIN r ON r.sensor_id = s.sensor_id AND r.rn = s.rn + 1)
SELECT arg_min(seq, rn) AS seq, sensor_id, min(ts) AS ts, arg_min(vc, rn) AS vc, count(*) AS n, max(ts) AS last_ts FROM s GROUP BY sensor_id, no
"""
