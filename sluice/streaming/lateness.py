"""Allowed lateness on a live stream, with late rows kept as a side output.

Spark's windowed aggregates silently drop rows behind the watermark.  Here a
per-key stateful function (``applyInPandasWithState`` without event-time
timeouts, so late rows still reach it) keeps the counts of the key's open windows and, for
every row, emits one tagged result:

* ``on_time``: the watermark has not passed the row's window end; the
  window's updated count is emitted;
* ``late_update``: the window has closed but is within the allowed lateness;
  the count is updated and the window emitted again;
* ``too_late``: beyond the allowed lateness; the row is emitted for the side
  output and not counted.

A window's state is dropped once the watermark is past its end plus the
allowed lateness.  State of a sensor that falls silent can expire by the clock.  Spark moves the watermark between micro-batches, so within
one batch rows are judged against the watermark the batch started with.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from sluice.operators.lateness import LATE_UPDATE, ON_TIME, TOO_LATE
from sluice.streaming.runs import start

EMISSIONS = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.LongType()), T.StructField("window_start_s", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("cnt", T.LongType())])

_STATE = T.StructType([T.StructField("windows", T.ArrayType(T.LongType())),
                       T.StructField("counts", T.ArrayType(T.LongType()))])


def _classify(window_s: int, lateness_s: int, look_again_s: int | None):
    def run(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        counts: dict[int, int] = {}
        if state.exists:
            windows, values = state.get
            counts = {int(w): int(c) for w, c in zip(windows, values)}
        wm = state.getCurrentWatermarkMs() // 1000 if state.getCurrentWatermarkMs() > 0 else None
        out = []
        for pdf in pdfs:
            for seq, ts in sorted(zip(pdf["seq"].tolist(), pdf["ts"].tolist())):
                ws = ts - ts % window_s
                end = ws + window_s
                if wm is None or wm < end:
                    status = ON_TIME
                elif wm < end + lateness_s:
                    status = LATE_UPDATE
                else:
                    out.append((key[0], seq, ts, ws, TOO_LATE, None))
                    continue
                counts[ws] = counts.get(ws, 0) + 1
                out.append((key[0], seq, ts, ws, status, counts[ws]))
        if wm is not None:
            counts = {w: c for w, c in counts.items() if w + window_s + lateness_s > wm}
        if counts:
            state.update((list(counts), list(counts.values())))
            if look_again_s:
                state.setTimeoutDuration(look_again_s * 1000)
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=EMISSIONS.fieldNames())

    return run


def allowed_lateness_stream(readings: DataFrame, out_dir: str, checkpoint: str, window_s: int = 5,
                            delay_s: int = 3, lateness_s: int = 3, trigger: dict | None = None,
                            look_again_s: int | None = None) -> StreamingQuery:
    """Tag and count every reading of a stream as described above; emissions
    are appended to Parquet at ``out_dir``.  Final counts are the largest
    ``cnt`` per window; too-late rows are those tagged ``too_late``.  With
    ``look_again_s``, state of sensors without new readings is checked after so
    many seconds and expires; this needs a trigger that goes on, since such a
    stream never runs out of work."""
    timed = readings.withColumn("__event", F.timestamp_seconds("ts")).withWatermark("__event", f"{delay_s} seconds")
    tagged = timed.groupBy("sensor_id").applyInPandasWithState(
        _classify(window_s, lateness_s, look_again_s), EMISSIONS, _STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout if look_again_s else GroupStateTimeout.NoTimeout)
    return start(tagged.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def final_counts(emissions: DataFrame, window_s: int = 5) -> DataFrame:
    """Final count per sensor and window from the emission log."""
    counted = emissions.where(F.col("status") != TOO_LATE).groupBy("sensor_id", "window_start_s").agg(
        F.max("cnt").alias("cnt"))
    return counted.select("sensor_id", F.timestamp_seconds("window_start_s").alias("window_start"),
                          F.timestamp_seconds(F.col("window_start_s") + window_s).alias("window_end"), "cnt")
