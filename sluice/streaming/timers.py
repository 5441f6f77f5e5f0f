"""Follow-up events scheduled by per-key timers on a stream.

Each row asks for a follow-up ``delay`` after it, per key.  Timers live in
Spark's state store (``transformWithStateInPandas``, which needs the RocksDB
provider); a timer registered twice for the same instant fires once.

* Event time: the timer fires when the watermark passes ``time + delay``;
  rows already behind the watermark are dropped by Spark before they are seen.
* Processing time: the timer fires by the wall clock, ``delay`` after the
  row was processed, as long as the query keeps running.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from sluice.streaming.jobs import append_to_files


class FollowUpTimers(StatefulProcessor):
    """Register one timer per row; emit ``(key, fire_ms)`` when it expires."""

    def __init__(self, delay_ms: int, event_time: bool):
        self.delay_ms = delay_ms
        self.event_time = event_time

    def init(self, handle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        now = timerValues.getCurrentProcessingTimeInMs()
        for pdf in rows:
            if self.event_time:
                for t in pdf["event_ms"].tolist():
                    self.handle.registerTimer(int(t) + self.delay_ms)
            elif len(pdf):
                self.handle.registerTimer(now + self.delay_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield pd.DataFrame({"key": [key[0]], "fire_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def follow_ups(stream: DataFrame, key: str, time: Column | None, delay_s: int, out_dir: str, checkpoint: str,
               disorder: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Append ``key, fire_ms`` for every follow-up that fires.

    With ``time`` (a timestamp column) timers run in event time behind a
    watermark trailing by ``disorder``; with ``time=None`` they run by the
    processing-time clock.
    """
    event_time = time is not None
    if event_time:
        rows = (stream.withColumn("event_at", time).withWatermark("event_at", disorder)
                .withColumn("event_ms", F.unix_millis("event_at")).select(key, "event_at", "event_ms"))
        mode = "EventTime"
    else:
        rows = stream.select(key)
        mode = "ProcessingTime"
    fired = rows.groupBy(key).transformWithStateInPandas(
        FollowUpTimers(delay_s * 1000, event_time), "key string, fire_ms long", "append", mode)
    return append_to_files(fired.withColumnRenamed("key", key), out_dir, checkpoint, trigger)
