"""Rising-level alarms on a live stream, with event-time timers.

Rows of a sensor wait in list state until the watermark makes them final
(a timer at ``ts + 1 s``: once it fires, no row with that second can still be
accepted).  Final rows are then run through the same rule as the batch
operator (:mod:`sluice.operators.alarms`) in ``(ts, seq)`` order.  A pending
deadline ``D`` also has a timer at ``D + 1 s``: when the watermark passes it,
any later reading would have ``ts > D``, so the alarm is raised right away,
as the batch rule raises it at the next reading or at the end of input.

Rows behind the watermark are dropped by Spark before they reach the state,
so the results equal the batch rule when the watermark ``disorder`` covers
the stream's real disorder.  The buffer holds a sensor's rows of the last
``disorder`` of event time, so that setting bounds its size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from sluice.operators.alarms import _step
from sluice.streaming.jobs import append_to_files

_MACHINE = T.StructType([T.StructField("last", T.LongType()), T.StructField("deadline", T.LongType())])
_PENDING = T.StructType([T.StructField("ts", T.LongType()), T.StructField("seq", T.LongType()),
                         T.StructField("vc", T.LongType())])


class RisingAlarmTimers(StatefulProcessor):
    """Per sensor: buffered rows, ``(last, deadline)`` and their timers."""

    def __init__(self, cancel: bool, delay: int):
        self.cancel = cancel
        self.delay = delay

    def init(self, handle) -> None:
        self.handle = handle
        self.machine = handle.getValueState("machine", _MACHINE)
        self.pending = handle.getListState("pending", _PENDING)

    def handleInputRows(self, key, rows, timerValues):
        for pdf in rows:
            batch = pdf[pdf["vc"].notna()]
            if len(batch):
                self.pending.appendList([(int(t), int(s), int(v)) for t, s, v in
                                         zip(batch["ts"], batch["seq"], batch["vc"])])
                for t in set(batch["ts"].tolist()):
                    self.handle.registerTimer((int(t) + 1) * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        wm_s = timerValues.getCurrentWatermarkInMs() // 1000
        last, deadline = self.machine.get() if self.machine.exists() else (None, None)
        rows = list(self.pending.get()) if self.pending.exists() else []
        final = sorted(r for r in rows if r[0] < wm_s)
        waiting = [r for r in rows if r[0] >= wm_s]
        alarms: list = []
        old_deadline = deadline
        for t, _, v in final:
            deadline, last = _step(deadline, last, t, v, self.cancel, self.delay, alarms)
        if deadline is not None and deadline < wm_s:
            alarms.append(deadline)
            deadline = None
            if self.cancel:
                last = None
        if old_deadline is not None and old_deadline != deadline:
            self.handle.deleteTimer((old_deadline + 1) * 1000)
        if deadline is not None and deadline != old_deadline:
            self.handle.registerTimer((deadline + 1) * 1000)
        self.machine.update((last, deadline))
        self.pending.clear()
        if waiting:
            self.pending.put(waiting)
        if alarms:
            yield pd.DataFrame({"sensor_id": [key[0]] * len(alarms), "alarm_ts": alarms})

    def close(self) -> None:
        pass


def rising_alarm_stream(readings: DataFrame, out_dir: str, checkpoint: str, mode: str = "cancel", delay: int = 5,
                        disorder: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Append ``sensor_id, alarm_ts`` for each alarm of the rising-level rule
    (``mode`` ``cancel`` or ``restart``) as the watermark makes it final."""
    if mode not in ("cancel", "restart"):
        raise ValueError("mode must be 'cancel' or 'restart'")
    rows = (readings.select("sensor_id", "ts", "seq", F.col("vc").cast("long").alias("vc"))
            .withColumn("event_at", F.timestamp_seconds("ts")).withWatermark("event_at", disorder))
    out = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("alarm_ts", T.LongType())])
    alarms = rows.groupBy("sensor_id").transformWithStateInPandas(
        RisingAlarmTimers(mode == "cancel", delay), out, "append", "EventTime")
    return append_to_files(alarms, out_dir, checkpoint, trigger)
