"""Rising-level alarms: a per-key state machine with a deadline timer.

Per key, in ``(ts, order)`` order, with state ``last`` (level) and
``deadline``, both unset at first, each reading does:

1. if a deadline is set and ``ts > deadline``: raise an alarm at the
   deadline and clear it; in ``cancel`` mode also forget ``last``;
2. if ``last`` is unset or ``vc > last``: set ``deadline = ts + delay``
   unless one is set; otherwise ``cancel`` mode clears the deadline and
   ``restart`` mode sets ``deadline = ts + delay``;
3. ``last = vc``.

At the end of the input a pending deadline fires.

The rule is sequential, yet a key holding a large share of the rows is still
split over many tasks.  Each key's rows are cut into slices along ``ts``
(:func:`sluice.operators.scan.bucket_hot_keys`).  After a slice's first
reading, ``last`` is that reading's level and the deadline is either unset or
``t_first + k`` for ``k`` in ``0..delay`` (times are whole seconds): only
``delay + 2`` states are possible.  So:

* pass 1 runs every slice from its second reading for each of those states at
  once (they merge quickly) and records the deadline each leaves behind;
* a per-key pass over the slice summaries (a few rows per slice) walks the
  slices in order, applies each slice's first reading, and picks the state the
  slice really starts from; it also raises the alarms that fire at a slice's
  first reading and at the end of the input;
* pass 2 runs every slice once from its real state and raises its alarms.

Every pass streams through rows hash-partitioned by slice and sorted within
each partition, carrying state across Arrow batches, so memory per task stays
bounded even if many readings share one second.  When the input is small
enough for a single slice per key, each key simply runs once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.scan import BUCKET, bucket_hot_keys, join_on
from sluice.session import work_dir


def _step(deadline, last, t, v, cancel: bool, delay: int, alarms: list | None):
    """Apply one reading; returns the new (deadline, last)."""
    if deadline is not None and t > deadline:
        if alarms is not None:
            alarms.append(deadline)
        deadline = None
        if cancel:
            last = None
    if last is None or v > last:
        if deadline is None:
            deadline = t + delay
    elif cancel:
        deadline = None
    else:
        deadline = t + delay
    return deadline, v


class _Exits:
    """Deadline left after a slice, for each state after its first reading:
    index 0 is 'unset', index k + 1 is ``t_first + k``.  Fed one reading at
    a time; states that reach the same deadline go on as one."""

    def __init__(self, t0: int, v0: int, cancel: bool, delay: int):
        self.cancel, self.delay, self.last = cancel, delay, v0
        self.starts = {None: [0]} | {t0 + k: [k + 1] for k in range(delay + 1)}

    def feed(self, t: int, v: int) -> None:
        moved: dict = {}
        for deadline, starts in self.starts.items():
            moved.setdefault(_step(deadline, self.last, t, v, self.cancel, self.delay, None)[0], []).extend(starts)
        self.starts, self.last = moved, v

    def result(self) -> list:
        by_start = {start: deadline for deadline, starts in self.starts.items() for start in starts}
        return [by_start[start] for start in range(self.delay + 2)]


def _deadline(x):
    """An unset deadline may come back from Arrow as None or NaN."""
    return None if x is None or x != x else int(x)


def _sorted_groups(batches, group_cols: list[str], columns: list[str]):
    """Yield ``(group, first_in_group, row)`` over Arrow batches whose rows are
    sorted by group, so a group may span any number of batches."""
    current = None
    for pdf in batches:
        groups = list(zip(*[pdf[c].tolist() for c in group_cols]))
        values = list(zip(*[pdf[c].tolist() for c in columns]))
        for g, row in zip(groups, values):
            yield g, g != current, row
            current = g


def _summarise(key: str, cancel: bool, delay: int):
    def run(batches):
        out = []
        exits = None
        group = t0 = v0 = v_last = None

        def flush():
            out.append((group[0], group[1], t0, v0, v_last, exits.result()))

        for g, first, (t, v) in _sorted_groups(batches, [key, BUCKET], ["ts", "vc"]):
            if first:
                if group is not None:
                    flush()
                group, t0, v0 = g, t, v
                exits = _Exits(t, v, cancel, delay)
            else:
                exits.feed(t, v)
            v_last = v
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[key, BUCKET, "t_first", "v_first", "v_last", "exits"])
                out = []
        if group is not None:
            flush()
        yield pd.DataFrame(out, columns=[key, BUCKET, "t_first", "v_first", "v_last", "exits"])

    return run


def _stitch(key: str, cancel: bool, delay: int):
    """Per key, over its slice summaries in order (a few rows per slice)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        k = pdf[key].iloc[0]
        deadline, last = None, None
        buckets, starts, kinds, alarms = [], [], [], []
        for b, t0, v0, v_last, exits in zip(pdf[BUCKET].tolist(), pdf["t_first"].tolist(), pdf["v_first"].tolist(),
                                            pdf["v_last"].tolist(), pdf["exits"].tolist()):
            fired: list = []
            deadline, _ = _step(deadline, last, t0, v0, cancel, delay, fired)
            for a in fired:
                buckets.append(b), starts.append(None), kinds.append("alarm"), alarms.append(a)
            buckets.append(b), starts.append(deadline), kinds.append("start"), alarms.append(None)
            deadline = _deadline(exits[0 if deadline is None else deadline - t0 + 1])
            last = v_last
        if deadline is not None:
            buckets.append(None), starts.append(None), kinds.append("alarm"), alarms.append(deadline)
        return pd.DataFrame({key: [k] * len(kinds), BUCKET: buckets, "start": starts, "kind": kinds,
                             "alarm_ts": alarms})

    return run


def _emit(key: str, cancel: bool, delay: int, from_start: bool):
    """Alarms of sorted groups.  With ``from_start`` each group resumes from
    the deadline in its ``start`` column after its first reading (a slice);
    otherwise it starts from scratch and a pending deadline fires at its end
    (a whole key)."""
    def run(batches):
        keys: list = []
        alarms: list = []
        group = deadline = last = None

        def finish():
            if not from_start and group is not None and deadline is not None:
                keys.append(group[0])
                alarms.append(deadline)

        columns = ["ts", "vc", "start"] if from_start else ["ts", "vc"]
        for g, first, row in _sorted_groups(batches, [key, BUCKET], columns):
            t, v = row[0], row[1]
            if first:
                finish()
                group = g
                if from_start:
                    deadline, last = _deadline(row[2]), v
                    continue
                deadline, last = None, None
            fired: list = []
            deadline, last = _step(deadline, last, t, v, cancel, delay, fired)
            keys.extend([g[0]] * len(fired))
            alarms.extend(fired)
            if len(alarms) >= 10_000:
                yield pd.DataFrame({key: pd.Series(keys, dtype=object), "alarm_ts": pd.Series(alarms, dtype="int64")})
                keys, alarms = [], []
        finish()
        yield pd.DataFrame({key: pd.Series(keys, dtype=object), "alarm_ts": pd.Series(alarms, dtype="int64")})

    return run


def _in_order(rows: DataFrame, key: str) -> DataFrame:
    """Rows hash-partitioned by slice and sorted within each partition, so a
    partition holds whole slices in reading order."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, key, BUCKET).sortWithinPartitions(key, BUCKET, "ts", "__order")


def rising_alarms(df: DataFrame, mode: str = "cancel", delay: int = 5, key: str = "sensor_id",
                  order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Alarms ``(key, alarm_ts)`` of the rising-level rule; ``mode`` is
    ``cancel`` (a flat or falling level cancels the deadline) or ``restart``
    (it restarts the deadline).  ``ts`` must be whole seconds."""
    if mode not in ("cancel", "restart"):
        raise ValueError("mode must be 'cancel' or 'restart'")
    cancel = mode == "cancel"
    spark = df.sparkSession
    key_field = df.schema[key]
    rows = (df.where(F.col("vc").isNotNull() & F.col(key).isNotNull() & F.col("ts").isNotNull())
            .select(key, F.col("ts").cast("long").alias("ts"), F.col(order).alias("__order"),
                    F.col("vc").cast("long").alias("vc")))
    rows, sliced = bucket_hot_keys(rows, [key], F.col("ts"), rows_per_bucket)
    emit_schema = T.StructType([key_field, T.StructField("alarm_ts", T.LongType())])
    if not sliced:
        # One slice per key: run each key once from the initial state.
        return _in_order(rows, key).mapInPandas(_emit(key, cancel, delay, from_start=False), emit_schema)

    summary_schema = T.StructType([key_field, T.StructField(BUCKET, T.LongType()),
                                   T.StructField("t_first", T.LongType()), T.StructField("v_first", T.LongType()),
                                   T.StructField("v_last", T.LongType()),
                                   T.StructField("exits", T.ArrayType(T.LongType()))])
    summary = _in_order(rows, key).mapInPandas(_summarise(key, cancel, delay), summary_schema)

    plan_schema = T.StructType([key_field, T.StructField(BUCKET, T.LongType()), T.StructField("start", T.LongType()),
                                T.StructField("kind", T.StringType()), T.StructField("alarm_ts", T.LongType())])
    work_dir(spark)
    # The per-slice plan is small (a row or two per slice); it is written to
    # the checkpoint folder so pass 1 runs once for both uses below.
    plan = summary.groupBy(key).applyInPandas(_stitch(key, cancel, delay), plan_schema).checkpoint()

    starts = plan.where(F.col("kind") == "start").select(key, BUCKET, "start")
    joined = join_on(rows, starts, [key, BUCKET], "inner")
    in_slice = _in_order(joined, key).mapInPandas(_emit(key, cancel, delay, from_start=True), emit_schema)
    at_edges = plan.where(F.col("kind") == "alarm").select(key, "alarm_ts")
    return in_slice.unionByName(at_edges)
