"""Thin a sensor's history: keep a reading only once the level has moved far enough from the last one kept.

What is kept depends on what was kept before, so a table function walks each
sensor's readings in order.  A sensor with very many readings is cut into
slices along time.  The level held when a slice starts decides at which of its
readings the first one is kept, and that is always a new highest or lowest
level of the slice.  From there on the walk is fixed.  So one pass notes, for
each such reading, the level held at the slice's end; these few rows tell what
every slice starts with; and a second pass thins all slices at once.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.scan import BUCKET, Running, bucket_hot_keys, running_over
from sluice.session import stored

#: Name under which the table function is registered.
THIN_FUNCTION = "thin_history"
KEPT = "sensor_id string, seq bigint, ts bigint, vc int, n bigint, last_ts bigint"
EXITS = f"sensor_id string, {BUCKET} bigint, levels array<int>, held array<int>"


def register_thinning(spark: SparkSession, step: int = 10, name: str = THIN_FUNCTION) -> str:
    """Register ``name(TABLE(readings) PARTITION BY sensor_id ORDER BY (ts, seq))`` for SQL.

    It keeps the first reading (``sensor_id, seq, ts, vc``) and each later one
    whose level differs by ``step`` or more from the last one kept, with ``n``
    readings from it up to the next kept one and ``last_ts``, the time of the
    last of these.  If the table has a column ``held``, that level was kept
    before; readings before the next kept one then come as a row without
    ``seq``.
    """
    class Thinned:
        def __init__(self):
            self.row = None

        def eval(self, readings: pa.RecordBatch):
            if self.row is None:
                held = readings["held"][0].as_py() if "held" in readings.schema.names else None
                self.row = [readings["sensor_id"][0].as_py(), None, None, held, 0, None]
            found, (key, seq, since, level, n, last) = [], self.row
            for s, t, v in zip(*[readings[c].to_pylist() for c in ("seq", "ts", "vc")]):
                if level is None or abs(v - level) >= step:
                    found.append((key, seq, since, level, n, last))
                    seq, since, level, n = s, t, v, 0
                n, last = n + 1, t
            self.row = [key, seq, since, level, n, last]
            yield self.table(found)

        def terminate(self):
            yield self.table([self.row] if self.row else [])

        def table(self, rows):
            rows = [row for row in rows if row[4]]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                            names=["sensor_id", "seq", "ts", "vc", "n", "last_ts"])

    spark.udtf.register(name, F.arrow_udtf(Thinned, returnType=KEPT))
    return name


def _register_exits(spark: SparkSession, step: int, name: str = "thin_exits") -> str:
    """Register a function that gives, for a slice, its new highest and lowest levels in order and the level held at the end from each."""
    class Exits:
        def __init__(self):
            # Levels held now, each with the starts that lead there: all are within `step` of the last level.
            self.slice, self.levels, self.starts = None, [], {}

        def eval(self, readings: pa.RecordBatch):
            self.slice = self.slice or (readings["sensor_id"][0].as_py(), readings[BUCKET][0].as_py())
            low, high = min(self.levels, default=None), max(self.levels, default=None)
            for v in readings["vc"].to_pylist():
                moved = [level for level in self.starts if abs(v - level) >= step]
                joined = [start for level in moved for start in self.starts.pop(level)]
                if low is None or v < low or v > high:
                    joined.append(len(self.levels))
                    self.levels.append(v)
                    low, high = min(v, v if low is None else low), max(v, v if high is None else high)
                if joined:
                    self.starts.setdefault(v, []).extend(joined)
            yield self.table([])

        def terminate(self):
            held = {start: level for level, starts in self.starts.items() for start in starts}
            yield self.table([(*self.slice, self.levels, [held[i] for i in range(len(held))])] if self.slice else [])

        def table(self, rows):
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                            names=["sensor_id", BUCKET, "levels", "held"])

    spark.udtf.register(name, F.arrow_udtf(Exits, returnType=EXITS))
    return name


def thinned(readings: DataFrame, step: int = 10, rows_per_bucket: int | None = None) -> DataFrame:
    """``seq, sensor_id, ts, vc, n, last_ts`` of the readings that :func:`register_thinning` keeps.

    Readings without a level don't count; of those equal in sensor, time and
    level only the first arrival does.
    """
    spark = readings.sparkSession
    thin = register_thinning(spark, step)
    rows = readings.where("vc is not null").groupBy("sensor_id", "ts", "vc").agg(F.min("seq").alias("seq"))
    rows, sliced = bucket_hot_keys(rows, ["sensor_id"], F.col("ts"), rows_per_bucket)
    if not sliced:
        return spark.sql(f"SELECT seq, sensor_id, ts, vc, n, last_ts FROM {thin}(TABLE(SELECT * FROM {{rows}}) "
                         "PARTITION BY sensor_id ORDER BY (ts, seq))", rows=rows.drop(BUCKET))
    rows = stored(rows, "thinning")
    exits = spark.sql(f"SELECT * FROM {_register_exits(spark, step)}(TABLE(SELECT * FROM {{rows}}) "
                      f"PARTITION BY (sensor_id, {BUCKET}) ORDER BY (ts, seq))", rows=rows)

    def entries(slices: pd.DataFrame) -> pd.DataFrame:
        slices, level, held = slices.sort_values(BUCKET), None, []
        for levels, ends in zip(slices["levels"], slices["held"]):
            held.append(level)
            level = next((end for start, end in zip(levels, ends) if level is None or abs(start - level) >= step), level)
        return pd.DataFrame({"sensor_id": slices["sensor_id"], BUCKET: slices[BUCKET], "held": pd.array(held, dtype="Int32")})

    held = exits.groupBy("sensor_id").applyInPandas(entries, f"sensor_id string, {BUCKET} bigint, held int")
    parts = stored(spark.sql(f"SELECT * FROM {thin}(TABLE(SELECT * FROM {{rows}}) PARTITION BY (sensor_id, {BUCKET}) ORDER BY (ts, seq))",
                             rows=rows.join(held, ["sensor_id", BUCKET])), "thinning")
    # A slice's readings before its first kept one belong to the last one kept before them.
    at = F.coalesce("ts", "last_ts")
    owned = running_over(parts.withColumn("at", at).withColumn("late", F.col("seq").isNotNull()), ["sensor_id"], ["at", "late", "seq"], F.col("at"),
                         [Running("kept", "max", F.when(F.col("seq").isNotNull(), F.struct("ts", "seq", "vc")))], rows_per_bucket)
    return owned.groupBy("sensor_id", "kept").agg(F.sum("n").alias("n"), F.max("last_ts").alias("last_ts")).select(
        "kept.seq", "sensor_id", "kept.ts", "kept.vc", "n", "last_ts")
