"""Per-key running values on a stream, carried from one micro-batch to the next.

For every reading, in ``seq`` order, the job writes the sensor's running count,
running maximum level, the ``ts`` of its first level, the previous level and the
highest levels so far.  From these rows a consumer selects what it needs: a
running counter, rolling maxima, jump alerts or top-k lists.

What a sensor's next reading needs from earlier batches is one row of such
values.  Each batch is an ordinary distributed job: its rows are scanned as in
:mod:`sluice.operators.scan`, where a sensor with a large share of them is cut
into slices, and then joined with the sensors' carried rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.running import with_highest
from sluice.operators.scan import Running, bucket_hot_keys, join_on, keyed_running, keyed_running_whole
from sluice.streaming.runs import CarriedState, start

RUNNING = T.StructType.fromDDL("seq bigint, sensor_id string, ts bigint, vc int, n bigint, max_vc int, first_ts bigint, "
                               "prev_vc int, top3 array<int>")

#: A sensor's values after its last reading.
CARRIED = "sensor_id string, old_n bigint, old_max int, old_first bigint, old_vc int, old_top array<int>"


def running_values(readings: DataFrame, carried: DataFrame, k: int = 3) -> DataFrame:
    """Running values (``RUNNING``) of new readings that follow the ``carried`` ones.

    Readings without a level advance the count only.  The ``k`` highest levels
    are found by :func:`sluice.operators.running.with_highest`.
    """
    rows, sliced = bucket_hot_keys(readings.select("seq", "sensor_id", "ts", "vc"), ["sensor_id"], F.col("seq"))
    rows = with_highest(rows, sliced, k, "sensor_id", "seq", "vc", "top")
    scan = keyed_running if sliced else keyed_running_whole
    level = F.when(F.col("vc").isNotNull(), F.struct("seq", "ts", "vc"))
    rows = scan(rows, ["sensor_id"], ["seq"], [Running("k", "sum", F.lit(1).cast("long")), Running("first", "min", level),
                                               Running("prev", "max", level, inclusive=False)])
    tops = F.concat(F.coalesce("old_top", F.array().cast("array<int>")), "top")
    return join_on(rows, carried, ["sensor_id"], "left").select(
        "seq", "sensor_id", "ts", "vc", (F.col("k") + F.coalesce("old_n", F.lit(0))).alias("n"), F.greatest("old_max", F.get("top", F.lit(0))).alias("max_vc"),
        F.coalesce("old_first", "first.ts").alias("first_ts"), F.coalesce("prev.vc", "old_vc").alias("prev_vc"),
        F.slice(F.sort_array(tops, asc=False), 1, k).alias("top3"))


def running_readings(readings: DataFrame, out_dir: str, checkpoint: str, k: int = 3,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write one row of running values per reading (see the module doc).

    Batches must arrive in ``seq`` order; inside a batch rows may stand in any
    order.  Each batch's rows go to ``out_dir/batch_id=N``, replaced whole on
    replay, and every sensor's last values to ``out_dir/_carried``.
    """
    state = CarriedState(f"{out_dir}/_carried", CARRIED)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out_dir}/batch_id={batch_id}"
        carried = state.before(spark, batch_id)
        running_values(batch, carried, k).write.mode("overwrite").parquet(folder)
        last = F.struct("n", "max_vc", "first_ts", F.coalesce("vc", "prev_vc"), "top3")
        new = spark.read.schema(RUNNING).parquet(folder).groupBy("sensor_id").agg(F.max_by(last, "n").alias("last")).select("sensor_id", "last.*")
        both = carried.union(new).groupBy("sensor_id")
        values = F.struct(*carried.columns[1:])
        state.leave(both.agg(F.max_by(values, "old_n").alias("last")).select("sensor_id", "last.*"), batch_id)

    return start(readings.writeStream.foreachBatch(write), checkpoint, trigger)


def jump_alerts(running: DataFrame, threshold: int = 10) -> DataFrame:
    """Jump alerts from running rows: level moved by ``threshold`` or more from
    the previous level (0 before the first)."""
    prev = F.coalesce(F.col("prev_vc"), F.lit(0))
    alerts = running.where(F.col("vc").isNotNull() & (F.abs(F.col("vc") - prev) >= threshold))
    return alerts.select("seq", "sensor_id", "ts", "vc", prev.cast("int").alias("prev_vc"))
