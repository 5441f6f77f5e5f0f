"""Windows over each key's last rows, kept up by a stream.

What a key's next window needs from earlier micro-batches is its count and its
last few rows.  They are written with every batch, so a restarted stream goes
on where it stopped, and a replayed batch gives the same windows again.  Each
batch is an ordinary distributed job: a sensor with a large share of the rows
is numbered in slices and its windows are summed in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.running import running_count
from sluice.streaming.runs import CarriedState, start

#: A sensor's last readings with their numbers.
TAIL = "sensor_id string, seq bigint, ts bigint, vc int, n bigint"


#: Consecutive readings of one sensor that one task puts in order.
STRETCH = 100_000


def windows_of_rows(rows: DataFrame, sums: dict[str, tuple[int, int]], slide: int) -> DataFrame:
    """Sums over each sensor's last readings at every ``slide``-th new one.

    ``rows`` are numbered readings (``TAIL``) and ``new``.  A sum named in
    ``sums`` skips so many of the last readings and takes so many before them.
    A sensor's readings are cut into stretches, each with the few readings
    before it that its first windows hold, so every reading is sorted once and
    a busy sensor is spread over many tasks.

    Returns ``rows`` with ``first_ts`` (of the oldest reading in the window that
    ends with this one) and the sums.  ``ends`` marks the readings that end a
    window; the others are among the last of their stretch, which ``late``
    marks, and all further ones are left out.  A sensor's first windows hold
    fewer readings; a sum over none is null.
    """
    size = max(skip + take for skip, take in sums.values())
    own, last = (F.floor((F.col("n") + more) / STRETCH) for more in (0, size - 1))
    in_order = Window.partitionBy("sensor_id", "stretch").orderBy("n")
    parts = {name: F.sum(F.col("vc").cast("long")).over(in_order.rangeBetween(1 - skip - take, -skip)) for name, (skip, take) in sums.items()}
    summed = rows.withColumn("stretch", F.explode(F.sequence(own, last))).withColumns(
        {"first_ts": F.first("ts").over(in_order.rangeBetween(1 - size, 0)), **parts,
         "late": F.lead("n", size).over(in_order).isNull(), "ends": F.col("new") & (F.col("n") % slide == 0)})
    return summed.where((F.col("stretch") == own) & (F.col("ends") | F.col("late"))).drop("stretch")


def count_windows(readings: DataFrame, sums: dict[str, tuple[int, int]], slide: int, out_dir: str, tail_dir: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the windows of :func:`windows_of_rows` for a stream of readings.

    Batches must arrive in ``seq`` order; inside a batch rows may stand in any
    order.  Each batch's windows go to ``out_dir/batch_id=N`` and every
    sensor's last readings to ``tail_dir``: at most as many rows a sensor as
    the longest window holds.
    """
    size = max(skip + take for skip, take in sums.values())
    tails = CarriedState(tail_dir, TAIL)

    def write(batch: DataFrame, batch_id: int) -> None:
        tail = tails.before(batch.sparkSession, batch_id)
        before = tail.groupBy(F.col("sensor_id").alias("id")).agg(F.max("n").alias("before"))
        counted = running_count(batch.select("sensor_id", "seq", "ts", "vc"), out="k")
        numbered = counted.join(before, F.col("sensor_id").eqNullSafe(F.col("id")), "left").select(
            "sensor_id", "seq", "ts", "vc", (F.col("k") + F.coalesce("before", F.lit(0))).alias("n"), F.lit(True).alias("new"))
        rows = windows_of_rows(numbered.unionByName(tail.withColumn("new", F.lit(False))), sums, slide).persist()
        rows.where("ends").select("sensor_id", F.col("n").alias("row_no"), "seq", "ts", "first_ts", *sums).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")
        latest = Window.partitionBy("sensor_id").orderBy(F.desc("n"))
        tails.leave(rows.where("late").withColumn("age", F.row_number().over(latest)).where(F.col("age") <= size).select(*tail.columns), batch_id)
        rows.unpersist()

    return start(readings.writeStream.foreachBatch(write), checkpoint, trigger)


def level_shifts(windows: DataFrame, size: int = 5, least: int = 10) -> DataFrame:
    """Windows whose ``vc_sum`` and ``prev_sum``, over ``size`` readings each,
    have means ``least`` or more apart; both must be complete."""
    full = F.col("row_no") >= 2 * size
    return (windows.where(full & (F.abs(F.col("vc_sum") - F.col("prev_sum")) >= size * least))
            .select("seq", "sensor_id", "ts", "vc_sum", "prev_sum"))
