"""Episodes of a sensor: from a reading that opens one to the next that closes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import Running, running_over


def episodes(levels: DataFrame, opens: Column, closes: Column) -> DataFrame:
    """``start_seq, sensor_id, start_ts, end_ts, n, peak_vc, peak_ts`` for every episode, in ``(ts, seq)`` order.

    Whether one is open depends only on the last reading that opens or closes
    one, so a running value decides it and a busy sensor is scanned in slices.
    The closing reading gives ``end_ts`` (null while the episode is open) but
    is no part of the episode.
    """
    mark = F.when(opens, 1).when(closes, 0)
    turn = F.when(mark.isNotNull(), F.struct("ts", "seq", mark.alias("open")))
    order = ["ts", "seq"]
    rows = running_over(levels, ["sensor_id"], order, F.col("ts"), [Running("now", "max", turn), Running("before", "max", turn, inclusive=False)])
    inside, was = (F.coalesce(F.col(f"{c}.open") == 1, F.lit(False)) for c in ("now", "before"))
    rows = rows.select("sensor_id", "ts", "seq", "vc", inside.alias("inside"), was.alias("was")).where("inside or was")
    numbered = running_over(rows, ["sensor_id"], order, F.col("ts"), [Running("episode", "sum", F.expr("inside and not was").cast("long"))])
    when = lambda column: F.when(F.col("inside"), column)
    return numbered.groupBy("sensor_id", "episode").agg(
        F.min(when(F.struct("ts", "seq"))).alias("start"), F.max(F.when(~F.col("inside"), F.col("ts"))).alias("end_ts"),
        F.count_if("inside").alias("n"), F.max(when(F.struct("vc", -F.col("ts")))).alias("peak")).select(
        F.col("start.seq").alias("start_seq"), "sensor_id", F.col("start.ts").alias("start_ts"), "end_ts", "n",
        F.col("peak.vc").alias("peak_vc"), F.negative("peak.col2").alias("peak_ts"))
