"""Watermarks and late data, decided row by row in arrival order.

For each row, ``max_before`` is the largest event time of all rows that
arrived before it, across every key: the point a bounded-disorder watermark
had reached.  With ``e`` the end of the row's window:

* ``on_time``:     no earlier row, or ``max_before < e + delay``
* ``late_update``: ``e + delay <= max_before < e + delay + lateness``;
  the window already fired and fires again with the row counted
* ``too_late``:    otherwise; the row goes to the late output

``max_before`` is a running maximum over the whole table, computed by
:mod:`sluice.operators.scan` over ranges of the arrival order so it never
funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import Running, running_over

ON_TIME, LATE_UPDATE, TOO_LATE = "on_time", "late_update", "too_late"


def lateness_audit(df: DataFrame, order: str = "seq", event_s: str = "ts", window_s: int = 5,
                   delay_s: int = 3, lateness_s: int = 3,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``max_before``, ``watermark_ms``, ``lag_s``, ``window_start_s`` and ``status``."""
    res = running_over(df, [], [order], F.col(order),
                       [Running("max_before", "max", F.col(event_s), inclusive=False)], rows_per_bucket)
    m = F.col("max_before")
    start = F.col(event_s) - F.pmod(F.col(event_s), F.lit(window_s))
    end = start + window_s
    status = (F.when(m.isNull() | (m < end + delay_s), F.lit(ON_TIME))
              .when(m < end + delay_s + lateness_s, F.lit(LATE_UPDATE))
              .otherwise(F.lit(TOO_LATE)))
    return (res.withColumn("watermark_ms", m * 1000 - delay_s * 1000 - 1)
            .withColumn("lag_s", m - F.col(event_s))
            .withColumn("window_start_s", start)
            .withColumn("status", status))


def counted_windows(audited: DataFrame, key: str = "sensor_id", accept: tuple[str, ...] = (ON_TIME, LATE_UPDATE),
                    window_s: int = 5) -> DataFrame:
    """Final count per key and window of the rows whose status is accepted."""
    kept = audited.where(F.col("status").isin(*accept))
    grouped = kept.groupBy(key, "window_start_s").agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.select(key, F.timestamp_seconds("window_start_s").alias("window_start"),
                          F.timestamp_seconds(F.col("window_start_s") + window_s).alias("window_end"), "cnt")


def window_emissions(audited: DataFrame, key: str = "sensor_id", order: str = "seq",
                     window_s: int = 5) -> DataFrame:
    """Every result a window emits: first when the watermark closes it (its
    on-time rows), then once more for each late update, with the count so far.

    Returns ``key, window_start, window_end, emission, seq, cnt`` where
    ``emission`` is ``on_time`` (``seq`` null) or ``late_update`` (``seq`` is
    the late row that triggered it).  Counts within one window are few, so a
    window function per (key, window) is enough here.
    """
    from pyspark.sql import Window

    on_time = (audited.where(F.col("status") == ON_TIME).groupBy(key, "window_start_s")
               .agg(F.count(F.lit(1)).alias("__base")))
    late = audited.where(F.col("status") == LATE_UPDATE).select(key, "window_start_s", order)
    w = Window.partitionBy(key, "window_start_s").orderBy(order)
    late = late.join(on_time, on=[key, "window_start_s"], how="left").withColumn(
        "cnt", F.coalesce(F.col("__base"), F.lit(0)) + F.row_number().over(w))
    first = on_time.select(key, "window_start_s", F.lit(ON_TIME).alias("emission"),
                           F.lit(None).cast("long").alias(order), F.col("__base").alias("cnt"))
    updates = late.select(key, "window_start_s", F.lit(LATE_UPDATE).alias("emission"), order,
                          F.col("cnt").cast("long").alias("cnt"))
    both = first.unionByName(updates)
    return both.select(key, F.timestamp_seconds("window_start_s").alias("window_start"),
                       F.timestamp_seconds(F.col("window_start_s") + window_s).alias("window_end"),
                       "emission", order, "cnt")
