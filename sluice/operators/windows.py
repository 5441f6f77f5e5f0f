"""Keyed time windows: tumbling, sliding and sessions, in event or arrival time.

Fixed windows are epoch-aligned and half-open, ``[start, end)``; empty
windows produce no row.  Sessions are exact and hot-key safe: each key is cut
into slices along time (:mod:`sluice.operators.scan`) rather than sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.scan import BUCKET, Running, bucket_hot_keys, join_on, keyed_running, together
from sluice.session import work_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_counts(df: DataFrame, keys: list[str], time: Column | str, size: str, slide: str | None = None,
                  aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate per key and fixed window of the timestamp ``time``.

    ``slide`` makes the windows sliding.  By default counts rows as ``cnt``.
    Returns ``keys, window_start, window_end`` and the aggregates.
    """
    win = F.window(_as_col(time), size, slide) if slide else F.window(_as_col(time), size)
    aggs = aggs or [F.count(F.lit(1)).alias("cnt")]
    grouped = df.groupBy(*keys, win.alias("__w")).agg(*aggs)
    names = [c for c in grouped.columns if c not in (*keys, "__w")]
    return grouped.select(*keys, F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), *names)


def sessions(df: DataFrame, keys: list[str], start: Column, end: Column, sums: dict[str, Column],
             rows_per_bucket: int | None = None) -> DataFrame:
    """One row per key and session: ``keys, session_start, session_end`` and
    one column per entry of ``sums`` (the sum of that expression over the
    session's rows; ``F.lit(1)`` counts rows).

    Each row spans the numeric interval ``[start, end]``.  Per key, in order of
    ``start``, a row opens a new session when its start lies beyond every
    earlier row's end; touching spans join.  ``session_end`` is the largest
    end in the session.  Rows whose start is null are dropped.

    Raw rows are shuffled once, by (key, slice of ``start``), into partitions
    sized by rows.  Right after the shuffle, spans of equal length that start
    within that length of each other are folded into one.
    Each slice is folded into local sessions with window functions and an
    aggregate that needs no further shuffle; that table is checkpointed.
    Keys that were not cut are then complete.  For the others, local sessions
    that continue a session from an earlier slice are stitched on the much
    smaller table of local sessions.
    """
    rows = df.where(start.isNotNull()).select(
        *keys, start.alias("__s"), end.alias("__e"), *[c.alias(n) for n, c in sums.items()])
    rows, sliced = bucket_hot_keys(rows, keys, F.col("__s"), rows_per_bucket)
    # One shuffle by (key, slice).  Spans of one length L that start in the same
    # stretch of length L overlap, so they share a session and are folded right
    # after the shuffle, in the same stage: a burst never reaches the sort as
    # many rows.  Spans without a length are folded only if they are equal.
    # Without hot keys the slice is a constant; partition by the key alone so
    # every later step reuses that one partitioning.
    part = [*keys, BUCKET] if sliced else list(keys)
    length = F.col("__e") - F.col("__s")
    stretch = F.when(length > 0, F.col("__s") - F.pmod(F.col("__s"), length)).otherwise(F.col("__s"))
    rows = together(rows, part, rows_per_bucket).groupBy(*part, length.alias("__length"), stretch.alias("__stretch")).agg(
        F.min("__s").alias("__s"), F.max("__e").alias("__e"), *[F.sum(n).alias(n) for n in sums])
    w = Window.partitionBy(*part).orderBy("__s", "__e")
    before = F.max("__e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("__head", F.when(before.isNull() | (F.col("__s") > before), F.col("__s")))
    rows = rows.withColumn("__lss", F.max("__head").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = rows.groupBy(*part, "__lss").agg(F.max("__e").alias("__e"), *[F.sum(n).alias(n) for n in sums])
    complete = [*keys, F.col("__lss").alias("session_start"), F.col("__e").alias("session_end"), *sums]
    if not sliced:
        # One slice per key: the local sessions are the sessions.
        return local.select(*complete)
    # The local sessions feed the steps below; writing them once to the
    # checkpoint folder keeps the raw rows from being shuffled again for each.
    work_dir(df.sparkSession)
    local = local.checkpoint()
    # Slice 0 is a whole key.
    whole, local = local.where(F.col(BUCKET) == 0).select(*complete), local.where(F.col(BUCKET) > 0)

    slice_end = local.groupBy(*keys, BUCKET).agg(F.max("__e").alias("__slice_e"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    incoming = slice_end.select(*keys, BUCKET, F.max("__slice_e").over(by_bucket).alias("__pe_in"))
    local = join_on(local, incoming, [*keys, BUCKET], "left")
    opens = F.col("__pe_in").isNull() | (F.col("__lss") > F.col("__pe_in"))
    local = local.withColumn("__ghead", F.when(opens, F.col("__lss")))
    tagged = keyed_running(local, keys, [BUCKET, "__lss"], [Running("session_start", "max", F.col("__ghead"))])
    return whole.unionByName(tagged.groupBy(*keys, "session_start").agg(
        F.max("__e").alias("session_end"), *[F.sum(n).alias(n) for n in sums]))


def micros(ts: Column | str) -> Column:
    """Timestamp to epoch microseconds, for exact session arithmetic."""
    return F.unix_micros(_as_col(ts))
