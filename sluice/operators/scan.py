"""Running (prefix) aggregates per key that stay parallel on hot keys.

A running value per key -- a count, a maximum, the previous row's value -- is
naturally a window function over ``partitionBy(key).orderBy(order)``.  That
sends every row of one key to one task, so a key holding a third of the rows
becomes a third of the job in a single task.

Here the ordering axis is cut into ranges ("order buckets") sized from the row
count.  Each (key, bucket) slice is scanned with a window function on its own,
so a hot key is spread over many tasks.  A small summary table with one row
per non-empty (key, bucket) holds each slice's total; an exclusive prefix over
the summary, ordered by bucket, gives what every slice inherits from the slices
before it.  Joining that prefix back and combining it with the slice-local
value yields the exact running value.  Only hot keys have several slices, so
that prefix has few rows and is sent to every task: the rows stay where they are.

Only associative running values are offered: sum, max, min, the first row's
value and the previous row's value.

A scan over the whole table, without a key, sorts it into ranges of the order
instead (:func:`range_slices`) and then goes on in the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored, work_dir

# Rows a single (key, bucket) slice may hold before the ordering axis is cut
# into more buckets.  Sized so one slice sorts comfortably in one task; a
# deployment can change it with the session setting below.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
ROWS_PER_BUCKET_CONF = "spark.sluice.scan.rowsPerBucket"
BUCKET = "__bucket"


def _rows_per_bucket(df: DataFrame, given: int | None) -> int:
    return given or int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on equal ``keys`` where null equals null; the keys come from ``left``."""
    named = right.select(*[F.col(k).alias(f"__right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [left[k].eqNullSafe(named[f"__right_{k}"]) for k in keys]
    return left.join(named, same, how).drop(*[f"__right_{k}" for k in keys])


def _cut(basis: Column, cuts: Column) -> Column:
    """How many of the sorted ``cuts`` lie below ``basis``: equal values share a slice.

    The cuts are searched in two steps of about the square root of their number.
    """
    step = F.ceil(F.sqrt(F.size(cuts) + 1)).cast("int")
    coarse = F.size(F.filter(F.sequence(F.lit(1), F.floor(F.size(cuts) / step).cast("int") + 1),
                             lambda i: F.coalesce(F.get(cuts, i * step - 1) < basis, F.lit(False))))
    return (coarse * step + F.size(F.filter(F.slice(cuts, coarse * step + 1, step), lambda c: c < basis))).cast("long")


def bucket_hot_keys(
    df: DataFrame,
    keys: list[str],
    basis: Column,
    rows_per_bucket: int | None = None,
    bucket_col: str = BUCKET,
) -> tuple[DataFrame, bool]:
    """Add ``bucket_col``, cutting only hot keys into slices; return whether any
    key was cut.

    ``basis`` must never decrease along the scan order (for instance the first
    ordering column).  A key with more than ``rows_per_bucket`` rows is cut at
    approximate quantiles of ``basis``, so its slices hold about that many rows
    however unevenly the values lie; rows with equal values stay together.
    Every other key is slice 0; a hot key's slices are numbered from 1.
    ``rows_per_bucket`` defaults to the session setting
    ``spark.sluice.scan.rowsPerBucket``, else 2,000,000.
    """
    target = _rows_per_bucket(df, rows_per_bucket)
    b = basis.cast("double")
    # The hot-key tables are small; writing them once means each aggregate
    # over all rows runs once for both the check and the join.
    work_dir(df.sparkSession)
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > target)
           .withColumn("__slices", F.ceil(F.col("__n") / target)).drop("__n").checkpoint())
    most = hot.agg(F.max("__slices")).first()[0]
    if not most:
        return df.withColumn(bucket_col, F.lit(0).cast("long")), False
    rows = join_on(df.select(*keys, b.alias("__b")), F.broadcast(hot), keys, "inner")
    quantiles = F.percentile_approx("__b", [i / most for i in range(1, most)], max(10_000, 20 * most))
    # Keys with fewer slices than the hottest one take every so many of the cuts.
    own = F.transform(F.sequence(F.lit(1), F.col("__slices") - 1),
                      lambda j: F.get(F.col("__all"), (F.round(j * most / F.col("__slices")) - 1).cast("int")))
    cuts = (rows.groupBy(*keys, "__slices").agg(quantiles.alias("__all"))
            .select(*keys, F.array_distinct(own).alias("__cuts")).checkpoint())
    joined = join_on(df, F.broadcast(cuts), keys, "left")
    bucket = F.when(F.col("__cuts").isNull(), F.lit(0)).when(b.isNull(), F.lit(1)).otherwise(_cut(b, F.col("__cuts")) + 2)
    return joined.withColumn(bucket_col, bucket.cast("long")).drop("__cuts"), True


def together(df: DataFrame, keys: list[str], rows_per_bucket: int | None = None) -> DataFrame:
    """``df`` with all rows of equal ``keys`` in one partition, in partitions sized by rows.

    Spark merges small partitions by their compressed bytes, which says little
    about the memory that their rows take once they are grouped and sorted.  A
    table of more than ``rows_per_bucket`` rows therefore gets at least one
    partition for each such number of rows, and these are not merged.
    """
    target, rows = _rows_per_bucket(df, rows_per_bucket), df.count()
    if rows <= target:
        return df.repartition(*keys)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(math.ceil(rows / target), least), *keys)


def range_slices(df: DataFrame, order: list[Column | str], rows_per_bucket: int | None = None,
                 bucket_col: str = BUCKET) -> DataFrame:
    """``df`` cut into consecutive ranges of ``order``, numbered from 1 in ``bucket_col``.

    Spark deals the rows to one partition per range; they are written there
    once, each with its partition's number, so a row costs the same however
    many slices there are.  Slices hold about ``rows_per_bucket`` rows; a small
    table gets one for each shuffle partition.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(math.ceil(df.count() / _rows_per_bucket(df, rows_per_bucket)), least)
    return stored(df.repartitionByRange(slices, *order).withColumn(bucket_col, F.spark_partition_id().cast("long") + 1), "slices")


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` is ``sum``, ``max``, ``min``, ``first`` or ``prev``.

    ``inclusive`` counts the current row (``prev`` is always exclusive: the
    value of the row just before, null for a key's first row).
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def keyed_running(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    specs: list[Running],
    bucket_col: str = BUCKET,
) -> DataFrame:
    """Add one column per ``Running`` spec, computed per key in ``order``.

    ``df`` must carry ``bucket_col`` from :func:`bucket_hot_keys`.  ``order``
    must be unique within a key for ``prev`` and for exclusive frames to be
    well defined.  A null key is a key; ``keys=[]`` scans the whole table, cut by
    :func:`range_slices`.
    """
    slice_keys = [*keys, bucket_col]
    local_w = Window.partitionBy(*slice_keys).orderBy(*order)
    incl = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = local_w.rowsBetween(Window.unboundedPreceding, -1)
    agg_fn = {"sum": F.sum, "max": F.max, "min": F.min}

    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # A single ordering column keeps the summary's buffers fixed-width, so it
    # runs as a hash aggregate; several columns are compared as one struct.
    order_struct = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    first_flag = "__first_in_slice"
    local = df.withColumn(first_flag, F.row_number().over(local_w) == 1)
    summary_aggs = []
    for s in specs:
        lv, tv = f"__lv_{s.name}", f"__tv_{s.name}"
        if s.kind == "prev":
            local = local.withColumn(lv, F.lag(s.value, 1).over(local_w))
            summary_aggs.append(F.max_by(s.value, order_struct).alias(tv))
        elif s.kind == "first":
            local = local.withColumn(lv, F.first(s.value).over(incl))
            summary_aggs.append(F.min_by(s.value, order_struct).alias(tv))
        else:
            frame = incl if s.inclusive else excl
            local = local.withColumn(lv, agg_fn[s.kind](s.value).over(frame))
            summary_aggs.append(agg_fn[s.kind](s.value).alias(tv))

    # Slice 0 is a whole key and inherits nothing.
    summary = df.where(F.col(bucket_col) > 0).groupBy(*slice_keys).agg(*summary_aggs)
    prefix_w = Window.partitionBy(*keys).orderBy(bucket_col)
    before = prefix_w.rowsBetween(Window.unboundedPreceding, -1)
    has_before = "__has_before"
    prefix_cols = [(F.row_number().over(prefix_w) > 1).alias(has_before)]
    for s in specs:
        tv, pv = f"__tv_{s.name}", f"__pv_{s.name}"
        if s.kind == "prev":
            prefix_cols.append(F.lag(tv, 1).over(prefix_w).alias(pv))
        elif s.kind == "first":
            prefix_cols.append(F.first(tv).over(before).alias(pv))
        else:
            prefix_cols.append(agg_fn[s.kind](tv).over(before).alias(pv))
    prefix = summary.select(*slice_keys, *prefix_cols)

    out = join_on(local, F.broadcast(prefix), slice_keys, "left")
    for s in specs:
        lv, pv = F.col(f"__lv_{s.name}"), F.col(f"__pv_{s.name}")
        if s.kind == "prev":
            value = F.when(F.col(first_flag), pv).otherwise(lv)
        elif s.kind == "first":
            value = F.when(F.col(has_before), pv).otherwise(lv)
        elif s.kind == "sum":
            value = F.when(lv.isNull() & pv.isNull(), F.lit(None)).otherwise(
                F.coalesce(pv, F.lit(0)) + F.coalesce(lv, F.lit(0))
            )
        elif s.kind == "max":
            value = F.greatest(pv, lv)
        else:
            value = F.least(pv, lv)
        out = out.withColumn(s.name, value)
    drop = [first_flag, has_before] + [c for s in specs for c in (f"__lv_{s.name}", f"__pv_{s.name}")]
    return out.drop(*drop)


def running_over(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    basis: Column,
    specs: list[Running],
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Running values per key: plain windows per key when no key needs
    cutting, otherwise :func:`bucket_hot_keys` then :func:`keyed_running`.
    ``keys=[]`` scans the whole table, in ranges of ``order``."""
    if not keys:
        return keyed_running(range_slices(df, order, rows_per_bucket), [], order, specs).drop(BUCKET)
    bucketed, sliced = bucket_hot_keys(df, keys, basis, rows_per_bucket)
    if not sliced:
        return keyed_running_whole(df, keys, order, specs)
    return keyed_running(bucketed, keys, order, specs).drop(BUCKET)


def keyed_running_whole(df: DataFrame, keys: list[str], order: list[Column | str], specs: list[Running]) -> DataFrame:
    """Running values with one window per key, for inputs small enough that a
    key fits one task (the single-bucket case of :func:`running_over`)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    agg_fn = {"sum": F.sum, "max": F.max, "min": F.min}
    out = df
    for s in specs:
        if s.kind == "prev":
            value = F.lag(s.value, 1).over(w)
        elif s.kind == "first":
            value = F.first(s.value).over(incl)
        else:
            value = agg_fn[s.kind](s.value).over(incl if s.inclusive else excl)
        out = out.withColumn(s.name, value)
    return out
