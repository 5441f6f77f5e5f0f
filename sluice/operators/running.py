"""Per-key running values in arrival order, count windows and top-k lists.

Each operator keeps one output row per input row (or per window) and is exact.
Running values go through :mod:`sluice.operators.scan`, so a key holding a
large share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.scan import BUCKET, Running, bucket_hot_keys, join_on, keyed_running_whole, running_over


def running_count(df: DataFrame, key: str = "sensor_id", order: str = "seq", out: str = "n",
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``out``: how many rows of the key have ``order`` at or before this row."""
    return running_over(df, [key], [order], F.col(order),
                        [Running(out, "sum", F.lit(1).cast("long"))], rows_per_bucket)


def running_max(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                keep_first: tuple[str, ...] = ("ts",), rows_per_bucket: int | None = None) -> DataFrame:
    """Replace ``value`` by its running maximum per key; ``keep_first`` columns
    take the key's first row's values, as a rolling ``max`` on a keyed stream does."""
    specs = [Running("__run_max", "max", F.col(value))]
    specs += [Running(f"__first_{c}", "first", F.col(c)) for c in keep_first]
    out = running_over(df, [key], [order], F.col(order), specs, rows_per_bucket)
    out = out.withColumn(value, F.col("__run_max"))
    for c in keep_first:
        out = out.withColumn(c, F.col(f"__first_{c}"))
    return out.drop("__run_max", *[f"__first_{c}" for c in keep_first])


def running_max_by(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                   carry: tuple[str, ...] = ("ts",), rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``best``: the whole row (``order``, ``value`` and ``carry`` columns)
    holding the largest ``value`` so far; the earliest row wins ties."""
    rank = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg_order"),
                    F.col(order).alias(order), *[F.col(c) for c in carry], F.col(value).alias(value))
    return running_over(df, [key], [order], F.col(order), [Running("best", "max", rank)], rows_per_bucket)


def with_previous(df: DataFrame, key: str, order: str, value: str, out: str, default=None,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (``default`` for the first)."""
    res = running_over(df, [key], [order], F.col(order), [Running(out, "prev", F.col(value))], rows_per_bucket)
    if default is not None:
        res = res.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
    return res


def jump_alerts(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                threshold: int = 10, rows_per_bucket: int | None = None) -> DataFrame:
    """Rows whose ``value`` differs by at least ``threshold`` from the key's
    previous row; the previous value of a key's first row is 0."""
    prev = f"prev_{value}"
    res = with_previous(df, key, order, value, prev, default=0, rows_per_bucket=rows_per_bucket)
    res = res.withColumn(prev, F.col(prev).cast(df.schema[value].dataType))
    return res.where(F.abs(F.col(value).cast("long") - F.col(prev).cast("long")) >= threshold)


def count_window_tumbling(df: DataFrame, size: int = 5, key: str = "sensor_id", order: str = "seq",
                          value: str = "vc", first: str = "ts",
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Sum ``value`` over each run of ``size`` consecutive rows per key.

    Returns ``key, win_no, <first>, vc_sum`` with ``first`` taken from the run's
    first row; a partial last run gives nothing.
    """
    n = running_count(df, key, order, "__n", rows_per_bucket)
    grouped = n.withColumn("win_no", F.floor((F.col("__n") - 1) / size).cast("long")).groupBy(key, "win_no").agg(
        F.count(F.lit(1)).alias("__cnt"),
        F.min_by(first, "__n").alias(first),
        F.sum(F.col(value).cast("long")).alias("vc_sum"),
    )
    return grouped.where(F.col("__cnt") == size).select(key, "win_no", first, "vc_sum")


def count_window_sliding(df: DataFrame, size: int = 5, slide: int = 2, key: str = "sensor_id",
                         order: str = "seq", value: str = "vc", first: str = "ts",
                         rows_per_bucket: int | None = None) -> DataFrame:
    """On every ``slide``-th row per key, sum ``value`` over the last ``size``
    rows or fewer.  Returns ``key, row_no, <first>, vc_sum``; ``first`` is
    taken from the oldest row of the window.

    Without hot keys this is one window pass per key.  Otherwise each row is
    copied into the at most ``ceil(size / slide)`` windows that contain it, so
    every window is a tiny group and no key is serialised.
    """
    if size < slide:
        raise ValueError("size must be at least slide")
    _, sliced = bucket_hot_keys(df, [key], F.col(order), rows_per_bucket)
    if not sliced:
        # No hot key: one window pass per key computes every window directly.
        w = Window.partitionBy(key).orderBy(order)
        last = w.rowsBetween(-(size - 1), Window.currentRow)
        direct = df.select(key, F.row_number().over(w).alias("row_no"),
                           F.first(first).over(last).alias(first),
                           F.sum(F.col(value).cast("long")).over(last).alias("vc_sum"))
        return direct.where(F.col("row_no") % slide == 0).select(
            key, F.col("row_no").cast("long").alias("row_no"), first, "vc_sum")
    n = running_count(df, key, order, "__n", rows_per_bucket)
    first_end = F.col("__n") + F.pmod(F.lit(slide) - F.pmod(F.col("__n"), F.lit(slide)), F.lit(slide))
    ends = F.sequence(first_end, F.col("__n") + (size - 1), F.lit(slide).cast("long"))
    exploded = n.withColumn("row_no", F.explode(ends))
    grouped = exploded.groupBy(key, "row_no").agg(
        F.max("__n").alias("__last"),
        F.min_by(first, "__n").alias(first),
        F.sum(F.col(value).cast("long")).alias("vc_sum"),
    )
    return grouped.where(F.col("__last") == F.col("row_no")).select(key, "row_no", first, "vc_sum")


def top_values_final(df: DataFrame, k: int = 3, key: str = "sensor_id", value: str = "vc",
                     out: str = "top3") -> DataFrame:
    """Each key's ``k`` largest values, descending, duplicates kept.

    The rank filter becomes a group limit that Spark applies before and after
    the shuffle, so at most ``k`` rows per key and task are moved.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    top = df.where(F.col(value).isNotNull()).withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
    return top.groupBy(key).agg(F.sort_array(F.collect_list(value), asc=False).alias(out))


def _highest(rows: DataFrame, keys: list[str], order: list[str], value: str, names: list[str]) -> DataFrame:
    """Add ``names``: the largest ``value`` so far, the second largest, and so on.

    The largest value is a running maximum.  Whatever it does not keep, the
    smaller of the new value and the maximum before it, is passed down, and the
    running maximum of that is the second largest; and so on.
    """
    rows = rows.withColumn("__level", F.col(value))
    level, before = F.col("__level"), F.col("__before")
    for name in names:
        rows = keyed_running_whole(rows, keys, order, [Running(name, "max", level),
                                                       Running("__before", "max", level, inclusive=False)])
        rows = rows.withColumn("__level", F.when(level.isNotNull() & before.isNotNull(), F.least(level, before)))
    return rows.drop("__level", "__before")


def with_highest(rows: DataFrame, sliced: bool, k: int, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the key's ``k`` largest values so far, descending, without nulls.

    ``rows`` and ``sliced`` come from :func:`sluice.operators.scan.bucket_hot_keys`.
    Every slice is scanned on its own, all ``k`` values in one sort.  The ``k``
    largest values of the slices before it, a few rows per hot key, are merged in last.
    """
    tops = [f"__top{i}" for i in range(k)]
    if not sliced:
        return _highest(rows, [key], [order], value, tops).withColumn(out, F.array_compact(F.array(*tops))).drop(*tops)
    slice_keys = [key, BUCKET]
    descending = Window.partitionBy(*slice_keys).orderBy(F.col(value).desc())
    best = (rows.where(F.col(BUCKET) > 0).select(*slice_keys, value)
            .withColumn("__rank", F.row_number().over(descending)).where(F.col("__rank") <= k))
    ends = _highest(best, [key], [BUCKET, "__rank"], value, tops).groupBy(*slice_keys).agg(
        F.array(*[F.max(t) for t in tops]).alias("__end"))
    earlier = ends.select(*slice_keys, F.lag("__end").over(Window.partitionBy(key).orderBy(BUCKET)).alias("__earlier"))
    local = join_on(_highest(rows, slice_keys, [order], value, tops), F.broadcast(earlier), slice_keys, "left")
    own = F.array(*tops)
    both = F.sort_array(F.array_compact(F.concat(own, F.coalesce("__earlier", F.slice(own, 1, 0)))), asc=False)
    return local.withColumn(out, F.slice(both, 1, k)).drop(*tops, "__earlier")


def top_values_running(df: DataFrame, k: int = 3, key: str = "sensor_id", order: str = "seq",
                       value: str = "vc", out: str = "top3",
                       rows_per_bucket: int | None = None) -> DataFrame:
    """After each row, the key's ``k`` largest values so far, descending."""
    rows, sliced = bucket_hot_keys(df.where(F.col(value).isNotNull()).select(order, key, value),
                                   [key], F.col(order), rows_per_bucket)
    return with_highest(rows, sliced, k, key, order, value, out).select(order, key, out)


def max_row_per_key(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                    carry: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Per key, the row with the largest ``value``; the smallest ``order`` wins ties.

    A plain grouped ``max_by``: combined partially before the shuffle, so a
    hot key costs one partial row per task.
    """
    best = F.max_by(F.struct(F.col(order), *[F.col(c) for c in carry], F.col(value)),
                    F.struct(F.col(value), -F.col(order)))
    return (df.where(F.col(value).isNotNull()).groupBy(key).agg(best.alias("__b"))
            .select(key, *[F.col(f"__b.{c}").alias(c) for c in (order, *carry, value)]))
