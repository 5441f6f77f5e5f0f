"""Bounded-memory summaries: frequent items and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, item: str, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """Items that make up at least ``support`` of all items, with counts: ``item, est_cnt``.

    Reports every item with true count >= ``support * N``, none below
    ``(support - error) * N``, and each ``est_cnt`` is at most ``error * N``
    too high.  ``item`` must not be null.

    Each task keeps a sketch of a fixed number of counters.  A sketch tracking
    ``m`` items overestimates by less than ``3.5 / m`` of all items.
    """
    most, tracked = math.ceil(1 / (support - error)), math.ceil(4 / error)
    top = df.agg(F.expr(f"approx_top_k(`{item}`, {most}, {tracked})").alias("top"), F.count(item).alias("n"))
    return (top.select("n", F.inline("top")).where(F.col("count") >= support * F.col("n"))
            .select(F.col("item").alias(item), F.col("count").alias("est_cnt")))


def approx_quantiles(df: DataFrame, keys: list, value: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` with rank error at most
    ``n / accuracy``; small groups are exact.  ``quantiles`` maps output
    column names to fractions."""
    names = list(quantiles)
    pct = F.percentile_approx(value, [quantiles[n] for n in names], accuracy)
    grouped = df.groupBy(*keys).agg(pct.alias("__q"))
    key_names = [k if isinstance(k, str) else None for k in keys]
    cols = [c for c in grouped.columns if c != "__q"] if None in key_names else key_names
    return grouped.select(*cols, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
