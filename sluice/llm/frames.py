"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice import session


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared working folder and return it read back."""
    return session.stored(df, "llm")


def slices(df: DataFrame) -> int:
    """How many slices a running total cuts each group into: four for each shuffle partition."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(rows: DataFrame, group: str, slice_: str, order: list[str | Column], amount: str) -> DataFrame:
    """Add ``before`` (the sum of ``amount`` over the group's earlier rows) and
    ``total`` (the group's sum).

    Rows are ordered by ``slice_`` and then ``order``.  Each (group, slice)
    is summed on its own and shifted by the slices before it, so a group with
    a third of all rows is spread over as many tasks as it has slices.
    ``group`` and ``slice_`` must not be null.
    """
    sums = rows.groupBy(group, slice_).agg(F.sum(amount).alias("_sum"))
    whole = Window.partitionBy(group)
    starts = sums.select(group, slice_, F.sum("_sum").over(whole).alias("total"),
                         (F.sum("_sum").over(whole.orderBy(slice_)) - F.col("_sum")).alias("_start"))
    within = Window.partitionBy(group, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(starts, [group, slice_])
            .withColumn("before", F.col("_start") + F.sum(amount).over(within) - F.col(amount))
            .drop("_start"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (columns ``a``, ``b``).

    Returns ``node, component`` for every node with an edge; ``component`` is
    the smallest node it reaches.  Edges are rewritten until every node points
    straight at that smallest node: first each node's larger neighbours, then
    its smaller ones, are tied to the smallest node known there.  The rounds
    grow with the logarithm of the longest chain, and a node with very many
    neighbours only takes part in partial minima and joins.
    """
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        pairs = stored(small)
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
