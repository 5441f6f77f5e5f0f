"""Routing to outputs, key partitioning and even spreading of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_thresholds(df: DataFrame, value: str = "vc", high: int = 5, low: int = 2) -> DataFrame:
    """Add ``route``: every row is ``main``; ``value > high`` is copied to
    ``high`` and ``value < low`` to ``low``.  One output row per row and route."""
    extra = F.when(F.col(value) > high, F.lit("high")).when(F.col(value) < low, F.lit("low"))
    routes = F.array_compact(F.array(F.lit("main"), extra))
    return df.withColumn("route", F.explode(routes))


def partition_by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows on ``keys`` (nulls hash alike) and add ``part``, the
    partition holding each row; equal keys share a partition."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).withColumn("part", F.spark_partition_id())


def spread_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over ``partitions`` regardless of keys and add
    ``part``; partition sizes differ by at most the number of input splits."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions).withColumn("part", F.spark_partition_id())
