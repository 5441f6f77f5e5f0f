"""Message topic values as a stream of strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_strings(spark: SparkSession, brokers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Values of ``topic`` as ``value`` strings, starting at the latest offset,
    with no event time attached.  Needs the Kafka connector on the classpath;
    broker addresses and security settings are options, none is built in."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("value").cast("string").alias("value"))
