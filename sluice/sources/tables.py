"""Declared schemas of the event tables and readers for them.

Schemas are declared, never inferred, so a reader fails loudly when a file does
not carry the expected columns, and streams can be started without sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

CLICK_FEED = T.StructType([
    T.StructField("click_seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    *AD_CLICK_LOG.fields,
])

ORDER_LOG = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),  # epoch milliseconds
])

CONTROL_EVENTS = T.StructType([
    T.StructField("ctl_id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": RAW_LINES,
    "text_lines": RAW_LINES,
    "user_behavior": USER_BEHAVIOR,
    "ad_click_log": AD_CLICK_LOG,
    "click_feed": CLICK_FEED,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "marketing_events": MARKETING_EVENTS,
    "control_events": CONTROL_EVENTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one event table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one event table as a stream of Parquet files.

    A table stored as a folder is watched as a folder; a table stored as a
    single file is watched through a glob on its name, which the file source
    also accepts.  Either way new files are picked up as they land.
    """
    path = table_path(folder, name)
    if not _is_directory(spark, path):
        path = path + "*"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
