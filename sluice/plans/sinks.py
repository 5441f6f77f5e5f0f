"""What the reading sinks write, as tables.

The streaming writers live in :mod:`sluice.sinks.external`; each reduces a
micro-batch with the functions used here.  These plans apply the same
functions to the whole reading table: the messages a topic receives, the
content a key-value store or search index holds once the stream has been
consumed, and the rows a relational table receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.external import jdbc_rows, latest_payload_per_sensor, topic_messages
from sluice.sources.tables import read_table


def readings_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """One keyless JSON message per reading."""
    return topic_messages(read_table(spark, folder, "sensor_readings"))


READINGS_TO_TOPIC_SQL = """
SELECT '{"id":' || to_json(sensor_id) || ',"ts":' || ts || coalesce(',"vc":' || vc, '') || '}' AS payload
FROM sensor_readings
"""


def readings_to_kv_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Store content: each sensor's latest-arriving reading as JSON under its id."""
    return latest_payload_per_sensor(read_table(spark, folder, "sensor_readings"))


_LATEST = """
SELECT sensor_id, arg_max('{"id":' || to_json(sensor_id) || ',"ts":' || ts || coalesce(',"vc":' || vc, '') || '}', seq)
       AS payload
FROM sensor_readings GROUP BY sensor_id
"""

READINGS_TO_KV_LATEST_SQL = _LATEST


def readings_to_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index content: one document per sensor id, the latest reading's JSON."""
    latest = latest_payload_per_sensor(read_table(spark, folder, "sensor_readings"))
    return latest.select(F.col("sensor_id").alias("doc_id"), F.col("payload").alias("source"))


READINGS_TO_SEARCH_INDEX_SQL = f"SELECT sensor_id AS doc_id, payload AS source FROM ({_LATEST})"


def readings_to_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted into the relational table: ``id, ts, vc`` per reading."""
    return jdbc_rows(read_table(spark, folder, "sensor_readings"))


READINGS_TO_JDBC_SQL = "SELECT sensor_id AS id, ts, vc FROM sensor_readings"
