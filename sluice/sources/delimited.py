"""Headerless, unquoted comma-separated event logs with declared schemas.

Any malformed line (wrong field count, a number that does not parse) fails
the job instead of being skipped; an empty field reads as null; strings are
kept byte for byte, blanks and case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import AD_CLICK_LOG, ORDER_LOG, RECEIPT_LOG, USER_BEHAVIOR


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated lines at ``path`` into ``schema``, failing fast."""
    lines = (spark.read.schema(schema)
             .option("header", "false").option("sep", ",").option("quote", "").option("escape", "")
             .option("mode", "FAILFAST").option("enforceSchema", "true")
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
             .option("lineSep", "\n")
             .csv(path))
    # A query that needs few fields or none would leave the others unread. This condition always holds and needs
    # them all, so a malformed line shows in every query.
    return lines.where(F.hash(*schema.names) <= 2**31 - 1)


def read_behavior_log(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, item_id, category_id, behavior, ts`` lines."""
    return read_log(spark, path, USER_BEHAVIOR)


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, ad_id, province, city, ts`` lines."""
    return read_log(spark, path, AD_CLICK_LOG)


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """``order_id, event_type, tx_id, ts`` lines."""
    return read_log(spark, path, ORDER_LOG)


def read_receipt_log(spark: SparkSession, path: str) -> DataFrame:
    """``tx_id, pay_channel, ts`` lines."""
    return read_log(spark, path, RECEIPT_LOG)
