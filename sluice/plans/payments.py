"""Payment jobs: matching orders with provider receipts, timeouts, channel counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import joins, traffic
from sluice.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_log")


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipt_log")


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders matched with receipts on transaction id, with no time bound."""
    return joins.matched_payments(joins.payment_rows(_orders(spark, folder), _receipts(spark, folder)))


_CLEAN_SIDES = """
o AS (SELECT tx_id, arg_min(order_id, (ts, order_id)) AS order_id, min(ts) AS order_ts
      FROM order_log WHERE tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min({'t': ts, 'n': pay_channel IS NULL, 'c': pay_channel}).c AS pay_channel,
             min(ts) AS receipt_ts
      FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id)
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH {_CLEAN_SIDES}
SELECT o.tx_id, order_id, order_ts, pay_channel, receipt_ts FROM o JOIN r USING (tx_id)
"""


def reconcile_payments_bounded(spark: SparkSession, folder: str, bound_s: int = 1800) -> DataFrame:
    """Matches whose order and receipt times lie within ``bound_s`` seconds, one
    for each run of an id's rows that follow each other within the bound."""
    return joins.matched_payments(joins.payment_rows(_orders(spark, folder), _receipts(spark, folder)), bound_s)


RECONCILE_PAYMENTS_BOUNDED_SQL = """
WITH a AS (SELECT tx_id, ts, order_id, NULL::VARCHAR AS pay_channel, true AS paid FROM order_log WHERE tx_id <> ''
           UNION ALL SELECT tx_id, ts, NULL, pay_channel, false FROM receipt_log WHERE tx_id <> ''),
     g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY tx_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS head
           FROM a),
     s AS (SELECT *, sum(head) OVER (PARTITION BY tx_id ORDER BY ts) AS run FROM g),
     b AS (SELECT tx_id, min({'t': ts, 'i': order_id}) FILTER (WHERE paid) AS o,
                  min({'t': ts, 'n': pay_channel IS NULL, 'c': pay_channel}) FILTER (WHERE NOT paid) AS r
           FROM s GROUP BY tx_id, run)
SELECT tx_id, o.i AS order_id, o.t AS order_ts, r.c AS pay_channel, r.t AS receipt_ts
FROM b WHERE abs(r.t - o.t) <= 1800
"""


def unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with no receipt and receipts with no payment."""
    return joins.unmatched(_orders(spark, folder), _receipts(spark, folder))


UNMATCHED_PAYMENTS_SQL = f"""
WITH {_CLEAN_SIDES}
SELECT tx_id, 'order' AS side, order_id, NULL::VARCHAR AS pay_channel, order_ts AS ts
FROM o WHERE tx_id NOT IN (SELECT tx_id FROM r)
UNION ALL
SELECT tx_id, 'receipt', NULL::BIGINT, pay_channel, receipt_ts FROM r WHERE tx_id NOT IN (SELECT tx_id FROM o)
"""


def unpaid_order_timeout(spark: SparkSession, folder: str, limit_s: int = 900) -> DataFrame:
    """Each created order classified as paid, late_paid or unpaid."""
    return joins.order_timeouts(_orders(spark, folder), limit_s)


UNPAID_ORDER_TIMEOUT_SQL = """
WITH g AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
                  min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts FROM order_log GROUP BY order_id)
SELECT order_id, create_ts, pay_ts,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN pay_ts <= create_ts + 900 THEN 'paid' ELSE 'late_paid' END AS status
FROM g WHERE create_ts IS NOT NULL
"""


def receipts_by_channel_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paid transactions per payment channel and hour of receipt."""
    return traffic.hourly_counts(_receipts(spark, folder), ["pay_channel"], F.col("ts"), distinct="tx_id", out="tx")


RECEIPTS_BY_CHANNEL_HOURLY_SQL = """
SELECT to_timestamp(ts - ts % 3600) AS window_start, to_timestamp(ts - ts % 3600 + 3600) AS window_end,
       pay_channel, count(DISTINCT tx_id) AS tx
FROM receipt_log GROUP BY ts - ts % 3600, pay_channel
"""


def payment_delay_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of order creation: orders created, orders paid, and the
    approximate median and 95th percentile of seconds from creation to
    payment, the figures for setting the payment time limit."""
    per_order = joins.order_timeouts(_orders(spark, folder)).withColumn(
        "__h", F.col("create_ts") - F.pmod(F.col("create_ts"), F.lit(3600))).withColumn(
        "delay_s", F.col("pay_ts") - F.col("create_ts"))
    delay = F.percentile_approx("delay_s", [0.5, 0.95], 10_000)
    hourly = per_order.groupBy("__h").agg(F.count(F.lit(1)).alias("created"), F.count("pay_ts").alias("paid"), delay.alias("d"))
    return hourly.select(F.timestamp_seconds("__h").alias("window_start"), "created", "paid",
                         F.get("d", F.lit(0)).alias("p50_delay_s"), F.get("d", F.lit(1)).alias("p95_delay_s"))
