"""Payment reconciliation and the as-of control lookup.

Reconciliation pairs paid orders with provider receipts on the transaction id.
Both sides go through one grouped aggregate that keeps the earliest row of
each, so nothing is joined and copies of an id never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.scan import Running, running_over


#: What the earliest order and the earliest receipt of an id are chosen by, in this order.
PAID = "struct<ts: bigint, order_id: bigint>"
RECEIPT = "struct<ts: bigint, no_channel: boolean, pay_channel: string>"
#: Earliest order and receipt of an id, and the times of its first and last row of either kind.
SIDES = f"tx_id string, paid {PAID}, receipt {RECEIPT}, first_ts bigint, last_ts bigint"


def payment_rows(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders and receipts with a non-empty ``tx_id`` as one table in the form of ``SIDES``."""
    paid = F.struct("ts", "order_id").cast(PAID)
    receipt = F.struct("ts", F.col("pay_channel").isNull(), "pay_channel").cast(RECEIPT)
    times = [F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")]
    return (orders.select("tx_id", paid.alias("paid"), F.lit(None).cast(RECEIPT).alias("receipt"), *times)
            .unionByName(receipts.select("tx_id", F.lit(None).cast(PAID).alias("paid"), receipt.alias("receipt"), *times))
            .where("tx_id <> ''"))


def earliest_sides(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Fold rows in the form of ``SIDES`` to one per ``tx_id`` and ``keys``.

    The earliest order wins, then the smallest order id; the earliest receipt
    wins, then the smallest channel with null last.
    """
    return rows.groupBy("tx_id", *keys).agg(
        F.min("paid").alias("paid"), F.min("receipt").alias("receipt"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts")).select("tx_id", "paid", "receipt", "first_ts", "last_ts")


def matched_payments(sides: DataFrame, bound_s: int | None = None) -> DataFrame:
    """Matches ``tx_id, order_id, order_ts, pay_channel, receipt_ts`` from rows in the form of ``SIDES``.

    Without ``bound_s`` each id gives one match at most.  With it, an id's rows
    fall into runs: a row at most ``bound_s`` seconds after the ones before it
    continues their run.  Each run gives one match at most, and only if its
    order and receipt lie within the bound.
    """
    if bound_s is None:
        best = earliest_sides(sides)
    else:
        by_time = Window.partitionBy("tx_id").orderBy("first_ts", "last_ts")
        reached = F.max("last_ts").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.coalesce(F.col("first_ts") - reached > bound_s, F.lit(True)).cast("int")
        runs = sides.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_time))
        best = earliest_sides(runs, "run").where(F.abs(F.col("receipt.ts") - F.col("paid.ts")) <= bound_s)
    return best.where("paid is not null and receipt is not null").select(
        "tx_id", "paid.order_id", F.col("paid.ts").alias("order_ts"), "receipt.pay_channel", F.col("receipt.ts").alias("receipt_ts"))


def unmatched(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Ids present on one side only: ``tx_id, side, order_id, pay_channel, ts``."""
    alone = earliest_sides(payment_rows(orders, receipts)).where("paid is null or receipt is null")
    return alone.select("tx_id", F.when(F.col("receipt").isNull(), "order").otherwise("receipt").alias("side"),
                        "paid.order_id", "receipt.pay_channel", F.coalesce("paid.ts", "receipt.ts").alias("ts"))


def order_timeouts(orders: DataFrame, limit_s: int = 900) -> DataFrame:
    """Per created order: ``order_id, create_ts, pay_ts, status`` where status is
    ``paid`` within ``limit_s`` of creation, ``late_paid`` after it, or ``unpaid``."""
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"),
    ).where(F.col("create_ts").isNotNull())
    status = (F.when(F.col("pay_ts").isNull(), F.lit("unpaid"))
              .when(F.col("pay_ts") <= F.col("create_ts") + limit_s, F.lit("paid"))
              .otherwise(F.lit("late_paid")))
    return per_order.select("order_id", "create_ts", "pay_ts", status.alias("status"))


def _mode(value):
    return F.when(value == "1", F.lit("1")).when(value == "0", F.lit("0")).otherwise(F.lit("other"))


def apply_controls(data: DataFrame, controls: DataFrame, time: str = "ts",
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``mode``: the value of the control in force at each row's ``time``.

    The control in force at ``t`` is the one with the largest ``ts <= t``; at
    equal ``ts`` the larger ``ctl_id`` wins.  ``mode`` is ``'1'`` or ``'0'``
    when that control's value is exactly so, else ``'other'`` (also before
    any control).

    The last control is carried forward over the distinct instants of both
    tables, which is far less than all rows, and joined back by instant.
    """
    latest = controls.groupBy("ts").agg(F.max_by("value", "ctl_id").alias("value"))
    points = latest.select(F.col("ts").alias("__time"), F.struct("ts", _mode(F.col("value")).alias("mode")).alias("__ctl"))
    instants = (data.select(F.col(time).alias("__time"), F.lit(None).cast(points.schema["__ctl"].dataType).alias("__ctl"))
                .unionByName(points).groupBy("__time").agg(F.max("__ctl").alias("__ctl")))
    carried = running_over(instants, [], ["__time"], F.col("__time"), [Running("__now", "max", F.col("__ctl"))],
                           rows_per_bucket).select("__time", F.col("__now.mode").alias("__mode"))
    return (data.join(carried, data[time] == carried["__time"], "left")
            .select(*data.columns, F.coalesce("__mode", F.lit("other")).alias("mode")))
