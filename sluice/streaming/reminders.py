"""Reminders of carts that nothing followed, sent when their time comes.

What a later micro-batch needs from earlier ones are the carts still waiting
and the latest rows, whose second may not be complete.  These are handed on
with every batch, so a stopped job goes on without losing or repeating a
reminder.  Each batch is an ordinary distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.runs import CarriedState, changelog_writer, start

#: A second in which a user put an item in the cart, bought it, or both.
EVENTS = "user_id bigint, item_id bigint, ts bigint, cart boolean, buy boolean"


def unanswered_carts(events: DataFrame, wait_s: int) -> DataFrame:
    """Add ``open``: a cart that within ``wait_s`` no purchase and no newer cart of the same user and item followed.

    ``events`` has one row per user, item and second.  Time is cut into
    stretches of ``wait_s``; each row also joins the stretch before its own.  So
    no group holds more than two stretches of seconds, however busy its user.
    """
    own = F.floor(F.col("ts") / max(wait_s, 1))
    rows = events.withColumn("stretch", F.explode(F.array(own, own - 1)))
    follower = F.lead("ts").over(Window.partitionBy("user_id", "item_id", "stretch").orderBy("ts"))
    followed = F.coalesce(follower <= F.col("ts") + wait_s, F.lit(False))
    return rows.withColumn("open", F.col("cart") & ~F.col("buy") & ~followed).where(F.col("stretch") == own).drop("stretch")


def _reminders(carts: DataFrame, wait_s: int) -> DataFrame:
    return carts.select("user_id", "item_id", F.col("ts").alias("cart_ts"), (F.col("ts") + wait_s).alias("remind_ts"))


def cart_reminders(behavior: DataFrame, out_dir: str, state_dir: str, checkpoint: str, wait_s: int = 3600, disorder_s: int = 0,
                   by_clock: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Write ``user_id, item_id, cart_ts, remind_ts`` for each cart left alone for ``wait_s`` seconds.

    A reminder is sent once the latest row is past its time by more than
    ``disorder_s``, the seconds by which rows may arrive late; rows later than
    that are dropped.  With ``by_clock`` a tick joins the rows every second, so
    reminders come in time though no further row does; this needs a trigger that
    goes on, by default every 10 seconds, and ``disorder_s`` to cover the time
    from an event to its arrival.  The output is a change log.
    """
    rows = behavior.select("user_id", "item_id", "ts", "behavior")
    if by_clock:
        ticks = rows.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
        rows = rows.unionByName(ticks.select(F.unix_seconds("timestamp").alias("ts")), allowMissingColumns=True)
        trigger = trigger or {"processingTime": "10 seconds"}
    state = CarriedState(state_dir, EVENTS)
    send = changelog_writer(out_dir, ["user_id", "item_id", "cart_ts"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state.before(spark, batch_id)
        latest = before.agg(F.max("ts")).first()[0]
        if latest is not None:
            batch = batch.where(F.col("ts") >= latest - disorder_s)
        now = max((t for t in (latest, batch.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        new = batch.where("behavior in ('cart', 'buy')").select(
            "user_id", "item_id", "ts", (F.col("behavior") == "cart").alias("cart"), (F.col("behavior") == "buy").alias("buy"))
        seconds = (before.where("cart or buy").unionByName(new).groupBy("user_id", "item_id", "ts")
                   .agg(F.bool_or("cart").alias("cart"), F.bool_or("buy").alias("buy")))
        events = unanswered_carts(seconds, wait_s).persist()
        complete = F.lit(now).cast("long") - disorder_s
        due = F.col("ts") + wait_s < complete
        send(_reminders(events.where(F.col("open") & due), wait_s), batch_id)
        clock = spark.createDataFrame([(None, None, now, False, False)], EVENTS)
        state.leave(events.where((F.col("open") & ~due) | (F.col("ts") >= complete)).drop("open").unionByName(clock), batch_id)
        events.unpersist()

    return start(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def waiting_reminders(spark: SparkSession, state_dir: str, wait_s: int = 3600) -> DataFrame:
    """Reminders that :func:`cart_reminders` has yet to send, if no further row answers them."""
    events = CarriedState(state_dir, EVENTS).latest(spark).where("cart or buy")
    return _reminders(unanswered_carts(events, wait_s).where("open"), wait_s)
