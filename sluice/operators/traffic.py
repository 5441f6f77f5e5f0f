"""Traffic metrics over behaviour and click logs: views, visitors, top items.

Global counts are plain ungrouped aggregates (partial per task, then one
tiny merge) rather than a constant grouping key, which would funnel every row
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import utc_date
from sluice.operators.scan import Running, join_on, running_over


def page_views(df: DataFrame, behavior: str = "pv") -> DataFrame:
    """One row ``pv``: rows whose behaviour equals ``behavior`` exactly."""
    return df.agg(F.count_if(F.col("behavior") == behavior).alias("pv"))


def unique_visitors(df: DataFrame, behavior: str = "pv") -> DataFrame:
    """One row ``uv``: distinct users with at least one such row."""
    return df.where(F.col("behavior") == behavior).select("user_id").distinct().agg(F.count(F.lit(1)).alias("uv"))


def approx_unique_visitors(df: DataFrame, behavior: str = "pv", rsd: float = 0.01) -> DataFrame:
    """One row ``uv_est``: HyperLogLog++ estimate of distinct viewing users.

    Fixed-size registers per task, merged once; duplicates and order cannot
    change it.  ``rsd`` 1% keeps the error far inside 5% with high probability.
    """
    return df.where(F.col("behavior") == behavior).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_est"))


def page_views_running(df: DataFrame, behavior: str = "pv",
                       rows_per_bucket: int | None = None) -> DataFrame:
    """``ts, pv``: running total of views at each second holding a view."""
    per_second = df.where(F.col("behavior") == behavior).groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
    res = running_over(per_second, [], ["ts"], F.col("ts"), [Running("pv", "sum", F.col("n"))], rows_per_bucket)
    return res.select("ts", "pv")


def unique_visitors_running(df: DataFrame, behavior: str = "pv",
                            rows_per_bucket: int | None = None) -> DataFrame:
    """``ts, uv``: distinct viewing users seen at or before each second with a view.

    A user adds one at the second of their first view; the running sum of
    those first-view counts is the running distinct count.
    """
    views = df.where(F.col("behavior") == behavior).select("user_id", "ts")
    first_seen = views.groupBy("user_id").agg(F.min("ts").alias("ts")).groupBy("ts").agg(
        F.count(F.lit(1)).alias("new_users"))
    seconds = views.select("ts").distinct()
    per_second = seconds.join(first_seen, on="ts", how="left").fillna(0, subset=["new_users"])
    res = running_over(per_second, [], ["ts"], F.col("ts"),
                       [Running("uv", "sum", F.col("new_users"))], rows_per_bucket)
    return res.select("ts", "uv")


def hourly_traffic(df: DataFrame, behavior: str = "pv") -> DataFrame:
    """``window_start, window_end, pv, uv`` for every UTC hour holding a view."""
    views = df.where(F.col("behavior") == behavior)
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    grouped = views.groupBy(hour.alias("__h")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
    return grouped.select(F.timestamp_seconds("__h").alias("window_start"),
                          F.timestamp_seconds(F.col("__h") + 3600).alias("window_end"), "pv", "uv")


def top_items_sliding(df: DataFrame, k: int = 3, size_s: int = 3600, slide_s: int = 300,
                      behavior: str = "pv") -> DataFrame:
    """Per sliding window, the ``k`` most viewed items (ties: smaller id first).

    Views are first counted per item and slide-sized slot, then each slot count
    is added to the ``size_s / slide_s`` windows covering it, so the fan-out
    applies to counts, not to raw rows.

    The ``k``-th highest count of a slot is a mark that ``k`` items reach in
    every window covering the slot.  An item with fewer views in all these
    windows together can't be ranked in any of them, so its count of that slot
    is left out before the fan-out.
    """
    if size_s % slide_s:
        raise ValueError("size_s must be a multiple of slide_s")
    per_slot = df.where(F.col("behavior") == behavior).groupBy(
        (F.col("ts") - F.pmod(F.col("ts"), F.lit(slide_s))).alias("__slot"), "item_id").agg(
        F.count(F.lit(1)).alias("__n"))
    in_slot = Window.partitionBy("__slot").orderBy(F.col("__n").desc())
    marks = per_slot.withColumn("__r", F.row_number().over(in_slot)).where(F.col("__r") == k).select(
        "__slot", F.col("__n").alias("__mark"))
    around = Window.partitionBy("item_id").orderBy("__slot").rangeBetween(slide_s - size_s, size_s - slide_s)
    # One row per slot, so the marks stay small however many views there are.
    likely = join_on(per_slot.withColumn("__near", F.sum("__n").over(around)), F.broadcast(marks), ["__slot"], "left").where(
        F.col("__mark").isNull() | (F.col("__near") >= F.col("__mark")))
    offsets = F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))
    windows = likely.withColumn("__off", F.explode(offsets)).withColumn(
        "__ws", F.col("__slot") - F.col("__off") * slide_s)
    # A given number of partitions is not merged by compressed bytes, so each task adds up and ranks few counts.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = windows.repartition(parts, "__ws", "item_id").groupBy("__ws", "item_id").agg(F.sum("__n").alias("views"))
    w = Window.partitionBy("__ws").orderBy(F.col("views").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= k)
    return ranked.select(F.timestamp_seconds("__ws").alias("window_start"),
                         F.timestamp_seconds(F.col("__ws") + size_s).alias("window_end"),
                         "item_rank", "item_id", "views")


def repeat_clickers(df: DataFrame, threshold: int = 100) -> DataFrame:
    """``user_id, ad_id, day, clicks`` for combinations clicked at least
    ``threshold`` times in one UTC day."""
    day = utc_date("ts")
    counts = df.groupBy("user_id", "ad_id", day.alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    return counts.where(F.col("clicks") >= threshold)


def hourly_counts(df: DataFrame, keys: list[str], ts_seconds, distinct: str | None = None,
                  out: str = "cnt") -> DataFrame:
    """Rows (or distinct ``distinct`` values) per key and UTC hour of ``ts_seconds``."""
    hour = ts_seconds - F.pmod(ts_seconds, F.lit(3600))
    agg = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    grouped = df.groupBy(hour.alias("__h"), *keys).agg(agg.alias(out))
    return grouped.select(F.timestamp_seconds("__h").alias("window_start"),
                          F.timestamp_seconds(F.col("__h") + 3600).alias("window_end"), *keys, out)


def item_funnel(df: DataFrame, steps: tuple[str, str, str] = ("pv", "cart", "buy")) -> DataFrame:
    """``item_id, viewed, carted, bought``: how many users took the first step,
    then the second, then the third.  Steps within one second count as in order.

    Copies are dropped before rows are put in order, so a user and item have
    at most one row per second and step.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("behavior")).alias("step")
    rows = df.where(F.col("behavior").isin(*steps)).select("user_id", "item_id", "ts", step).distinct()
    so_far = Window.partitionBy("user_id", "item_id").orderBy("ts", "step")
    rows = (rows.withColumn("viewed", F.max(F.col("step") == 1).over(so_far))
            .withColumn("carted", F.max(F.col("viewed") & (F.col("step") == 2)).over(so_far))
            .withColumn("bought", F.col("carted") & (F.col("step") == 3)))
    names = ["viewed", "carted", "bought"]
    users = rows.groupBy("user_id", "item_id").agg(*[F.max(c).alias(c) for c in names]).where("viewed")
    return users.groupBy("item_id").agg(*[F.count_if(c).alias(c) for c in names])


def purchase_attribution(behavior: DataFrame, clicks: DataFrame, within_s: int = 3600) -> DataFrame:
    """``user_id, item_id, ts, ad_id, click_ts``: each purchase with the buyer's
    last ad click at most ``within_s`` seconds before it, or nulls.

    The last click is carried forward per user, so clicks and purchases are
    never paired.  Of several clicks in one second the smallest ad id counts.
    """
    kind = "struct<ts: bigint, ad_id: bigint>"
    buys = behavior.where("behavior = 'buy'").select("user_id", "item_id", "ts").distinct()
    rows = (clicks.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"))
            .select("user_id", F.lit(None).cast("bigint").alias("item_id"), "ts", F.struct("ts", "ad_id").cast(kind).alias("click"))
            .unionByName(buys.withColumn("click", F.lit(None).cast(kind))).withColumn("bought", F.col("click").isNull()))
    rows = running_over(rows, ["user_id"], ["ts", "bought"], F.col("ts"), [Running("last", "max", F.col("click"))]).where("bought")
    near = F.col("ts") - F.col("last.ts") <= within_s
    return rows.select("user_id", "item_id", "ts", F.when(near, F.col("last.ad_id")).alias("ad_id"),
                       F.when(near, F.col("last.ts")).alias("click_ts"))


def billable_clicks(feed: DataFrame, limit: int = 100) -> DataFrame:
    """``day, user_id, ad_id, province, clicks, billable`` from a click feed with arrival order ``click_seq``.

    Exact copies are one click, placed at its first arrival.  Of a user's clicks
    on one ad in one UTC day, in all provinces, the first ``limit`` are billable.
    """
    clicks = feed.groupBy("user_id", "ad_id", "province", "city", "ts").agg(F.min("click_seq").alias("seq")).withColumn("day", utc_date("ts"))
    numbered = running_over(clicks, ["user_id", "ad_id", "day"], ["seq"], F.col("seq"), [Running("n", "sum", F.lit(1).cast("long"))])
    return numbered.groupBy("day", "user_id", "ad_id", "province").agg(
        F.count("n").alias("clicks"), F.count_if(F.col("n") <= limit).alias("billable"))


def next_items(df: DataFrame, k: int = 10, within_s: int = 1800, behavior: str = "pv") -> DataFrame:
    """``item_id, item_rank, next_item_id, users``: the ``k`` items that most users viewed right after each one.

    A user's two neighbouring views of different items, at most ``within_s``
    seconds apart, are a step.  A user counts once for each step, however often
    they take it.
    """
    views = df.where(F.col("behavior") == behavior).select("user_id", "item_id", "ts").distinct()
    rows = running_over(views, ["user_id"], ["ts", "item_id"], F.col("ts"), [Running("last", "prev", F.struct("ts", "item_id"))])
    steps = rows.where((F.col("ts") - F.col("last.ts") <= within_s) & (F.col("item_id") != F.col("last.item_id"))).select(
        "user_id", F.col("last.item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).distinct()
    users = steps.groupBy("item_id", "next_item_id").agg(F.count("user_id").alias("users"))
    best = Window.partitionBy("item_id").orderBy(F.desc("users"), "next_item_id")
    return users.withColumn("item_rank", F.row_number().over(best)).where(F.col("item_rank") <= k).select(
        "item_id", "item_rank", "next_item_id", "users")
