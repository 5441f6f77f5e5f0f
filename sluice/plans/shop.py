"""Jobs over the shop behaviour log, the ad click log and marketing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import traffic, windows
from sluice.operators.routing import partition_by_key as _partition_by_key
from sluice.operators.routing import spread_rows
from sluice.session import fresh_dir, work_dir
from sluice.sources.tables import read_table


def _behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_behavior")


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_log")


def filter_rows(spark: SparkSession, folder: str, column: str = "behavior", value: str = "pv") -> DataFrame:
    """Behaviour rows whose ``column`` equals ``value`` exactly."""
    return _behavior(spark, folder).where(F.col(column) == F.lit(value))


FILTER_ROWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Number of page views in the behaviour log."""
    return traffic.page_views(_behavior(spark, folder))


PAGE_VIEWS_SQL = "SELECT count(*) FILTER (WHERE behavior = 'pv') AS pv FROM user_behavior"


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running page-view total at every second holding a view."""
    return traffic.page_views_running(_behavior(spark, folder))


PAGE_VIEWS_RUNNING_SQL = """
WITH s AS (SELECT ts, count(*) AS n FROM user_behavior WHERE behavior = 'pv' GROUP BY ts)
SELECT ts, CAST(sum(n) OVER (ORDER BY ts) AS BIGINT) AS pv FROM s
"""


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users with at least one page view."""
    return traffic.unique_visitors(_behavior(spark, folder))


UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct-visitor count at every second holding a view."""
    return traffic.unique_visitors_running(_behavior(spark, folder))


UNIQUE_VISITORS_RUNNING_SQL = """
WITH v AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv'),
     f AS (SELECT min(ts) AS ts FROM v GROUP BY user_id),
     n AS (SELECT ts, count(*) AS c FROM f GROUP BY ts),
     s AS (SELECT DISTINCT ts FROM v)
SELECT s.ts, CAST(sum(coalesce(n.c, 0)) OVER (ORDER BY s.ts) AS BIGINT) AS uv FROM s LEFT JOIN n USING (ts)
"""


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-memory estimate of distinct page-viewing users."""
    return traffic.approx_unique_visitors(_behavior(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and unique visitors per hour of event time."""
    return traffic.hourly_traffic(_behavior(spark, folder))


HOURLY_TRAFFIC_SQL = """
SELECT to_timestamp(ts - ts % 3600) AS window_start, to_timestamp(ts - ts % 3600 + 3600) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ts - ts % 3600
"""


def top_items_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Three most viewed items per one-hour window sliding every five minutes."""
    return traffic.top_items_sliding(_behavior(spark, folder), 3, 3600, 300)


TOP_ITEMS_SLIDING_SQL = """
WITH v AS (SELECT item_id, ts - ts % 300 AS slot FROM user_behavior WHERE behavior = 'pv'),
     w AS (SELECT item_id, slot - 300 * o AS ws FROM v, range(0, 12) r(o)),
     c AS (SELECT ws, item_id, count(*) AS views FROM w GROUP BY ws, item_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS item_rank FROM c)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       CAST(item_rank AS INTEGER) AS item_rank, item_id, views
FROM r WHERE item_rank <= 3
"""


def user_sessions(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Per user, sessions split by ``gap_s`` of inactivity, with event counts."""
    b = _behavior(spark, folder)
    s = windows.sessions(b, ["user_id"], F.col("ts"), F.col("ts") + gap_s, {
        "n_events": F.lit(1).cast("long"),
        "n_views": F.when(F.col("behavior") == "pv", 1).otherwise(0).cast("long"),
        "n_buys": F.when(F.col("behavior") == "buy", 1).otherwise(0).cast("long")})
    return s.select("user_id", "session_start", "session_end", "n_events", "n_views", "n_buys")


USER_SESSIONS_SQL = """
WITH g AS (SELECT user_id, ts, behavior,
                  CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS head
           FROM user_behavior),
     s AS (SELECT *, sum(head) OVER (PARTITION BY user_id ORDER BY ts, head DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE behavior = 'pv') AS n_views, count(*) FILTER (WHERE behavior = 'buy') AS n_buys
FROM s GROUP BY user_id, sid
"""


def behavior_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per item category and behaviour."""
    return _behavior(spark, folder).groupBy("category_id", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


BEHAVIOR_BY_CATEGORY_SQL = "SELECT category_id, behavior, count(*) AS cnt FROM user_behavior GROUP BY ALL"


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and ad; every click counts."""
    return _clicks(spark, folder).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ALL"


def repeat_clicker_flags(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Users clicking one ad at least ``threshold`` times in a UTC day."""
    return traffic.repeat_clickers(_clicks(spark, folder), threshold)


REPEAT_CLICKER_FLAGS_SQL = """
SELECT user_id, ad_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS clicks
FROM ad_click_log GROUP BY ALL HAVING count(*) >= 100
"""


def dedup_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """The click log without exact copies."""
    return _clicks(spark, folder).distinct()


DEDUP_CLICK_LOG_SQL = "SELECT DISTINCT * FROM ad_click_log"


def channel_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing events per channel and behaviour."""
    m = read_table(spark, folder, "marketing_events")
    return m.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


CHANNEL_BEHAVIOR_COUNTS_SQL = "SELECT channel, behavior, count(*) AS cnt FROM marketing_events GROUP BY ALL"


def partition_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows hash-partitioned on (province, ad_id), tagged with their partition."""
    return _partition_by_key(_clicks(spark, folder), ["province", "ad_id"])


def shuffle_rows(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Behaviour rows spread evenly over ``partitions`` (by default as many as a shuffle has), tagged with their partition."""
    return spread_rows(_behavior(spark, folder), partitions)


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour, click and marketing rows as one tagged activity log."""
    b = _behavior(spark, folder).select(F.lit("behavior").alias("source"), "user_id",
                                         F.col("behavior").alias("action"), "ts")
    c = _clicks(spark, folder).select(F.lit("click").alias("source"), "user_id", F.lit("click").alias("action"), "ts")
    m = read_table(spark, folder, "marketing_events").select(
        F.lit("marketing").alias("source"), "user_id", F.col("behavior").alias("action"),
        F.floor(F.col("ts") / 1000).cast("long").alias("ts"))
    return b.unionByName(c).unionByName(m)


UNION_STREAMS_SQL = """
SELECT 'behavior' AS source, user_id, behavior AS action, ts FROM user_behavior
UNION ALL SELECT 'click', user_id, 'click', ts FROM ad_click_log
UNION ALL SELECT 'marketing', user_id, behavior, ts // 1000 FROM marketing_events
"""


def item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, how many users viewed it, then put it in the cart, then bought it."""
    return traffic.item_funnel(read_table(spark, folder, "user_behavior"))


ITEM_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min(ts) AS v FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
     c AS (SELECT user_id, item_id, min(ts) AS c FROM user_behavior JOIN v USING (user_id, item_id)
           WHERE behavior = 'cart' AND ts >= v GROUP BY ALL),
     b AS (SELECT user_id, item_id, min(ts) AS b FROM user_behavior JOIN c USING (user_id, item_id)
           WHERE behavior = 'buy' AND ts >= c GROUP BY ALL)
SELECT item_id, count(*) AS viewed, count(c) AS carted, count(b) AS bought
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""


def purchase_attribution(spark: SparkSession, folder: str, within_s: int = 3600) -> DataFrame:
    """Each purchase credited to the buyer's last ad click in the ``within_s`` seconds before it."""
    return traffic.purchase_attribution(read_table(spark, folder, "user_behavior"), read_table(spark, folder, "ad_click_log"), within_s)


PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
     w AS (SELECT b.user_id, b.item_id, b.ts, max({'t': c.ts, 'a': -c.ad_id}) AS w FROM b
           LEFT JOIN ad_click_log c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - 3600 AND b.ts GROUP BY ALL)
SELECT user_id, item_id, ts, -w.a AS ad_id, w.t AS click_ts FROM w
"""


def write_click_bill(feed: DataFrame, bill_dir: str, over_dir: str, limit: int = 100) -> None:
    """Write billable clicks per province and ad to ``bill_dir``, and the users
    beyond ``limit`` clicks on one ad in a day to ``over_dir``, both partitioned by day.

    Only the days in ``feed`` are replaced.  To correct a past day after clicks
    arrived late, pass all clicks of that day again.  Days without users beyond
    the limit hold one row with a null user in ``over_dir``; read the table
    with :func:`users_over_click_limit`, which leaves it out.
    """
    work_dir(feed.sparkSession)
    per_user = traffic.billable_clicks(feed, limit).checkpoint()
    bill = per_user.groupBy("day", "province", "ad_id").agg(F.sum("clicks").alias("clicks"), F.sum("billable").alias("billable"))
    # Every day gets a row here, if only an empty one, so that a corrected day loses users no longer beyond the limit.
    over = per_user.groupBy("day", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks")).where(F.col("clicks") > limit)
    days = per_user.select("day").distinct()
    for table, folder in ((bill, bill_dir), (days.join(over, "day", "left"), over_dir)):
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def users_over_click_limit(spark: SparkSession, over_dir: str) -> DataFrame:
    """``day, user_id, ad_id, clicks`` of the users beyond the click limit, as :func:`write_click_bill` left them."""
    return (spark.read.schema("user_id bigint, ad_id bigint, clicks bigint, day date").parquet(over_dir)
            .where("user_id is not null").select("day", "user_id", "ad_id", "clicks"))


def billable_ad_clicks_daily(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Clicks and billable clicks per day, province and ad: re-sent clicks and a
    user's clicks beyond ``limit`` on one ad in a day are not billed."""
    bill = fresh_dir(spark, "click-bill")
    write_click_bill(read_table(spark, folder, "click_feed"), bill, fresh_dir(spark, "over-click-limit"), limit)
    return spark.read.schema("province string, ad_id bigint, clicks bigint, billable bigint, day date").parquet(bill).select(
        "day", "province", "ad_id", "clicks", "billable")


BILLABLE_AD_CLICKS_DAILY_SQL = """
WITH c AS (SELECT user_id, ad_id, province, city, ts, min(click_seq) AS seq FROM click_feed GROUP BY ALL),
     n AS (SELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
                  row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS n FROM c)
SELECT day, province, ad_id, count(*) AS clicks, count(*) FILTER (WHERE n <= 100) AS billable FROM n GROUP BY day, province, ad_id
"""


def next_item_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each item the ``k`` items that most users viewed right after it, within half an hour."""
    return traffic.next_items(read_table(spark, folder, "user_behavior"), k)


NEXT_ITEM_SUGGESTIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv'),
     p AS (SELECT user_id, item_id AS next_item_id, ts - lag(ts) OVER w AS gap, lag(item_id) OVER w AS item_id FROM v
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)),
     c AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM p WHERE gap <= 1800 AND item_id <> next_item_id GROUP BY ALL),
     r AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS INTEGER) AS item_rank, next_item_id, users FROM c)
SELECT * FROM r WHERE item_rank <= 10
"""
