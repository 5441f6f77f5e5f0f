"""Queries that run as Structured Streaming jobs over the event tables.

Each reads its table(s) as a file stream, runs the streaming job until the
input available now is consumed, and returns what the job wrote, read back as
a table.  Checkpoints and outputs go to fresh folders under the session's
working folder (``spark.checkpoint.dir``); a production deployment passes fixed
locations to the jobs in :mod:`sluice.streaming.jobs` instead, so that a
restart resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.sql import register_length
from sluice.operators.joins import SIDES, matched_payments
from sluice.operators.scan import Running, running_over
from sluice.session import fresh_dir
from sluice.sources.tables import SCHEMAS, stream_table
from sluice.streaming import jobs
from sluice.streaming.count_windows import count_windows, level_shifts
from sluice.streaming.reminders import cart_reminders, waiting_reminders
from sluice.streaming.runs import latest_rows, read_changelog

HOURLY_CLICKS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("province", T.StringType()), T.StructField("ad_id", T.LongType()),
    T.StructField("clicks", T.LongType())])

HOURLY_CHANNEL = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("channel", T.StringType()), T.StructField("behavior", T.StringType()),
    T.StructField("cnt", T.LongType())])

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])

CLEAN_READINGS = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())])


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ad_clicks_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and ad in each UTC hour of click time, from the
    click log read as a stream; late clicks update their hour."""
    out, ck = fresh_dir(spark, "ad-clicks-hourly"), fresh_dir(spark, "ckpt-ad-clicks-hourly")
    clicks = stream_table(spark, folder, "ad_click_log")
    _await(jobs.windowed_counts(clicks, ["province", "ad_id"], F.timestamp_seconds("ts"), "1 hour", out, ck,
                                out="clicks"))
    return latest_rows(spark, out, HOURLY_CLICKS, ["window_start", "province", "ad_id"]).select(
        *HOURLY_CLICKS.fieldNames())


AD_CLICKS_HOURLY_SQL = """
SELECT to_timestamp(ts - ts % 3600) AS window_start, to_timestamp(ts - ts % 3600 + 3600) AS window_end,
       province, ad_id, count(*) AS clicks
FROM ad_click_log GROUP BY ts - ts % 3600, province, ad_id
"""


def channel_behavior_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing events per channel and behaviour in each UTC hour, from the
    event log read as a stream (timestamps are epoch milliseconds)."""
    out, ck = fresh_dir(spark, "channel-hourly"), fresh_dir(spark, "ckpt-channel-hourly")
    events = stream_table(spark, folder, "marketing_events")
    _await(jobs.windowed_counts(events, ["channel", "behavior"], F.timestamp_millis("ts"), "1 hour", out, ck))
    return latest_rows(spark, out, HOURLY_CHANNEL, ["window_start", "channel", "behavior"]).select(
        *HOURLY_CHANNEL.fieldNames())


CHANNEL_BEHAVIOR_HOURLY_SQL = """
SELECT (to_timestamp(0) + to_microseconds((ts // 3600000) * 3600000000)) AS window_start,
       (to_timestamp(0) + to_microseconds((ts // 3600000) * 3600000000 + 3600000000)) AS window_end,
       channel, behavior, count(*) AS cnt
FROM marketing_events GROUP BY ts // 3600000, channel, behavior
"""


def word_count_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts from the text lines read as a stream to the end of input;
    the final totals once the input is exhausted."""
    out, ck = fresh_dir(spark, "word-count"), fresh_dir(spark, "ckpt-word-count")
    lines = stream_table(spark, folder, "text_lines")
    _await(jobs.word_totals(lines, out, ck, trigger={"availableNow": True}))
    return latest_rows(spark, out, WORD_COUNTS, ["word"])


WORD_COUNT_BOUNDED_SQL = """
WITH s AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM text_lines)
SELECT word, count(*) AS cnt FROM s, unnest(parts) t(word) GROUP BY word
"""


def write_readings_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Readings streamed into Parquet folders partitioned by UTC date and
    hour, read back from the committed files."""
    out, ck = fresh_dir(spark, "readings-by-hour"), fresh_dir(spark, "ckpt-readings-by-hour")
    _await(jobs.readings_by_hour(stream_table(spark, folder, "sensor_readings"), out, ck))
    schema = T.StructType([*SCHEMAS["sensor_readings"].fields, T.StructField("dt", T.DateType()),
                           T.StructField("hr", T.IntegerType())])
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


WRITE_READINGS_BY_HOUR_SQL = """
SELECT seq, sensor_id, ts, vc, ingest_ts, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS dt,
       CAST(hour(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS hr
FROM sensor_readings
"""


def table_select(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """The reading stream as a table: one sensor's rows, projected, appended
    to files by a streaming query (append only, nothing retracted)."""
    out, ck = fresh_dir(spark, "table-select"), fresh_dir(spark, "ckpt-table-select")
    r = stream_table(spark, folder, "sensor_readings")
    picked = r.where(F.col("sensor_id") == sensor).select("seq", F.col("sensor_id").alias("id"), "ts", "vc")
    _await(jobs.append_to_files(picked, out, ck))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())])
    return spark.read.schema(schema).parquet(out)


TABLE_SELECT_SQL = "SELECT seq, sensor_id AS id, ts, vc FROM sensor_readings WHERE sensor_id = 'sensor_1'"


def sql_over_stream(spark: SparkSession, folder: str) -> DataFrame:
    """SQL text over the reading stream registered as a table, calling the
    registered length function; the streaming result is appended to files."""
    out, ck = fresh_dir(spark, "sql-over-stream"), fresh_dir(spark, "ckpt-sql-over-stream")
    fn = register_length(spark)
    stream_table(spark, folder, "sensor_readings").createOrReplaceTempView("reading_stream")
    result = spark.sql(f"SELECT seq, sensor_id AS id, {fn}(sensor_id) AS id_len FROM reading_stream")
    _await(jobs.append_to_files(result, out, ck))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("id_len", T.IntegerType())])
    return spark.read.schema(schema).parquet(out)


SQL_OVER_STREAM_SQL = "SELECT seq, sensor_id AS id, CAST(length(sensor_id) AS INTEGER) AS id_len FROM sensor_readings"


def reconcile_payments_stream(spark: SparkSession, folder: str, bound_s: int | None = None) -> DataFrame:
    """Payments matched with receipts on transaction id, both logs read as
    streams; a row waits until its partner arrives."""
    out, ck = fresh_dir(spark, "payment-sides"), fresh_dir(spark, "ckpt-payment-sides")
    _await(jobs.payment_sides(stream_table(spark, folder, "order_log"), stream_table(spark, folder, "receipt_log"),
                              out, ck, bound_s))
    sides = T.StructType.fromDDL(SIDES)
    return matched_payments(read_changelog(spark, out, sides).select(*sides.fieldNames()), bound_s)


def reconcile_payments_bounded_stream(spark: SparkSession, folder: str, bound_s: int = 1800) -> DataFrame:
    """Payments matched with receipts at most ``bound_s`` seconds apart, both
    logs read as streams; rows without a partner within the bound expire."""
    return reconcile_payments_stream(spark, folder, bound_s)


def clean_sensor_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line feed streamed through parse, validate and deduplicate; the
    clean reading table compacted from the job's change log."""
    out, bad, ck = (fresh_dir(spark, "clean-feed"), fresh_dir(spark, "clean-feed-quarantine"),
                    fresh_dir(spark, "ckpt-clean-feed"))
    _await(jobs.clean_feed(stream_table(spark, folder, "sensor_lines"), out, bad, ck))
    return latest_rows(spark, out, CLEAN_READINGS, ["sensor_id", "ts", "vc"]).select(*CLEAN_READINGS.fieldNames())


def ingest_sensor_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line feed streamed through the validating ingest job; the valid
    readings it appended (invalid lines went to the quarantine)."""
    out, bad, ck = (fresh_dir(spark, "ingest-lines"), fresh_dir(spark, "ingest-lines-quarantine"),
                    fresh_dir(spark, "ckpt-ingest-lines"))
    _await(jobs.ingest_lines(stream_table(spark, folder, "sensor_lines"), out, bad, ck))
    return spark.read.schema(CLEAN_READINGS).parquet(out).select(*CLEAN_READINGS.fieldNames())


def click_dedup_stream(spark: SparkSession, folder: str, bound_s: int = 3600) -> DataFrame:
    """The click feed read as a stream, without exact copies.  Clicks are
    remembered until they are ``bound_s`` seconds behind the newest one; later
    ones are dropped."""
    out, ck = fresh_dir(spark, "click-dedup"), fresh_dir(spark, "ckpt-click-dedup")
    clicks = SCHEMAS["ad_click_log"]
    feed = stream_table(spark, folder, "click_feed").select(*clicks.fieldNames())
    _await(jobs.drop_copies(feed, "ts", f"{bound_s} seconds", out, ck))
    return spark.read.schema(clicks).parquet(out)


#: What the stream returns when it finds the whole feed in one batch, in which no click is late.
CLICK_DEDUP_STREAM_SQL = "SELECT DISTINCT user_id, ad_id, province, city, ts FROM click_feed"


def sensor_summary_live(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 6 s window of arrival time starting every 3 s: readings,
    first ts, summed level and the highest reading, kept up to date by a stream."""
    out, ck = fresh_dir(spark, "sensor-summary"), fresh_dir(spark, "ckpt-sensor-summary")
    levels = stream_table(spark, folder, "sensor_readings").where("vc is not null")
    values = {"cnt": F.count("vc"), "first_ts": F.min_by("ts", "seq"), "vc_sum": F.sum(F.col("vc").cast("long")),
              "best": F.max_by(F.struct("seq", "ts", "vc"), F.struct("vc", -F.col("seq")))}
    _await(jobs.windowed_values(levels, ["sensor_id"], F.col("ingest_ts"), "6 seconds", values, out, ck, slide="3 seconds"))
    schema = T.StructType.fromDDL("window_start timestamp, window_end timestamp, sensor_id string, cnt bigint, first_ts bigint, "
                                  "vc_sum bigint, best struct<seq: bigint, ts: bigint, vc: int>")
    return latest_rows(spark, out, schema, ["sensor_id", "window_start"]).select(
        "sensor_id", "window_start", "window_end", "cnt", "first_ts", "vc_sum", F.col("best.seq").alias("max_seq"),
        F.col("best.ts").alias("max_ts"), F.col("best.vc").alias("max_vc"))


SENSOR_SUMMARY_LIVE_SQL = """
WITH r AS (SELECT *, epoch_us(ingest_ts) // 3000000 * 3000000 AS ws FROM sensor_readings WHERE vc IS NOT NULL),
     w AS (SELECT * FROM r UNION ALL SELECT * REPLACE (ws - 3000000 AS ws) FROM r),
     g AS (SELECT sensor_id, ws, count(*) AS cnt, arg_min(ts, seq) AS first_ts, CAST(sum(vc) AS BIGINT) AS vc_sum,
                  max({'v': vc, 's': -seq, 't': ts}) AS m FROM w GROUP BY sensor_id, ws)
SELECT sensor_id, (to_timestamp(0) + to_microseconds(ws)) AS window_start, (to_timestamp(0) + to_microseconds(ws + 6000000)) AS window_end,
       cnt, first_ts, vc_sum, -m.s AS max_seq, m.t AS max_ts, m.v AS max_vc
FROM g
"""


def traffic_board_live(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: page views, first-time visitors and the totals of both so
    far, from the behaviour log read as a stream.

    One stream counts views by hour, another keeps each user's earliest view,
    so a view that arrives late moves its user to the right hour.
    """
    views = stream_table(spark, folder, "user_behavior").where("behavior = 'pv'")
    hourly, first = fresh_dir(spark, "views-by-hour"), fresh_dir(spark, "first-views")
    _await([jobs.windowed_counts(views, [], F.timestamp_seconds("ts"), "1 hour", hourly, fresh_dir(spark, "ckpt-views-by-hour"), out="pv"),
            jobs.first_times(views, "user_id", "ts", first, fresh_dir(spark, "ckpt-first-views"))])
    board = latest_rows(spark, hourly, T.StructType.fromDDL("window_start timestamp, window_end timestamp, pv bigint"), ["window_start"])
    users = read_changelog(spark, first, T.StructType.fromDDL("user_id bigint, ts bigint")).groupBy("user_id").agg(F.min("ts").alias("ts"))
    new = users.groupBy(F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("window_start")).agg(
        F.count("ts").alias("new_visitors"))
    hours = board.join(new, "window_start", "left").fillna(0, ["new_visitors"])
    return running_over(hours, [], ["window_start"], F.unix_seconds("window_start"),
                        [Running("total_pv", "sum", F.col("pv")), Running("total_uv", "sum", F.col("new_visitors"))]).select(
        "window_start", "window_end", "pv", "new_visitors", "total_pv", "total_uv")


TRAFFIC_BOARD_LIVE_SQL = """
WITH p AS (SELECT user_id, ts - ts % 3600 AS h FROM user_behavior WHERE behavior = 'pv'),
     n AS (SELECT h, count(*) AS n FROM (SELECT min(h) AS h FROM p GROUP BY user_id) GROUP BY h),
     c AS (SELECT h, count(*) AS pv, coalesce(any_value(n), 0) AS n FROM p LEFT JOIN n USING (h) GROUP BY h)
SELECT to_timestamp(h) AS window_start, to_timestamp(h + 3600) AS window_end, pv, n AS new_visitors,
       CAST(sum(pv) OVER (ORDER BY h) AS BIGINT) AS total_pv, CAST(sum(n) OVER (ORDER BY h) AS BIGINT) AS total_uv
FROM c
"""


def level_shift_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting level shifts: at every second reading of a sensor, its last five
    levels average 10 or more away from the five before them."""
    out = fresh_dir(spark, "level-windows")
    levels = stream_table(spark, folder, "sensor_readings").where("vc is not null")
    _await(count_windows(levels, {"vc_sum": (0, 5), "prev_sum": (5, 5)}, 2, out, fresh_dir(spark, "level-tails"),
                         fresh_dir(spark, "ckpt-level-windows")))
    schema = T.StructType.fromDDL("sensor_id string, row_no bigint, seq bigint, ts bigint, first_ts bigint, vc_sum bigint, prev_sum bigint")
    return level_shifts(read_changelog(spark, out, schema))


LEVEL_SHIFT_ALERT_SQL = """
WITH s AS (SELECT seq, sensor_id, ts, row_number() OVER w AS n,
                  CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum,
                  CAST(sum(vc) OVER (w ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) AS BIGINT) AS prev_sum
           FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT seq, sensor_id, ts, vc_sum, prev_sum FROM s WHERE n >= 10 AND n % 2 = 0 AND abs(vc_sum - prev_sum) >= 50
"""


def clicker_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's first-time ad clickers click again on later days.

    A stream keeps the days on which each user clicked.  Cohorts are read from
    these, so a click that arrives days late moves its user to the right one.
    """
    out = fresh_dir(spark, "click-days")
    clicks = stream_table(spark, folder, "click_feed")
    _await(jobs.windowed_counts(clicks, ["user_id"], F.timestamp_seconds("ts"), "1 day", out, fresh_dir(spark, "ckpt-click-days")))
    days = T.StructType.fromDDL("window_start timestamp, user_id bigint, cnt bigint")
    seen = latest_rows(spark, out, days, ["window_start", "user_id"]).select("user_id", F.to_date("window_start").alias("day"))
    first = seen.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    users = seen.join(first, "user_id").groupBy("cohort_day", "day").agg(F.count("user_id").alias("users"))
    size = users.where("day = cohort_day").select("cohort_day", F.col("users").alias("cohort_users"))
    return users.join(size, "cohort_day").select("cohort_day", "day", F.datediff("day", "cohort_day").alias("days_after"), "cohort_users", "users")


CLICKER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM click_feed),
     f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d),
     c AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY cohort_day)
SELECT cohort_day, day, CAST(day - cohort_day AS INTEGER) AS days_after, any_value(cohort_users) AS cohort_users, count(*) AS users
FROM f JOIN c USING (cohort_day) GROUP BY cohort_day, day
"""


def abandoned_cart_reminders(spark: SparkSession, folder: str, wait_s: int = 3600) -> DataFrame:
    """Reminders of items that a user put in the cart but neither bought nor
    put there again within ``wait_s`` seconds.

    The behaviour log is read as a stream.  Those that fall due after its last
    row are given too.
    """
    out, state = fresh_dir(spark, "cart-reminders"), fresh_dir(spark, "waiting-carts")
    _await(cart_reminders(stream_table(spark, folder, "user_behavior"), out, state, fresh_dir(spark, "ckpt-cart-reminders"), wait_s))
    schema = T.StructType.fromDDL("user_id bigint, item_id bigint, cart_ts bigint, remind_ts bigint")
    sent = read_changelog(spark, out, schema).select(*schema.fieldNames())
    return sent.unionByName(waiting_reminders(spark, state, wait_s))


ABANDONED_CART_REMINDERS_SQL = """
WITH c AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'cart')
SELECT user_id, item_id, ts AS cart_ts, ts + 3600 AS remind_ts FROM c
WHERE NOT EXISTS (SELECT 1 FROM user_behavior b
                  WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts BETWEEN c.ts AND c.ts + 3600
                        AND (b.behavior = 'buy' OR (b.behavior = 'cart' AND b.ts > c.ts)))
"""
