"""Jobs over raw line feeds: reading lines to typed readings, and text lines
to tokens, word counts and word windows by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parse import parsed_reading
from sluice.functions.sql import register_length
from sluice.operators import windows, words
from sluice.operators.sketches import heavy_hitters
from sluice.sources.tables import read_table


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``__r``: the parsed reading of each raw line, null when invalid."""
    return lines.withColumn("__r", parsed_reading(F.col("value")))


def valid_readings(parsed: DataFrame) -> DataFrame:
    """``line_id, sensor_id, ts, vc`` of the lines that parse."""
    return parsed.where(F.col("__r").isNotNull()).select(
        "line_id", F.col("__r.sensor_id").alias("sensor_id"), F.col("__r.ts").alias("ts"), F.col("__r.vc").alias("vc"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """``line_id, value`` of the lines that do not parse, kept verbatim."""
    return parsed.where(F.col("__r").isNull()).select("line_id", "value")


def ingest_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the raw line feed; invalid lines are left to the
    quarantine output of the streaming ingest job."""
    return valid_readings(parse_lines(read_table(spark, folder, "sensor_lines")))


_SPLIT = "CASE WHEN instr(value, ',') > 0 THEN string_split(value, ',') ELSE string_split(value, ' ') END"
_WHOLE = "'^[+-]?[0-9]+$'"

INGEST_SENSOR_LINES_SQL = f"""
WITH p AS (SELECT line_id, {_SPLIT} AS f FROM sensor_lines),
     t AS (SELECT line_id, len(f) AS nf, trim(f[1], ' ') AS a, trim(f[2], ' ') AS b, trim(f[3], ' ') AS c FROM p)
SELECT line_id, a AS sensor_id, TRY_CAST(b AS BIGINT) AS ts, TRY_CAST(c AS INTEGER) AS vc FROM t
WHERE nf >= 3 AND length(a) > 0 AND regexp_matches(b, {_WHOLE}) AND regexp_matches(c, {_WHOLE})
  AND TRY_CAST(b AS BIGINT) IS NOT NULL AND TRY_CAST(c AS INTEGER) IS NOT NULL
"""


def clean_readings(parsed: DataFrame) -> DataFrame:
    """Valid readings with equal ``(sensor_id, ts, vc)`` collapsed to the
    smallest ``line_id``: replayed lines and re-sent readings disappear."""
    v = valid_readings(parsed)
    return v.groupBy("sensor_id", "ts", "vc").agg(F.min("line_id").alias("line_id")).select(
        "line_id", "sensor_id", "ts", "vc")


def clean_sensor_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line feed as a clean reading table: parsed, validated, deduplicated."""
    return clean_readings(parse_lines(read_table(spark, folder, "sensor_lines")))


CLEAN_SENSOR_FEED_SQL = f"""
SELECT min(line_id) AS line_id, sensor_id, ts, vc FROM ({INGEST_SENSOR_LINES_SQL}) GROUP BY sensor_id, ts, vc
"""


# --- words -----------------------------------------------------------------------------

def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token: ``line_id, pos, word``."""
    return words.tokens(_text(spark, folder))


_TOKENS = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(value, ' '), ' ') END")

TOKENIZE_SQL = f"""
WITH s AS (SELECT line_id, arrived_at, {_TOKENS} AS parts FROM text_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word FROM s, range(1, len(parts) + 1) t(i)
"""


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every word over all text lines."""
    return words.word_counts(_text(spark, folder))


WORD_COUNT_BATCH_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENIZE_SQL}) GROUP BY word"


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Each token with its word's count so far in arrival order."""
    return words.word_counts_running(_text(spark, folder))


WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM ({TOKENIZE_SQL})
"""


def _timed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokens(_text(spark, folder), keep=("line_id", "arrived_at"))


def tumbling_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each word per 10 s window of arrival time."""
    return windows.window_counts(_timed_tokens(spark, folder), ["word"], F.col("arrived_at"), "10 seconds")


_TIMED_TOKENS = f"""
WITH s AS (SELECT line_id, epoch_us(arrived_at) AS us, {_TOKENS} AS parts FROM text_lines)
SELECT word, us FROM s, unnest(parts) t(word)
"""

TUMBLING_INGEST_TIME_SQL = f"""
SELECT word, (to_timestamp(0) + to_microseconds(us // 10000000 * 10000000)) AS window_start,
       (to_timestamp(0) + to_microseconds(us // 10000000 * 10000000 + 10000000)) AS window_end, count(*) AS cnt
FROM ({_TIMED_TOKENS}) GROUP BY word, us // 10000000
"""


def sliding_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each word per 6 s arrival-time window starting every 3 s."""
    return windows.window_counts(_timed_tokens(spark, folder), ["word"], F.col("arrived_at"), "6 seconds",
                                 "3 seconds")


SLIDING_INGEST_TIME_SQL = f"""
WITH t AS ({_TIMED_TOKENS}),
     w AS (SELECT word, us // 3000000 * 3000000 AS ws FROM t
           UNION ALL SELECT word, us // 3000000 * 3000000 - 3000000 FROM t)
SELECT word, (to_timestamp(0) + to_microseconds(ws)) AS window_start, (to_timestamp(0) + to_microseconds(ws + 6000000)) AS window_end, count(*) AS cnt
FROM w GROUP BY word, ws
"""


def session_ingest_time(spark: SparkSession, folder: str, gap_s: int = 3) -> DataFrame:
    """Count of each word per arrival-time session closed by ``gap_s`` without it."""
    t = _timed_tokens(spark, folder)
    start = windows.micros("arrived_at")
    s = windows.sessions(t, ["word"], start, start + gap_s * 1_000_000, {"cnt": F.lit(1).cast("long")})
    return s.select("word", F.timestamp_micros("session_start").alias("window_start"),
                    F.timestamp_micros("session_end").alias("window_end"), "cnt")


SESSION_INGEST_TIME_SQL = f"""
WITH t AS ({_TIMED_TOKENS}),
     g AS (SELECT word, us, CASE WHEN us - lag(us) OVER (PARTITION BY word ORDER BY us) <= 3000000
                                 THEN 0 ELSE 1 END AS head FROM t),
     s AS (SELECT word, us, sum(head) OVER (PARTITION BY word ORDER BY us, head DESC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT word, (to_timestamp(0) + to_microseconds(min(us))) AS window_start, (to_timestamp(0) + to_microseconds(max(us) + 3000000)) AS window_end,
       count(*) AS cnt
FROM s GROUP BY word, sid
"""


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.5% of all tokens, with counts within 0.1% of
    the token total, from bounded-memory summaries."""
    toks = words.tokens(_text(spark, folder), keep=())
    return heavy_hitters(toks, "word", support=0.005, error=0.001).select("word", "est_cnt")


def scalar_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Code-point length of every text line through a registered SQL function,
    called from SQL text."""
    fn = register_length(spark)
    return spark.sql(f"SELECT line_id, {fn}(value) AS n_chars FROM {{lines}}", lines=_text(spark, folder))


SCALAR_UDF_SQL = "SELECT line_id, CAST(length(value) AS INTEGER) AS n_chars FROM text_lines"
