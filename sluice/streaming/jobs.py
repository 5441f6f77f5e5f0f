"""Streaming jobs.  Each takes a streaming DataFrame and output locations and
returns a started :class:`StreamingQuery`; stopping and restarting with the
same checkpoint resumes without loss or double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.parse import parsed_reading
from sluice.functions.time import utc_date, utc_hour
from sluice.functions.text import split_keep_leading
from sluice.operators.joins import apply_controls, earliest_sides, payment_rows
from sluice.streaming.runs import changelog_writer, start


def windowed_values(stream: DataFrame, keys: list[str], time: Column, size: str, values: dict[str, Column], out_dir: str,
                    checkpoint: str, slide: str | None = None, retention: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Aggregate rows per key and window of ``time``; updates go to a change log.

    ``values`` names the aggregates.  Windows start every ``slide``, or every
    ``size`` without it.  By default every row counts, however late, and the
    state keeps every window.  ``retention`` (for instance ``"2 days"``) bounds
    the state: a watermark trailing the latest time by that much lets Spark
    finalise and drop old windows, and rows older than it are no longer counted.
    """
    timed = stream.withColumn("__time", time)
    if retention:
        timed = timed.withWatermark("__time", retention)
    found = timed.groupBy(F.window("__time", size, slide).alias("__w"), *keys).agg(*[v.alias(name) for name, v in values.items()])
    shaped = found.select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *keys, *values)
    return start(shaped.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir, ["window_start", *keys])), checkpoint, trigger)


def windowed_counts(stream: DataFrame, keys: list[str], time: Column, size: str, out_dir: str, checkpoint: str,
                    trigger: dict | None = None, out: str = "cnt", retention: str | None = None,
                    slide: str | None = None) -> StreamingQuery:
    """Count rows per key and window, as :func:`windowed_values` does."""
    return windowed_values(stream, keys, time, size, {out: F.count(F.lit(1))}, out_dir, checkpoint, slide, retention, trigger)


def first_times(stream: DataFrame, key: str, time: str, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each key's smallest ``time``, however late it arrives; updates go to a change log."""
    first = stream.groupBy(key).agg(F.min(time).alias(time))
    return start(first.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir, [key])), checkpoint, trigger)


def word_totals(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, every: int = 100) -> StreamingQuery:
    """Running word totals over a stream of text lines, as a change log of
    updated counts.  Progress and counts live in the checkpoint; the default
    trigger records them about every 5 seconds on an unbounded source, and
    after ``every`` batches the log is compacted."""
    words = lines.select(F.explode(split_keep_leading(F.col("value"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir, ["word"], every))
    return start(writer, checkpoint, trigger or {"processingTime": "5 seconds"})


def ingest_lines(lines: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Parse raw reading lines: valid readings are appended to ``out_dir``,
    invalid lines (``line_id``, raw ``value``) to ``quarantine_dir``.

    Each micro-batch writes its own ``batch_id=N`` folder in both outputs,
    replaced whole on replay, so a restart neither loses nor duplicates rows.
    """
    parsed = lines.select("line_id", "value", parsed_reading(F.col("value")).alias("__r"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("__r").isNotNull()).select(
                "line_id", F.col("__r.sensor_id").alias("sensor_id"), F.col("__r.ts").alias("ts"),
                F.col("__r.vc").alias("vc"))
            good.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
            batch.where(F.col("__r").isNull()).select("line_id", "value").write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start(parsed.writeStream.foreachBatch(write), checkpoint, trigger)


def clean_feed(lines: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
               trigger: dict | None = None, retention: str | None = None) -> list[StreamingQuery]:
    """Parse, validate and deduplicate a raw line feed.

    Valid readings are reduced to the smallest ``line_id`` per
    ``(sensor_id, ts, vc)`` by a streaming aggregate; its updates go to a
    change log in ``out_dir``.  Invalid lines go to ``quarantine_dir``.
    Returns both started queries: the clean table and the quarantine.

    By default duplicates are recognised however far apart they arrive, so
    the state holds every distinct reading.  ``retention`` bounds it: readings
    whose event time trails the latest one by more than that are finalised
    and their state dropped; a copy arriving later than that is kept again.
    """
    parsed = lines.select("line_id", "value", parsed_reading(F.col("value")).alias("__r"))
    valid = parsed.where(F.col("__r").isNotNull()).select(
        "line_id", F.col("__r.sensor_id").alias("sensor_id"), F.col("__r.ts").alias("ts"), F.col("__r.vc").alias("vc"))
    if retention:
        valid = valid.withColumn("__event", F.timestamp_seconds("ts")).withWatermark("__event", retention)
        best = valid.groupBy("sensor_id", "__event", "ts", "vc").agg(F.min("line_id").alias("line_id"))
    else:
        best = valid.groupBy("sensor_id", "ts", "vc").agg(F.min("line_id").alias("line_id"))
    writer = best.select("line_id", "sensor_id", "ts", "vc").writeStream.outputMode("update").foreachBatch(
        changelog_writer(out_dir, ["sensor_id", "ts", "vc"]))
    clean = start(writer, f"{checkpoint}/clean", trigger)
    bad = parsed.where(F.col("__r").isNull()).select("line_id", "value")
    quarantine = start(bad.writeStream.format("parquet").option("path", quarantine_dir),
                       f"{checkpoint}/quarantine", trigger)
    return [clean, quarantine]


def readings_by_hour(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append readings to Parquet folders partitioned by UTC date ``dt`` and hour ``hr``.

    The file sink commits each micro-batch once in its metadata log; readers
    of ``out_dir`` see only committed files, so replays add nothing.
    """
    stamped = readings.withColumn("dt", utc_date("ts")).withColumn("hr", utc_hour("ts"))
    writer = stamped.writeStream.format("parquet").option("path", out_dir).partitionBy("dt", "hr")
    return start(writer, checkpoint, trigger)


def append_to_files(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files, committed once per micro-batch."""
    return start(stream.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def payment_sides(orders: DataFrame, receipts: DataFrame, out_dir: str, checkpoint: str, bound_s: int | None = None,
                  disorder: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Keep the earliest order and receipt of each transaction id, whichever arrives first.

    Updates go to a change log, from which
    :func:`sluice.operators.joins.matched_payments` reads the matches; a row
    waits there and in the state until its partner arrives.  The state holds
    one row per id, whatever the number of copies.  With ``bound_s`` it holds
    one per id and stretch of that length, and forgets a stretch once the
    watermark, trailing the latest time by ``disorder``, has passed it.
    """
    rows = payment_rows(orders, receipts)
    if bound_s is None:
        best = earliest_sides(rows)
    else:
        timed = rows.withColumn("at", F.timestamp_seconds("first_ts")).withWatermark("at", disorder)
        best = earliest_sides(timed, F.window("at", f"{max(bound_s, 1)} seconds"))
    # With a bound an id may have several rows, which no column tells apart.
    writer = changelog_writer(out_dir, ["tx_id"] if bound_s is None else None)
    return start(best.writeStream.outputMode("update").foreachBatch(writer), checkpoint, trigger)


def event_time_counts(stream: DataFrame, keys: list[str], event_s: str, size: str, delay: str, out_dir: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count rows per key and event-time window once the window closes.

    The watermark trails the largest event time seen by ``delay``; a window is
    appended when the watermark passes its end, and rows arriving after that
    are dropped.  ``delay="0 seconds"`` declares the stream in order.
    """
    timed = stream.withColumn("__event", F.timestamp_seconds(event_s)).withWatermark("__event", delay)
    counts = timed.groupBy(F.window("__event", size).alias("__w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    shaped = counts.select(*keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), "cnt")
    return append_to_files(shaped, out_dir, checkpoint, trigger)


def controlled_readings(stream: DataFrame, read_controls, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Label each micro-batch of readings with the control value in force at
    each reading's event time.  ``read_controls()`` returns the current
    control table and is called for every batch, so new controls apply from
    the next batch on."""
    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = apply_controls(batch, read_controls())
        labelled.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def session_counts(stream: DataFrame, keys: list[str], time: Column | None, gap: str, delay: str, out_dir: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count rows per key and session closed by ``gap`` of silence.

    A session is appended once the watermark (trailing the latest ``time`` by
    ``delay``) passes its end; rows behind the watermark are dropped.  Sessions
    whose end the watermark has not reached stay open until later rows arrive.

    With ``time=None`` rows count when they arrive and sessions close by the
    clock: a tick joins the stream every second and moves the watermark, so a
    key that falls silent gives its session though no further row comes.  This
    needs a trigger that goes on, by default one a second.
    """
    timed = stream.withColumn("__time", F.current_timestamp() if time is None else time).withColumn("__row", F.lit(True))
    if time is None:
        ticks = stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
        timed = timed.unionByName(ticks.select(F.col("timestamp").alias("__time")), allowMissingColumns=True)
        trigger = trigger or {"processingTime": "1 second"}
    # Ticks are counted apart and left out only by their count: a filter on their rows would keep them from the watermark.
    counts = (timed.withWatermark("__time", delay).groupBy(F.session_window("__time", gap).alias("__w"), "__row", *keys)
              .agg(F.count("__row").alias("cnt")).where("cnt > 0"))
    shaped = counts.select(*keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), "cnt")
    return append_to_files(shaped, out_dir, checkpoint, trigger)


def word_sessions(lines: DataFrame, gap: str, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each word of a live feed per session of arrivals that ``gap`` without the word closes, by the clock."""
    words = lines.select(F.explode(split_keep_leading(F.col("value"))).alias("word"))
    return session_counts(words, ["word"], None, gap, "0 seconds", out_dir, checkpoint, trigger)


def drop_copies(stream: DataFrame, event_s: str, retention: str, out_dir: str, checkpoint: str,
                columns: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct row once, dropping later copies.

    Rows are copies when all ``columns`` (default: every column), ``event_s``
    among them, are equal.  State is bounded: a row is remembered until the
    watermark, trailing the latest event time ``event_s`` (epoch seconds) by
    ``retention``, passes it.  Rows behind the watermark are dropped, so no row
    is ever written twice.
    """
    timed = stream.withColumn("__event", F.timestamp_seconds(event_s)).withWatermark("__event", retention)
    distinct = timed.dropDuplicates([*(columns or stream.columns), "__event"]).drop("__event")
    return append_to_files(distinct, out_dir, checkpoint, trigger)
