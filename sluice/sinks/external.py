"""Sinks for readings: message topic, key-value store, search index, JDBC table.

Each streaming sink works per micro-batch.  The key-value and search sinks
keep the latest reading per sensor (largest ``seq``) and write what changed,
from every partition in bulk, through a client made on the executor by
``client_factory``; writes are by key, so a replayed batch leaves the same
content.  The topic and JDBC sinks append and are at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.json import reading_payload
from sluice.streaming.runs import start


class KeyValueClient(Protocol):
    def set_many(self, pairs: list[tuple[str, str]]) -> None: ...


class DocumentClient(Protocol):
    def upsert_many(self, index: str, docs: list[tuple[str, str]]) -> None: ...


def topic_messages(readings: DataFrame) -> DataFrame:
    """One keyless message per reading: the JSON payload as ``payload``."""
    return readings.select(reading_payload().alias("payload"))


def latest_payload_per_sensor(readings: DataFrame, key: str = "sensor_id", order: str = "seq") -> DataFrame:
    """``key, payload`` of each sensor's latest-arriving reading."""
    best = F.max_by(reading_payload(), F.col(order))
    return readings.groupBy(key).agg(best.alias("payload"))


def jdbc_rows(readings: DataFrame) -> DataFrame:
    """The plain three-column rows inserted per reading: ``id, ts, vc``."""
    return readings.select(F.col("sensor_id").alias("id"), "ts", "vc")


def write_topic(readings: DataFrame, brokers: str, topic: str, checkpoint: str,
                options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append every reading as a keyless JSON message to ``topic``.

    Progress is in the checkpoint; after a failure the last batch may be sent
    again (at least once) but never lost.
    """
    messages = topic_messages(readings).select(F.col("payload").alias("value"))
    writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return start(writer, checkpoint, trigger)


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    chunk: list = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _write_latest(readings: DataFrame, make_writer: Callable[[], Callable[[list[tuple[str, str]]], None]],
                  checkpoint: str, chunk_size: int, trigger: dict | None) -> StreamingQuery:
    """Write each sensor's latest payload whenever it changes.

    The latest reading is kept in the query's state, one row per sensor, so a
    batch that brings only older readings leaves newer content in place.
    """
    def send(rows: Iterator) -> None:
        write = make_writer()
        for chunk in _chunks(((r["sensor_id"], r["payload"]) for r in rows), chunk_size):
            write(chunk)

    changes = latest_payload_per_sensor(readings).writeStream.outputMode("update")
    return start(changes.foreachBatch(lambda batch, batch_id: batch.foreachPartition(send)), checkpoint, trigger)


def write_latest_values(readings: DataFrame, client_factory: Callable[[], KeyValueClient], checkpoint: str,
                        chunk_size: int = 500, trigger: dict | None = None) -> StreamingQuery:
    """Keep each sensor's latest reading as a JSON value under its id.

    ``client_factory`` builds a store client on the executor, for instance a
    Redis client for the configured address; values are written with
    pipelined ``SET`` in chunks of ``chunk_size``.
    """
    return _write_latest(readings, lambda: client_factory().set_many, checkpoint, chunk_size, trigger)


def write_documents(readings: DataFrame, client_factory: Callable[[], DocumentClient], index: str, checkpoint: str,
                    chunk_size: int = 500, trigger: dict | None = None) -> StreamingQuery:
    """Upsert one search document per sensor (id = sensor id, source = its
    latest reading's JSON) with one bulk request per chunk of a partition."""
    def make_writer() -> Callable[[list[tuple[str, str]]], None]:
        client = client_factory()
        return lambda docs: client.upsert_many(index, docs)

    return _write_latest(readings, make_writer, checkpoint, chunk_size, trigger)


def write_jdbc(readings: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """Insert every reading as a row ``(id, ts, vc)`` into ``table``, appending.

    ``url`` and ``properties`` (user, password, driver) come from the caller;
    nothing is built in.  A replayed batch may insert its rows again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc_rows(batch).write.jdbc(url, table, mode="append", properties=properties or {})

    return start(readings.writeStream.foreachBatch(write), checkpoint, trigger)
