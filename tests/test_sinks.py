"""Sinks write through injected clients; replayed batches leave the same content."""

from __future__ import annotations

import json
import os
import tempfile

from sluice.plans import sinks as sink_plans
from sluice.sinks import external
from sluice.sources.tables import read_table, stream_table
from tests.compare import as_bag


class FolderStore:
    """Stand-in key-value store for tests: one file per key under a folder,
    so writes from executor processes are visible to the test."""

    def __init__(self, root: str):
        self.root = root

    def set_many(self, pairs):
        for key, value in pairs:
            with open(os.path.join(self.root, key), "w", encoding="utf-8") as fh:
                fh.write(value)

    def upsert_many(self, index, docs):
        os.makedirs(os.path.join(self.root, index), exist_ok=True)
        for doc_id, source in docs:
            with open(os.path.join(self.root, index, doc_id), "w", encoding="utf-8") as fh:
                fh.write(source)


def _content(root):
    out = []
    for name in sorted(os.listdir(root)):
        with open(os.path.join(root, name), encoding="utf-8") as fh:
            out.append((name, fh.read()))
    return out


def test_kv_sink_holds_latest_reading(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = tempfile.mkdtemp(prefix="sluice-kv-")
    ck = tempfile.mkdtemp(prefix="sluice-kv-ck-")
    for _ in range(2):
        q = external.write_latest_values(stream_table(spark, folder, "sensor_readings"), lambda: FolderStore(store),
                                         f"{ck}/ck")
        q.awaitTermination()
    want = as_bag(sink_plans.readings_to_kv_latest(spark, folder).collect())
    assert as_bag(_content(store)) == want


def test_older_readings_leave_the_store_unchanged(spark):
    source, store = tempfile.mkdtemp(prefix="sluice-in-"), tempfile.mkdtemp(prefix="sluice-kv-")
    schema = "seq long, sensor_id string, ts long, vc int"
    for seq in (10, 3):
        spark.createDataFrame([(seq, "a", 100 + seq, seq)], schema).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        external.write_latest_values(stream, lambda: FolderStore(store), f"{store}-ck").awaitTermination()
        assert json.loads(_content(store)[0][1])["vc"] == 10


def test_search_sink_upserts_by_sensor(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = tempfile.mkdtemp(prefix="sluice-docs-")
    q = external.write_documents(stream_table(spark, folder, "sensor_readings"), lambda: FolderStore(store),
                                 "readings", f"{store}-ck")
    q.awaitTermination()
    want = as_bag(sink_plans.readings_to_search_index(spark, folder).collect())
    assert as_bag(_content(os.path.join(store, "readings"))) == want


def test_payload_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    readings = {r.seq: (r.sensor_id, r.ts, r.vc) for r in read_table(spark, folder, "sensor_readings").collect()}
    from sluice.plans.sensors import export_json
    for r in export_json(spark, folder).collect():
        doc = json.loads(r.payload)
        assert (doc["id"], doc["ts"], doc.get("vc")) == readings[r.seq]
        assert ("vc" in doc) == (readings[r.seq][2] is not None)
        assert " " not in r.payload.replace(readings[r.seq][0], "")


def test_jdbc_rows_keep_every_reading(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = sink_plans.readings_to_jdbc(spark, folder)
    assert rows.columns == ["id", "ts", "vc"]
    assert rows.count() == read_table(spark, folder, "sensor_readings").count()
