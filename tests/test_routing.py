"""Partitioning invariants: equal keys together, even spreading, rows unchanged."""

from __future__ import annotations

from collections import Counter, defaultdict

from sluice.plans import shop
from sluice.sources.tables import read_table


def test_partition_by_key_keeps_keys_together(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = shop.partition_by_key(spark, folder).collect()
    parts = defaultdict(set)
    for r in rows:
        parts[(r.province, r.ad_id)].add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(0 <= r.part < n for r in rows)
    original = Counter(tuple(r) for r in read_table(spark, folder, "ad_click_log").collect())
    assert Counter(tuple(r)[:-1] for r in rows) == original


def test_shuffle_rows_spreads_evenly(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = shop.shuffle_rows(spark, folder, partitions=8).collect()
    sizes = Counter(r.part for r in rows)
    avg = len(rows) / 8
    assert set(sizes) <= set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * avg + 1
    original = Counter(tuple(r) for r in read_table(spark, folder, "user_behavior").collect())
    assert Counter(tuple(r)[:-1] for r in rows) == original
