"""The bucketed keyed scan equals a direct per-key scan, whatever the bucket size."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.scan import Running, range_slices, running_over
from sluice.operators.windows import sessions

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50), st.one_of(st.none(), st.integers(-5, 9))),
                min_size=1, max_size=60)


def brute(rows):
    """rows: (key, order, value) with unique order; running values per key."""
    by_key = defaultdict(list)
    for k, o, v in rows:
        by_key[k].append((o, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        seen = []
        for o, v in items:
            vals = [x for x in seen if x is not None]
            out[o] = (
                len(seen) + 1,
                max(vals + ([v] if v is not None else []), default=None),
                max(vals, default=None),
                seen[-1] if seen else None,
                items[0][1],
            )
            seen.append(v)
    return out


@settings(max_examples=12, deadline=None)
@given(ROWS, st.sampled_from([1, 2, 5, 1000]))
def test_keyed_running_matches_brute_force(spark, raw, rows_per_bucket):
    rows = [(k, i * 3 + (o % 3), v) for i, (k, o, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    specs = [Running("n", "sum", F.lit(1).cast("long")), Running("mx", "max", F.col("v")),
             Running("mx_before", "max", F.col("v"), inclusive=False), Running("prev", "prev", F.col("v")),
             Running("first", "first", F.col("v"))]
    got = {r.o: (r.n, r.mx, r.mx_before, r.prev, r.first)
           for r in running_over(df, ["k"], ["o"], F.col("o"), specs, rows_per_bucket).collect()}
    assert got == brute(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(0, 4)), min_size=1, max_size=50),
       st.sampled_from([1, 3, 1000]))
def test_sessions_match_brute_force(spark, raw, rows_per_bucket):
    df = spark.createDataFrame(raw, "k string, t long, gap long")
    got = sorted((r.k, r.session_start, r.session_end, r.cnt) for r in sessions(
        df, ["k"], F.col("t"), F.col("t") + F.col("gap"), {"cnt": F.lit(1).cast("long")},
        rows_per_bucket=rows_per_bucket).collect())
    want = []
    by_key = defaultdict(list)
    for k, t, g in raw:
        by_key[k].append((t, t + g))
    for k, spans in by_key.items():
        spans.sort()
        cur = None
        for s, e in spans:
            if cur is None or s > cur[1]:
                if cur:
                    want.append((k, *cur))
                cur = [s, e, 1]
            else:
                cur[1] = max(cur[1], e)
                cur[2] += 1
        want.append((k, *cur))
    assert got == sorted(tuple(w) for w in want)


@pytest.mark.parametrize("rows_per_bucket", [4, 1000])
def test_bursts_of_any_gap_join_the_sessions_around_them(spark, rows_per_bucket):
    rows = [("a", -7, 3), ("a", -5, 3), ("a", -1, 3), ("a", 1, 3), ("a", 6, 0), ("a", 6, 0), ("a", 7, 5), ("a", 9, 1),
            ("a", 12, 5), ("a", 18, 5), ("b", 0, 3), ("b", 2, 3)]
    got = sessions(spark.createDataFrame(rows, "k string, t long, gap long"), ["k"], F.col("t"), F.col("t") + F.col("gap"),
                   {"cnt": F.lit(1).cast("long")}, rows_per_bucket)
    assert sorted(tuple(r) for r in got.select("k", "session_start", "session_end", "cnt").collect()) == [
        ("a", -7, -2, 2), ("a", -1, 4, 2), ("a", 6, 6, 2), ("a", 7, 17, 3), ("a", 18, 23, 1), ("b", 0, 5, 2)]


def test_sessions_of_many_keys_are_found_in_partitions_sized_by_rows(spark):
    df = spark.range(20_000).select((F.col("id") % 400).alias("k"), (F.col("id") * 10).alias("t"))
    got = sessions(df, ["k"], F.col("t"), F.col("t") + 1, {"cnt": F.lit(1).cast("long")}, rows_per_bucket=1000)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 2000


@pytest.mark.parametrize("rows_per_bucket", [7, 60, None])
def test_a_scan_without_keys_matches_brute_force_for_any_number_of_slices(spark, rows_per_bucket):
    draw = random.Random(3)
    rows = [("all", order, draw.choice([None, *range(-5, 90)])) for order in draw.sample(range(5000), 400)]
    specs = [Running("n", "sum", F.lit(1).cast("long")), Running("mx", "max", F.col("v")),
             Running("mx_before", "max", F.col("v"), inclusive=False), Running("prev", "prev", F.col("v")),
             Running("first", "first", F.col("v"))]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = running_over(df, [], ["o"], F.col("o"), specs, rows_per_bucket)
    assert {r.o: (r.n, r.mx, r.mx_before, r.prev, r.first) for r in got.collect()} == brute(rows)
    assert running_over(df.limit(0), [], ["o"], F.col("o"), specs, rows_per_bucket).count() == 0


def test_slices_of_a_whole_table_are_consecutive_ranges(spark):
    got = range_slices(spark.range(1000).select((F.col("id") * 7919 % 1000).alias("o")), ["o"], 50).groupBy("__bucket").agg(
        F.min("o").alias("low"), F.max("o").alias("high"), F.count("o").alias("n")).orderBy("__bucket").collect()
    assert len(got) > 10 and sum(r.n for r in got) == 1000 and max(r.n for r in got) < 200
    assert all(a.high < b.low for a, b in zip(got, got[1:]))
