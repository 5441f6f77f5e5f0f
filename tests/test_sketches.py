"""Approximate answers checked against exact ones within their stated error."""

from __future__ import annotations

import math

import pytest

from sluice.operators import words
from sluice.plans import feeds, sensors, shop


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_words_within_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {r.word: r.cnt for r in words.word_counts(feeds._text(spark, folder)).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in feeds.approx_heavy_words(spark, folder).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.005 * n)
    assert all(exact[w] >= 0.004 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * n for w in got)


def test_heavy_hitters_among_more_items_than_are_tracked(spark):
    from sluice.operators.sketches import heavy_hitters

    rare = spark.range(200_000).selectExpr("concat('w', id % 50000) AS word")
    hot = spark.range(20_000).selectExpr("if(id < 12000, 'hot', 'warm') AS word")
    got = {r.word: r.est_cnt for r in heavy_hitters(rare.union(hot).repartition(6), "word", support=0.05, error=0.01).collect()}
    assert set(got) == {"hot"} and 0 <= got["hot"] - 12_000 <= 0.01 * 220_000
    assert heavy_hitters(rare.limit(0), "word").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_visitors(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = shop.unique_visitors(spark, folder).first().uv
    est = shop.approx_unique_visitors(spark, folder).first().uv_est
    tol = 0.02 if exact <= 1000 else 0.05
    assert abs(est - exact) <= tol * exact


def test_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = sensors._levels(spark, folder).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.sensor_id, r.ts - r.ts % 3600), []).append(r.vc)
    got = {(r.sensor_id, int(r.window_start.timestamp())): (r.p50, r.p95)
           for r in sensors.reading_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[key]):
            exact_rank = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = 0 if n <= 100 else max(1, 0.01 * n)
            assert lo - slack <= exact_rank <= hi + slack, (key, q, v)


def test_payment_delay_quantiles_within_rank_error(spark, data_dir):
    from sluice.operators import joins
    from sluice.plans import payments

    folder = f"{data_dir}/odd"
    per_order = joins.order_timeouts(payments._orders(spark, folder)).collect()
    groups: dict = {}
    created: dict = {}
    for r in per_order:
        h = r.create_ts - r.create_ts % 3600
        created[h] = created.get(h, 0) + 1
        if r.pay_ts is not None:
            groups.setdefault(h, []).append(r.pay_ts - r.create_ts)
    got = {int(r.window_start.timestamp()): r for r in payments.payment_delay_hourly(spark, folder).collect()}
    assert {h: r.created for h, r in got.items()} == created
    for h, values in groups.items():
        values.sort()
        n = len(values)
        assert got[h].paid == n
        for q, v in ((0.5, got[h].p50_delay_s), (0.95, got[h].p95_delay_s)):
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            slack = 0 if n <= 100 else max(1, 0.01 * n)
            assert lo - slack <= math.ceil(q * n) <= hi + slack
