"""The command-line jobs write their outputs where the README says."""

from __future__ import annotations

import os
import tempfile

from sluice import cli
from sluice.operators import lateness
from tests.test_edge_cases import readings


def test_window_emissions_re_emit_on_late_update(spark):
    df = readings(spark, [(t, 1) for t in (1, 4, 7, 2, 8, 3, 11, 4)])
    rows = lateness.window_emissions(lateness.lateness_audit(df, rows_per_bucket=2)).collect()
    got = sorted((int(r.window_start.timestamp()), r.emission, r.seq, r.cnt) for r in rows)
    assert got == [(0, "late_update", 6, 4), (0, "on_time", None, 3), (5, "on_time", None, 2), (10, "on_time", None, 1)]


def test_route_and_lateness_outputs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="sluice-cli-")
    cli.run(spark, "route_thresholds", folder, out)
    assert {d for d in os.listdir(f"{out}/route_thresholds") if d.startswith("route=")} == {
        "route=main", "route=high", "route=low"}
    cli.run(spark, "allowed_lateness", folder, out)
    counted = spark.read.parquet(f"{out}/allowed_lateness").groupBy().sum("cnt").first()[0]
    late = spark.read.parquet(f"{out}/allowed_lateness_late").count()
    total = spark.read.parquet(f"{folder}/sensor_readings.parquet").count()
    assert counted + late == total
    assert spark.read.parquet(f"{out}/allowed_lateness_emissions").count() > 0


def test_plain_job_writes_a_table(spark, data_dir):
    out = tempfile.mkdtemp(prefix="sluice-cli-")
    cli.run(spark, "ad_clicks_by_province", f"{data_dir}/sf0.001", out)
    assert spark.read.parquet(f"{out}/ad_clicks_by_province").columns == ["province", "ad_id", "clicks"]
