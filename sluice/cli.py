"""Command-line runner: run a job over a folder of event tables and write
its outputs as Parquet.

    python -m sluice JOB --tables DIR --out DIR [--master local[8]]
    python -m sluice --list

Most jobs write one table, ``OUT/JOB``.  Some write several outputs:

* ``route_thresholds``: ``OUT/route_thresholds/route=main|high|low``
* ``allowed_lateness``: final counts, every window emission
  (``OUT/allowed_lateness_emissions``) and the too-late rows
  (``OUT/allowed_lateness_late``)
* ``billable_ad_clicks_daily``: the bill and the users beyond the limit
  (``OUT/billable_ad_clicks_daily_over``), one folder per day; a later run
  replaces the days it covers
* ``ingest_*_log``: ``--tables`` is then a folder of CSV lines, not Parquet
* ``word_count_text``: ``--tables`` is a folder of plain text files
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from sluice.operators import lateness, words
from sluice.plans import feeds, history, payments, sensors, shop, sinks, streams
from sluice.session import build_session, working_tables
from sluice.sinks.files import write_table
from sluice.sources import delimited
from sluice.sources.tables import read_table
from sluice.sources.text import scan_text

PLAN_MODULES = [feeds, history, payments, sensors, shop, sinks, streams]


def _plans() -> dict[str, Callable]:
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name == "readings":
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _route_thresholds(spark: SparkSession, tables: str, out: str) -> None:
    write_table(sensors.route_thresholds(spark, tables), f"{out}/route_thresholds", partition_by=["route"])


def _allowed_lateness(spark: SparkSession, tables: str, out: str) -> None:
    audited = lateness.lateness_audit(sensors.readings(spark, tables))
    write_table(lateness.counted_windows(audited), f"{out}/allowed_lateness")
    write_table(lateness.window_emissions(audited), f"{out}/allowed_lateness_emissions")
    write_table(sensors.late_rows(spark, tables), f"{out}/allowed_lateness_late")


def _billable_ad_clicks_daily(spark: SparkSession, tables: str, out: str) -> None:
    feed = read_table(spark, tables, "click_feed")
    shop.write_click_bill(feed, f"{out}/billable_ad_clicks_daily", f"{out}/billable_ad_clicks_daily_over")


def _csv_job(reader) -> Callable:
    def run(spark: SparkSession, tables: str, out: str, name: str) -> None:
        write_table(reader(spark, tables), f"{out}/{name}")

    return run


def _word_count_text(spark: SparkSession, tables: str, out: str) -> None:
    write_table(words.word_counts(scan_text(spark, tables)), f"{out}/word_count_text")


SPECIAL = {
    "route_thresholds": _route_thresholds,
    "allowed_lateness": _allowed_lateness,
    "billable_ad_clicks_daily": _billable_ad_clicks_daily,
    "word_count_text": _word_count_text,
}
CSV_JOBS = {
    "ingest_behavior_log": delimited.read_behavior_log,
    "ingest_ad_click_log": delimited.read_click_log,
    "ingest_order_log": delimited.read_order_log,
    "ingest_receipt_log": delimited.read_receipt_log,
}


def run(spark: SparkSession, job: str, tables: str, out: str) -> None:
    """Run ``job`` over ``tables`` and write its outputs under ``out``."""
    if job in SPECIAL:
        SPECIAL[job](spark, tables, out)
    elif job in CSV_JOBS:
        _csv_job(CSV_JOBS[job])(spark, tables, out, job)
    else:
        plans = _plans()
        if job not in plans:
            raise SystemExit(f"unknown job {job!r}; see --list")
        write_table(plans[job](spark, tables), f"{out}/{job}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted({*_plans(), *SPECIAL, *CSV_JOBS})))
        return
    if not (args.tables and args.out):
        parser.error("--tables and --out are required")
    spark = build_session(args.master)
    with working_tables(spark):
        run(spark, args.job, args.tables, args.out)


if __name__ == "__main__":
    main(sys.argv[1:])
