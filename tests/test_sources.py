"""Readers: delimited logs fail on malformed lines; text keeps lines byte for byte."""

from __future__ import annotations

import os
import tempfile

import pytest

from sluice.sources import delimited
from sluice.sources.text import scan_text


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="sluice-src-")
    path = os.path.join(d, "part.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_click_log_keeps_blanks_and_reads_empty_as_null(spark):
    rows = delimited.read_click_log(spark, _write("1,2,north ,,5\n3,4,NORTH,c,6\n")).collect()
    assert [tuple(r) for r in rows] == [(1, 2, "north ", None, 5), (3, 4, "NORTH", "c", 6)]


@pytest.mark.parametrize("line", ["1,2,x,y\n", "1,2,x,y,5,6\n", "a,2,x,y,5\n", "1,2,\"x,y\",c,5\n"])
def test_click_log_fails_on_malformed_line(spark, line):
    log = delimited.read_click_log(spark, _write("1,2,x,y,5\n" + line))
    for use in (log, log.select("province"), log.groupBy().count()):
        with pytest.raises(Exception):
            use.collect()


def test_order_log_empty_tx_is_null(spark):
    rows = delimited.read_order_log(spark, _write("1,create,,10\n1,pay,abc,20\n")).collect()
    assert [r.tx_id for r in rows] == [None, "abc"]


def test_scan_text_keeps_lines(spark):
    # Made-up lines for the test: blanks, tabs, an empty line and non-ASCII text.
    lines = ["  a b ", "", "\tx\ty", "zwsp​end 😀", "é"]
    path = _write("\n".join(lines) + "\n")
    assert [r.value for r in scan_text(spark, path).collect()] == lines
