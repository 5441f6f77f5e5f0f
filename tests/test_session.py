"""Working folders go at the end of the block that made them, and no others do."""

from __future__ import annotations

import os

import pytest

from sluice.session import fresh_dir, stored, working_tables


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_working_tables_go_with_their_block(spark):
    before = _folder(stored(spark.range(3), "before"))
    with working_tables(spark):
        outer = _folder(stored(spark.range(3), "outer"))
        fresh_dir(spark, "never-written")
        with working_tables(spark):
            inner = _folder(stored(spark.range(3), "inner"))
            assert os.path.isdir(inner)
        assert os.path.isdir(outer) and not os.path.exists(inner)
    assert os.path.isdir(before) and not os.path.exists(outer)


def test_working_tables_go_when_a_job_fails(spark):
    with pytest.raises(ValueError), working_tables(spark):
        folder = _folder(stored(spark.range(3), "failing"))
        raise ValueError
    assert not os.path.exists(folder)
