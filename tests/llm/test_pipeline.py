"""Each stage of the corpus pipeline on a few documents made up for it, and the whole on the smallest tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    known = "the of and that with this house dog river mountain window paper garden street summer".split()
    rows = [(i, " ".join(draw.choices(known, k=40)) + f" own{i}\nSubscribe to our weekly letter and never miss any offer again", "en", f"s{i % 5}") for i in range(40)]
    rows += [(100, rows[0][1], "en", "s9"), (101, "漢字", None, "s1"), (102, "12 !", None, "s1"), (103, None, None, None), (104, "river", None, "s2")]
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], COLUMNS)


def test_stages_do_their_part(spark, docs):
    ids = lambda found: {r.doc_id for r in found.collect()}
    stages = dict(pipeline.STAGES)
    known = stages["language"](spark, docs, "")
    assert ids(docs) - ids(known) == {101, 102, 103} and known.columns == docs.columns
    lines = stages["lines"](spark, known, "")
    assert lines.columns == docs.columns and sum("weekly" in r.text for r in lines.collect()) == 1
    assert all(r.n_chars == len(r.text) for r in lines.collect())
    one = stages["near copies"](spark, docs, "")
    assert ids(docs) - ids(one) == {100} and one.columns == docs.columns
    mixed = stages["mixture"](spark, one, "")
    assert mixed.columns == docs.columns and ids(mixed) <= ids(one) and mixed.count() > 20
    packed = stages["sequences"](spark, mixed, "")
    assert ids(packed) == ids(mixed)


def test_whole_pipeline(spark, data_dir):
    found = pipeline.run(spark, f"{data_dir}/sf0.001").groupBy("sequence_id").sum("length").collect()
    assert found and max(r[1] for r in found) <= 1024
