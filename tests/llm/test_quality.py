"""Document statistics against plain Python, and the learned verdict on texts that it has not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import quality


def plain(text):
    text = text or ""
    words, seen, copies, inside = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0, set()
    for line in text.split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    for i, window in enumerate(windows):
        if often[window] > 1:
            inside.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), copies, len(inside)


def test_statistics_equal_plain_python(odd_docs, no_docs):
    trees = quality.fit(no_docs, no_docs.select("doc_id", F.lit(1).alias("quality")))
    got = quality.judge(odd_docs, trees).collect()
    order = lambda rows: sorted(rows, key=lambda row: tuple((x is None, x) for x in row))
    want = [(r.doc_id, *plain(r.text)) for r in odd_docs.collect()]
    assert order(tuple(r)[:6] for r in got) == order(want)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    # Without labels only the plain rules decide.
    assert all(r.kept != r.base_failed for r in got) and quality.judge(no_docs, trees).count() == 0


def test_repeated_words_with_a_huge_vocabulary():
    words = [str(i) for i in range(20_000)]
    assert quality.repeated_words(words + words[:5] + ["end"]) == 10 and quality.repeated_words(words) == 0


def test_trees_respect_directions_and_learn():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(4000, 3))
    good = (x[:, 0] - x[:, 1] + np.sin(3 * x[:, 2]) + draw.normal(size=4000) * 0.3 > 0).astype(float)
    trees = quality.grow(x[:3000], good[:3000], [1, -1, 0])
    assert np.mean((trees.odds(x[3000:]) > 0) == good[3000:]) > 0.85
    for feature, direction in ((0, 1), (1, -1)):
        line = np.repeat(x[:50], 60, axis=0)
        line[:, feature] = np.tile(np.linspace(-3, 3, 60), 50)
        steps = np.diff(trees.odds(line).reshape(50, 60), axis=1) * direction
        assert steps.min() > -1e-9 and steps.max() > 0
    # Noise that falls where quality should rise is not followed.
    assert np.ptp(quality.grow(x[:, :1], (x[:, 0] < 0).astype(float), [1]).odds(x[:, :1])) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_verdicts_on_unseen_documents(spark, data_dir, scale):
    docs, labels = (spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet") for name in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = quality.judge(docs.where(unseen), quality.fit(docs.where(~unseen), labels)).where("not base_failed").join(labels, "doc_id")
    right = {r.quality: r.right for r in found.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.99 and right[0] > 0.9
