"""Importance resampling, and the checksums behind it, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm.resampling import BLANKS, resample
from sluice.llm.spans import contributions, crc32, portions, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans_of_any_length():
    draw = random.Random(2)
    data = np.frombuffer(draw.randbytes(5000), dtype=np.uint8)
    starts = np.array([draw.randrange(4000) for _ in range(300)])
    ends = starts + [draw.choice([1, 2, 3, 4, 127, 128, 129, 131, 132, 255, 256, 257, draw.randrange(1, 1000)]) for _ in range(300)]
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert crc32(data, starts, ends, contributions()).tolist() == want
    assert len(crc32(data, starts[:0], ends[:0], contributions())) == 0


@pytest.mark.parametrize("size", [1, 40, 1 << 20])
def test_words_are_found_whatever_the_portions(size):
    texts = ["skipped", None, "", "Ab é9", " x ", "", "a\nb", None]
    found = [(first + row, word) for first, part in portions(pa.array(texts)[1:], size)
             for words in [words_of(part, BLANKS)] for row, word in zip(words.rows.tolist(), words.array().to_pylist())]
    assert found == [(2, "ab"), (2, "é9"), (3, "x"), (5, "a"), (5, "b")]


def drawn(rows, target, percent, least, buckets, longest, seed):
    def buckets_of(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    known = [(doc_id, *buckets_of(text)) for doc_id, text in rows]
    ours, theirs = Counter(b for _, _, all_ in known for b in all_), Counter(b for text in target for b in buckets_of(text)[1])
    s, t = sum(ours.values()) + buckets, sum(theirs.values()) + buckets
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in range(buckets)]
    scored = []
    for doc_id, n_words, found in known:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= least))
    scored.sort(key=lambda row: (not row[4], -row[3], row[0] is not None, row[0]))
    k = sum(row[4] for row in scored) * percent // 100
    return [(*row[:4], i + 1 if i < k else None) for i, row in enumerate(scored)]


@pytest.mark.parametrize("percent, least, buckets, longest, seed", [(10, 20, 10_000, 1, 2024), (60, 0, 50, 3, 7)])
def test_draws_equal_plain_python(spark, odd_docs, percent, least, buckets, longest, seed):
    target = spark.createDataFrame([("a", "new york of the new"), ("b", None), ("c", "Straße")], "item_id string, text string")
    got = resample(odd_docs.repartition(7), target, percent, least, buckets, longest, seed).collect()
    want = drawn([(r.doc_id, r.text) for r in odd_docs.collect()], ["new york of the new", None, "Straße"], percent, least, buckets, longest, seed)
    order = lambda rows: sorted(map(tuple, rows), key=lambda row: tuple((x is None, x) for x in row))
    assert order(got) == order(want) and any(row[4] for row in want)


def test_nothing_to_draw_from(spark, odd_docs, no_docs):
    assert resample(no_docs, odd_docs).count() == 0
    assert resample(odd_docs, no_docs).where("rank is not null").count() > 0
