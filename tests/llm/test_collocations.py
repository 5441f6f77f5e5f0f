"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm.collocations import collocations


def brute(rows, longest, least, covered, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {phrase: n for phrase, n in seen.items() if len(phrase) > 1 and n >= least}
        hidden = {longer[i:j] for longer, n in frequent.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                  if j - i < len(longer) and 100 * n >= covered * seen[longer[i:j]]}
        best = []
        for phrase, n in frequent.items():
            if phrase not in hidden:
                score, k = min((1000000 * n * n // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -n, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        out += [(lang, i + 1, name.decode(), -n, l, r, total[lang], -score) for i, (score, n, name, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, least, covered, top", [(3, 10, 50, 2000), (4, 2, 90, 15), (2, 3, 50, 2000)])
def test_phrases_equal_a_plain_count(spark, odd_docs, longest, least, covered, top):
    want = brute([(r.text, r.lang) for r in odd_docs.collect()], longest, least, covered, top)
    got = sorted(map(tuple, collocations(odd_docs.repartition(5), longest, least, covered, top).collect()))
    assert want and got == want


def test_scores_stay_exact_beyond_64_bits(spark):
    from sluice.llm import collocations as module

    n = 3_000_000_019
    phrases = spark.createDataFrame([("en", "", 1, 10**12), ("en", "a", 1, n + 7), ("en", "b", 1, n + 11), ("en", "a b", 2, n)],
                                    "lang string, phrase string, length int, n long")
    found = module.frequent_phrases
    module.frequent_phrases = lambda *_: phrases
    try:
        row = collocations(spark.createDataFrame([("en", "")], "lang string, text string")).first()
    finally:
        module.frequent_phrases = found
    assert row.score == 1000000 * n * n // ((n + 7) * (n + 11))


def test_no_phrases(spark, no_docs, odd_docs):
    assert collocations(no_docs).count() == 0 and collocations(odd_docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
