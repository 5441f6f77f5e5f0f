"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents and different words of each language that a model is fitted on at most.
DOCUMENTS, WORDS = 1_000, 15_000
#: Longest n-gram of an unseen word, with a blank at either end of the word.
LONGEST = 4
WORD = re.compile(r"[^\W\d_]+")
#: Unseen words whose scores a task remembers.
REMEMBERED = 200_000


class Model:
    """Log frequencies of words and n-grams per language, relative to their mean over the languages.

    ``words`` and ``parts`` hold the row of ``scores`` for each known word and
    n-gram; row 0 says nothing.  The last column is 1 in all other rows.
    """

    def __init__(self, counts: list[tuple[str, str, int]]):
        """``counts``: (language, lower-case word, number of times)."""
        self.languages = sorted({language for language, _, _ in counts})
        at = {language: i for i, language in enumerate(self.languages)}
        words: dict[str, list[int]] = defaultdict(lambda: [0] * len(at))
        grams: dict[str, list[int]] = defaultdict(lambda: [0] * len(at))
        for language, word, n in counts:
            i = at[language]
            words[word][i] += n
            for gram in self.grams(word):
                grams[gram][i] += n
        blank = np.zeros((1, len(at)), dtype=np.float32)
        self.words, known = self.scored(words, 1)
        self.parts, parts = self.scored(grams, 1 + len(known))
        scores = np.vstack([blank, known, parts])
        self.scores = np.hstack([scores, np.ones((len(scores), 1), dtype=np.float32)])
        self.scores[0, -1] = 0

    @staticmethod
    def grams(word: str) -> list[str]:
        padded = f" {word} "
        return [*word, *(padded[i:i + n] for n in range(2, LONGEST + 1) for i in range(len(padded) - n + 1))]

    @staticmethod
    def scored(counts: dict[str, list[int]], first: int) -> tuple[dict[str, int], np.ndarray]:
        """Score what was seen three times or more; rows are numbered from ``first``."""
        few = min(3, max(map(sum, counts.values()), default=0))
        counts = {key: n for key, n in counts.items() if sum(n) >= few}
        if not counts:
            return {}, np.zeros((0, 0), dtype=np.float32)
        seen = np.array([*counts.values()])
        logs = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * len(counts)))
        return {key: i for i, key in enumerate(counts, first)}, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)

    def rows(self, word: str) -> list[int]:
        """Rows of :attr:`scores` whose mean scores a word: its own if known, else those of its longest known n-grams."""
        if (row := self.words.get(word)) is not None:
            return [row]
        padded = f" {word} "
        for n in range(min(LONGEST, len(padded)), 0, -1):
            if known := [row for i in range(len(padded) - n + 1) if (row := self.parts.get(padded[i:i + n])) is not None]:
                return known
        return [0]

    def predictor(self):
        """A function from a text to its language, that language's probability and the number of words with a known part."""
        places: dict[str, int] = {}
        table = np.zeros((REMEMBERED, len(self.languages) + 1), dtype=np.float32)

        def learn(words: set[str]) -> None:
            rows = [self.rows(word) for word in words]
            sizes = np.array([len(r) for r in rows])
            sums = np.add.reduceat(self.scores[[i for r in rows for i in r]], np.cumsum(sizes) - sizes, axis=0)
            table[len(places):len(places) + len(words)] = sums / sizes[:, None]
            places.update(zip(words, range(len(places), len(places) + len(words))))

        def predict(text: str | None) -> tuple[str, float, int]:
            if not self.languages or not text or not any(c.isalpha() for c in text):
                return "und", 0.0, 0
            words = WORD.findall(text.lower())
            total, n = np.zeros(len(self.languages) + 1), len(words)
            for start in range(0, n, REMEMBERED // 4):
                part = words[start:start + REMEMBERED // 4]
                if len(places) > REMEMBERED // 2:
                    places.clear()
                if new := set(part).difference(places):
                    learn(new)
                total += table[[places[word] for word in part]].sum(axis=0, dtype=np.float64)
            # Words of one text are not independent: n of them count as the square root of n.
            total, known = total[:-1], int(total[-1])
            odds = np.exp((total - total.max()) / math.sqrt(max(n, 1)))
            best = int(odds.argmax())
            return self.languages[best], float(odds[best] / odds.sum()), known

        return predict


def fit(labelled: DataFrame) -> Model:
    """Fit a model on ``text`` and ``lang`` of labelled documents.

    About ``DOCUMENTS`` documents of each language are drawn by a hash of their
    text, and their ``WORDS`` most frequent words are kept, so the model grows
    with the number of languages but not with that of documents.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, DOCUMENTS / n)])
    words = labelled.where(drawn < share[F.col("lang")]).select(
        "lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = words.groupBy("lang", "word").count().withColumn("rank", rank).where(F.col("rank") <= WORDS)
    return Model([tuple(row) for row in top.orderBy("lang", "rank").drop("rank").collect()])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, lang_pred, score, n_known`` for each row; ``score`` is the
    probability given to the language and ``n_known`` the number of words that
    are known or hold a known n-gram.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text without labelled documents to
    learn from.  Repeated rows give equal results.
    """
    @F.pandas_udf("lang_pred string, score double, n_known long")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = model.predictor()
        for texts in batches:
            yield pd.DataFrame([predict(text) for text in texts], columns=["lang_pred", "score", "n_known"])

    return docs.select("doc_id", predicted("text").alias("found")).select("doc_id", "found.*")
