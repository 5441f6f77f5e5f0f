"""Document quality: plain rules, and boosted trees over statistics of the text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents from which the trees are learned, at most.
LABELLED = 20_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: ASCII digits and punctuation.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalpha())
#: Words in a window, when looking for repetition.
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_capitals", "n_marks", "n_lines"]
#: What the trees see, and whether more of it may only raise (1) or only lower (-1) the quality.
FEATURES = {"length": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repetition": -1, "variety": 1, "capitals": -1, "marks": -1, "lines": 0}


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    runs, top = ids, len(numbers)
    for more in range(1, window):
        if top * len(numbers) >= 2**63:
            runs = np.unique(runs, return_inverse=True)[1]
            top = len(words)
        runs, top = runs[:-1] * len(numbers) + ids[more:], top * len(numbers)
    _, which, n = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    twice = n[which] > 1
    edges[:len(runs)] += twice
    edges[window:window + len(runs)] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def statistics(text: str | None) -> list[int]:
    """The ``COUNTS`` of one text; a null text counts as empty."""
    text = text or ""
    words, data, seen, copies = WORD.findall(text), text.encode(), set(), 0
    lines = [line for line in text.split("\n") if WORD.search(line)]
    for line in lines:
        copies += line in seen
        seen.add(line)
    among = lambda some: len(data) - len(data.translate(None, some))
    return [len(words), sum(map(len, words)), among(SYMBOLS), copies, repeated_words(words), len(set(words)), among(CAPITALS), among(MARKS), len(lines)]


def features(counts: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` for rows of ``COUNTS``: mostly shares, so that long and short texts compare."""
    words, chars, symbols, copies, repeated, distinct, capitals, marks, lines = counts.T.astype(float)
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(words), chars / some, symbols / some, copies / np.maximum(lines, 1), repeated / some,
                            distinct / np.sqrt(some), capitals / letters, marks / letters, lines / some])


@dataclass
class Trees:
    """Trees as flat arrays over all nodes: a row goes on to ``left``, or to the node after it if its feature is above the
    threshold.  A leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of good quality for each row of ``x``."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = self.left[at] + (x[rows, self.feature[at]] > self.threshold[at])
        return self.start + self.value[at].sum(axis=1)


def grow(x: np.ndarray, good: np.ndarray, directions: list[int], rounds: int = 80, depth: int = 3, bins: int = 32,
         rate: float = 0.2, calm: float = 5.0) -> Trees:
    """Boost trees on the log loss, with histograms of ``bins`` values for each feature.

    A split on a feature with a direction is taken only if its two sides
    differ that way; all nodes below then stay on their side of the middle.
    """
    n, width = x.shape
    share = (good.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    trees = Trees(*(np.zeros(0) for _ in range(5)), depth, start)
    if not n:
        trees.feature = trees.left = trees.roots = np.zeros(0, dtype=np.int64)
        return trees
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0, method="lower")
    codes = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)])
    feature, threshold, left, value, roots, odds = [], [], [], [], [], np.full(n, start)
    leaf = lambda g, h, low, high: np.clip(-g / (h + calm), low, high)
    loss = lambda g, h, w: g * w + (h + calm) * w * w / 2

    def node() -> int:
        for column, blank in ((feature, 0), (threshold, np.inf), (left, len(left)), (value, 0.0)):
            column.append(blank)
        return len(left) - 1

    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = chance - good, chance * (1 - chance)
        roots.append(node())
        todo = [(roots[-1], np.arange(n), -np.inf, np.inf, 0)]
        while todo:
            at, rows, low, high, level = todo.pop()
            g, h = slope[rows].sum(), bend[rows].sum()
            own = leaf(g, h, low, high)
            best = (1e-6, None)
            if level < depth:
                cells = (codes[rows] + np.arange(width) * bins).ravel()
                sums = [np.bincount(cells, np.repeat(part[rows], width), width * bins).reshape(width, bins).cumsum(axis=1)[:, :-1] for part in (slope, bend)]
                a, b = leaf(*sums, low, high), leaf(g - sums[0], h - sums[1], low, high)
                gain = loss(g, h, own) - loss(*sums, a) - loss(g - sums[0], h - sums[1], b)
                gain[(b - a) * np.array(directions)[:, None] < 0] = 0
                f, cut = np.unravel_index(gain.argmax(), gain.shape)
                best = max(best, (gain[f, cut], (f, cut)), key=lambda found: found[0])
            if best[1] is None:
                value[at] = own * rate
                odds[rows] += value[at]
                continue
            above = codes[rows, f] > cut
            feature[at], threshold[at], left[at] = f, cuts[cut, f], node()
            node()
            middle, side = (a[f, cut] + b[f, cut]) / 2, directions[f]
            todo.append((left[at], rows[~above], middle if side < 0 else low, middle if side > 0 else high, level + 1))
            todo.append((left[at] + 1, rows[above], middle if side > 0 else low, middle if side < 0 else high, level + 1))
    return Trees(*(np.array(c) for c in (feature, threshold, left, value, roots)), depth, start)


def fit(docs: DataFrame, labels: DataFrame) -> Trees:
    """Learn quality (1 good, 0 poor) from the labelled documents: all, or about ``LABELLED`` drawn by a hash of their id."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = LABELLED / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    counted = F.pandas_udf(lambda texts: pd.Series([statistics(text) for text in texts]), "array<long>")
    # The drawn labels number about LABELLED. Rows that repeat an id can't add more than as many again.
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").limit(2 * LABELLED)
            .select(counted("text").alias("counts"), "quality").toPandas())
    counts = np.array(rows["counts"].tolist(), dtype=np.int64).reshape(-1, len(COUNTS))
    good = rows["quality"].to_numpy(dtype=float)
    order = np.lexsort([*counts.T, good])
    return grow(features(counts[order]), good[order], [*FEATURES.values()])


def judge(docs: DataFrame, trees: Trees, least: float = 0.5) -> DataFrame:
    """Decide for every whole text whether its quality is good enough to keep it.

    A text fails the plain rules with fewer than ten words, or if more than a
    fifth of them lie in five-word windows that it repeats.  All others are
    kept if the trees give good quality a chance of ``least`` or more; without
    labelled documents they are all kept.

    Returns for each row ``doc_id, n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words, base_failed, kept`` and ``score``, the chance.  A null
    text counts as empty.
    """
    def decide(batches):
        for batch in batches:
            counts = np.array([statistics(text) for text in batch["text"].to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
            n_words, repeated = counts[:, 0], counts[:, 4]
            failed = (n_words < 10) | (100 * repeated > 20 * n_words)
            chance = 1 / (1 + np.exp(-trees.odds(features(counts)))) if len(trees.roots) else np.ones(len(counts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, [*counts[:, :5].T, failed, ~failed & (chance >= least), chance])],
                                             names=["doc_id", *COUNTS[:5], "base_failed", "kept", "score"])

    kind = ", ".join(f"{name} long" for name in COUNTS[:5])
    return docs.select("doc_id", "text").mapInArrow(decide, f"doc_id {dict(docs.dtypes)['doc_id']}, {kind}, base_failed boolean, kept boolean, score double")
