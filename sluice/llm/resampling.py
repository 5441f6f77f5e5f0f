"""Draw documents that resemble a target: importance resampling on hashed words."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import stored
from sluice.llm.spans import Words, contributions, crc32, portions, words_of
from sluice.operators.scan import Running, running_over

#: All ASCII characters but letters and digits; characters beyond ASCII belong to words.
BLANKS = bytes(c for c in range(128) if not chr(c).isalnum())


def runs(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of all runs of one to ``longest`` words of one text."""
    n, found = len(words.rows), []
    for more in range(min(longest, n)):
        whole = words.rows[:n - more] == words.rows[more:]
        found.append((words.starts[:n - more][whole], words.ends[more:][whole], words.rows[:n - more][whole]))
    return tuple(map(np.concatenate, zip(*found))) if found else (words.starts, words.ends, words.rows)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How often the features of all ``texts`` fall into each bucket, summed in every task first."""
    def count(batches):
        table, total = contributions(), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in portions(batch["text"]):
                words = words_of(part, BLANKS)
                starts, ends, _ = runs(words, longest)
                total += np.bincount(crc32(words.data, starts, ends, table) % buckets, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total).astype(np.int32), "n": total[total > 0]})

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in sums.collect():
        total[bucket] = n
    return total


def gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, smoothed by one, rounded down."""
    scale = (ours.sum() + float(len(ours))), (target.sum() + float(len(ours)))
    return np.array([math.floor(1000 * math.log((t + 1) * scale[0] / ((s + 1) * scale[1]))) for s, t in zip(ours.tolist(), target.tolist())],
                    dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, those more likely the more their words resemble ``target``.

    Features are all runs of one to ``longest`` words (ASCII letters, digits
    and all characters beyond ASCII; A-Z in lower case), hashed into
    ``buckets`` by CRC-32.  A document's ``weight`` sums the gains of its
    features: the log ratios of their buckets' frequencies in the target and in
    all documents, times 1000.  Adding Gumbel noise, drawn from ``seed`` and the
    id, and taking the highest scores draws without replacement in proportion
    to the weights.  Only documents of ``least_words`` or more can be drawn.

    Returns for each row of ``docs`` ``doc_id, n_features, weight, score`` and
    ``rank``: 1, 2, 3 for the drawn ones by score, then smaller id, else null.
    A null text counts as empty, and so does a null id, which comes first.
    Repeated rows are drawn each on their own, with the same score.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches):
        table = contributions()
        for batch in batches:
            features, weight, n_words = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            for first, part in portions(batch["text"]):
                words, rows = words_of(part, BLANKS), slice(first, first + len(part))
                starts, ends, owners = runs(words, longest)
                features[rows] = np.bincount(owners, minlength=len(part))
                n_words[rows] = np.bincount(words.rows, minlength=len(part))
                # Sums of whole numbers in doubles are exact up to 2**53.
                weight[rows] = np.bincount(owners, weights=gain[crc32(words.data, starts, ends, table) % buckets], minlength=len(part))
            noise = [math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))) for h in batch["h"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(features), pa.array(weight), pa.array(weight + np.array(noise, dtype=np.int64)),
                                              pa.array(n_words >= least_words)], names=["doc_id", "n_features", "weight", "score", "may"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    scored = stored(docs.select("doc_id", "text", h.alias("h")).mapInArrow(
        weigh, f"doc_id {dict(docs.dtypes)['doc_id']}, n_features long, weight long, score long, may boolean"))
    able = scored.where("may")
    drawn = able.count() * percent // 100
    ranked = running_over(able, [], [-F.col("score"), "doc_id"], F.col("score"), [Running("place", "sum", F.lit(1).cast("long"))])
    return (ranked.unionByName(scored.where("not may").withColumn("place", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")))
