"""Mixing sources to target weights."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import running_total, slices, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: The mixture is cut into about so many blocks.
BLOCKS = 100_000


def targets(sizes: dict, weights: dict, share: float = 1.5, limit: float = 2.0) -> dict[object, float]:
    """Words each source gives to a mixture of ``share`` times all words.

    Targets follow ``weights`` but stop at ``limit`` times their source's size;
    what is cut off goes to the other sources by weight until none exceeds it.
    """
    left, out, rest = share * sum(sizes.values()), {}, dict(sizes)
    while rest:
        level = left / sum(weights[s] for s in rest)
        full = [s for s, size in rest.items() if weights[s] * level > limit * size]
        if not full:
            return out | {s: weights[s] * level for s in rest}
        for s in full:
            out[s] = limit * rest.pop(s)
            left -= out[s]
    return out


def split_blocks(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to ``shards`` outputs: one row per source, one column per output.

    A tree of splits: each node hands half of its outputs a multivariate
    hypergeometric draw from its blocks and the other half the rest, so every
    block goes to exactly one output.
    """
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    drawn = draw.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.hstack([split_blocks(drawn, left, draw), split_blocks(quotas - drawn, shards - left, draw)])


def mixture(docs: DataFrame, weights: tuple[float, ...] | dict = (3, 1, 2), share: float = 1.5, limit: int = 2,
            shards: int = 8, seed: int = 0, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Choose how often each document enters a mixture, and into which output.

    ``weights`` maps sources to weights, or is a tuple that repeats over the
    sources in code-point order, null last.  A source's documents are laid end
    to end in a seeded random order, ``limit`` times over; the stretch up to
    its target is taken and cut into blocks, which :func:`split_blocks` deals
    to the ``shards`` outputs.  A document belongs where its middle lies, so a
    source misses its target by half a document at most.  The order hashes id
    and text, so rows that share an id or have none are spread like all others.

    Words are counted once, into a stored table; only the columns in ``keep``
    are stored and shuffled, so a plan that needs no texts moves none.

    Returns each row as ``doc`` (a struct of ``keep``) with ``size`` (words;
    0 for a null text), ``source_size``, ``target`` and ``outputs``: the output
    of each of its copies, none to ``limit`` of them.  Repeated rows are drawn
    one by one.  An empty table gives an empty result.  Only one row per
    source, the mixture's own table, reaches the driver.
    """
    n = slices(docs)
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.struct(*keep).alias("doc"), "doc_id", F.coalesce(F.concat(F.lit("source "), "source"), F.lit("none")).alias("stratum"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id", text).alias("mixed"))
        .withColumn("slice", F.pmod("mixed", F.lit(n))))
    sizes = {r[0]: r[1] for r in rows.groupBy("stratum").agg(F.sum("size")).collect()}
    order = sorted(sizes, key=lambda s: (s == "none", s))
    if isinstance(weights, dict):
        weight = {s: weights[None if s == "none" else s.removeprefix("source ")] for s in order}
    else:
        weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = targets(sizes, weight, share, limit)
    block = max(1, math.ceil(sum(target.values()) / BLOCKS))
    quotas = np.array([math.ceil(target[s] / block) for s in order], dtype=np.int64)
    dealt = split_blocks(quotas, shards, np.random.default_rng(seed)).tolist() if order else []
    plan = docs.sparkSession.createDataFrame(
        [(s, float(target[s]), list(accumulate(q))) for s, q in zip(order, dealt)],
        "stratum string, target double, ends array<long>")
    placed = running_total(rows, "stratum", "slice", ["mixed", "doc_id", "size"], "size").join(plan, "stratum")
    middle = "before + size / 2 + copy * total"
    outputs = F.expr(f"transform(filter(sequence(0, {limit - 1}), copy -> size > 0 and {middle} < target), "
                     f"copy -> size(filter(ends, e -> e <= floor(({middle}) / {block}))))")
    return placed.select("doc", "size", F.col("total").alias("source_size"), "target", outputs.alias("outputs"))


def mixed_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The documents of a :func:`mixture`, each as often as it was drawn.

    Returns the columns of ``docs`` and ``output`` (replacing one of that
    name); rows are shuffled within each task's part of an output.
    """
    drawn = mixture(docs.drop("output"), seed=seed, **options).select("doc", F.posexplode("outputs").alias("copy", "output"))
    return (drawn.sortWithinPartitions("output", F.xxhash64(F.lit(seed), "copy", "doc.doc_id"))
            .select("doc.*", "output"))
