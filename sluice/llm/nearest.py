"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.frames import stored
from sluice.llm.vectors import matrix, one_each

#: Vectors from which the codes are learned, and bits in a substring of a code.
SAMPLE, BITS = 10_000, 8
#: Vectors and queries compared in one task.
BLOCK, QUERIES = 16_384, 2_048


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation whose signs keep most of the sample's structure.

    Iterative quantisation: starting from the principal axes under a random
    rotation, alternate between taking signs and turning the axes towards them.
    """
    centre = sample.mean(axis=0)
    x = sample - centre
    axes = np.linalg.svd(x.T @ x)[0]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd((x @ axes @ turn).T @ np.where(x @ axes @ turn >= 0, 1.0, -1.0))
        turn = turn @ left @ right
    return centre, axes @ turn


def codes(x: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Signs of the rotated vectors, eight to a byte: one substring per column."""
    return np.packbits((x - centre) @ axes >= 0, axis=1)


def within(code: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]], all_codes: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose code differs from ``code`` in at most ``radius`` bits.

    Were every substring further off than its own share of the radius, the
    whole code would be too; so it is enough to probe each substring's table
    at the values within that share, and to check what is found.
    """
    shares, m = radius - len(tables) + 1, len(tables)
    found = np.zeros(len(all_codes), dtype=bool)
    for i, (rows, ends) in enumerate(tables):
        share = shares // m + (i < shares % m)
        for value in np.flatnonzero(np.bitwise_count(np.arange(1 << BITS, dtype=np.uint8) ^ code[i]) <= share):
            found[rows[ends[value]:ends[value + 1]]] = True
    rows = np.flatnonzero(found)
    return rows[np.bitwise_count(all_codes[rows] ^ code).sum(axis=1) <= radius]


def nearest(vectors: DataFrame, queries: Column, k: int = 5, radius: float = 0.45, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors by cosine for every row where ``queries`` holds.

    Normalised vectors get binary codes from a rotation learned on at most
    ``SAMPLE`` of them.  All vectors are indexed in blocks: each block holds a
    table per substring of the code, and a query retrieves every code within
    ``radius`` (a share of the code's bits) before the original vectors, in
    double precision, decide.  Where that finds fewer than ``k``, the radius
    is widened until it does or all were seen.  A wider radius finds more of
    the true neighbours and reads more vectors.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller ``vec_id``.  A query is no neighbour of its own.  Vectors that are
    null, zero or not finite take no part, nor do rows without an id.  Rows that
    repeat an id count as one, with the smallest of their vectors.
    """
    known = stored(one_each(vectors, F.coalesce(queries, F.lit(False)).alias("asks")))
    counts = known.agg(F.count("vec_id"), F.count_if("asks")).first()
    out = "query_id bigint, vec_id bigint, score double"
    if not counts[1]:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    picked = known.select("embedding").orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(SAMPLE).toArrow()
    sample = matrix(picked["embedding"])
    centre, axes = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True), seed=seed)
    pad = -axes.shape[1] % BITS
    axes = np.hstack([axes, axes[:, :1].repeat(pad, axis=1)])
    widest = axes.shape[1]

    def search(asked: pa.Table, stood: pa.Table) -> pa.Table:
        if not asked.num_rows or not stood.num_rows:
            return pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64")})
        ids, x = stood["vec_id"].to_numpy(), matrix(stood["embedding"])
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        norms = np.linalg.norm(x, axis=1)
        found = codes(x / norms[:, None], centre, axes)
        tables = [(np.argsort(c, kind="stable"), np.searchsorted(np.sort(c), np.arange((1 << BITS) + 1))) for c in found.T]
        q = matrix(asked["embedding"])
        q_norms = np.linalg.norm(q, axis=1)
        rows = []
        for query, v, norm, code in zip(asked["vec_id"].to_pylist(), q, q_norms, codes(q / q_norms[:, None], centre, axes)):
            reach = int(radius * widest)
            while True:
                near = within(code, tables, found, reach)
                near = near[ids[near] != query]
                if len(near) >= k or reach >= widest:
                    break
                reach = min(widest, reach + BITS)
            score = (x[near] @ v) / (norms[near] * norm)
            best = np.argsort(-score, kind="stable")[:k]
            rows += zip([query] * len(best), ids[near[best]].tolist(), score[best].tolist())
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(list, zip(*rows)))) if rows else {"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64")})

    blocks, groups = math.ceil(counts[0] / BLOCK), math.ceil(counts[1] / QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    at = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    stood = known.select("vec_id", "embedding", at(blocks).alias("block"), every(groups).alias("part"))
    asked = known.where("asks").select("vec_id", "embedding", at(groups).alias("part"), every(blocks).alias("block"))
    found = asked.groupBy("block", "part").cogroup(stood.groupBy("block", "part")).applyInArrow(search, out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
