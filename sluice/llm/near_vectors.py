"""Near-duplicate vectors by Euclidean locality-sensitive hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import components, stored
from sluice.llm.vectors import matrix, one_each

#: Hash tables, projections in each, and the width of a projection's cells.
TABLES, PROJECTIONS, WIDTH = 12, 6, 2.0
#: Vectors that one block of a bucket holds.
BLOCK = 1000


def near_vectors(vectors: DataFrame, least: float = 0.98, seed: int = 0) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Each table projects the normalised vectors on random Gaussian directions
    and cuts the projections into cells; vectors in the same cells share a
    bucket.  Inside a bucket exact cosines, in double precision, decide.  A
    pair counts in the first table where it meets, so links are counted once.
    Buckets over ``BLOCK`` vectors are split into blocks, and each pair of
    blocks is compared in a task of its own.  With the default tables a pair
    right at 0.98 is missed once in about 70,000, closer ones less often.

    Equal vectors of one label go through this as one, with their number.

    Returns ``vec_id, n_links, component_id, kept`` for each row.  Vectors that
    are null, zero, not finite or without a label link with nothing, and
    neither do rows without an id.  Rows that repeat an id count as one, with
    the smallest of their vectors, and share its result.
    """
    # Two hashes with different seeds stand for a vector where equal ones meet.
    same = ["label", "h1", "h2"]
    every = stored(one_each(vectors.where("label is not null"), "label").withColumns(
        {"h1": F.xxhash64(F.lit(1), "embedding"), "h2": F.xxhash64(F.lit(2), "embedding")}))
    known = stored(every.groupBy(*same).agg(F.min(F.struct("vec_id", "embedding")).alias("row"), F.count("vec_id").alias("n"))
                   .select(*same, "row.*", "n"))
    first = known.select(F.size("embedding")).first()
    if first is None:
        links = None
    else:
        draw = np.random.default_rng(seed)
        lines = draw.normal(size=(first[0], TABLES * PROJECTIONS))
        shifts = draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
        mixers = draw.integers(1, 2**62, PROJECTIONS) | 1

        def keyed(batches):
            for batch in batches:
                x = matrix(batch["embedding"])
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                cells = np.floor((x @ lines + shifts) / WIDTH).astype(np.int64).reshape(len(x), TABLES, PROJECTIONS)
                keys = ((cells * mixers).sum(axis=2) >> 16).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["embedding"], batch["n"],
                     pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * TABLES, keys.ravel())],
                    names=["vec_id", "label", "embedding", "n", "keys"])

        kinds = dict(known.dtypes)
        hashed = stored(known.select("vec_id", "label", "embedding", "n").mapInArrow(keyed, f"vec_id {kinds['vec_id']}, label {kinds['label']}, "
                                                f"embedding {kinds['embedding']}, n long, keys array<int>"))
        cells = hashed.select("label", F.posexplode("keys").alias("table", "key"))
        sizes = cells.groupBy("label", "table", "key").agg(F.ceil(F.count("key") / BLOCK).cast("int").alias("blocks"), F.count("key").alias("size")).where("size > 1").drop("size")
        # Each vector joins its own block with every other block of its bucket.
        own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
        rows = (hashed.select("*", F.posexplode("keys").alias("table", "key")).join(sizes, ["label", "table", "key"])
                .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("vec_id", "embedding", "n", "keys", "label", "table", "key", "own",
                        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

        def linked(group: pa.Table) -> pa.Table:
            ids, own_block = group["vec_id"].to_numpy(), group["own"].to_numpy()
            x, table, low = matrix(group["embedding"]), group["table"][0].as_py(), group["low"][0].as_py()
            high = group["high"][0].as_py()
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), TABLES)
            left = own_block == low
            right = left if low == high else ~left
            near = x[left] @ x[right].T >= least
            for t in range(table):
                near &= keys[left, t][:, None] != keys[right, t][None, :]
            if low == high:
                np.fill_diagonal(near, False)
            a, b = ids[left], ids[right]
            others = near.astype(np.float64)
            n_left, n_right = others @ group["n"].to_numpy()[right], group["n"].to_numpy()[left] @ others
            # Tie each vector to the smallest one that it reaches within these blocks; no pair leaves them.
            root_a, root_b = a.copy(), b.copy()
            big = np.iinfo(np.int64).max
            while near.any():
                new_b = np.minimum(root_b, np.where(near, root_a[:, None], big).min(axis=0))
                new_a = np.minimum(root_a, np.where(near, new_b[None, :], big).min(axis=1))
                if low == high:
                    new_a = new_b = np.minimum(new_a, new_b)
                if (new_a == root_a).all() and (new_b == root_b).all():
                    break
                root_a, root_b = new_a, new_b
            parts = [(a, n_left, root_a)] + ([] if low == high else [(b, n_right, root_b)])
            out = [np.concatenate(c) for c in zip(*parts)]
            some = out[1] > 0
            return pa.table({"vec_id": out[0][some], "n": out[1][some].astype(np.int64), "root": out[2][some]})

        links = stored(rows.groupBy("label", "table", "key", "low", "high")
                       .applyInArrow(linked, "vec_id bigint, n bigint, root bigint"))
    if links is None:
        found = every.select("vec_id", F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("component"))
    else:
        counts = links.groupBy("vec_id").agg(F.sum("n").alias("linked"))
        ties = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
        first = known.select("vec_id", *same, "n").join(counts, "vec_id", "left").join(ties, "vec_id", "left").select(
            *same, (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n"), F.coalesce("component", "vec_id").alias("component"))
        found = every.select("vec_id", *same).join(first, same).select("vec_id", "n", "component")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
