"""Near-duplicate documents by Order MinHash and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import components, stored

#: Words in a shingle.
SHINGLE = 5
#: Sketches per document, and smallest shingles kept in each.
SKETCHES, KEPT = 20, 3
#: Texts that one block of a sketch group holds.
BLOCK = 250


def word_ids(text: Column) -> Column:
    """A 32-bit hash for each word (letters and digits, in lower case) of the text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), "")
    return F.transform(words, lambda w: F.hash(w))


def shingles(words: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run of five words; a shorter text is one run, a wordless one none."""
    words = np.asarray(words, dtype=np.int64).astype(np.uint64)
    n = max(len(words) - SHINGLE + 1, min(len(words), 1))
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE, len(words))):
        out = (out * np.uint64(0x9E3779B97F4A7C15)) ^ words[k:k + n]
        out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def told_apart(grams: np.ndarray) -> np.ndarray:
    """Shingles hashed together with their occurrence, so that repeats differ; the first one keeps its hash."""
    by_value = np.argsort(grams, kind="stable")
    ordered = grams[by_value]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    seen = np.empty(len(grams), dtype=np.uint64)
    seen[by_value] = np.arange(len(grams)) - np.repeat(first, np.diff(np.r_[first, len(grams)]))
    return grams ^ (seen * np.uint64(0x94D049BB133111EB))


def order_sketches(words: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Order MinHash: for each salt, the smallest few shingles in the order in which they stand.

    Repeats of a shingle count as different ones, so a text that repeats
    itself differs from one that does not.  Each tuple is returned as one
    64-bit hash.
    """
    labelled = told_apart(shingles(words))
    hashed = (labelled[None, :] ^ salts[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    k = min(KEPT, len(labelled))
    places = np.sort(np.argpartition(hashed, k - 1, axis=1)[:, :k], axis=1)
    out = salts.copy()
    for j in range(k):
        out = (out ^ labelled[places[:, j]]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def first_ones(grams: np.ndarray) -> np.ndarray:
    """Shingles without their repeats, in the order in which they first stand."""
    return grams[told_apart(grams) == grams]


def alike(common: int, a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether ``common`` shingles are ``least`` or more of those that ``a`` and ``b`` hold together."""
    return common >= least * (len(a) + len(b) - common) and common > 0


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether a banded alignment of two lists of different shingles matches ``least`` or more of them: matched / (all - matched).

    Matches keep the order of both lists.  The band is as wide as ``least``
    allows lists of these lengths to drift.
    """
    n = min(len(a), len(b))
    if n < least * max(len(a), len(b)) or not n:
        return False
    same = a[:n] == b[:n]
    head = n if same.all() else int(same.argmin())
    same = a[::-1][:n - head] == b[::-1][:n - head]
    tail = n - head if same.all() else int(same.argmin())
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    inner_a, inner_b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    places = {gram: i for i, gram in enumerate(inner_a)}
    # Bit i of `open_` is 0 once the i-th shingle of a adds to the longest common subsequence.  Only the bits
    # inside the band are kept: those below are settled, those above untouched.
    width = (1 << 2 * band + 1) - 1
    open_, low, matched = width, 0, head + tail
    for j, gram in enumerate(inner_b):
        start = max(0, j - band)
        if start > low:
            matched += (start - low) - (open_ & (1 << start - low) - 1).bit_count()
            open_ = (open_ >> start - low | width << 2 * band + 1 - (start - low)) & width
            low = start
        at = places.get(gram, -1) - low
        if 0 <= at <= 2 * band and (hit := 1 << at & open_):
            open_ = (open_ + hit | open_ - hit) & width
    return alike(matched + 2 * band + 1 - open_.bit_count(), a, b, least)


def near(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether two texts, given by their words, are near copies.

    They must be of similar length, and the alignment of their shingles, each
    where it first stands, must match: an edit inside a passage that a text
    repeats counts once.
    """
    a, b = shingles(a), shingles(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    a, b = first_ones(a), first_ones(b)
    return alike(len(np.intersect1d(a, b, assume_unique=True)), a, b, least) and aligned(a, b, least)


def links_between(group: pa.Table, least: float) -> pa.Table:
    """Links that join different classes among the texts of one pair of blocks, as pairs of classes.

    Texts meet where they share the sketch of this table and none of an
    earlier one, unless earlier links have joined them already.  Their common
    shingles are counted first; those that have enough are aligned.
    """
    table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
    own, classes = group["own"].to_numpy(), group["class_id"].to_numpy()
    sketches = group["sketches"].combine_chunks().flatten().to_numpy().reshape(len(own), SKETCHES)
    grams = [shingles(w.values.to_numpy()) for w in group["words"]]
    sizes = np.array([len(g) for g in grams])
    firsts = [first_ones(g) for g in grams]
    values, flat = np.unique(np.concatenate(firsts), return_inverse=True)
    places = np.split(flat, np.cumsum([len(f) for f in firsts])[:-1])
    held = np.zeros(len(values), dtype=bool)
    roots, found = classes.copy(), []
    for i in np.flatnonzero(own == low):
        meets = (sketches[:, table] == sketches[i, table]) & (roots != roots[i]) & (own == high)
        meets &= np.minimum(sizes, sizes[i]) >= least * np.maximum(sizes, sizes[i])
        if low == high:
            meets[:i] = False
        others = np.flatnonzero(meets)
        others = others[~(sketches[others, :table] == sketches[i, :table]).any(axis=1)]
        if not len(others):
            continue
        held[places[i]] = True
        for j in others:
            if roots[i] != roots[j] and alike(np.count_nonzero(held[places[j]]), places[i], places[j], least) and aligned(firsts[i], firsts[j], least):
                found.append((classes[i], classes[j]))
                roots[roots == roots[j]] = roots[i]
        held[places[i]] = False
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def named_id() -> Column:
    """``doc_id``, or for a row without one a hash of its text, from 2**62 up so that ordinary ids come first."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))


def further_links(members: DataFrame, texts: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """Links between classes (``a, b``) whose texts share a sketch, from exact comparisons of all such pairs.

    ``members`` has the ``id, table, sketch`` of each text in a sketch group,
    ``texts`` its ``class_id`` and ``sketches``.  Groups of one class are left
    out.  Small groups are compared many at a time.  A larger one is cut into
    blocks, and each pair of blocks is a task of its own; the blocks of its
    largest class are compared only with those of the others.
    """
    placed = members.join(texts.select("id", "class_id"), "id")
    groups = stored(placed.groupBy("table", "sketch", "class_id").agg(F.count("id").alias("n"))
                    .groupBy("table", "sketch").agg(F.max(F.struct("n", "class_id")).alias("main"), F.sum("n").alias("n"))
                    .where("n > main.n"))
    parts = int((groups.agg(F.sum("n")).first()[0] or 0) / SKETCHES / BLOCK) + 1
    small = F.col("n") <= BLOCK
    others, mains = F.ceil((F.col("n") - F.col("main.n")) / BLOCK), F.ceil(F.col("main.n") / BLOCK)
    cut = groups.select("table", "sketch", F.col("main.class_id").alias("main"),
                        F.when(small, F.pmod(F.xxhash64("sketch"), F.lit(parts))).otherwise(F.col("sketch")).alias("part"),
                        F.when(small, 1).otherwise(others).cast("int").alias("others"),
                        F.when(small, 0).otherwise(mains).cast("int").alias("mains"))
    is_main = (F.col("mains") > 0) & (F.col("class_id") == F.col("main"))
    own = F.when(is_main, F.col("others") + F.pmod(F.xxhash64("id"), F.col("mains"))).otherwise(F.pmod(F.xxhash64("id"), F.col("others")))
    met = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    rows = (placed.join(cut, ["table", "sketch"]).withColumn("own", own.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .select("id", "class_id", "table", "part", (F.col("mains") > 0).alias("large"), "own",
                    F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    held = texts.select("id", "sketches").join(words, "id")
    return stored(rows.join(held, "id").groupBy("table", "large", "part", "low", "high")
                  .applyInArrow(lambda group: links_between(group, least), "a bigint, b bigint"))


def duplicate_classes(docs: DataFrame, least: float = 0.8, seed: int = 0) -> DataFrame:
    """Group documents that are copies or near copies of each other.

    Documents with equal texts are copies.  Distinct texts that share an Order
    MinHash sketch are candidates.  In each group of equal sketches every text
    is first compared with the group's hub, the one that shares sketches with
    most others (in a family of edited copies, their original), which joins
    most families at one comparison a member.  Then all candidates that are
    still in different classes are compared, in blocks, so that families
    without such a hub are joined too.

    A pair links when its texts are of similar length and a banded alignment
    matches at least ``least`` of their five-word shingles, in order, each where
    it first stands.  An edit that stands in every repeat of a passage so counts
    once, while the same passages in another order are another text.  Links
    chain.

    Returns ``doc_id, class_id`` (the smallest id of the class) for each row.
    A null text is a class of its own; equal empty texts are copies.  Rows that
    repeat an id with the same text share its class.  A row without an id
    counts as if a hash of its text were its id, so it never names a class in
    which a copy of it has one.
    """
    salts = np.random.default_rng(seed).integers(1, 2**63, SKETCHES, dtype=np.uint64)

    @F.pandas_udf("array<bigint>")
    def sketches(words: pd.Series) -> pd.Series:
        return pd.Series([order_sketches(w, salts) if len(w) else [] for w in words])

    @F.pandas_udf("boolean")
    def similar(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in pairs:
            yield pd.Series([near(a, b, least) for a, b in zip(left, right)], dtype=bool)

    known = docs.where("text is not null")
    texts = stored(known.select("doc_id", named_id().alias("id"), F.unhex(F.md5("text")).alias("copy"), sketches(word_ids(F.col("text"))).alias("sketches")))
    originals = stored(texts.groupBy("copy").agg(F.min(F.struct(F.col("doc_id").isNull(), "id", "sketches")).alias("x"))
                       .select("copy", F.col("x.id").alias("id"), F.col("x.sketches").alias("sketches")))
    sketched = originals.select("id", F.posexplode("sketches").alias("table", "sketch"))
    shared = sketched.groupBy("table", "sketch").agg(F.count("id").alias("n")).where("n > 1")
    members = stored(sketched.join(shared, ["table", "sketch"]))
    ties = members.groupBy("id").agg(F.sum("n").alias("ties"))
    hubs = (members.join(ties, "id").groupBy("table", "sketch")
            .agg(F.max(F.struct("ties", F.negative("id").alias("low"))).alias("hub"))
            .select("table", "sketch", F.negative("hub.low").alias("hub")))
    pairs = stored(members.join(hubs, ["table", "sketch"]).where("id <> hub").select("id", "hub").distinct())
    named = pairs.select("id").union(pairs.select("hub")).distinct()
    # Texts are shuffled by id at every size; broadcasting few ids would only change the plan as they grow.
    words = stored(known.select(named_id().alias("id"), "text").join(named.hint("merge"), "id").dropDuplicates(["id"])
                   .select("id", word_ids(F.col("text")).alias("words")))
    links = (pairs.join(words, "id").withColumnRenamed("words", "left")
             .join(words.select(F.col("id").alias("hub"), F.col("words").alias("right")), "hub")
             .where(similar("left", "right"))
             .select(F.col("id").alias("a"), F.col("hub").alias("b")))
    joined = components(links).select(F.col("node").alias("id"), F.col("component"))
    first = stored(originals.join(joined, "id", "left").select("copy", "id", F.coalesce("component", "id").alias("class_id"), "sketches"))
    further = components(further_links(members.select("id", "table", "sketch"), first, words, least))
    classes = (first.join(further.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select("copy", F.coalesce("component", "class_id").alias("class_id")))
    return (texts.select("doc_id", "copy").join(classes, "copy").select("doc_id", "class_id")
            .unionByName(docs.where("text is null").select("doc_id", named_id().alias("class_id"))))


def one_of_each(docs: DataFrame, least: float = 0.8, seed: int = 0) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id, and one row of it."""
    classes = duplicate_classes(docs.select(named_id().alias("doc_id"), "text"), least, seed)
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    rows = docs.select(F.struct("*").alias("doc"), named_id().alias("key"))
    return rows.join(kept.hint("merge"), F.col("key") == F.col("kept_id"), "left_semi").dropDuplicates(["key"]).select("doc.*")
