"""Words that stand together more often than by chance, counted in stripes."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.frames import stored
from sluice.llm.spans import portions, words_of

BLANKS, PARTING = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Bytes of text whose words are counted together before the counts are sent on.
COUNTED = 8 << 20
#: A frequent prefix's counter is cut by a hash of the next word, into parts that each get about one in ``SHARE`` of all
#: words, and into ``PARTS`` at most.
SHARE, PARTS = 100_000, 4096
#: Parts in which the candidates of one language are ranked first.
RANKED = 1000
#: Slots in the filter of frequent phrases: of all others, about one in ``FILTER / phrases`` passes it and is counted in vain.
FILTER = 1 << 27
#: Slots of the filter that share one number.
SHARED = 32


def slot(lang: Column, phrase: Column) -> Column:
    """Slot of a phrase in the filter, from the checksums of its language and words."""
    checked = F.concat(F.array(lang), F.split(phrase, " "))
    return F.aggregate(checked, F.lit(0).cast("long"), lambda sum_, word: (sum_ * 31 + F.crc32(word.cast("binary"))) % FILTER)


def filter_of(phrases: DataFrame) -> np.ndarray:
    """The filter as bits, ``SHARED`` to a number; its size is fixed, however many phrases there are."""
    at = phrases.select(slot(F.col("lang"), F.col("phrase")).alias("slot"))
    bits = at.groupBy(F.expr(f"slot div {SHARED}").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(slot % {SHARED}))")).alias("bits")).toArrow()
    out = np.zeros(FILTER // SHARED, dtype=np.uint32)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out


def parts_of(phrases: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the phrases whose counters are cut, in order, and the number of parts of each.

    At most ``SHARE`` phrases of one length can be so frequent.
    """
    parts = F.least(F.ceil(F.col("n") * SHARE / words), F.lit(PARTS)).cast("long")
    cut = (phrases.where(F.col("phrase") != "").select(slot(F.col("lang"), F.col("phrase")).alias("slot"), parts.alias("parts")).where("parts > 1")
           .groupBy("slot").agg(F.max("parts").alias("parts")).orderBy("slot").toArrow())
    return cut["slot"].to_numpy(), cut["parts"].to_numpy()


def stripes(length: int, frequent: np.ndarray | None, cut: tuple[np.ndarray, np.ndarray] | None):
    """Function from documents to their counters of next words, one for each prefix of ``length - 1`` words.

    A phrase of ``length`` words is counted only if ``frequent`` may hold what
    is left without its last and without its first word, since it cannot be
    more frequent than these.  ``cut`` says into how many parts the counters of
    frequent prefixes go.  The empty prefix also counts all words, under the
    empty word.
    """
    def checksums(texts: pa.Array) -> np.ndarray:
        return np.array([*map(zlib.crc32, texts.cast(pa.large_binary()).to_pylist())], dtype=np.int64)

    def counters(langs: np.ndarray, names: pa.Array, texts: pa.Array) -> pa.Table | None:
        words = words_of(texts, BLANKS, PARTING)
        coded = words.array().dictionary_encode()
        ids, known, langs = coded.indices.to_numpy().astype(np.int64), coded.dictionary, langs[words.rows].astype(np.int64)
        sums, size = checksums(known), max(len(known), 1)
        # A phrase stands for its last word's place.
        last = np.arange(length - 1, len(ids))
        last = last[words.pieces[last] == words.pieces[last - length + 1]]
        if length > 1:
            at = checksums(names)[langs] % FILTER
            for back in range(length - 2, -1, -1):
                at = (at * 31 + np.roll(sums[ids], back)) % FILTER
            known_run = frequent[at // SHARED] >> (at % SHARED).astype(np.uint32) & 1 == 1
            last = last[known_run[last] & known_run[last - 1]]
        if not len(last):
            return None
        prefixes = langs[last]
        for back in range(length - 1, 0, -1):
            _, examples, prefixes = np.unique(prefixes * size + ids[last - back], return_index=True, return_inverse=True)
        if length == 1:
            examples = np.array([np.argmax(prefixes == lang) for lang in range(len(names))], dtype=np.int64)
            parts = np.full(len(names), PARTS)
        else:
            slots, parts = at[last[examples] - 1], np.ones(len(examples), dtype=np.int64)
            which = np.searchsorted(cut[0], slots)
            hit = np.flatnonzero(np.isin(slots, cut[0]))
            parts[hit] = cut[1][which[hit]]
        keys, n = np.unique((prefixes * PARTS + sums[ids[last]] % parts[prefixes]) * size + ids[last], return_counts=True)
        rest, nexts = np.divmod(keys, size)
        starts = np.flatnonzero(np.diff(rest, prepend=-1))
        prefix, part = np.divmod(rest[starts], PARTS)
        places, ends = last[examples[prefix]], pa.array(np.r_[starts, len(keys)], pa.int32())
        before = [known.take(pa.array(ids[places - back])) for back in range(length - 1, 0, -1)]
        empty = pa.array([""], pa.large_string()).take(pa.array(np.zeros(len(places), dtype=np.int64)))
        found = pa.table({"lang": names.take(pa.array(langs[places])), "part": part.astype(np.int32),
                          "prefix": pc.binary_join_element_wise(*before, pa.scalar(" ", pa.large_string())) if before else empty,
                          "next": pa.ListArray.from_arrays(ends, known.take(pa.array(nexts))), "n": pa.ListArray.from_arrays(ends, pa.array(n))})
        if length > 1:
            return found
        every = np.bincount(langs, minlength=len(names))
        blank = [""] * len(names)
        return pa.concat_tables([found, pa.table({"lang": names, "part": np.zeros(len(names), dtype=np.int32), "prefix": blank,
                                                  "next": [[""]] * len(names), "n": every[:, None].tolist()}).cast(found.schema)])

    def count(batches):
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for first, part in portions(batch["text"], COUNTED):
                found = counters(langs.indices.to_numpy()[first:first + len(part)], langs.dictionary, part)
                yield from found.to_batches(10_000) if found else []

    return count


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, length, n`` of all phrases of up to ``longest`` words that stand ``least`` times or more.

    One round for each length: every task counts next words in stripes, which
    are then merged element by element.  The row with the empty phrase holds
    the number of all words of its language.
    """
    found, frequent, cut = None, None, None
    for length in range(1, longest + 1):
        kind = "lang string, part int, prefix string, next array<string>, n array<long>"
        counted = docs.mapInArrow(stripes(length, frequent, cut), kind).repartition("lang", "prefix", "part")
        merged = (counted.select("lang", "prefix", "part", F.explode(F.arrays_zip("next", "n")).alias("x"))
                  .groupBy("lang", "prefix", "part", F.col("x.next").alias("next")).agg(F.sum("x.n").alias("n")))
        phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
        phrases = stored(merged.where((F.col("n") >= least) | (F.col("next") == ""))
                         .select("lang", phrase.alias("phrase"), F.lit(length).alias("length"), "n"))
        found = phrases if found is None else found.unionByName(phrases)
        if length < longest:
            words = found.where("phrase = ''").agg(F.sum("n")).first()[0] or 1
            frequent, cut = filter_of(phrases), parts_of(phrases, words)
    return found


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Texts are split at punctuation and line ends into pieces and those at
    blanks into words, with A-Z in lower case.  Phrases of two to ``longest``
    words that stand ``least`` times or more are candidates.  A phrase that
    stands ``a`` times is cut in two after each word; with ``l`` and ``r`` the
    frequencies of its parts the cut scores ``1000000 a a / (l r)``, rounded
    down, and the lowest counts, the first of equal ones.  A candidate goes if
    a longer one holds it and has ``covered`` percent of its frequency or more.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` the number of
    all words of the language, by score, then frequency, then phrase.  A null
    language is ``und``, a null text empty; repeated rows count each time.
    """
    phrases = frequent_phrases(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), longest, least)
    candidates = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    named = lambda part: phrases.where(f"length < {longest} and phrase <> ''").select("lang", F.col("phrase").alias(part), F.col("n").alias(part[0]))
    some = lambda first, count: F.array_join(F.slice("words", first, count), " ")
    cuts = (candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", some(F.lit(1), F.col("k")).alias("left"), some(F.col("k") + 1, F.size("words")).alias("right"))
            .join(named("left"), ["lang", "left"]).join(named("right"), ["lang", "right"]))
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    # A phrase inside a longer one is also inside one that is longer by a word and at least as frequent as that.
    inner = F.explode(F.array(some(F.lit(1), F.size("words") - 1), some(F.lit(2), F.size("words") - 1)))
    longer = candidates.where("length > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {covered} * a")
    # The best of each part of a language first, so that its last ranking is of bounded size.
    best = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED))
    ranked = kept.withColumn("rank", best(part)).where(F.col("rank") <= top).withColumn("rank", best()).where(F.col("rank") <= top)
    total = phrases.where("phrase = ''").select("lang", F.col("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
