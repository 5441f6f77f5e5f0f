"""Dealing documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import running_total, slices, stored


def interleave(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Put every document into one of ``shards`` shards, proportionally to its source.

    The rows of each source are shuffled by a seeded hash and ranked; rank by
    source size is a fraction between 0 and 1.  All rows sorted by that
    fraction are cut into equal runs, so each shard holds the same share of
    each source (to within a row) and row counts differ by one at most.

    Returns ``doc_id, size`` (UTF-8 bytes and one), ``text_crc32, shard, slot``
    for each row; ``slot`` numbers a shard's rows from 0.  A null text counts
    as empty, a null source as a source of its own, and repeated rows are
    placed one by one.  An empty table gives an empty result.
    """
    n = slices(docs)
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("source "), "source"), F.lit("none")).alias("stratum"), F.lit(1).alias("one"))
        .withColumn("mixed", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
        .withColumn("slice", F.pmod("mixed", F.lit(n))))
    ranked = running_total(rows, "stratum", "slice", ["mixed", "doc_id", "text_crc32", "size"], "one")
    # Each source starts at its own point between two ranks; else all sources of one row would tie.
    start = (F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    part = stored(ranked.select("doc_id", "size", "text_crc32", "one", "stratum", "mixed",
                                ((F.col("before") + start) / F.col("total")).alias("fraction"))
                  .withColumn("slice", F.floor(F.col("fraction") * n)).withColumn("all", F.lit(0)))
    placed = running_total(part, "all", "slice", ["fraction", "stratum", "mixed", "doc_id", "text_crc32", "size"], "one")
    return (placed.withColumn("shard", F.expr(f"cast(before * {shards} div total as int)"))
            .select("doc_id", "size", "text_crc32", "shard",
                    F.expr(f"before - (shard * total + {shards - 1}) div {shards}").alias("slot")))
