"""Removal of lines that many sites repeat: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import stored

# Three standard errors of a HyperLogLog estimate with 2**LG_K registers.
LG_K = 12
MARGIN = 3 * 1.04 / 2 ** (LG_K / 2)
#: Bytes from which a line is long: sites do not write such a line twice by chance.
LONG = 48


def _lines(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: its document, site, position and hash."""
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                        F.coalesce(F.concat(F.lit("site "), "source"), F.lit("none")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\r")))
            .where("line <> ''")
            .withColumn("long", F.octet_length("line") >= LONG)
            .withColumn("line", F.xxhash64("line")))


def boilerplate_lines(docs: DataFrame, min_sites: int = 10, min_sites_long: int = 3) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` distinct sites, or ``min_sites_long`` for long lines.

    A HyperLogLog sketch per line, merged by the aggregation, estimates how
    many sites carry it.  Lines whose estimate lies within the sketch's error
    of the threshold are counted exactly.  ``first`` is the line's first place
    in the collection, by document id and position.
    """
    lines = _lines(docs)
    least = F.when(F.col("long"), min_sites_long).otherwise(min_sites)
    spread = stored(lines.groupBy("line")
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_K)).alias("sites"),
                         F.min(F.struct("doc_id", "row", "pos")).alias("first"), F.max("long").alias("long"))
                    .where(F.col("sites") >= least * (1 - MARGIN) - 0.5))
    unsure = F.col("sites") <= least * (1 + MARGIN) + 0.5
    exact = (lines.join(spread.where(unsure).select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.max("long").alias("long"))
             .groupBy("line").agg(F.count("long").alias("exact"), F.max("long").alias("long"))
             .where(F.col("exact") >= least).drop("long"))
    return spread.join(exact, "line", "left").where(~unsure | F.col("exact").isNotNull()).select("line", "first")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, min_sites_long: int = 3) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites repeat.

    Short lines can be alike by chance.  Lines of ``LONG`` bytes or more are
    not, so they go from ``min_sites_long`` sites up.

    A line is what stands between line feeds, compared without blanks around
    it; blank lines stay.  The first copy of each such line in the collection
    stays too, so nothing is lost altogether.  ``source`` names the site; null
    counts as one site.

    Returns every row with all its columns, ``text`` shortened, and
    ``lines_removed`` (0 where nothing was removed; a column of that name is
    replaced).  A null text stays null and an emptied one becomes ``""``.
    Repeated rows are treated alike.  An empty table gives an empty result.
    """
    here = F.struct("doc_id", "row", "pos")
    # Joined from storage, so that a very common line can be split over many tasks.
    removed = (_lines(docs).join(stored(boilerplate_lines(docs, min_sites, min_sites_long)).hint("merge"), "line")
               .where(~F.col("first").eqNullSafe(here))
               .groupBy("doc_id", "row").agg(F.sort_array(F.collect_set("pos")).alias("at"))
               # One byte per line up to the last removed one: 1 removes it.
               .select(F.col("doc_id").alias("id"), "row", F.size("at").alias("n"), F.expr(
                   "encode(array_join(transform(at, (p, i) -> "
                   "concat(repeat('0', p - if(i = 0, -1, at[i - 1]) - 1), '1')), ''), 'UTF-8')").alias("mask")))
    rows = docs.drop("lines_removed").select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    kept = F.expr("array_join(filter(split(doc.text, '\n'), (x, i) -> substring(mask, i + 1, 1) <> X'31'), '\n')")
    text = F.when(F.col("mask").isNull(), F.col("doc.text")).otherwise(kept)
    others = [F.col(f"doc.`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "lines_removed"]
    return (rows.join(removed, (rows["row"] == removed["row"]) & rows["doc.doc_id"].eqNullSafe(removed["id"]), "left")
            .select(*others, F.coalesce("n", F.lit(0)).alias("lines_removed")))
