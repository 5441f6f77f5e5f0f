"""Word counts over text lines, in batch, by arrival-time window and running.

Tokens are the pieces of a line split at single spaces with the classic Java
rules (see :func:`sluice.functions.text.split_keep_leading`); words are exact
strings, with no case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import split_keep_leading
from sluice.operators.scan import Running, running_over


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_keep_leading(F.col(value))).alias("pos", "word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, cnt`` over all lines; combined per task before the shuffle, so
    frequent words cost one partial row per task."""
    words = lines.select(F.explode(split_keep_leading(F.col(value))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_running(lines: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """``line_id, pos, word, cnt``: each token with its word's count so far,
    in order of ``(line_id, pos)``."""
    toks = tokens(lines)
    res = running_over(toks, ["word"], ["line_id", "pos"], F.col("line_id"),
                       [Running("cnt", "sum", F.lit(1).cast("long"))], rows_per_bucket)
    return res.select("line_id", "pos", "word", "cnt")
