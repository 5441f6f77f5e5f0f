"""Plain text files, one row per line, in batch or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the UTF-8 files at ``path``: ``value``, the line
    without its ``\\n`` terminator.  Other characters, ``\\r`` included, stay
    in the line; big files are split across tasks at line boundaries."""
    return spark.read.option("lineSep", "\n").text(path)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that appear in ``folder``, as an unbounded stream.

    The file source remembers which files it has read in the query's
    checkpoint, so a restarted query reads each file exactly once.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
