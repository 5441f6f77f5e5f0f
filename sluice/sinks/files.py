"""Writing results as Parquet tables, optionally split by a label column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``; ``partition_by`` columns become
    folders (``route=high/``), so each label is its own output.

    With ``overwrite`` and partition columns, only the partitions present in
    ``df`` are replaced, so re-running one day's job leaves other days alone.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
