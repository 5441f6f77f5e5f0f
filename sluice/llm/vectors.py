"""Reading vectors from columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    return F.coalesce(F.expr(f"forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                             f" and exists({column}, x -> x <> 0)"), F.lit(False))


def one_each(vectors: DataFrame, *columns: str | Column) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of one row for each id: the one with the smallest vector.  Rows without an id or a direction go."""
    row = F.min(F.struct("embedding", *columns)).alias("row")
    return vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(row).select("vec_id", "row.*")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls as a matrix of doubles, one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
