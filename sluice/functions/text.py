"""Text splitting with the classic Java ``String.split`` rules.

Those rules differ from Spark's ``split``: leading and inner empty pieces are
kept, trailing empty pieces are dropped, the empty string gives one empty
piece and a string made only of separators gives no piece at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_leading(text: Column | str, sep: str = " ") -> Column:
    """Split ``text`` at every occurrence of the character ``sep``.

    Returns an array column; a null input gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    pattern = re.escape(sep)
    stripped = F.rtrim(col, F.lit(sep))
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )
