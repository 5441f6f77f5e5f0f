"""Functions registered for use from SQL text.

Both are SQL-bodied functions: Catalyst inlines them into the calling query,
so they run in generated JVM code with no Python round trip per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name under which the code-point length function is registered.
LENGTH_FUNCTION = "char_len"
# Name under which the underscore-splitting table function is registered.
SPLIT_FUNCTION = "split_pieces"


def register_length(spark: SparkSession, name: str = LENGTH_FUNCTION) -> str:
    """Register ``name(s STRING) -> INT``: Unicode code points of ``s``
    (an emoji counts one); null gives null."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return name


def register_split(spark: SparkSession, name: str = SPLIT_FUNCTION, sep: str = "_") -> str:
    """Register the table function ``name(s STRING) -> TABLE(pos INT, word STRING)``.

    It splits ``s`` at every ``sep`` with the classic Java rules: leading and
    inner empty pieces are kept, trailing ones dropped, ``''`` gives one empty
    piece and a string of separators gives none.  Call it laterally, as in
    ``FROM t, LATERAL name(t.col)``.
    """
    if len(sep) != 1 or sep in "\\'":
        raise ValueError("sep must be one plain character")
    esc = "\\\\" + sep if not sep.isalnum() else sep
    trimmed = f"trim(TRAILING '{sep}' FROM s)"
    body = (f"CASE WHEN s = '' THEN array('') WHEN {trimmed} = '' THEN array() "
            f"ELSE split({trimmed}, '{esc}', -1) END")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS TABLE (pos INT, word STRING) "
        f"RETURN SELECT pos, col AS word FROM (SELECT posexplode({body}))"
    )
    return name
