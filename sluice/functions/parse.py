"""Parsing of raw reading lines such as ``sensor_1,1777852801,17``.

A line is split at commas when it holds one, otherwise at single spaces.  It
is valid when it has at least three fields, the first is non-empty after
trimming blanks, and the second and third are whole numbers (optional sign,
digits only, blanks around them allowed) within BIGINT and INT range.  Fields
after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+\z"


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def parsed_reading(value: Column | str) -> Column:
    """A struct ``(sensor_id, ts, vc)`` for a valid line, null for any other."""
    col = F.col(value) if isinstance(value, str) else value
    parts = F.when(F.instr(col, ",") > 0, F.split(col, ",", -1)).otherwise(F.split(col, " ", -1))
    sid, ts_s, vc_s = _field(parts, 0), _field(parts, 1), _field(parts, 2)
    ts = F.when(ts_s.rlike(_WHOLE), ts_s.try_cast("bigint"))
    vc = F.when(vc_s.rlike(_WHOLE), vc_s.try_cast("int"))
    ok = (F.size(parts) >= 3) & (F.length(sid) > 0) & ts.isNotNull() & vc.isNotNull()
    return F.when(ok, F.struct(sid.alias("sensor_id"), ts.alias("ts"), vc.alias("vc")))
