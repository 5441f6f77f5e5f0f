"""UTC date and hour of epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(col / 86400).cast("int"))


def utc_hour(seconds: Column | str) -> Column:
    """UTC hour of day (0 to 23) of epoch seconds, whatever the session time zone."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.pmod(F.floor(col / 3600), F.lit(24)).cast("int")
