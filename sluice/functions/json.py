"""JSON payloads sent to the message, key-value and search sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reading_payload(sensor_id: str = "sensor_id", ts: str = "ts", vc: str = "vc") -> Column:
    """Compact JSON object ``{"id":..,"ts":..,"vc":..}``; a null member is left out."""
    return F.to_json(F.struct(F.col(sensor_id).alias("id"), F.col(ts).alias("ts"), F.col(vc).alias("vc")))
