"""One trip event as one JSON object, in the fixed field order with explicit NULLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.times import iso_text
from tripyard.schemas import EVENT_JSON_FIELDS

_TIME_FIELDS = {"pickup_datetime", "dropoff_datetime", "ingestion_timestamp"}


def event_json(prefix: str = "") -> Column:
    """JSON text of the canonical columns; times as zone-less ISO text, the date as YYYY-MM-DD."""
    parts = []
    for name in EVENT_JSON_FIELDS:
        c = F.col(prefix + name)
        if name in _TIME_FIELDS:
            c = iso_text(c)
        elif name == "pickup_date":
            c = F.date_format(c, "yyyy-MM-dd")
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
