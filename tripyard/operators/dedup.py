"""Keep-one deduplication of trip events within tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.schemas import CLEAN_COLUMNS

DEFAULT_WINDOW_SECONDS = 86_400


def window_start(ts: Column, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> Column:
    """Start of the tumbling UTC window holding ``ts``, as epoch seconds."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    return secs - F.pmod(secs, F.lit(window_seconds))


def dedup_in_windows(events: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """One whole row per (trip_id, window); which duplicate survives is unspecified.

    Planned as a hash aggregate with a partial aggregate per task before the shuffle, so a
    heavily repeated trip id is collapsed map-side and never gathered in one task.
    """
    keyed = events.withColumn("_window", window_start(F.col("pickup_datetime"), window_seconds))
    return keyed.dropDuplicates(["trip_id", "_window"]).select(*CLEAN_COLUMNS)


def dedup_counts(valid: DataFrame) -> DataFrame:
    """Per pickup day: valid rows, distinct trips and the duplicates removed."""
    per_trip = valid.groupBy("pickup_date", "trip_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_trip.groupBy("pickup_date")
        .agg(F.sum("n").cast("long").alias("valid_rows"), F.count(F.lit(1)).alias("trips"))
        .select("pickup_date", "valid_rows", "trips", (F.col("valid_rows") - F.col("trips")).alias("duplicates"))
    )
