"""Exact event-time lateness for messages in arrival order.

A valid row is late when the end of its pickup window plus the allowed lateness is at or
before the greatest pickup time among rows that arrived earlier (arrival order is publish
time, then message id). The verdict needs no ordered pass over the rows: each window has one
cutoff, so it is enough to know, per window, the earliest arrival whose pickup reaches that
cutoff. That is a grouped minimum (combined map-side, so a hot day is fine), a suffix
minimum over one row per day, and a lookup of that small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW_SECONDS = 86_400
DEFAULT_LATENESS_SECONDS = 21_600
# Largest per-window lookup table brought to the driver and broadcast; beyond it, a join.
MAX_BROADCAST_WINDOWS = 100_000
MICROS = 1_000_000


def arrival_key() -> Column:
    """Arrival order: publish time, then the message id (numerically when it is a number)."""
    return F.struct(
        F.col("publish_time").alias("t"),
        F.col("message_id").try_cast("decimal(38,0)").alias("n"),
        F.col("message_id").alias("s"),
    )


def window_start_micros(ts: Column, window_seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(window_seconds * MICROS))


def with_lateness(
    rows: DataFrame,
    seen_before: dt.datetime | None = None,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """``rows`` (with ``pickup_datetime``, ``publish_time``, ``message_id``) plus ``late``.

    ``seen_before`` is the greatest pickup among rows that arrived before all of ``rows``
    (earlier micro-batches); NULL when none.
    """
    span = (window_seconds + lateness_seconds) * MICROS
    keyed = rows.withColumn("_arrival", arrival_key()).withColumn(
        "_window", window_start_micros(F.col("pickup_datetime"), window_seconds)
    )
    # a row reaches the cutoff of every window starting at or before `reach`
    pickup = F.unix_micros("pickup_datetime")
    reach = (pickup - F.lit(span)) - F.pmod(pickup - F.lit(span), F.lit(window_seconds * MICROS))
    reached = keyed.groupBy(reach.alias("_w")).agg(F.min("_arrival").alias("_first"))
    windows = keyed.select(F.col("_window").alias("_w")).distinct().select("_w", F.lit(None).alias("_first"))
    # suffix minimum over window starts: earliest arrival reaching this window's cutoff
    table = reached.unionByName(windows.select("_w", F.col("_first").cast(reached.schema["_first"].dataType)))
    table = table.groupBy("_w").agg(F.min("_first").alias("_first"))
    suffix = Window.orderBy(F.desc("_w")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cutoffs = table.select(F.col("_w").alias("_window"), F.min("_first").over(suffix).alias("_cutoff_arrival"))
    # one row per window day: collected only up to the limit, otherwise joined by shuffle
    small = cutoffs.limit(MAX_BROADCAST_WINDOWS + 1).collect()
    if len(small) <= MAX_BROADCAST_WINDOWS:
        lookup = cutoffs.sparkSession.createDataFrame(small, cutoffs.schema)
        joined = keyed.join(F.broadcast(lookup), "_window", "left")
    else:
        joined = keyed.join(cutoffs, "_window", "left")
    closed_before = F.lit(False)
    if seen_before is not None:
        seen_micros = int((seen_before.replace(tzinfo=seen_before.tzinfo or dt.timezone.utc)
                           - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
        closed_before = (F.col("_window") + F.lit(span)) <= F.lit(seen_micros)
    late = closed_before | F.coalesce(F.col("_cutoff_arrival") < F.col("_arrival"), F.lit(False))
    return joined.withColumn("late", late).drop("_cutoff_arrival")


def first_arrivals(rows: DataFrame, columns: list[str], window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """One row per (trip_id, window): the whole row of its first arrival. A grouped
    ``min_by`` with map-side partials, so a much-repeated trip is combined before the shuffle."""
    keyed = rows.withColumn("_arrival", arrival_key()) if "_arrival" not in rows.columns else rows
    keyed = keyed.withColumn("_wk", window_start_micros(F.col("pickup_datetime"), window_seconds))
    picked = keyed.groupBy("trip_id", "_wk").agg(F.min_by(F.struct(*columns), F.col("_arrival")).alias("_row"))
    return picked.select("_row.*")
