"""Read-side queries over the marts: daily totals, hourly profiles, top zones and the three
request shapes (zone lookup, daily summary, hourly patterns).

Request functions check their arguments before planning anything, and a miss is an empty
result rather than an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.schemas import MAX_ZONE_ID, MIN_ZONE_ID

TOP_ZONES = 10


def check_zone(zone_id: int | None) -> None:
    """Refuse a zone id outside 1 to 265 before any data is read."""
    if zone_id is None:
        return
    if isinstance(zone_id, bool) or not isinstance(zone_id, int):
        raise ValueError(f"zone_id must be an integer, got {zone_id!r}")
    if not MIN_ZONE_ID <= zone_id <= MAX_ZONE_ID:
        raise ValueError(f"zone_id must be between {MIN_ZONE_ID} and {MAX_ZONE_ID}, got {zone_id}")


def daily_totals(zone_mart: DataFrame) -> DataFrame:
    """Per day: summed trips, revenue and passengers, and unweighted means of the zone means."""
    return zone_mart.groupBy("stat_date").agg(
        F.sum("trip_count").cast("long").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_passengers").cast("long").alias("total_passengers"),
        F.avg("avg_fare").alias("avg_fare"),
        F.avg("avg_distance").alias("avg_distance"),
    )


def hourly_profile(hourly_mart: DataFrame) -> DataFrame:
    """Per day and hour present: summed trips and the unweighted mean of zone mean fares."""
    return (
        hourly_mart.groupBy("stat_date", "hour_of_day")
        .agg(F.sum("trip_count").cast("long").alias("trip_count"), F.avg("avg_fare").alias("avg_fare"))
        .orderBy("stat_date", "hour_of_day")
    )


def zone_hourly_profile(hourly_mart: DataFrame) -> DataFrame:
    """The hourly profile of every single pickup zone, per day."""
    return (
        hourly_mart.groupBy("stat_date", "pickup_location_id", "hour_of_day")
        .agg(F.sum("trip_count").cast("long").alias("trip_count"), F.avg("avg_fare").alias("avg_fare"))
        .orderBy("stat_date", "pickup_location_id", "hour_of_day")
    )


def top_zones(zone_mart: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """Per day, the ``k`` zones with most trips, ties to the lower zone id, with their revenue.

    A per-day window limited to ``k`` rows (planned as a group limit before the window), so
    each day keeps only ``k`` candidates per task.
    """
    order = Window.partitionBy("stat_date").orderBy(F.desc("trip_count"), F.asc("zone_id"))
    return (
        zone_mart.select("stat_date", "zone_id", "trip_count", "total_revenue")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
        .select("stat_date", "rank", "zone_id", "trip_count", "total_revenue")
    )


def zone_stats_request(zone_mart: DataFrame, zone_id: int, stat_date: dt.date) -> DataFrame:
    """One zone's row for one day, ``stat_date`` as ``date`` and without ``updated_at``."""
    check_zone(zone_id)
    return zone_mart.where((F.col("stat_date") == F.lit(stat_date)) & (F.col("zone_id") == zone_id)).select(
        F.col("stat_date").alias("date"),
        "zone_id",
        "trip_count",
        "total_passengers",
        "total_distance",
        "total_fare",
        "total_tip",
        "total_revenue",
        "avg_fare",
        "avg_distance",
        "avg_tip_pct",
    )


def daily_stats_request(zone_mart: DataFrame, stat_date: dt.date, k: int = TOP_ZONES) -> DataFrame:
    """One record for one day: city totals and the top zones nested in rank order; no row on a miss."""
    day = zone_mart.where(F.col("stat_date") == F.lit(stat_date))
    totals = daily_totals(day)
    ranked = (
        top_zones(day, k)
        .groupBy("stat_date")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", F.struct("zone_id", "trip_count", "total_revenue").alias("z")))
            ).alias("ranked")
        )
    )
    return totals.join(ranked, "stat_date", "left").select(
        F.col("stat_date").alias("date"),
        "total_trips",
        "total_revenue",
        "total_passengers",
        "avg_fare",
        "avg_distance",
        F.coalesce(F.transform("ranked", lambda r: r["z"]), F.array()).alias("top_zones"),
    )


def hourly_patterns_request(
    hourly_mart: DataFrame, stat_date: dt.date, zone_id: int | None = None
) -> DataFrame:
    """One record for one day (and optionally one zone) with the ordered hour list; no row on a miss."""
    check_zone(zone_id)
    day = hourly_mart.where(F.col("stat_date") == F.lit(stat_date))
    if zone_id is not None:
        day = day.where(F.col("pickup_location_id") == zone_id)
    hours = day.groupBy("stat_date", "hour_of_day").agg(
        F.sum("trip_count").cast("long").alias("trip_count"), F.avg("avg_fare").alias("avg_fare")
    )
    return hours.groupBy("stat_date").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("hour_of_day").alias("hour"), F.col("trip_count"), F.col("avg_fare")
                )
            )
        ).alias("patterns")
    ).select(
        F.col("stat_date").alias("date"),
        F.lit(zone_id).cast("long").alias("zone_id"),
        "patterns",
    )
