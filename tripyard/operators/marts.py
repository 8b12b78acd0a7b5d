"""Daily marts aggregated from clean trips: statistics per pickup zone and hourly patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import as_of_column
from tripyard.schemas import HOURLY_MART_COLUMNS, ZONE_MART_COLUMNS

# Whole elapsed minutes of a trip, cut toward zero.
TRIP_MINUTES = "timestampdiff(MINUTE, pickup_datetime, dropoff_datetime)"


def in_range(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows with ``start <= column <= end``; an absent end leaves that side open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def hourly_sums(
    clean: DataFrame, start: dt.date | None = None, end: dt.date | None = None, by: list[str] | None = None
) -> DataFrame:
    """Counts and sums per pickup day, hour, weekday, zone and whether the trip has a dropoff, and per
    value of the columns named in ``by``.

    Both marts follow from these few rows, so a build reads the trips once. Every repeated row
    counts as a trip. One hash aggregate with map-side partials, so a hot zone is combined before
    the shuffle.
    """
    totals = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
    return (
        in_range(clean, "pickup_date", start, end)
        .groupBy(
            F.col("pickup_date").alias("stat_date"),
            F.hour("pickup_datetime").cast("long").alias("hour_of_day"),
            F.dayofweek("pickup_datetime").cast("long").alias("day_of_week"),
            F.col("pickup_location_id"),
            F.col("dropoff_datetime").isNotNull().alias("has_dropoff"),
            *(by or []),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            *[F.sum(c).alias(c) for c in totals],
            F.count("fare_amount").alias("fares"),
            F.count("trip_distance").alias("distances"),
            F.sum(F.expr(TRIP_MINUTES)).alias("minutes"),
        )
    )


def zone_stats_of(sums: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The daily zone mart from ``hourly_sums``."""
    stats = sums.groupBy("stat_date", F.col("pickup_location_id").alias("zone_id")).agg(
        F.sum("trips").alias("trip_count"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tip"),
        F.sum("total_amount").alias("total_revenue"),
        F.try_divide(F.sum("fare_amount"), F.sum("fares")).alias("avg_fare"),
        F.try_divide(F.sum("trip_distance"), F.sum("distances")).alias("avg_distance"),
    )
    return stats.select(
        "*",
        (F.try_divide(F.col("total_tip"), F.col("total_fare")) * F.lit(100.0)).alias("avg_tip_pct"),
        as_of_column(as_of).alias("updated_at"),
    ).select(*ZONE_MART_COLUMNS)


def hourly_patterns_of(sums: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The hourly mart from ``hourly_sums``."""
    return sums.where("has_dropoff").select(
        "stat_date",
        "hour_of_day",
        "day_of_week",
        "pickup_location_id",
        F.col("trips").alias("trip_count"),
        F.try_divide("fare_amount", "fares").alias("avg_fare"),
        F.try_divide("minutes", "trips").alias("avg_trip_duration_minutes"),
        as_of_column(as_of).alias("updated_at"),
    ).select(*HOURLY_MART_COLUMNS)


def daily_zone_stats(
    clean: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Per pickup day and zone: trip count, sums, means and the tip percentage, which is a ratio
    of sums and NULL when the fare sum is NULL or 0."""
    return zone_stats_of(hourly_sums(clean, start, end), as_of)


def hourly_patterns(
    clean: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Per pickup day, UTC hour, weekday (1 Sunday to 7 Saturday) and pickup zone, over trips
    with a dropoff: trip count, mean fare and mean of whole elapsed minutes (each truncated
    toward zero before averaging)."""
    return hourly_patterns_of(hourly_sums(clean, start, end), as_of)
