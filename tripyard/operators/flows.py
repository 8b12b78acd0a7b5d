"""Zone reports: traffic between pairs of zones, and each zone's totals over a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.marts import TRIP_MINUTES


def zone_flows(clean: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone: trips, their percentage of the pickup zone's trips, mean fare
    and mean whole minutes. Trips without a dropoff zone are left out, repeated rows count.

    Trips are combined before the shuffle; the window for the shares sees one row per pair of zones.
    """
    pairs = (
        clean.where(F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg(F.expr(TRIP_MINUTES)).alias("avg_trip_duration_minutes"),
        )
    )
    of_zone = F.sum("trip_count").over(Window.partitionBy("pickup_location_id"))
    return pairs.select(
        "pickup_location_id",
        "dropoff_location_id",
        "trip_count",
        (F.lit(100.0) * F.col("trip_count") / of_zone).alias("share_pct"),
        "avg_fare",
        "avg_trip_duration_minutes",
    )


def zone_periods(zone_mart: DataFrame, hourly_mart: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone of ``zone_mart``: its names, days, trips, revenue, and the hour of day with the most
    trips in ``hourly_mart`` (the lower hour on a tie, NULL without rows there)."""
    totals = zone_mart.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    busiest = (
        hourly_mart.groupBy(F.col("pickup_location_id").alias("zone_id"), "hour_of_day")
        .agg(F.sum("trip_count").alias("trips"))
        .groupBy("zone_id")
        .agg(F.max_by("hour_of_day", F.struct("trips", -F.col("hour_of_day"))).alias("busiest_hour"))
    )
    return (
        totals.join(busiest, "zone_id", "left")
        .join(zones.select("zone_id", "borough", "zone_name"), "zone_id", "left")
        .select("zone_id", "borough", "zone_name", "days", "trip_count", "total_revenue", "busiest_hour")
    )
