"""Reports for analysts over the stored history and marts: zone traffic, zone periods and mart drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import to_date_value, use_utc
from tripyard.operators import drift, flows
from tripyard.operators.marts import in_range
from tripyard.plans import history
from tripyard.schemas import HOURLY_MART_KEY, HOURLY_MART_SCHEMA, ZONE_MART_KEY, ZONE_MART_SCHEMA
from tripyard.sources.marts import read_mart_range
from tripyard.sources.tables import table_path
from tripyard.sources.zones import read_zone_lookup


def zone_flows(
    spark: SparkSession, data_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Trips, share, mean fare and mean duration of every pair of pickup and dropoff zones."""
    lo = to_date_value(start) if start is not None else None
    hi = to_date_value(end) if end is not None else None
    return flows.zone_flows(in_range(history.clean_history(spark, data_dir), "pickup_date", lo, hi))


def zone_period_report(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str | None = history.DEFAULT_RANGE[0],
    end: dt.date | str | None = history.DEFAULT_RANGE[1],
) -> DataFrame:
    """Trips, revenue and busiest hour of every pickup zone, with its name, over a date range."""
    use_utc(spark)
    zone = read_mart_range(spark, table_path(data_dir, "dm_daily_zone_stats"), ZONE_MART_SCHEMA, start, end)
    hourly = read_mart_range(spark, table_path(data_dir, "dm_hourly_patterns"), HOURLY_MART_SCHEMA, start, end)
    return flows.zone_periods(zone, hourly, read_zone_lookup(spark, table_path(data_dir, "taxi_zones")))


def mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which a stored mart disagrees with the marts that the clean-trip history gives now."""
    zone = drift.compare(
        history.zone_mart(spark, data_dir), history.daily_zone_stats(spark, data_dir), ZONE_MART_KEY
    )
    hourly = drift.compare(
        history.hourly_mart(spark, data_dir), history.hourly_patterns(spark, data_dir), HOURLY_MART_KEY
    )
    no_hour = F.lit(None).cast("long")
    found = ["drift", "stored_trips", "fresh_trips"]
    return zone.select(
        F.lit("zone").alias("mart"), "stat_date", "zone_id", no_hour.alias("hour_of_day"), no_hour.alias("day_of_week"), *found
    ).unionByName(
        hourly.select(
            F.lit("hourly").alias("mart"),
            "stat_date",
            F.col("pickup_location_id").alias("zone_id"),
            "hour_of_day",
            "day_of_week",
            *found,
        )
    )


# What the reports return, as SQL over the delivered tables; the tests compare them with it.
ZONE_FLOWS_SQL = """
SELECT pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS trip_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS share_pct,
       avg(fare_amount) AS avg_fare,
       avg(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0)) AS avg_trip_duration_minutes
FROM clean_trips
WHERE dropoff_location_id IS NOT NULL
GROUP BY 1, 2
"""

ZONE_PERIOD_REPORT_SQL = """
WITH hours AS (
  SELECT pickup_location_id AS zone_id, hour_of_day,
         row_number() OVER (PARTITION BY pickup_location_id ORDER BY sum(trip_count) DESC, hour_of_day) AS place
  FROM dm_hourly_patterns
  WHERE stat_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
  GROUP BY 1, 2
), days AS (
  SELECT zone_id, CAST(count(*) AS BIGINT) AS days, CAST(sum(trip_count) AS BIGINT) AS trip_count,
         sum(total_revenue) AS total_revenue
  FROM dm_daily_zone_stats
  WHERE stat_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
  GROUP BY 1
)
SELECT d.zone_id, z.borough, z.zone_name, d.days, d.trip_count, d.total_revenue, h.hour_of_day AS busiest_hour
FROM days d
LEFT JOIN taxi_zones z ON z.zone_id = d.zone_id
LEFT JOIN hours h ON h.zone_id = d.zone_id AND h.place = 1
"""
