"""Table-level jobs over the stored clean-trip history and the delivered marts: mart
aggregates, date series, readiness, date-scoped reads, serving queries and quality checks.

Reads of the clean-trip table name a date range whenever the job has one, so only those
partitions (or row groups) are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.dates import date_series as day_series
from tripyard.functions.dates import date_series_over
from tripyard.functions.times import to_date_value, use_utc
from tripyard.operators import marts, quality, serving
from tripyard.schemas import HOURLY_MART_SCHEMA, ZONE_MART_SCHEMA
from tripyard.sources.clean_table import read_clean_range
from tripyard.sources.marts import read_mart
from tripyard.sources.tables import table_path
from tripyard.sources.zones import read_zone_lookup

DEFAULT_RANGE = (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
DEFAULT_RUN_DATE = dt.date(2023, 12, 15)
DEFAULT_QUALITY_DATE = dt.date(2023, 12, 10)
DEFAULT_SCAN_RANGE = (dt.date(2023, 12, 10), dt.date(2023, 12, 12))
DEFAULT_ZONE = 161


def _dates(start, end, default=DEFAULT_RANGE) -> tuple[dt.date, dt.date]:
    lo = to_date_value(start) if start is not None else default[0]
    hi = to_date_value(end) if end is not None else default[1]
    return lo, hi


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, "clean_trips"))


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_mart(spark, table_path(data_dir, "dm_daily_zone_stats"), ZONE_MART_SCHEMA)


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_mart(spark, table_path(data_dir, "dm_hourly_patterns"), HOURLY_MART_SCHEMA)


def daily_zone_stats(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Daily statistics per pickup zone over all stored days (or ``start`` to ``end``)."""
    lo = to_date_value(start) if start is not None else None
    hi = to_date_value(end) if end is not None else None
    return marts.daily_zone_stats(clean_history(spark, data_dir), lo, hi, as_of)


def hourly_patterns(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Hourly patterns per day, hour, weekday and pickup zone over trips with a dropoff."""
    lo = to_date_value(start) if start is not None else None
    hi = to_date_value(end) if end is not None else None
    return marts.hourly_patterns(clean_history(spark, data_dir), lo, hi, as_of)


def date_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every day from start to end; absent ends default to the stored history's span."""
    lo = to_date_value(start) if start is not None else None
    hi = to_date_value(end) if end is not None else None
    if lo is not None and hi is not None:
        use_utc(spark)
        return day_series(spark, lo, hi)
    return date_series_over(clean_history(spark, data_dir), "pickup_date", lo, hi)


def readiness(spark: SparkSession, clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day of the range: whether the clean table holds rows that day, and how many."""
    counts = (
        clean.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("pickup_date").alias("stat_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        day_series(spark, start, end)
        .join(counts, "stat_date", "left")
        .select(
            "stat_date",
            (F.coalesce(F.col("row_count"), F.lit(0)) > 0).alias("is_ready"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
    )


def partition_readiness(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Readiness of each day of the range (default December 2023)."""
    lo, hi = _dates(start, end)
    return readiness(spark, clean_history(spark, data_dir), lo, hi)


def date_scoped_scan(spark: SparkSession, data_dir: str, start=DEFAULT_SCAN_RANGE[0], end=DEFAULT_SCAN_RANGE[1]) -> DataFrame:
    """Clean trips of the required date range only."""
    use_utc(spark)
    return read_clean_range(spark, table_path(data_dir, "clean_trips"), start, end)


def borough_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone mart rolled up to boroughs per day through the zone lookup."""
    lookup = read_zone_lookup(spark, table_path(data_dir, "taxi_zones")).select(
        "zone_id",
        F.lower(F.regexp_replace("borough", r"^\s+|\s+$", "")).alias("borough"),
    )
    joined = zone_mart(spark, data_dir).join(lookup, "zone_id", "left")
    return joined.groupBy("stat_date", "borough").agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum("trip_count").cast("long").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_fare").alias("total_fare"),
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide totals per day from the zone mart."""
    return serving.daily_totals(zone_mart(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean zone fare per day and hour from the hourly mart."""
    return serving.hourly_profile(hourly_mart(spark, data_dir))


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile of every pickup zone per day."""
    return serving.zone_hourly_profile(hourly_mart(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str, k: int = serving.TOP_ZONES) -> DataFrame:
    """The ``k`` busiest zones of every day in the zone mart."""
    return serving.top_zones(zone_mart(spark, data_dir), k)


def zone_stats_endpoint(spark: SparkSession, data_dir: str, zone_id: int = DEFAULT_ZONE, stat_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The zone lookup request."""
    serving.check_zone(zone_id)
    return serving.zone_stats_request(zone_mart(spark, data_dir), zone_id, to_date_value(stat_date))


def daily_stats_endpoint(spark: SparkSession, data_dir: str, stat_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The daily summary request."""
    return serving.daily_stats_request(zone_mart(spark, data_dir), to_date_value(stat_date))


def hourly_patterns_endpoint(spark: SparkSession, data_dir: str, stat_date=DEFAULT_RUN_DATE, zone_id: int | None = None) -> DataFrame:
    """The hourly pattern request, for all zones or one."""
    serving.check_zone(zone_id)
    return serving.hourly_patterns_request(hourly_mart(spark, data_dir), to_date_value(stat_date), zone_id)


def _quality_inputs(spark: SparkSession, data_dir: str, start, end):
    lo, hi = _dates(start, end)
    use_utc(spark)
    clean = read_clean_range(spark, table_path(data_dir, "clean_trips"), lo, hi)
    days = day_series(spark, lo, hi)
    return lo, hi, clean, days


def quality_row_counts(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per day: rows in the clean table and both marts."""
    lo, hi, clean, days = _quality_inputs(spark, data_dir, start, end)
    zm = zone_mart(spark, data_dir).where(F.col("stat_date").between(F.lit(lo), F.lit(hi)))
    hm = hourly_mart(spark, data_dir).where(F.col("stat_date").between(F.lit(lo), F.lit(hi)))
    return quality.row_counts(days, clean, zm, hm)


def quality_null_rates(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per day: NULL percentages of pickup zone, fare, total and distance."""
    _, _, clean, days = _quality_inputs(spark, data_dir, start, end)
    return quality.null_rates(quality.day_metrics(days, clean))


def quality_anomalies(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per day: negative and extreme values and the means."""
    _, _, clean, days = _quality_inputs(spark, data_dir, start, end)
    return quality.anomalies(quality.day_metrics(days, clean))


def quality_gate(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per day: pass, warn or fail with the failing and warning checks."""
    _, _, clean, days = _quality_inputs(spark, data_dir, start, end)
    return quality.gate(quality.day_metrics(days, clean)).select("stat_date", "status", "failures", "warnings")


def quality_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per day: the plain-text quality report and its status."""
    lo, hi, clean, days = _quality_inputs(spark, data_dir, start, end)
    zm = zone_mart(spark, data_dir).where(F.col("stat_date").between(F.lit(lo), F.lit(hi)))
    hm = hourly_mart(spark, data_dir).where(F.col("stat_date").between(F.lit(lo), F.lit(hi)))
    return quality.report(quality.day_metrics(days, clean), zm, hm).select("stat_date", "status", "report")


# Expected-result SQL of the queries above whose results plain SQL can state, over the delivered
# tables registered under their own names; the tests compare the DataFrame jobs with it.
DAILY_ZONE_STATS_SQL = """
SELECT pickup_date AS stat_date, pickup_location_id AS zone_id,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       sum(trip_distance) AS total_distance, sum(fare_amount) AS total_fare,
       sum(tip_amount) AS total_tip, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       sum(tip_amount) / nullif(sum(fare_amount), 0) * 100 AS avg_tip_pct,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS updated_at
FROM clean_trips
GROUP BY 1, 2
"""

HOURLY_PATTERNS_SQL = """
SELECT pickup_date AS stat_date,
       CAST(hour(pickup_datetime AT TIME ZONE 'UTC') AS BIGINT) AS hour_of_day,
       CAST(dayofweek(pickup_datetime AT TIME ZONE 'UTC') + 1 AS BIGINT) AS day_of_week,
       pickup_location_id,
       CAST(count(*) AS BIGINT) AS trip_count,
       avg(fare_amount) AS avg_fare,
       avg(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0)) AS avg_trip_duration_minutes,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS updated_at
FROM clean_trips
WHERE dropoff_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DAILY_TOTALS_SQL = """
SELECT stat_date, CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
       CAST(sum(total_passengers) AS BIGINT) AS total_passengers,
       avg(avg_fare) AS avg_fare, avg(avg_distance) AS avg_distance
FROM dm_daily_zone_stats
GROUP BY stat_date
"""

HOURLY_PROFILE_SQL = """
SELECT stat_date, hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count, avg(avg_fare) AS avg_fare
FROM dm_hourly_patterns
GROUP BY stat_date, hour_of_day
ORDER BY stat_date, hour_of_day
"""

ZONE_HOURLY_PROFILE_SQL = """
SELECT stat_date, pickup_location_id, hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count,
       avg(avg_fare) AS avg_fare
FROM dm_hourly_patterns
GROUP BY stat_date, pickup_location_id, hour_of_day
ORDER BY stat_date, pickup_location_id, hour_of_day
"""

TOP_ZONES_SQL = """
SELECT stat_date, rank, zone_id, trip_count, total_revenue FROM (
  SELECT stat_date, CAST(row_number() OVER (PARTITION BY stat_date ORDER BY trip_count DESC, zone_id) AS BIGINT) AS rank,
         zone_id, trip_count, total_revenue
  FROM dm_daily_zone_stats)
WHERE rank <= 10
"""

PARTITION_READINESS_SQL = """
SELECT CAST(d AS DATE) AS stat_date, coalesce(n, 0) > 0 AS is_ready, CAST(coalesce(n, 0) AS BIGINT) AS row_count
FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) AS s(d)
LEFT JOIN (SELECT pickup_date, count(*) AS n FROM clean_trips GROUP BY 1) c ON c.pickup_date = CAST(s.d AS DATE)
"""

DATE_SCOPED_SCAN_SQL = """
SELECT * FROM clean_trips WHERE pickup_date BETWEEN DATE '2023-12-10' AND DATE '2023-12-12'
"""

DATE_SERIES_SQL = """
SELECT CAST(d AS DATE) AS stat_date
FROM (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM clean_trips) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS s(d)
"""

QUALITY_ROW_COUNTS_SQL = """
SELECT CAST(s.d AS DATE) AS stat_date,
       CAST(coalesce(c.n, 0) AS BIGINT) AS clean_trips_count,
       CAST(coalesce(z.n, 0) AS BIGINT) AS zone_stats_count,
       CAST(coalesce(h.n, 0) AS BIGINT) AS hourly_patterns_count
FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) AS s(d)
LEFT JOIN (SELECT pickup_date AS k, count(*) AS n FROM clean_trips GROUP BY 1) c ON c.k = CAST(s.d AS DATE)
LEFT JOIN (SELECT stat_date AS k, count(*) AS n FROM dm_daily_zone_stats GROUP BY 1) z ON z.k = CAST(s.d AS DATE)
LEFT JOIN (SELECT stat_date AS k, count(*) AS n FROM dm_hourly_patterns GROUP BY 1) h ON h.k = CAST(s.d AS DATE)
"""

QUALITY_NULL_RATES_SQL = """
SELECT CAST(s.d AS DATE) AS stat_date, CAST(coalesce(m.total_rows, 0) AS BIGINT) AS total_rows,
       m.pickup_nulls * 100.0 / nullif(m.total_rows, 0) AS pickup_null_pct,
       m.fare_nulls * 100.0 / nullif(m.total_rows, 0) AS fare_null_pct,
       m.total_nulls * 100.0 / nullif(m.total_rows, 0) AS total_null_pct,
       m.distance_nulls * 100.0 / nullif(m.total_rows, 0) AS distance_null_pct
FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) AS s(d)
LEFT JOIN (
  SELECT pickup_date, count(*) AS total_rows,
         count_if(pickup_location_id IS NULL) AS pickup_nulls, count_if(fare_amount IS NULL) AS fare_nulls,
         count_if(total_amount IS NULL) AS total_nulls, count_if(trip_distance IS NULL) AS distance_nulls
  FROM clean_trips GROUP BY 1) m ON m.pickup_date = CAST(s.d AS DATE)
"""

QUALITY_ANOMALIES_SQL = """
SELECT CAST(s.d AS DATE) AS stat_date, CAST(coalesce(m.total_rows, 0) AS BIGINT) AS total_rows,
       CAST(coalesce(m.negative_fares, 0) AS BIGINT) AS negative_fares,
       CAST(coalesce(m.negative_distances, 0) AS BIGINT) AS negative_distances,
       CAST(coalesce(m.extreme_distances, 0) AS BIGINT) AS extreme_distances,
       CAST(coalesce(m.extreme_fares, 0) AS BIGINT) AS extreme_fares,
       coalesce(m.avg_fare, 0.0) AS avg_fare, coalesce(m.avg_distance, 0.0) AS avg_distance
FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) AS s(d)
LEFT JOIN (
  SELECT pickup_date, count(*) AS total_rows,
         count_if(fare_amount < 0) AS negative_fares, count_if(trip_distance < 0) AS negative_distances,
         count_if(trip_distance > 200) AS extreme_distances, count_if(fare_amount > 1000) AS extreme_fares,
         avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
  FROM clean_trips GROUP BY 1) m ON m.pickup_date = CAST(s.d AS DATE)
"""

BOROUGH_DAILY_TOTALS_SQL = """
SELECT m.stat_date, lower(trim(z.borough, ' ' || chr(9) || chr(10) || chr(13))) AS borough,
       CAST(count(*) AS BIGINT) AS zones, CAST(sum(m.trip_count) AS BIGINT) AS total_trips,
       sum(m.total_revenue) AS total_revenue, sum(m.total_fare) AS total_fare
FROM dm_daily_zone_stats m LEFT JOIN taxi_zones z ON z.zone_id = m.zone_id
GROUP BY 1, 2
"""

ZONE_STATS_ENDPOINT_SQL = """
SELECT stat_date AS date, zone_id, trip_count, total_passengers, total_distance, total_fare, total_tip,
       total_revenue, avg_fare, avg_distance, avg_tip_pct
FROM dm_daily_zone_stats WHERE zone_id = 161 AND stat_date = DATE '2023-12-15'
"""

QUALITY_GATE_SQL = """
WITH m AS (
  SELECT CAST(s.d AS DATE) AS stat_date, coalesce(t.total_rows, 0) AS total_rows,
         t.pickup_nulls * 100.0 / nullif(t.total_rows, 0) AS pickup_null_pct,
         t.fare_nulls * 100.0 / nullif(t.total_rows, 0) AS fare_null_pct,
         coalesce(t.negative_fares, 0) AS negative_fares, coalesce(t.negative_distances, 0) AS negative_distances
  FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) AS s(d)
  LEFT JOIN (
    SELECT pickup_date, count(*) AS total_rows, count_if(pickup_location_id IS NULL) AS pickup_nulls,
           count_if(fare_amount IS NULL) AS fare_nulls, count_if(fare_amount < 0) AS negative_fares,
           count_if(trip_distance < 0) AS negative_distances
    FROM clean_trips GROUP BY 1) t ON t.pickup_date = CAST(s.d AS DATE)
), g AS (
  SELECT stat_date,
         list_filter([CASE WHEN total_rows = 0 THEN 'no_clean_rows' END,
                      CASE WHEN pickup_null_pct > 0 THEN 'pickup_nulls' END,
                      CASE WHEN negative_fares > 0 THEN 'negative_fares' END,
                      CASE WHEN negative_distances > 0 THEN 'negative_distances' END], lambda x: x IS NOT NULL) AS failures,
         list_filter([CASE WHEN fare_null_pct > 10 THEN 'high_fare_null_rate' END], lambda x: x IS NOT NULL) AS warnings
  FROM m
)
SELECT stat_date,
       CASE WHEN len(failures) > 0 THEN 'fail' WHEN len(warnings) > 0 THEN 'warn' ELSE 'pass' END AS status,
       failures, warnings
FROM g
"""

QUALITY_REPORT_SQL = """
WITH g AS (""" + QUALITY_GATE_SQL + """),
a AS (""" + QUALITY_ANOMALIES_SQL + """),
n AS (""" + QUALITY_NULL_RATES_SQL + """),
c AS (""" + QUALITY_ROW_COUNTS_SQL + """),
t AS (
  SELECT g.stat_date, g.status, 'Data Quality Report for ' || strftime(g.stat_date, '%Y-%m-%d') AS title,
         c.clean_trips_count, c.zone_stats_count, c.hourly_patterns_count,
         n.pickup_null_pct, n.fare_null_pct, n.total_null_pct, n.distance_null_pct,
         a.negative_fares, a.negative_distances, a.extreme_distances, a.extreme_fares, a.avg_fare, a.avg_distance
  FROM g JOIN a USING (stat_date) JOIN n USING (stat_date) JOIN c USING (stat_date)
)
SELECT stat_date, status, concat_ws(chr(10),
  title, repeat('=', length(title)), '',
  'Row Counts:',
  '- clean_trips: ' || format('{:,}', clean_trips_count),
  '- zone_stats: ' || format('{:,}', zone_stats_count),
  '- hourly_patterns: ' || format('{:,}', hourly_patterns_count), '',
  'Null Rates:',
  '- pickup_location_id: ' || coalesce(printf('%.2f', pickup_null_pct) || '%', 'n/a'),
  '- fare_amount: ' || coalesce(printf('%.2f', fare_null_pct) || '%', 'n/a'),
  '- total_amount: ' || coalesce(printf('%.2f', total_null_pct) || '%', 'n/a'),
  '- trip_distance: ' || coalesce(printf('%.2f', distance_null_pct) || '%', 'n/a'), '',
  'Anomalies:',
  '- Negative fares: ' || negative_fares,
  '- Negative distances: ' || negative_distances,
  '- Extreme distances (>200mi): ' || extreme_distances,
  '- Extreme fares (>$1000): ' || extreme_fares, '',
  'Averages:',
  '- Average fare: $' || printf('%.2f', avg_fare),
  '- Average distance: ' || printf('%.2f', avg_distance) || ' miles', '',
  'Status: ' || CASE WHEN status = 'fail' THEN 'FAILED' ELSE 'PASSED' END) AS report
FROM t
"""

DAILY_STATS_ENDPOINT_SQL = """
WITH day AS (SELECT * FROM dm_daily_zone_stats WHERE stat_date = DATE '2023-12-15')
SELECT stat_date AS date, CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
       CAST(sum(total_passengers) AS BIGINT) AS total_passengers, avg(avg_fare) AS avg_fare,
       avg(avg_distance) AS avg_distance,
       list(struct_pack(zone_id := zone_id, trip_count := trip_count, total_revenue := total_revenue)
            ORDER BY trip_count DESC, zone_id)[1:10] AS top_zones
FROM day
GROUP BY stat_date
"""

HOURLY_PATTERNS_ENDPOINT_SQL = """
WITH hours AS (
  SELECT stat_date, hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count, avg(avg_fare) AS avg_fare
  FROM dm_hourly_patterns WHERE stat_date = DATE '2023-12-15'
  GROUP BY stat_date, hour_of_day
)
SELECT stat_date AS date, CAST(NULL AS BIGINT) AS zone_id,
       list(struct_pack(hour := hour_of_day, trip_count := trip_count, avg_fare := avg_fare) ORDER BY hour_of_day) AS patterns
FROM hours
GROUP BY stat_date
"""
