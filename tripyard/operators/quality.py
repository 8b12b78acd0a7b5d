"""Daily data-quality checks of the clean-trip table and the marts, the gate and the report.

The fact-table metrics of all checks come from one scan and one aggregate per day; every day
of the requested range gets a row, also when it holds no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numbers import fixed_decimals, grouped_count

# Quality thresholds.
EXTREME_DISTANCE_MILES = 200
EXTREME_FARE = 1000
FARE_NULL_WARN_PCT = 10.0


def clean_day_metrics(clean: DataFrame) -> DataFrame:
    """Per pickup day: rows, NULL counts, anomaly counts and means, in one aggregate."""
    return clean.groupBy(F.col("pickup_date").alias("stat_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("pickup_location_id").isNull()).alias("pickup_nulls"),
        F.count_if(F.col("fare_amount").isNull()).alias("fare_nulls"),
        F.count_if(F.col("total_amount").isNull()).alias("total_nulls"),
        F.count_if(F.col("trip_distance").isNull()).alias("distance_nulls"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fares"),
        F.count_if(F.col("trip_distance") < 0).alias("negative_distances"),
        F.count_if(F.col("trip_distance") > EXTREME_DISTANCE_MILES).alias("extreme_distances"),
        F.count_if(F.col("fare_amount") > EXTREME_FARE).alias("extreme_fares"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def _pct(part: str) -> Column:
    return F.try_divide(F.col(part), F.col("total_rows")) * F.lit(100.0)


def day_metrics(days: DataFrame, clean: DataFrame) -> DataFrame:
    """Every day of ``days`` (column ``stat_date``) with the clean-table metrics; empty days get
    zero counts, NULL rates and zero means."""
    metrics = days.join(clean_day_metrics(clean), "stat_date", "left")
    counts = [
        "total_rows",
        "pickup_nulls",
        "fare_nulls",
        "total_nulls",
        "distance_nulls",
        "negative_fares",
        "negative_distances",
        "extreme_distances",
        "extreme_fares",
    ]
    return metrics.select(
        "stat_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.col("avg_fare"),
        F.col("avg_distance"),
    ).select(
        "*",
        _pct("pickup_nulls").alias("pickup_null_pct"),
        _pct("fare_nulls").alias("fare_null_pct"),
        _pct("total_nulls").alias("total_null_pct"),
        _pct("distance_nulls").alias("distance_null_pct"),
    )


def _per_day(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("stat_date")).agg(F.count(F.lit(1)).alias(name))


def _with_mart_counts(per_day: DataFrame, zone_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    joined = per_day.join(_per_day(zone_mart, "stat_date", "zone_rows"), "stat_date", "left").join(
        _per_day(hourly_mart, "stat_date", "hourly_rows"), "stat_date", "left"
    )
    return joined.select(
        *per_day.columns,
        F.coalesce("zone_rows", F.lit(0)).cast("long").alias("zone_stats_count"),
        F.coalesce("hourly_rows", F.lit(0)).cast("long").alias("hourly_patterns_count"),
    )


def row_counts(days: DataFrame, clean: DataFrame, zone_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    """Per day: rows in the clean table and in both marts, 0 when a table has none."""
    counted = days.join(_per_day(clean, "pickup_date", "n"), "stat_date", "left").select(
        "stat_date", F.coalesce("n", F.lit(0)).cast("long").alias("clean_trips_count")
    )
    return _with_mart_counts(counted, zone_mart, hourly_mart)


def null_rates(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "stat_date", "total_rows", "pickup_null_pct", "fare_null_pct", "total_null_pct", "distance_null_pct"
    )


def anomalies(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "stat_date",
        "total_rows",
        "negative_fares",
        "negative_distances",
        "extreme_distances",
        "extreme_fares",
        F.coalesce("avg_fare", F.lit(0.0)).alias("avg_fare"),
        F.coalesce("avg_distance", F.lit(0.0)).alias("avg_distance"),
    )


def gate(metrics: DataFrame) -> DataFrame:
    """``failures`` and ``warnings`` in rule order and a ``status`` of fail, warn or pass.

    Fails on no clean rows, any NULL pickup zone, any negative fare or distance; warns when
    more than 10% of fares are NULL. Empty marts and extreme values pass.
    """
    failures = F.array_compact(
        F.array(
            F.when(F.col("total_rows") == 0, F.lit("no_clean_rows")),
            F.when(F.col("pickup_null_pct") > 0, F.lit("pickup_nulls")),
            F.when(F.col("negative_fares") > 0, F.lit("negative_fares")),
            F.when(F.col("negative_distances") > 0, F.lit("negative_distances")),
        )
    )
    warnings = F.array_compact(
        F.array(F.when(F.col("fare_null_pct") > FARE_NULL_WARN_PCT, F.lit("high_fare_null_rate")))
    )
    status = (
        F.when(F.size(failures) > 0, F.lit("fail")).when(F.size(warnings) > 0, F.lit("warn")).otherwise(F.lit("pass"))
    )
    return metrics.select(
        "*", status.alias("status"), failures.alias("failures"), warnings.alias("warnings")
    )


def _rate(c: str) -> Column:
    return F.coalesce(F.concat(fixed_decimals(F.col(c), 2), F.lit("%")), F.lit("n/a"))


def report(metrics: DataFrame, zone_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    """Per day of ``metrics``: the gate's verdict and the plain-text ``report``, with the row counts of
    both marts. The clean table is read once, for ``metrics``."""
    gated = _with_mart_counts(gate(metrics), zone_mart, hourly_mart)
    title = F.concat(F.lit("Data Quality Report for "), F.date_format("stat_date", "yyyy-MM-dd"))
    lines = [
        title,
        F.repeat(F.lit("="), F.length(title)),
        F.lit(""),
        F.lit("Row Counts:"),
        F.concat(F.lit("- clean_trips: "), grouped_count(F.col("total_rows"))),
        F.concat(F.lit("- zone_stats: "), grouped_count(F.col("zone_stats_count"))),
        F.concat(F.lit("- hourly_patterns: "), grouped_count(F.col("hourly_patterns_count"))),
        F.lit(""),
        F.lit("Null Rates:"),
        F.concat(F.lit("- pickup_location_id: "), _rate("pickup_null_pct")),
        F.concat(F.lit("- fare_amount: "), _rate("fare_null_pct")),
        F.concat(F.lit("- total_amount: "), _rate("total_null_pct")),
        F.concat(F.lit("- trip_distance: "), _rate("distance_null_pct")),
        F.lit(""),
        F.lit("Anomalies:"),
        F.concat(F.lit("- Negative fares: "), F.col("negative_fares").cast("string")),
        F.concat(F.lit("- Negative distances: "), F.col("negative_distances").cast("string")),
        F.concat(F.lit("- Extreme distances (>200mi): "), F.col("extreme_distances").cast("string")),
        F.concat(F.lit("- Extreme fares (>$1000): "), F.col("extreme_fares").cast("string")),
        F.lit(""),
        F.lit("Averages:"),
        F.concat(F.lit("- Average fare: $"), fixed_decimals(F.coalesce("avg_fare", F.lit(0.0)), 2)),
        F.concat(
            F.lit("- Average distance: "), fixed_decimals(F.coalesce("avg_distance", F.lit(0.0)), 2), F.lit(" miles")
        ),
        F.lit(""),
        F.concat(
            F.lit("Status: "),
            F.when(F.col("status") == "fail", F.lit("FAILED")).otherwise(F.lit("PASSED")),
        ),
    ]
    return gated.select("stat_date", "status", "failures", "warnings", F.concat_ws("\n", *lines).alias("report"))
