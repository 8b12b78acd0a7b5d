"""Scheduled table jobs: the daily mart build, the range backfill, the daily quality job and
the zone dimension load.

Marts are day-partitioned and upserted: only the dates a job touches are rewritten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.dates import date_series
from tripyard.functions.times import to_date_value, use_utc
from tripyard.operators import marts, quality
from tripyard.plans import loads
from tripyard.plans.loads import LoadReport
from tripyard.schemas import CLEAN_COLUMNS, HOURLY_MART_KEY, HOURLY_MART_SCHEMA, ZONE_MART_KEY, ZONE_MART_SCHEMA
from tripyard.sources.clean_table import read_clean_days, read_clean_range, touched_dates
from tripyard.sources.marts import read_mart, read_mart_range, upsert_mart
from tripyard.sources.replacements import finish_replacements, read_with_unfinished, replace_days, save_replacement
from tripyard.sources.tables import remove_written
from tripyard.sources.zones import read_zone_lookup, replace_zone_dimension


class QualityCheckFailed(RuntimeError):
    """Raised after the report is stored when the day's data fails the quality gate."""


@dataclass
class BuildResult:
    ready: bool
    zone_dates: list
    hourly_dates: list


def day_is_ready(spark: SparkSession, clean_path: str, run_date: dt.date) -> bool:
    """True when the clean table holds at least one row on ``run_date`` (one partition read)."""
    return bool(read_clean_range(spark, clean_path, run_date, run_date).limit(1).count())


def update_marts(
    spark: SparkSession,
    trips: DataFrame,
    zone_mart_path: str,
    hourly_mart_path: str,
    as_of: dt.datetime | str | None = None,
    marts_to_build: tuple[str, ...] = ("zone", "hourly"),
) -> BuildResult:
    """Aggregate ``trips``, all those of some days, in one scan and upsert the marts. Days without
    trips produce no source rows and so change nothing.

    Only the hourly sums are cached: at most one row per day, hour, weekday and zone, twice.
    """
    use_utc(spark)
    zone_dates: list = []
    hourly_dates: list = []
    sums = marts.hourly_sums(trips).persist()
    try:
        if "zone" in marts_to_build:
            source = marts.zone_stats_of(sums, as_of)
            zone_dates = upsert_mart(spark, source, zone_mart_path, ZONE_MART_KEY, ZONE_MART_SCHEMA)
        if "hourly" in marts_to_build:
            source = marts.hourly_patterns_of(sums, as_of)
            hourly_dates = upsert_mart(spark, source, hourly_mart_path, HOURLY_MART_KEY, HOURLY_MART_SCHEMA)
    finally:
        sums.unpersist()
    return BuildResult(True, zone_dates, hourly_dates)


def daily_mart_build(
    spark: SparkSession,
    clean_path: str,
    zone_mart_path: str,
    hourly_mart_path: str,
    run_date: dt.date | str,
    as_of: dt.datetime | str | None = None,
    marts_to_build: tuple[str, ...] = ("zone", "hourly"),
) -> BuildResult:
    """Build both marts for ``run_date`` when that day's clean partition has rows; rerunnable."""
    use_utc(spark)
    day = to_date_value(run_date)
    if not day_is_ready(spark, clean_path, day):
        return BuildResult(False, [], [])
    trips = read_clean_range(spark, clean_path, day, day)
    return update_marts(spark, trips, zone_mart_path, hourly_mart_path, as_of, marts_to_build)


def mart_backfill(
    spark: SparkSession,
    clean_path: str,
    zone_mart_path: str,
    hourly_mart_path: str,
    start: dt.date | str,
    end: dt.date | str,
    as_of: dt.datetime | str | None = None,
    marts_to_build: tuple[str, ...] = ("zone", "hourly"),
) -> BuildResult:
    """Rebuild both marts for every day of the range without a readiness check, as one job
    per mart over the whole range; start after end changes nothing."""
    lo, hi = to_date_value(start), to_date_value(end)
    if lo > hi:
        return BuildResult(True, [], [])
    trips = read_clean_range(spark, clean_path, lo, hi)
    return update_marts(spark, trips, zone_mart_path, hourly_mart_path, as_of, marts_to_build)


def _store_reports(
    spark: SparkSession, days: DataFrame, clean: DataFrame, zone: DataFrame, hourly: DataFrame, report_path: str, raise_on_fail: bool
) -> DataFrame:
    """Check ``days`` (``stat_date``), replace their stored reports, then raise if a day fails."""
    result = quality.report(quality.day_metrics(days, clean), zone, hourly)
    result.repartition("stat_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "stat_date"
    ).parquet(report_path)
    stored = spark.read.parquet(report_path).join(F.broadcast(days), "stat_date", "left_semi").select(*result.columns)
    if raise_on_fail:
        failed = stored.where(F.col("status") == "fail").select("stat_date").orderBy("stat_date").collect()
        if failed:
            raise QualityCheckFailed("data quality checks failed for " + ", ".join(str(r[0]) for r in failed))
    return stored


def quality_range_job(
    spark: SparkSession,
    clean_path: str,
    zone_mart_path: str,
    hourly_mart_path: str,
    start: dt.date | str,
    end: dt.date | str,
    report_path: str,
    raise_on_fail: bool = True,
) -> DataFrame:
    """Check every day from ``start`` to ``end``, store each day's verdict and report under
    ``report_path`` (those days' partitions are replaced) and then raise ``QualityCheckFailed``
    naming the days that fail.

    Only the range's partitions of the three tables are read. Start after end gives no rows.
    """
    use_utc(spark)
    lo, hi = to_date_value(start), to_date_value(end)
    clean = read_clean_range(spark, clean_path, lo, hi)
    zone = read_mart_range(spark, zone_mart_path, ZONE_MART_SCHEMA, lo, hi)
    hourly = read_mart_range(spark, hourly_mart_path, HOURLY_MART_SCHEMA, lo, hi)
    days = date_series(spark, lo, hi)
    if lo > hi:
        return quality.report(quality.day_metrics(days, clean), zone, hourly)
    return _store_reports(spark, days, clean, zone, hourly, report_path, raise_on_fail)


def daily_quality_job(
    spark: SparkSession,
    clean_path: str,
    zone_mart_path: str,
    hourly_mart_path: str,
    run_date: dt.date | str,
    report_path: str,
    raise_on_fail: bool = True,
) -> DataFrame:
    """The quality job for one day."""
    return quality_range_job(
        spark, clean_path, zone_mart_path, hourly_mart_path, run_date, run_date, report_path, raise_on_fail
    )


def zone_dimension_load(spark: SparkSession, lookup_path: str, dimension_path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the zone dimension with the delivered lookup read under the declared schema."""
    replace_zone_dimension(read_zone_lookup(spark, lookup_path, fmt), dimension_path)
    return read_zone_lookup(spark, dimension_path)


def monthly_publish(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    dead_letter_path: str,
    zone_mart_path: str,
    hourly_mart_path: str,
    report_path: str,
    load: str,
    as_of: dt.datetime | str | None = None,
    raise_on_fail: bool = True,
) -> LoadReport:
    """Take a delivery of raw trip files in and bring everything that depends on it up to date.

    Valid trips that the clean table lacks are appended, rule failures become dead letters. For every
    pickup day of the load, wherever it lies, both marts are upserted from the whole table and a quality
    report is stored; then a failing day raises ``QualityCheckFailed``.

    The days come from the load's trips, not from what was appended. So a run that broke off between
    two steps is simply started again: it appends the rest, if any, and does the later steps for all days.
    """
    loaded = loads.raw_batch_load(spark, raw_path, clean_path, dead_letter_path, load, as_of)
    if loaded.days:
        trips = read_clean_days(spark, clean_path, loaded.days)
        update_marts(spark, trips, zone_mart_path, hourly_mart_path, as_of)
        on_days = F.col("stat_date").isin(loaded.days)
        zone = read_mart(spark, zone_mart_path, ZONE_MART_SCHEMA).where(on_days)
        hourly = read_mart(spark, hourly_mart_path, HOURLY_MART_SCHEMA).where(on_days)
        days = spark.createDataFrame([(day,) for day in loaded.days], "stat_date date")
        _store_reports(spark, days, trips, zone, hourly, report_path, raise_on_fail)
    return loaded


def history_repair(
    spark: SparkSession, clean_path: str, zone_mart_path: str, hourly_mart_path: str, as_of: dt.datetime | str | None = None
) -> list[dt.date]:
    """Rid the clean table of trips stored more than once, and correct both marts for the days that held
    them. Returns these days; only they are rewritten.

    Of a trip's rows on a day the one ingested first stays, whole. New rows are saved beside the table
    before it is changed, and count as part of it until the marts are right too. So if a run breaks off
    at any point, no trip is lost, and the next run ends the work. No other job may write to these days
    meanwhile.
    """
    use_utc(spark)
    clean = read_with_unfinished(spark, clean_path)
    copies = clean.trips.groupBy("trip_id", "pickup_date").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    days = sorted({*touched_dates(copies), *clean.unfinished_days})
    if days:
        first = F.min_by(F.struct(*CLEAN_COLUMNS), F.col("ingestion_timestamp")).alias("kept")
        kept = clean.trips.where(F.col("pickup_date").isin(days)).groupBy("trip_id", "pickup_date").agg(first)
        saved = save_replacement(spark, kept.select("kept.*"), clean_path)
        replace_days(spark, saved, clean_path)
        update_marts(spark, read_clean_days(spark, clean_path, days), zone_mart_path, hourly_mart_path, as_of)
        finish_replacements(spark, [*clean.unfinished, saved])
        remove_written(spark, saved)
    return days
