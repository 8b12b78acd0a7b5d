"""Marts that grow load by load: each load's own sums are kept, and a day's figures are their total.

The trips of earlier loads aren't read again. The sums have at most one row per day, hour, weekday and
zone twice over, and every load has its own part of the table, which a repeated load writes anew. So a
load counts once, also when its run is repeated or broke off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import use_utc
from tripyard.operators import marts
from tripyard.schemas import HOURLY_MART_KEY, HOURLY_MART_SCHEMA, ZONE_MART_KEY, ZONE_MART_SCHEMA
from tripyard.sources.clean_table import touched_dates
from tripyard.sources.marts import upsert_mart

HOUR_KEY = ["stat_date", "hour_of_day", "day_of_week", "pickup_location_id", "has_dropoff"]


def _stamped(mart: DataFrame, sums: DataFrame, key: dict[str, str]) -> DataFrame:
    """``mart`` with the time of the last load that had a trip for each key."""
    last = sums.groupBy(*[F.col(source).alias(name) for name, source in key.items()]).agg(F.max("loaded_at").alias("updated_at"))
    return mart.drop("updated_at").join(last, list(key)).select(*mart.columns)


def add_loads(spark: SparkSession, loads: DataFrame, sums_path: str, zone_mart_path: str, hourly_mart_path: str) -> list[dt.date]:
    """Add loads of clean trips to both marts; returns the pickup days whose figures were rewritten.

    ``loads`` are clean trips with the name of their ``load`` and its time ``loaded_at``, any number of
    loads at once. A load must come whole: adding it again replaces what it added before.
    """
    use_utc(spark)
    added = marts.hourly_sums(loads, by=["load", "loaded_at"]).persist()
    try:
        days = touched_dates(added, "stat_date")
        if not days:
            return []
        added.repartition("load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load", "stat_date"
        ).parquet(sums_path)
    finally:
        added.unpersist()
    stored = spark.read.schema(added.schema).parquet(sums_path).where(F.col("stat_date").isin(days)).persist()
    try:
        totals = [c for c in stored.columns if c not in (*HOUR_KEY, "load", "loaded_at")]
        merged = stored.groupBy(*HOUR_KEY).agg(*[F.sum(c).alias(c) for c in totals])
        zone = _stamped(marts.zone_stats_of(merged), stored, {"stat_date": "stat_date", "zone_id": "pickup_location_id"})
        upsert_mart(spark, zone, zone_mart_path, ZONE_MART_KEY, ZONE_MART_SCHEMA)
        hourly = _stamped(marts.hourly_patterns_of(merged), stored.where("has_dropoff"), {name: name for name in HOURLY_MART_KEY})
        upsert_mart(spark, hourly, hourly_mart_path, HOURLY_MART_KEY, HOURLY_MART_SCHEMA)
    finally:
        stored.unpersist()
    return days
