"""A trip id and a zone that each hold a third of the rows: results stay whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from tripyard.operators import dedup, marts
from tripyard.schemas import CLEAN_SCHEMA
from tripyard.sources.clean_table import append_clean, write_clean

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 15)


def _rows(n):
    start = dt.datetime(2024, 1, 15, 8, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        trip = "h" * 32 if hot else f"{i:032d}"
        zone = 161 if hot else 1 + i % 150
        pickup = start if hot else start + dt.timedelta(seconds=i)
        rows.append((trip, pickup, pickup + dt.timedelta(minutes=5), DAY, zone, 1, 1, 1, 1.0, 10.0, 1.0, 11.0, 1, AS_OF))
    return rows


def test_hot_trip_and_zone(spark, scratch):
    n = 3000
    events = spark.createDataFrame(_rows(n), CLEAN_SCHEMA).repartition(8)
    kept = dedup.dedup_in_windows(events)
    assert kept.count() == n - n // 3 + 1
    counts = dedup.dedup_counts(events).first()
    assert (counts["valid_rows"], counts["trips"], counts["duplicates"]) == (n, n - n // 3 + 1, n // 3 - 1)
    zones = {r["zone_id"]: r["trip_count"] for r in marts.daily_zone_stats(events, as_of=AS_OF).collect()}
    assert zones[161] == n // 3 and sum(zones.values()) == n
    append_clean(spark, events.where(F.col("trip_id") == "h" * 32), f"{scratch}/clean")
    fresh = append_clean(spark, kept, f"{scratch}/clean")
    assert fresh.count() == kept.count() - 1
    assert spark.read.parquet(f"{scratch}/clean").count() == n // 3 + kept.count() - 1


def test_a_hot_day_is_written_by_as_many_tasks_as_it_needs(spark, scratch):
    """One day holds nearly all rows; with small target files it must not stay with a few writers."""
    days = F.when(F.col("id") % 1000 == 0, F.lit("2023-12-02")).otherwise(F.lit("2023-12-01")).cast("date")
    rows = spark.range(0, 200_000, numPartitions=16).select(
        F.sha2(F.col("id").cast("string"), 256).alias("trip_id"),
        days.alias("pickup_date"),
        (F.col("id") % 265).alias("pickup_location_id"),
        (F.col("id") % 263).alias("dropoff_location_id"),
    )
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "512k")
    try:
        write_clean(rows, f"{scratch}/clean")
    finally:
        spark.conf.set(setting, before)
    stored = spark.read.parquet(f"{scratch}/clean")
    names = stored.select("pickup_date", F.input_file_name().alias("file")).distinct()
    files = {str(r["pickup_date"]): r["count"] for r in names.groupBy("pickup_date").count().collect()}
    assert stored.count() == 200_000
    assert files["2023-12-01"] > 8 and files["2023-12-02"] == 1
