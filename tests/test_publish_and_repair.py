"""Publishing a month and repairing the history end right, also when a run broke off on the way."""

import pytest
from pyspark.sql import functions as F

from tripyard.operators import marts
from tripyard.plans import builds
from tripyard.schemas import CLEAN_COLUMNS, HOURLY_MART_SCHEMA, ZONE_MART_SCHEMA
from tripyard.sources import raw_files
from tripyard.sources.marts import read_mart


def _tables(spark, sf, folder):
    """A week of the stored history, which has trips that were written twice, and places for the marts."""
    stored = spark.read.parquet(f"{sf}/clean_trips.parquet").select(*CLEAN_COLUMNS).where("pickup_date < '2023-12-08'")
    stored.write.partitionBy("pickup_date").parquet(f"{folder}/clean")
    return [f"{folder}/{name}" for name in ("clean", "zone", "hourly")]


def _same_marts(spark, clean, zone, hourly, days):
    trips = spark.read.parquet(clean).where(F.col("pickup_date").isin(days))
    for path, schema, expected in ((zone, ZONE_MART_SCHEMA, marts.daily_zone_stats(trips)), (hourly, HOURLY_MART_SCHEMA, marts.hourly_patterns(trips))):
        counts = [c for c in expected.columns if not c.startswith(("avg", "total")) and c != "updated_at"]
        stored = read_mart(spark, path, schema).select(*counts)
        assert stored.exceptAll(expected.select(*counts)).count() == 0 and stored.count() == expected.count() > 0


def _stop(*_):
    raise OSError("stopped by the test")


@pytest.mark.parametrize("step", ["save_replacement", "replace_days", "update_marts", "finish_replacements"])
def test_a_repair_that_broke_off_loses_nothing(spark, sf001, scratch, monkeypatch, step):
    clean, zone, hourly = _tables(spark, sf001, scratch)
    before = spark.read.parquet(clean).select(*CLEAN_COLUMNS).persist()
    trips = before.select("trip_id", "pickup_date").distinct()
    copies = before.groupBy("trip_id", "pickup_date").count().where("count > 1")
    days = sorted(r[0] for r in copies.select("pickup_date").distinct().collect())
    assert days

    def emptied(session, replacement, path):
        """What an overwrite leaves that stops after removing the old files."""
        session.createDataFrame([], before.drop("pickup_date").schema).write.mode("overwrite").parquet(f"{path}/pickup_date={days[0]}")
        _stop()

    with monkeypatch.context() as patch:
        patch.setattr(builds, step, emptied if step == "replace_days" else _stop)
        with pytest.raises(OSError):
            builds.history_repair(spark, clean, zone, hourly)
    assert builds.history_repair(spark, clean, zone, hourly) == days
    after = spark.read.parquet(clean).select(*CLEAN_COLUMNS)
    assert after.count() == trips.count() and after.select("trip_id", "pickup_date").exceptAll(trips).count() == 0
    assert after.subtract(before).count() == 0
    first = before.groupBy("trip_id", "pickup_date").agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
    assert after.select(first.columns).exceptAll(first).count() == 0
    _same_marts(spark, clean, zone, hourly, days)
    assert builds.history_repair(spark, clean, zone, hourly) == []


@pytest.mark.parametrize("step", ["update_marts", "_store_reports"])
def test_a_month_that_broke_off_is_published_by_the_next_run(spark, sf0001, scratch, monkeypatch, step):
    clean, zone, hourly = _tables(spark, sf0001, scratch)
    places = (f"{sf0001}/raw_trips.parquet", clean, f"{scratch}/dead", zone, hourly, f"{scratch}/reports", "month")
    with monkeypatch.context() as patch:
        patch.setattr(builds, step, _stop)
        with pytest.raises(OSError):
            builds.monthly_publish(spark, *places)
    stored = spark.read.parquet(clean).count()
    loaded = builds.monthly_publish(spark, *places, raise_on_fail=False)
    assert loaded.appended.count() == 0 and spark.read.parquet(clean).count() == stored
    _same_marts(spark, clean, zone, hourly, loaded.days)
    reports = spark.read.parquet(f"{scratch}/reports").select("stat_date").collect()
    assert sorted(r[0] for r in reports) == loaded.days


def test_layouts_of_many_files_take_few_reads(spark, scratch, monkeypatch):
    for k in range(24):
        rows = spark.createDataFrame([(k, 1.5)], f"VendorID long, {'passenger_count' if k < 17 else 'fare_amount'} double")
        rows = rows if k < 17 else rows.withColumn("passenger_count", F.lit(k))
        rows.coalesce(1).write.parquet(f"{scratch}/raw/{k:02d}")
    calls, read = [], raw_files._layouts
    monkeypatch.setattr(raw_files, "_layouts", lambda *a: calls.append(a) or read(*a))
    found = raw_files.conform_raw(raw_files.read_raw_files(spark, f"{scratch}/raw/*"))
    rows = {r.VendorID: (r.passenger_count, r.fare_amount) for r in found.collect()}
    assert rows == {k: (1.5, None) if k < 17 else (float(k), 1.5) for k in range(24)}
    assert len(calls) < 12
