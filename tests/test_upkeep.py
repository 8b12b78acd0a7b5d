"""Revalidation and compaction of the stored history, also when a run broke off on the way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions.times import DEFAULT_AS_OF
from tripyard.operators import marts, rules
from tripyard.plans import upkeep
from tripyard.schemas import CLEAN_COLUMNS, ZONE_MART_SCHEMA
from tripyard.sources.marts import read_mart


def _differ(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def _stop(*_):
    raise OSError("stopped by the test")


@pytest.fixture()
def history(spark, sf001, scratch):
    """Some days of the stored history, and one day that has only a trip with a negative fare, made up for the tests."""
    stored = spark.read.parquet(f"{sf001}/clean_trips.parquet").select(*CLEAN_COLUMNS).where("pickup_date BETWEEN '2023-12-09' AND '2023-12-12'")
    first = stored.where("pickup_date = '2023-12-11'").limit(1)
    odd = first.withColumn("pickup_date", F.lit(dt.date(2023, 11, 1))).withColumn("fare_amount", F.lit(-1.0))
    rows = stored.unionByName(odd).persist()
    rows.repartition(6).write.partitionBy("pickup_date").parquet(f"{scratch}/clean")
    return rows


@pytest.mark.parametrize("step", ["save_replacement", "replace_days", "empty_days", "update_marts", "finish_replacements"])
def test_revalidation_moves_each_bad_trip_once(spark, history, scratch, monkeypatch, step):
    places = [f"{scratch}/{name}" for name in ("clean", "dead", "zone", "hourly")]
    judged = rules.validate(history, DEFAULT_AS_OF)
    bad, good = (judged.where(which).select(*CLEAN_COLUMNS) for which in ("NOT is_valid", "is_valid"))
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, step, _stop)
        with pytest.raises(OSError):
            upkeep.history_revalidation(spark, *places)
    removed = upkeep.history_revalidation(spark, *places)
    assert bad.count() > 1 and _differ(removed.select(*CLEAN_COLUMNS), bad) == 0
    assert _differ(spark.read.parquet(places[0]).select(*CLEAN_COLUMNS), good) == 0
    assert spark.read.json(places[1]).count() == bad.count()
    days = [r[0] for r in bad.select("pickup_date").distinct().collect()]
    expected = marts.daily_zone_stats(good.where(F.col("pickup_date").isin(days))).select("stat_date", "zone_id", "trip_count")
    assert _differ(read_mart(spark, places[2], ZONE_MART_SCHEMA).select(*expected.columns), expected) == 0
    assert upkeep.history_revalidation(spark, *places).count() == 0


@pytest.mark.parametrize("step", [None, "replace_days", "finish_replacements"])
def test_compaction_keeps_every_row(spark, history, scratch, monkeypatch, step):
    clean = f"{scratch}/clean"
    if step:
        with monkeypatch.context() as patch:
            patch.setattr(upkeep, step, _stop)
            with pytest.raises(OSError):
                upkeep.clean_table_compaction(spark, clean)
    report = {r["pickup_date"]: r for r in upkeep.clean_table_compaction(spark, clean).collect()}
    assert all(r["files_after"] == 1 for r in report.values())
    assert step or max(r["files_before"] for r in report.values()) == 6
    stored = spark.read.parquet(clean)
    assert _differ(stored.select(*CLEAN_COLUMNS), history) == 0
    files = sorted(stored.inputFiles())
    upkeep.clean_table_compaction(spark, clean)
    assert sorted(spark.read.parquet(clean).inputFiles()) == files
    zones = [tuple(r) for r in spark.read.parquet(files[-1]).select("pickup_location_id", F.coalesce("dropoff_location_id", F.lit(-1))).collect()]
    assert len(zones) > 1 and zones == sorted(zones)


def test_a_large_day_gets_several_files(spark, history, scratch):
    report = upkeep.clean_table_compaction(spark, f"{scratch}/clean", file_bytes=20_000).collect()
    assert max(r["files_after"] for r in report) > 1
    assert _differ(spark.read.parquet(f"{scratch}/clean").select(*CLEAN_COLUMNS), history) == 0
