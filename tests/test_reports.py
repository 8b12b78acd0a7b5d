"""Mart drift, message attributes, the quality range and single scans on rows built here."""

import datetime as dt
import json

import pytest

from tests.test_marts_and_jobs import AS_OF, DAY, _clean, _trip
from tripyard.operators import drift, marts, messages
from tripyard.plans import builds, history, reports
from tripyard.schemas import HOURLY_MART_KEY, HOURLY_MART_SCHEMA
from tripyard.sources.clean_table import append_clean
from tripyard.sources.marts import read_mart


def test_drift_names_missing_stale_and_orphaned_keys(spark):
    columns = "k int, trip_count long, fare double, updated_at int"
    nan, inf = float("nan"), float("inf")
    stored = [(1, 5, 1.0, 0), (2, 5, 1.0, 0), (3, 5, None, 0), (4, 5, nan, 0), (5, 5, inf, 0), (6, 5, 1.0, 0), (8, 5, None, 0)]
    fresh = [(1, 5, 1.0 + 1e-12, 1), (2, 5, 1.1, 0), (3, 5, 1.0, 0), (4, 5, nan, 0), (5, 5, 1.0, 0), (7, 9, 1.0, 0), (8, 5, None, 0)]
    found = drift.compare(spark.createDataFrame(stored, columns), spark.createDataFrame(fresh, columns), ["k"])
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, "stale", 5, 5), (3, "stale", 5, 5), (5, "stale", 5, 5), (6, "orphan", 5, None), (7, "missing", None, 9),
    ]


def test_only_orphans_drift_after_a_backfill(spark, scratch):
    clean, zone, hourly = f"{scratch}/clean", f"{scratch}/zone", f"{scratch}/hourly"
    rows = _clean(spark, [_trip(i, zone=1 + i % 3) for i in range(9)])
    append_clean(spark, rows, clean)
    stale = _clean(spark, [_trip(0, zone=1, fare=99.0), _trip(1, zone=77)])
    marts.hourly_patterns(stale, as_of=AS_OF).write.partitionBy("stat_date").parquet(hourly)
    builds.mart_backfill(spark, clean, zone, hourly, DAY, DAY, AS_OF)
    found = drift.compare(read_mart(spark, hourly, HOURLY_MART_SCHEMA), marts.hourly_patterns(rows), HOURLY_MART_KEY)
    assert [(r["pickup_location_id"], r["drift"]) for r in found.collect()] == [(77, "orphan")]


def test_attributes_are_compared_exactly(spark):
    body = json.dumps({"trip_id": "ab", "pickup_datetime": "2024-01-05T23:30:00-05:00", "pickup_location_id": 7})
    sent = [
        ("same", ("ab", "2024-01-06")), ("case", ("AB", "2024-01-06")), ("space", ("ab ", None)),
        ("local day", (None, "2024-01-05")), ("both", ("x", "")), ("absent", None),
    ]
    rows = [(name, attributes, bytearray(body.encode())) for name, attributes in sent]
    rows.append(("broken", ("x", "x"), bytearray(b"{")))
    schema = "message_id string, attributes struct<trip_id: string, pickup_date: string>, data binary"
    parsed = messages.parse_bodies(spark.createDataFrame(rows, schema), carry=["attributes"])
    got = {r["message_id"]: r["mismatches"] for r in messages.attribute_mismatches(parsed).collect()}
    assert got == {"case": ["trip_id"], "space": ["trip_id"], "local day": ["pickup_date"], "both": ["trip_id", "pickup_date"]}


def test_quality_range_names_failing_days_after_storing_all(spark, sf0001, scratch):
    tables = [f"{sf0001}/{t}.parquet" for t in ("clean_trips", "dm_daily_zone_stats", "dm_hourly_patterns")]
    with pytest.raises(builds.QualityCheckFailed, match="2023-12-25"):
        builds.quality_range_job(spark, *tables, "2023-12-23", "2023-12-26", f"{scratch}/reports")
    stored = {str(r["stat_date"]): r for r in spark.read.parquet(f"{scratch}/reports").collect()}
    assert sorted(stored) == ["2023-12-23", "2023-12-24", "2023-12-25", "2023-12-26"]
    day = builds.daily_quality_job(spark, *tables, "2023-12-25", f"{scratch}/one", raise_on_fail=False).first()
    assert all(stored["2023-12-25"][c] == day[c] for c in ("status", "failures", "warnings", "report"))
    assert builds.quality_range_job(spark, *tables, "2023-12-26", "2023-12-25", f"{scratch}/none").count() == 0


def test_mart_reads_need_a_range(spark, sf0001):
    with pytest.raises(ValueError):
        reports.zone_period_report(spark, sf0001, start=None)
    assert reports.zone_period_report(spark, sf0001, dt.date(2023, 12, 2), dt.date(2023, 12, 1)).count() == 0


def test_quality_report_scans_the_trips_once(spark, sf0001):
    plan = history.quality_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("clean_trips.parquet") == 1
