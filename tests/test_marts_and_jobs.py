"""Mart aggregates, upserts, builds, backfills, quality checks and serving on built rows."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tripyard.operators import marts, quality, serving
from tripyard.plans import builds
from tripyard.schemas import CLEAN_SCHEMA, HOURLY_MART_SCHEMA, ZONE_MART_KEY, ZONE_MART_SCHEMA
from tripyard.sources.clean_table import append_clean, read_clean_range
from tripyard.sources.marts import read_mart, upsert_mart

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2023, 12, 10)


def _trip(i, zone=1, fare=10.0, tip=1.0, secs=600, day=DAY, dropoff=True):
    start = dt.datetime.combine(day, dt.time(8, 0), tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i)
    end = start + dt.timedelta(seconds=secs) if dropoff else None
    return (f"t{i:031d}", start, end, day, zone, 2, 1, 1, 1.0, fare, tip, fare + tip, 1, AS_OF)


def _clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_zone_stats_semantics(spark):
    rows = [_trip(0, 1, 10.0, 5.0), _trip(1, 1, 30.0, 3.0), _trip(2, 2, 0.0, 1.0), _trip(3, 2, 0.0, 0.0)]
    got = {r["zone_id"]: r for r in marts.daily_zone_stats(_clean(spark, rows), as_of=AS_OF).collect()}
    assert got[1]["avg_tip_pct"] == pytest.approx(20.0)
    assert got[1]["trip_count"] == 2 and got[1]["total_fare"] == 40.0
    assert got[2]["avg_tip_pct"] is None


def test_unweighted_daily_means(spark):
    rows = [_trip(0, 1, 10.0), _trip(1, 1, 10.0), _trip(2, 1, 10.0), _trip(3, 2, 30.0)]
    totals = serving.daily_totals(marts.daily_zone_stats(_clean(spark, rows), as_of=AS_OF)).first()
    assert totals["avg_fare"] == pytest.approx(20.0)
    assert totals["total_trips"] == 4


def test_hourly_minutes_truncate_and_need_dropoff(spark):
    rows = [_trip(0, secs=80), _trip(1, secs=170), _trip(2, dropoff=False)]
    hourly = marts.hourly_patterns(_clean(spark, rows), as_of=AS_OF).first()
    assert hourly["avg_trip_duration_minutes"] == pytest.approx(1.5)
    assert hourly["trip_count"] == 2
    assert hourly["day_of_week"] == 1  # 2023-12-10 is a Sunday
    zone = marts.daily_zone_stats(_clean(spark, rows), as_of=AS_OF).first()
    assert zone["trip_count"] == 3


def test_upsert_keeps_replaces_inserts(spark, scratch):
    mart = f"{scratch}/zone_mart"
    old = marts.daily_zone_stats(_clean(spark, [_trip(0, 1), _trip(1, 2), _trip(2, 2, day=DAY + dt.timedelta(days=1))]), as_of=AS_OF)
    assert upsert_mart(spark, old, mart, ZONE_MART_KEY, ZONE_MART_SCHEMA)
    new = marts.daily_zone_stats(_clean(spark, [_trip(5, 2, 50.0), _trip(6, 3)]), as_of=AS_OF + dt.timedelta(days=1))
    upsert_mart(spark, new, mart, ZONE_MART_KEY, ZONE_MART_SCHEMA)
    got = {(r["stat_date"], r["zone_id"]): r for r in read_mart(spark, mart, ZONE_MART_SCHEMA).collect()}
    assert set(got) == {(DAY, 1), (DAY, 2), (DAY, 3), (DAY + dt.timedelta(days=1), 2)}
    assert got[(DAY, 2)]["total_fare"] == 50.0
    assert got[(DAY, 1)]["updated_at"] == AS_OF.replace(tzinfo=None)
    empty = new.limit(0)
    assert upsert_mart(spark, empty, mart, ZONE_MART_KEY, ZONE_MART_SCHEMA) == []


def test_build_backfill_and_rerun(spark, scratch):
    clean = f"{scratch}/clean"
    rows = [_trip(i, zone=1 + i % 3, day=DAY + dt.timedelta(days=i % 2)) for i in range(12)]
    append_clean(spark, _clean(spark, rows), clean)
    zone, hourly = f"{scratch}/zone", f"{scratch}/hourly"
    assert not builds.daily_mart_build(spark, clean, zone, hourly, DAY - dt.timedelta(days=1), AS_OF).ready
    builds.daily_mart_build(spark, clean, zone, hourly, DAY, AS_OF)
    builds.daily_mart_build(spark, clean, zone, hourly, DAY + dt.timedelta(days=1), AS_OF)
    daily = sorted(tuple(r) for r in read_mart(spark, zone, ZONE_MART_SCHEMA).collect())
    daily_h = sorted(tuple(r) for r in read_mart(spark, hourly, HOURLY_MART_SCHEMA).collect())
    zone2, hourly2 = f"{scratch}/zone2", f"{scratch}/hourly2"
    builds.mart_backfill(spark, clean, zone2, hourly2, DAY - dt.timedelta(days=3), DAY + dt.timedelta(days=3), AS_OF)
    assert sorted(tuple(r) for r in read_mart(spark, zone2, ZONE_MART_SCHEMA).collect()) == daily
    assert sorted(tuple(r) for r in read_mart(spark, hourly2, HOURLY_MART_SCHEMA).collect()) == daily_h
    assert builds.mart_backfill(spark, clean, zone2, hourly2, DAY, DAY - dt.timedelta(days=1), AS_OF).zone_dates == []
    later = AS_OF + dt.timedelta(hours=5)
    builds.mart_backfill(spark, clean, zone2, hourly2, DAY, DAY, later)
    again = read_mart(spark, zone2, ZONE_MART_SCHEMA).drop("updated_at").collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r)[:-1] for r in daily)


def test_append_is_idempotent_and_refuses_nulls(spark, scratch):
    clean = f"{scratch}/clean"
    rows = _clean(spark, [_trip(i) for i in range(5)])
    assert append_clean(spark, rows, clean).count() == 5
    assert append_clean(spark, rows, clean).count() == 0
    assert spark.read.parquet(clean).count() == 5
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in CLEAN_SCHEMA.fields])
    bad = spark.createDataFrame([_trip(9)[:4] + (None,) + _trip(9)[5:]], nullable)
    with pytest.raises(Exception):
        append_clean(spark, bad, clean)
    assert spark.read.parquet(clean).count() == 5


def test_date_scoped_read_is_refused_without_range(spark, scratch):
    with pytest.raises(ValueError):
        read_clean_range(spark, f"{scratch}/none", None, DAY)


def test_quality_empty_failing_and_warning_days(spark):
    rows = [_trip(0, fare=-1.0)] + [_trip(i, day=DAY + dt.timedelta(days=1)) for i in range(1, 9)]
    rows += [_trip(20, day=DAY + dt.timedelta(days=1))[:9] + (None,) + _trip(20)[10:]]
    days = spark.createDataFrame([(DAY + dt.timedelta(days=d),) for d in range(-1, 2)], "stat_date date")
    metrics = quality.day_metrics(days, _clean(spark, rows))
    gated = {r["stat_date"]: r for r in quality.gate(metrics).collect()}
    assert gated[DAY - dt.timedelta(days=1)]["failures"] == ["no_clean_rows"]
    assert gated[DAY - dt.timedelta(days=1)]["pickup_null_pct"] is None
    assert gated[DAY]["status"] == "fail" and gated[DAY]["failures"] == ["negative_fares"]
    assert gated[DAY + dt.timedelta(days=1)]["status"] == "warn"
    anomalies = {r["stat_date"]: r for r in quality.anomalies(metrics).collect()}
    assert anomalies[DAY - dt.timedelta(days=1)]["avg_fare"] == 0.0
    empty_mart = spark.createDataFrame([], "stat_date date")
    counts = quality.row_counts(days, _clean(spark, rows), empty_mart, empty_mart)
    assert {r["stat_date"]: r["clean_trips_count"] for r in counts.collect()}[DAY] == 1
    report = {r["stat_date"]: r["report"] for r in quality.report(metrics, empty_mart, empty_mart).collect()}
    lines = [line.strip() for line in report[DAY].splitlines() if line.strip()]
    assert lines[0] == "Data Quality Report for 2023-12-10"
    assert set(lines[1]) == {"="}
    assert "- Negative fares: 1" in lines and lines[-1] == "Status: FAILED"
    assert "- pickup_location_id: n/a" in report[DAY - dt.timedelta(days=1)]


def test_serving_arguments_and_misses(spark):
    mart = marts.daily_zone_stats(_clean(spark, [_trip(0, 132)]), as_of=AS_OF)
    with pytest.raises(ValueError):
        serving.zone_stats_request(mart, 999, DAY)
    assert serving.zone_stats_request(mart, 132, DAY + dt.timedelta(days=1)).count() == 0
    assert serving.daily_stats_request(mart, DAY + dt.timedelta(days=1)).count() == 0
    summary = serving.daily_stats_request(mart, DAY).first()
    assert [z["zone_id"] for z in summary["top_zones"]] == [132]


def test_top_zones_tie_break(spark):
    rows = [_trip(i, zone=z) for i, z in enumerate([5, 5, 3, 3, 9] + list(range(10, 21)))]
    ranked = serving.top_zones(marts.daily_zone_stats(_clean(spark, rows), as_of=AS_OF)).orderBy("rank").collect()
    assert [r["zone_id"] for r in ranked] == [3, 5, 9, 10, 11, 12, 13, 14, 15, 16]
    assert [r["rank"] for r in ranked] == list(range(1, 11))
