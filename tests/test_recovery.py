"""Trips come back once: those lost to lateness, those judged too early and those only the archive has."""

import pytest
from pyspark.sql import functions as F

from tripyard.functions.times import DEFAULT_AS_OF
from tripyard.operators import marts, messages
from tripyard.plans import additive_marts, recovery
from tripyard.plans.messages import archive_lines
from tripyard.schemas import CLEAN_COLUMNS, ZONE_MART_SCHEMA
from tripyard.sources.marts import read_mart
from tripyard.streaming.lateness import first_arrivals, with_lateness

TRIP = ["trip_id", "pickup_date"]


def _valid(table, clock=DEFAULT_AS_OF):
    classified = messages.classify_messages(table, clock, carry=["publish_time"])
    return messages.valid_events(classified, carry=["message_id", "publish_time"])


def _differ(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_lost_and_streamed_trips_are_all_trips(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    valid = _valid(table).persist()
    lost = recovery.late_trip_recovery(spark, table, f"{scratch}/clean")
    streamed = first_arrivals(with_lateness(valid).where("NOT late"), CLEAN_COLUMNS)
    assert lost.count() > 0 and _differ(lost.unionByName(streamed).select(TRIP), valid.select(TRIP).distinct()) == 0
    assert _differ(lost, first_arrivals(valid, CLEAN_COLUMNS).join(lost.select(TRIP), TRIP, "left_semi").select(CLEAN_COLUMNS)) == 0
    assert recovery.late_trip_recovery(spark, table, f"{scratch}/clean").count() == 0


def test_replayed_dead_letters(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/partner_messages.parquet")
    own = messages.classify_messages(table, F.col("publish_time"), carry=["publish_time"]).where("parse_error IS NULL").persist()
    places = (f"{scratch}/clean", f"{scratch}/dead", "replay")
    assert recovery.dead_letter_replay(spark, table, *places, "2020-01-01").count() == 0
    found = recovery.dead_letter_replay(spark, table, *places)
    arrivals = own.join(found.select(TRIP), TRIP, "left_semi")
    assert found.count() > 0 and arrivals.where("is_valid OR size(errors) != 1").count() == 0
    firsts = first_arrivals(arrivals, CLEAN_COLUMNS)
    assert _differ(found, firsts) == 0
    left = spark.read.json(f"{scratch}/dead").count()
    again = messages.classify_messages(table, DEFAULT_AS_OF).where("dead_error = 'validation_failed'").count()
    assert left == again
    assert recovery.dead_letter_replay(spark, table, *places).count() == 0


def test_restored_trips_equal_the_archived_ones(spark, sf0001, scratch):
    trips = first_arrivals(_valid(spark.read.parquet(f"{sf0001}/trip_messages.parquet")), CLEAN_COLUMNS).persist()
    lines = archive_lines(trips).select("line")
    # lines made up to be unreadable: cut short, without an id, with a word for a number
    damaged = spark.createDataFrame([('{"trip_id": "a',), ('{"vendor_id": 1}',), (lines.first()[0].replace('"vendor_id":', '"vendor_id":"x","v":'),)], "line string")
    lines.union(lines.limit(5)).union(damaged).write.text(f"{scratch}/archive/load=a")
    places = (f"{scratch}/archive", f"{scratch}/clean", f"{scratch}/unread")
    first = recovery.archive_restore(spark, *places, "2024-01-05", "2024-01-09")
    assert _differ(first, trips.where("pickup_date BETWEEN '2024-01-05' AND '2024-01-09'")) == 0
    assert spark.read.text(f"{scratch}/unread").count() == 3
    recovery.archive_restore(spark, *places)
    assert _differ(spark.read.parquet(f"{scratch}/clean").select(*CLEAN_COLUMNS), trips) == 0
    assert recovery.archive_restore(spark, *places).count() == 0


def test_marts_grow_by_each_load_once(spark, sf0001, scratch, monkeypatch):
    trips = spark.read.parquet(f"{sf0001}/clean_trips.parquet").select(*CLEAN_COLUMNS)
    cut = F.pmod(F.xxhash64("trip_id", "ingestion_timestamp"), F.lit(4)).cast("string")
    loads = trips.withColumn("load", cut).withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp")).persist()
    places = [f"{scratch}/{name}" for name in ("sums", "zone", "hourly")]
    additive_marts.add_loads(spark, loads.where("load IN ('0', '1')"), *places)
    with monkeypatch.context() as patch:
        patch.setattr(additive_marts, "upsert_mart", lambda *_: (_ for _ in ()).throw(OSError("stopped by the test")))
        with pytest.raises(OSError):
            additive_marts.add_loads(spark, loads.where("load = '2'"), *places)
    for load in ("2", "2", "3"):
        additive_marts.add_loads(spark, loads.where(F.col("load") == load), *places)
    columns = [F.round(f.name, 6).alias(f.name) if f.dataType.typeName() == "double" else f.name for f in ZONE_MART_SCHEMA if f.name != "updated_at"]
    stored = read_mart(spark, places[1], ZONE_MART_SCHEMA).select(*columns)
    assert _differ(stored, marts.daily_zone_stats(trips).select(*columns)) == 0
    hourly = ["stat_date", "hour_of_day", "day_of_week", "pickup_location_id", "trip_count"]
    assert _differ(spark.read.parquet(places[2]).select(hourly), marts.hourly_patterns(trips).select(hourly)) == 0
