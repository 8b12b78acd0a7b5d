"""Whole-table laws between the jobs, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from tripyard.operators import messages as message_ops
from tripyard.plans import loads, messages, raw_trips
from tripyard.plans.builds import zone_dimension_load
from tripyard.schemas import CLEAN_COLUMNS

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_rows_split_into_kept_and_rejected(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    conformed = raw_trips.raw_conformance(spark, sf).count()
    kept = raw_trips.canonical_trips(spark, sf).count()
    rejected = raw_trips.raw_reject_reasons(spark, sf).count()
    assert kept + rejected == conformed
    counts = raw_trips.ingest_counts(spark, sf).first()
    assert (counts["conformed"], counts["transformed"], counts["skipped"]) == (conformed, kept, rejected)
    assert counts["published"] == kept and counts["raw_rows"] >= conformed


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_split_and_dedup_counts(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    split = {r["branch"]: r["count"] for r in raw_trips.valid_split(spark, sf).groupBy("branch").count().collect()}
    dead = raw_trips.raw_load_dead_letters(spark, sf).count()
    assert split.get("invalid", 0) == dead
    assert split["valid"] + dead == raw_trips.canonical_trips(spark, sf).count()
    dedup = raw_trips.dedup_trips(spark, sf)
    assert dedup.count() == dedup.select("trip_id").distinct().count()
    per_day = raw_trips.dedup_counts(spark, sf).agg(F.sum("valid_rows"), F.sum("trips"), F.sum("duplicates")).first()
    assert per_day[0] == split["valid"] and per_day[1] == dedup.count() and per_day[2] == per_day[0] - per_day[1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_messages_are_dead_letters_or_valid(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    counts = messages.message_counts(spark, sf).first()
    total = messages.read_messages(spark, sf).count()
    assert counts["messages"] == total
    assert counts["json_decode_errors"] + counts["parse_errors"] + counts["validation_failed"] + counts["valid"] == total
    assert messages.dead_letters(spark, sf).count() == total - counts["valid"]
    assert messages.parse_messages(spark, sf).count() + messages.parse_dead_letters(spark, sf).count() == total
    assert messages.json_archive(spark, sf).count() == counts["deduplicated"]


def test_input_limit_counts_before_canonicalization(spark, sf001):
    assert raw_trips.input_limit(spark, sf001, 0).count() == 0
    first = raw_trips.input_limit(spark, sf001, 50).collect()
    assert 0 < len(first) <= 50
    everything = raw_trips.input_limit(spark, sf001, None).count()
    assert everything == raw_trips.canonical_trips(spark, sf001).count()


def test_zone_dimension_from_csv(spark, sf001, scratch):
    lookup = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    (
        lookup.coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{scratch}/zones_csv")
    )
    loaded = zone_dimension_load(spark, f"{scratch}/zones_csv", f"{scratch}/dim", fmt="csv")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(
        map(tuple, lookup.select("zone_id", "borough", "zone_name", "service_zone").collect()), key=repr
    )
    reloaded = zone_dimension_load(spark, f"{sf001}/taxi_zones.parquet", f"{scratch}/dim")
    assert reloaded.count() == lookup.count()


def test_raw_to_messages_round_trip(spark, sf0001, scratch):
    report = loads.raw_to_messages(spark, f"{sf0001}/raw_trips.parquet", f"{scratch}/out")
    assert report.counts["published"] == report.appended.count() == report.counts["transformed"]
    bodies = report.appended.select(
        F.monotonically_increasing_id().cast("string").alias("message_id"), F.col("value").cast("binary").alias("data")
    )
    back = message_ops.parsed_events(message_ops.parse_bodies(bodies)).select(*CLEAN_COLUMNS)
    events = raw_trips.canonical_trips(spark, sf0001)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    attrs = report.appended.select(F.col("attributes")["trip_id"].alias("t"), F.get_json_object("value", "$.trip_id").alias("b"))
    assert attrs.where(F.col("t") != F.col("b")).count() == 0


def test_batch_loads_rerun_add_nothing(spark, sf0001, scratch):
    clean = f"{scratch}/clean"
    first = loads.raw_batch_load(spark, f"{sf0001}/raw_trips.parquet", clean, f"{scratch}/dead", "january").appended.count()
    assert first == raw_trips.dedup_trips(spark, sf0001).count()
    assert loads.raw_batch_load(spark, f"{sf0001}/raw_trips.parquet", clean, f"{scratch}/dead", "january").appended.count() == 0
    msgs = messages.read_messages(spark, sf0001)
    ingest = loads.message_batch_ingest(spark, msgs, clean, f"{scratch}/dead_m", f"{scratch}/archive", "january")
    assert ingest.appended.count() == ingest.counts["deduplicated"]
    again = loads.message_batch_ingest(spark, msgs, clean, f"{scratch}/dead_m", f"{scratch}/archive", "january")
    assert again.appended.count() == 0
    assert spark.read.text(f"{scratch}/archive").count() == ingest.counts["deduplicated"]
    assert spark.read.json(f"{scratch}/dead_m").count() == ingest.counts["messages"] - ingest.counts["valid"]
