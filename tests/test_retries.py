"""Loads and micro-batches that fail, run again or start over lose and repeat nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions.times import DEFAULT_AS_OF
from tripyard.operators import messages
from tripyard.plans import loads
from tripyard.streaming import ingest


@pytest.fixture()
def events(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/trip_messages.parquet")
    classified = messages.classify_messages(table, DEFAULT_AS_OF, carry=["publish_time"])
    return ingest.trip_arrivals(messages.valid_events(classified, carry=["message_id", "publish_time"]))


def _writer(folder):
    return ingest.CleanBatchWriter(f"{folder}/clean", f"{folder}/archive", f"{folder}/progress")


def _state(spark, folder):
    trips = sorted(r[0] for r in spark.read.parquet(f"{folder}/clean").select("trip_id").collect())
    lines = sorted(r[0] for r in ingest.read_archive_lines(spark, f"{folder}/archive").select("trip_id").collect())
    counts = [(r["batch_id"], r["emitted_rows"], r["seen_max"]) for r in ingest.read_progress(spark, f"{folder}/progress").collect()]
    return trips, lines, counts


@pytest.mark.parametrize("stop", ["before the append", "after the append", "after the batch"])
def test_a_retried_batch_ends_like_an_undisturbed_one(spark, events, scratch, monkeypatch, stop):
    _writer(f"{scratch}/plain")(events, 0)
    append = ingest.write_clean

    def failing(rows, path):
        if stop != "before the append":
            append(rows, path)
        if stop != "after the batch":
            raise OSError("stopped by the test")

    monkeypatch.setattr(ingest, "write_clean", failing)
    try:
        _writer(f"{scratch}/retried")(events, 0)
    except OSError:
        pass
    monkeypatch.setattr(ingest, "write_clean", append)
    _writer(f"{scratch}/retried")(events, 0)
    trips, lines, counts = _state(spark, f"{scratch}/retried")
    assert (trips, lines, counts) == _state(spark, f"{scratch}/plain")
    assert trips == lines and counts[0][1] == len(trips) > 0


def test_a_new_checkpoint_keeps_the_archive_of_the_old_one(spark, events, scratch):
    context = spark.sparkContext
    try:
        for query, half in (("first", 0), ("second", 1)):
            context.setLocalProperty("sql.streaming.queryId", query)
            _writer(scratch)(events.where(F.pmod(F.xxhash64("trip_id"), F.lit(2)) == half), 0)
    finally:
        context.setLocalProperty("sql.streaming.queryId", None)
    trips, lines, counts = _state(spark, scratch)
    assert trips == lines and len(counts) == 2 and all(c[1] > 0 for c in counts)


def test_loads_keep_each_others_dead_letters_and_archive(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/trip_messages.parquet")
    parts = {name: table.where(F.pmod(F.xxhash64("message_id"), F.lit(2)) == k) for k, name in enumerate(("odd", "even"))}
    for name in ("odd", "even", "even"):
        loads.message_batch_ingest(spark, parts[name], f"{scratch}/clean", f"{scratch}/dead", f"{scratch}/archive", name)
    dead = spark.read.json(f"{scratch}/dead").groupBy("load").count().collect()
    expected = {
        name: messages.dead_letters(messages.classify_messages(part, DEFAULT_AS_OF), DEFAULT_AS_OF).count()
        for name, part in parts.items()
    }
    assert {r["load"]: r["count"] for r in dead} == expected
    assert {r["load"] for r in spark.read.text(f"{scratch}/archive").select("load").distinct().collect()} == set(parts)


def test_the_clock_may_be_a_column(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/trip_messages.parquet")
    past = dt.datetime(2020, 1, 1)
    fixed = messages.valid_events(messages.classify_messages(table, past)).count()
    moving = messages.valid_events(messages.classify_messages(table, F.current_timestamp())).count()
    assert fixed < moving
