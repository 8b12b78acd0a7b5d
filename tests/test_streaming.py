"""Lateness and first-arrival dedup against a brute-force pass in arrival order, and a
file-stream run with a restart."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tripyard.functions.times import DEFAULT_AS_OF
from tripyard.operators import messages
from tripyard.schemas import CLEAN_COLUMNS
from tripyard.sources.archive import read_archive
from tripyard.streaming import ingest
from tripyard.streaming.activity import start_activity_stream, zone_activity
from tripyard.streaming.lateness import first_arrivals, with_lateness

DAY = 86_400
LATE = 21_600
T0 = dt.datetime(2024, 1, 10)


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        pickup = T0 + dt.timedelta(seconds=rng.randrange(0, 6 * DAY))
        delay = rng.choice([5, 60, 3600, 20 * 3600, 40 * 3600])
        publish = pickup + dt.timedelta(seconds=delay + rng.randrange(0, 600))
        trip = f"t{rng.randrange(0, n // 2)}"
        rows.append((str(rng.randrange(1, 10_000)), publish, trip, pickup))
    # a redelivery and a same-second tie
    rows.append(rows[0])
    rows.append((str(int(rows[1][0]) + 1), rows[1][1], rows[1][2], rows[1][3]))
    return rows


def _brute_force_late(rows, seen_before=None):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], int(rows[i][0])))
    late = {}
    best = seen_before
    for pos, i in enumerate(order):
        mid, publish, trip, pickup = rows[i]
        window_start = dt.datetime.combine(pickup.date(), dt.time())
        cutoff = window_start + dt.timedelta(seconds=DAY + LATE)
        earlier = [rows[j][3] for j in order[:pos] if (rows[j][1], int(rows[j][0])) < (publish, int(mid))]
        top = max(earlier + ([best] if best else []), default=None)
        late[i] = top is not None and cutoff <= top
    return late


def test_lateness_matches_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _rows(120, seed)
        seen = T0 + dt.timedelta(days=2, hours=3) if seed == 3 else None
        df = spark.createDataFrame(
            [(i,) + r for i, r in enumerate(rows)],
            "idx long, message_id string, publish_time timestamp, trip_id string, pickup_datetime timestamp",
        )
        got = {r["idx"]: r["late"] for r in with_lateness(df, seen, DAY, LATE).collect()}
        assert got == _brute_force_late(rows, seen)


def test_first_arrival_kept_whole(spark):
    rows = [("2", T0 + dt.timedelta(hours=2), "a", T0, 1.0), ("1", T0 + dt.timedelta(hours=2), "a", T0, 2.0),
            ("0", T0 + dt.timedelta(hours=3), "a", T0, 3.0), ("5", T0, "b", T0, 4.0)]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp, trip_id string, pickup_datetime timestamp, fare double")
    got = {r["trip_id"]: r["fare"] for r in first_arrivals(df, ["trip_id", "message_id", "fare"], DAY).collect()}
    assert got == {"a": 2.0, "b": 4.0}


def _expected_trips(msgs, clock):
    """One pass over all messages as a batch: exact lateness, then the first arrival of each trip."""
    classified = messages.classify_messages(msgs, clock, carry=["publish_time"])
    valid = messages.valid_events(classified, carry=["message_id", "publish_time"])
    return first_arrivals(with_lateness(valid).where("NOT late"), CLEAN_COLUMNS)


@pytest.mark.parametrize("table, clock", [("trip_messages", DEFAULT_AS_OF), ("partner_messages", None)])
def test_a_restarted_file_stream_equals_one_batch(spark, scratch, sf0001, table, clock):
    clock = clock or F.col("publish_time")
    msgs = spark.read.parquet(f"{sf0001}/{table}.parquet").select("message_id", "publish_time", "attributes", "data")
    days = sorted(r[0] for r in msgs.select(F.to_date("publish_time")).distinct().collect())
    source = os.path.join(scratch, "broker")
    os.makedirs(source)
    for k, part in enumerate((days[: len(days) // 2], days[len(days) // 2 :])):
        for j, day in enumerate(part):
            out = os.path.join(source, f"day_{day}")
            msgs.where(F.to_date("publish_time") == F.lit(day)).coalesce(1).write.parquet(out)
            stamp = 1_700_000_000 + 60 * (k * 1000 + j)
            for name in os.listdir(out):
                os.utime(os.path.join(out, name), (stamp, stamp))
        stream = ingest.read_message_stream(spark, f"{source}/*", 3)
        sorting = ingest.MessageBatchWriter(f"{scratch}/dead", f"{scratch}/late", f"{scratch}/progress")
        storing = ingest.CleanBatchWriter(f"{scratch}/clean", f"{scratch}/archive", f"{scratch}/progress")
        q1 = ingest.start_message_stream(stream, sorting, f"{scratch}/cp_messages", clock)
        q2 = ingest.start_clean_stream(stream, storing, f"{scratch}/cp_trips", clock)
        q1.awaitTermination()
        q2.awaitTermination()
        start_activity_stream(spark, f"{scratch}/archive", f"{scratch}/activity", f"{scratch}/cp_activity").awaitTermination()
    clean = spark.read.parquet(f"{scratch}/clean")
    late = spark.read.parquet(f"{scratch}/late")
    archive = ingest.read_archive_lines(spark, f"{scratch}/archive")
    assert clean.count() == clean.select("trip_id", "pickup_date").distinct().count()
    assert archive.count() == clean.count()
    expected = _expected_trips(msgs, clock)
    assert clean.select(*CLEAN_COLUMNS).exceptAll(expected).count() == 0 and clean.count() == expected.count() > 0
    assert read_archive(spark, f"{scratch}/archive").select("trip.*").exceptAll(expected).count() == 0
    counts = ingest.read_progress(spark, f"{scratch}/progress").agg(F.sum("valid_rows"), F.sum("late_rows")).first()
    assert msgs.count() == spark.read.json(f"{scratch}/dead").count() + counts[0] and counts[1] == late.count()
    activity = spark.read.parquet(f"{scratch}/activity")
    assert activity.select(zone_activity(expected).columns).exceptAll(zone_activity(expected)).count() == 0
    assert activity.agg(F.sum("trip_count")).first()[0] == clean.count()


def test_value_streams_are_adapted(spark):
    # a made-up broker record in the shape of a Kafka source row, for the test
    df = spark.createDataFrame(
        [(bytearray(b'{"trip_id": "x"}'), "trips", 3, 41, T0)],
        "value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    row = ingest.as_message_stream(df).select("message_id", "publish_time", "data").first()
    assert row["message_id"] == "trips:3:41" and row["publish_time"] == T0 and bytes(row["data"]) == b'{"trip_id": "x"}'


def test_late_data_batches(spark, scratch):
    """One micro-batch per step, a one-day window and six hours of lateness."""
    day = dt.datetime(2024, 1, 15)
    steps = [
        [("a", day + dt.timedelta(hours=1)), ("a", day + dt.timedelta(hours=1))],
        [("b", day + dt.timedelta(hours=20))],
        [("b2", day + dt.timedelta(hours=20, seconds=1))],
        [("c", day + dt.timedelta(hours=2)), ("a", day + dt.timedelta(hours=1))],
        [("d", day + dt.timedelta(days=1, hours=7))],
        [("d2", day + dt.timedelta(days=1, hours=7, seconds=1))],
        [("e", day + dt.timedelta(hours=23))],
    ]
    seq = 0
    for batch_id, rows in enumerate(steps):
        data = []
        for trip, pickup in rows:
            seq += 1
            publish = dt.datetime(2024, 1, 20) + dt.timedelta(minutes=seq)
            data.append((str(seq), publish, trip, pickup, pickup.date(), 100, 1, 1, 1, 1.0, 10.0, 1.0, 11.0, 1, publish))
        schema = (
            "message_id string, publish_time timestamp, trip_id string, pickup_datetime timestamp, pickup_date date, "
            "pickup_location_id long, dropoff_location_id long, vendor_id long, passenger_count long, "
            "trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type long, "
            "ingestion_timestamp timestamp"
        )
        batch = spark.createDataFrame(data, schema).withColumn("dropoff_datetime", F.col("pickup_datetime"))
        batch.select("message_id", "publish_time", *CLEAN_COLUMNS).coalesce(1).write.parquet(f"{scratch}/valid/{batch_id}")
        for name in os.listdir(f"{scratch}/valid/{batch_id}"):
            os.utime(f"{scratch}/valid/{batch_id}/{name}", (1_700_000_000 + batch_id,) * 2)
    files = spark.readStream.schema(spark.read.parquet(f"{scratch}/valid/0").schema).option("maxFilesPerTrigger", 1)
    writer = ingest.CleanBatchWriter(f"{scratch}/clean", None, f"{scratch}/progress")
    ingest.start_trip_stream(files.parquet(f"{scratch}/valid/*"), writer, f"{scratch}/cp").awaitTermination()
    emitted = [r["emitted_rows"] for r in ingest.read_progress(spark, f"{scratch}/progress").orderBy("batch_id").collect()]
    ids = sorted(r["trip_id"] for r in spark.read.parquet(f"{scratch}/clean").collect())
    assert ids == ["a", "b", "b2", "c", "d", "d2"]
    assert emitted[:7] == [1, 1, 1, 1, 1, 1, 0] and not any(emitted[7:])
