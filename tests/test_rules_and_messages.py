"""Canonicalization, business rules and message parsing on small rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tripyard.operators import canonical, messages, rules
from tripyard.schemas import RAW_SCHEMA
from tripyard.sources.raw_files import conform_raw, read_raw_files

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
START = dt.datetime(2024, 1, 9, 18, 5)
TRIP = {
    "VendorID": 2,
    "tpep_pickup_datetime": START,
    "tpep_dropoff_datetime": START + dt.timedelta(minutes=26),
    "passenger_count": 3.0,
    "trip_distance": 7.25,
    "PULocationID": 48,
    "DOLocationID": 79,
    "payment_type": 2,
    "fare_amount": 31.2,
    "tip_amount": 4.4,
    "total_amount": 41.1,
}
#: One change to the trip, and the errors and warnings it brings; None: the row is dropped.
CASES = [
    ({}, [], []),
    ({"PULocationID": 300}, None, None),
    ({"DOLocationID": 0}, None, None),
    ({"VendorID": 8}, None, None),
    ({"passenger_count": 11.0}, None, None),
    ({"passenger_count": -2.0}, None, None),
    ({"tip_amount": -0.75}, None, None),
    ({"trip_distance": -2.5}, None, None),
    ({"tpep_pickup_datetime": None}, None, None),
    ({"fare_amount": -4.25}, ["Negative fare_amount: -4.25"], []),
    ({"fare_amount": 1500.5}, [], ["Unusually high fare_amount: 1500.5"]),
    ({"fare_amount": 1000.0, "trip_distance": 200.0}, [], []),
    ({"trip_distance": 310.0}, [], ["Unusually long trip_distance: 310.0"]),
    ({"total_amount": -7.0}, ["Negative total_amount: -7.0"], []),
    ({"fare_amount": -7.0, "total_amount": -7.5}, ["Negative fare_amount: -7.0", "Negative total_amount: -7.5"], []),
    ({"tpep_dropoff_datetime": START - dt.timedelta(minutes=4)}, ["dropoff_datetime before pickup_datetime"], []),
    ({"tpep_dropoff_datetime": START + dt.timedelta(seconds=12)}, [], ["Very short trip duration: 12 seconds"]),
    ({"tpep_dropoff_datetime": START + dt.timedelta(hours=30)}, [], ["Very long trip duration: 30.0 hours"]),
    (
        {"tpep_pickup_datetime": dt.datetime(2024, 2, 3, 4, 5, 6), "tpep_dropoff_datetime": None},
        ["pickup_datetime in future: 2024-02-03 04:05:06"],
        [],
    ),
    ({"tpep_pickup_datetime": dt.datetime(2024, 2, 1, 1, 0), "tpep_dropoff_datetime": None}, [], []),
    ({"passenger_count": 0.0}, [], []),
    ({"fare_amount": float("nan")}, [], []),
]


def _raw(spark, changes):
    rows = []
    for change in changes:
        row = dict(TRIP)
        row.update(change)
        rows.append(tuple(row.get(f.name) for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_messages_of_each_rule(spark):
    found = {r["idx"]: (r["errors"], r["warnings"]) for r in _raw_with_index(spark, [c for c, _, _ in CASES]).collect()}
    assert found == {k: (errors, warnings) for k, (_, errors, warnings) in enumerate(CASES) if errors is not None}


def _raw_with_index(spark, changes):
    raw = conform_raw(_raw(spark, [dict(c, RatecodeID=float(i)) for i, c in enumerate(changes)]))
    events = canonical.classify_raw(raw, AS_OF)
    kept = events.where(F.col("reject_reason").isNull()).select(
        F.col("RatecodeID").cast("int").alias("idx"),
        *[F.col("c_" + c).alias(c) for c in canonical.CLEAN_COLUMNS],
    )
    return rules.validate(kept, AS_OF)


def test_reject_reasons(spark):
    changes = [{"tpep_pickup_datetime": None}, {"PULocationID": None}, {"PULocationID": 300, "tip_amount": -0.75}, {}]
    got = canonical.rejected_rows(conform_raw(_raw(spark, changes)), AS_OF).collect()
    assert [(r["reject_reason"], r["bad_columns"]) for r in got] == [
        ("missing_pickup_datetime", []),
        ("missing_pickup_location_id", []),
        ("out_of_bounds", ["pickup_location_id", "tip_amount"]),
    ]


def test_rules_straight_on_events(spark):
    base = canonical.canonicalize(conform_raw(_raw(spark, [{}])), AS_OF)
    changes = {"pickup_location_id": 0, "dropoff_location_id": 271, "passenger_count": -2, "tip_amount": -0.75, "trip_distance": -2.5}
    row = rules.validate(base.withColumns({c: F.lit(v).cast(base.schema[c].dataType) for c, v in changes.items()}), AS_OF).first()
    assert sorted(row["errors"]) == [
        "Invalid dropoff_location_id: 271",
        "Invalid pickup_location_id: 0",
        "Negative passenger_count: -2",
        "Negative tip_amount: -0.75",
        "Negative trip_distance: -2.5",
    ]
    assert row["warnings"] == [] and not row["is_valid"]
    assert rules.validate(base.withColumn("passenger_count", F.lit(0).cast("long")), AS_OF).first()["warnings"] == ["Zero passenger_count"]


def test_rule_hits_always_fourteen(spark):
    events = canonical.canonicalize(conform_raw(_raw(spark, [{}, {"fare_amount": -1.0}])), AS_OF)
    hits = {r["rule"]: r["hits"] for r in rules.rule_hit_counts(events, AS_OF).collect()}
    assert len(hits) == 14
    assert hits["Negative fare_amount"] == 1 and hits["Zero passenger_count"] == 0


def _bodies(spark, bodies):
    rows = [(str(i), bytearray(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id string, data binary")


def test_message_classes(spark):
    good = {
        "trip_id": "made-up",
        "vendor_id": 2,
        "pickup_datetime": "2024-01-09T18:05:00",
        "dropoff_datetime": "2024-01-09T18:31:00",
        "pickup_location_id": 48,
        "dropoff_location_id": 79,
        "passenger_count": 3,
        "trip_distance": 7.25,
        "fare_amount": 31.2,
        "tip_amount": 4.4,
        "total_amount": 41.1,
        "payment_type": 2,
        "ingestion_timestamp": "2024-01-09T19:00:00",
        "pickup_date": "1999-01-01",
    }

    def body(**changes):
        d = dict(good)
        for k, v in changes.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d).encode()

    # made-up message bodies, several of them deliberately broken, for the test
    bodies = [
        body(),
        b"not valid json",
        b'{"vendor_id": 1}',
        b"",
        b"{'trip_id': 'x'}",
        b"[1]",
        b"null",
        b"\xff\xfe{}",
        body(pickup_location_id="132"),
        body(pickup_location_id=132.0),
        body(pickup_location_id=132.5),
        body(pickup_location_id=999),
        body(pickup_datetime="junk"),
        body(ingestion_timestamp=KeyError),
        body(ingestion_timestamp=None),
        body(pickup_datetime="2024-01-15T23:30:00-05:00"),
        body(fare_amount=-6.5),
        b"x" * 1500,
        body() + b" trailing",
        body(passenger_count=0),
        body() + b" " + body(),
        body() + b"}",
        body() + b" junk }",
        body()[:-1] + b', "trip_distance": 1.5}',
        body()[:-1] + b', "note": NaN}',
    ]
    parsed = messages.parse_bodies(_bodies(spark, bodies), AS_OF)
    rows = {int(r["message_id"]): r for r in parsed.collect()}
    classes = [rows[i]["parse_error"] for i in range(len(bodies))]
    assert classes == [
        None,
        "json_decode_error",
        "parse_error",
        "json_decode_error",
        "json_decode_error",
        "parse_error",
        "parse_error",
        "parse_error",
        None,
        None,
        "parse_error",
        "parse_error",
        "parse_error",
        None,
        "parse_error",
        None,
        None,
        "json_decode_error",
        "json_decode_error",
        None,
        "json_decode_error",
        "json_decode_error",
        "json_decode_error",
        None,
        "json_decode_error",
    ]
    assert rows[23]["trip_distance"] == 1.5
    assert rows[0]["pickup_date"] == dt.date(2024, 1, 9)
    assert rows[8]["pickup_location_id"] == 132 and rows[9]["pickup_location_id"] == 132
    assert rows[13]["ingestion_timestamp"] == AS_OF.replace(tzinfo=None)
    assert rows[15]["pickup_datetime"] == dt.datetime(2024, 1, 16, 4, 30)
    assert len(rows[17]["raw"]) == 1000
    assert all(rows[i]["parse_message"] for i in range(len(bodies)) if classes[i])

    classified = messages.classify_messages(_bodies(spark, bodies), AS_OF)
    dead = {int(r["message_id"]): r for r in messages.dead_letters(classified, AS_OF).collect()}
    assert dead[16]["error"] == "validation_failed"
    assert dead[16]["errors"] == ["Negative fare_amount: -6.5"]
    assert dead[16]["raw"] is None and dead[1]["errors"] is None
    valid = {int(r["message_id"]) for r in classified.where(F.col("dead_error").isNull()).collect()}
    assert valid | set(dead) == set(range(len(bodies))) and not valid & set(dead)
    warn = {int(r["message_id"]): r["warnings"] for r in classified.collect()}
    assert warn[19] == ["Zero passenger_count"]


def test_event_json_round_trip(spark, sf0001):
    from tripyard.functions.event_json import event_json

    events = canonical.canonicalize(conform_raw(spark.read.parquet(f"{sf0001}/raw_trips.parquet")), AS_OF)
    lines = events.select(F.monotonically_increasing_id().cast("string").alias("message_id"), event_json().cast("binary").alias("data"))
    back = messages.parsed_events(messages.parse_bodies(lines, AS_OF)).drop("message_id")
    assert back.count() == events.count()
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_folder_with_files_of_different_columns(spark, scratch):
    whole = _raw(spark, [{"airport_fee": 1.75, "passenger_count": 2.0}, {"airport_fee": 1.25}])
    whole.coalesce(1).write.parquet(f"{scratch}/raw", mode="append")
    older = _raw(spark, [{"passenger_count": 4.0}]).withColumn("passenger_count", F.col("passenger_count").cast("long"))
    older.drop("airport_fee").coalesce(1).write.parquet(f"{scratch}/raw", mode="append")
    rows = conform_raw(read_raw_files(spark, f"{scratch}/raw")).collect()
    assert sorted((r["passenger_count"], r["airport_fee"]) for r in rows if r["airport_fee"]) == [(2.0, 1.75), (3.0, 1.25)]
    assert [r["passenger_count"] for r in rows if r["airport_fee"] is None] == [4.0]
    assert canonical.first_rows(read_raw_files(spark, f"{scratch}/raw"), 2).count() == 2


def test_digit_strings_hold_nothing_but_digits(spark):
    # bodies made up for the test
    body = '{"trip_id": "a", "pickup_datetime": "2024-01-15T10:30:00", "pickup_location_id": "%s"}'
    rows = [(text, bytearray((body % text).encode())) for text in ("132", "132\\n", "132 ")]
    found = messages.parse_bodies(spark.createDataFrame(rows, "message_id string, data binary")).collect()
    assert [r["parse_error"] for r in found] == [None, "parse_error", "parse_error"]


def test_limits_of_another_feed(spark):
    row = (5, 300.0, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 12))
    columns = "pickup_location_id int, fare_amount double, pickup_datetime timestamp, dropoff_datetime timestamp"
    event = spark.createDataFrame([row], columns)
    for name in ("dropoff_location_id", "tip_amount", "total_amount", "trip_distance", "passenger_count"):
        event = event.withColumn(name, F.lit(None).cast("int"))
    own = rules.Limits(zones=(10, 20), fare=200, longest=dt.timedelta(hours=1))
    found = rules.validate(event, limits=own).first()
    assert found["errors"] == ["Invalid pickup_location_id: 5"] and len(found["warnings"]) == 2
    assert rules.validate(event).first()["errors"] == rules.validate(event).first()["warnings"] == []
