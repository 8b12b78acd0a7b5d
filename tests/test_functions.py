"""Column expressions against the Python forms they reproduce."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripyard.functions.numbers import fixed_decimals, float_text, grouped_count
from tripyard.functions.text import is_valid_utf8, payload_excerpt
from tripyard.functions.times import iso_text, parse_iso_time
from tripyard.functions.trip_id import id_text, trip_id

UTC = dt.timezone.utc


def _ids(spark, rows):
    df = spark.createDataFrame(
        rows, "v long, p timestamp, d timestamp, pu long, do long, fare double"
    )
    cols = [F.col(c) for c in ("v", "p", "d", "pu", "do", "fare")]
    return [(r[0], r[1]) for r in df.select(id_text(*cols), trip_id(*cols)).collect()]


def test_trip_ids_of_known_texts(spark):
    evening = dt.datetime(2024, 1, 9, 18, 5)
    rows = [
        (2, evening, evening.replace(minute=31), 48, 79, 31.2),
        (2, evening, None, 48, 0, None),
        (0, evening.replace(microsecond=250), None, 7, 1, 0.0),
        (6, evening, evening.replace(minute=0), 265, 264, -4.25),
    ]
    assert _ids(spark, rows) == [
        ("2|2024-01-09T18:05:00|2024-01-09T18:31:00|48|79|31.20", "43f973e5461cabbe67920ea688e96fb6"),
        ("2|2024-01-09T18:05:00||48||", "4d91f8a7c77d215509eb65516255226d"),
        ("|2024-01-09T18:05:00.000250||7|1|0.00", "9643fc834e8e830d2816cc550c89c43f"),
        ("6|2024-01-09T18:05:00|2024-01-09T18:00:00|265|264|-4.25", "4174b14e7e5730d591f6c748942691bb"),
    ]


def test_fixed_decimals_round_half_even_on_binary_value(spark):
    values = [2.675, 0.125, 0.375, 1.005, -0.001, 0.0, 25.5, 1234567.891, 0.5, 1.5, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed_decimals(F.col("x"), 2)).collect()]
    assert got == [f"{v:.2f}" for v in values]
    got0 = [r[0] for r in df.select(fixed_decimals(F.col("x"), 0)).collect()]
    assert got0 == [f"{v:.0f}" for v in values]


def test_float_text_matches_python_repr(spark):
    rng = random.Random(3)
    values = [25.5, -10.0, 10000000.0, 12345678.9, 0.001, 0.0001, 1e-05, 1e16, 1.5e22, 2000.0, 0.1 + 0.2, -0.0, 123.456, 1e15, 9999999.0]
    values += [round(rng.uniform(-2000, 2000), rng.choice([0, 1, 2, 3])) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_grouped_count(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (1234567,)], "n long")
    assert [r[0] for r in df.select(grouped_count(F.col("n"))).collect()] == ["0", "999", "1,000", "1,234,567"]


def test_iso_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 10, 30, tzinfo=UTC),), (dt.datetime(2024, 1, 15, 10, 30, 0, 120000, tzinfo=UTC),)],
        "t timestamp",
    )
    assert [r[0] for r in df.select(iso_text(F.col("t"))).collect()] == ["2024-01-15T10:30:00", "2024-01-15T10:30:00.120000"]


def test_parse_iso_time(spark):
    cases = {
        "2024-01-15T23:30:00-05:00": dt.datetime(2024, 1, 16, 4, 30),
        "2024-01-15T10:30:00Z": dt.datetime(2024, 1, 15, 10, 30),
        "2024-01-15 10:30:00": dt.datetime(2024, 1, 15, 10, 30),
        "2024-01-15T10:30:00.5": dt.datetime(2024, 1, 15, 10, 30, 0, 500000),
        "2024-01-15T10:30:00.1234567": dt.datetime(2024, 1, 15, 10, 30, 0, 123456),
        "2024-01-15T10": dt.datetime(2024, 1, 15, 10),
        "2024-01-15T10:30": dt.datetime(2024, 1, 15, 10, 30),
        "2024-01-15": dt.datetime(2024, 1, 15),
        "2024-01-15T10:30:00+01:30": dt.datetime(2024, 1, 15, 9, 0),
        "": None,
        "junk": None,
        "2024-13-01T00:00:00": None,
        "2024-01-15T99:00:00": None,
        "2024-02-30": None,
        "2024": None,
        "10:30:00": None,
        "2024-01-15T10:30:00 junk": None,
        "2024-01-15T10:30:00+19:00": dt.datetime(2024, 1, 14, 15, 30),
        "2024-01-15T10:30:00-23:59": dt.datetime(2024, 1, 16, 10, 29),
        "2024-01-15T10:30:00+24:00": None,
        "2024-01-15T10:30:00Z\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_iso_time(F.col("s")).cast("timestamp_ntz")).collect()}
    assert got == cases


def test_times_that_do_not_exist_are_not_parsed(spark):
    texts = ["2023-02-29T10:00:00", "2024-13-01 10:00:00", "2024-01-01T24:00:00", "2024-01-01T23:59:60Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert df.where(parse_iso_time(F.col("s")).isNotNull()).count() == 0


def test_payload_excerpt_matches_python_decode(spark):
    # made-up bodies, including invalid UTF-8 bytes, for the test
    bodies = [b"", b'{"a": 1}', b"ab\xffcd", "héllo".encode(), b"\xe2\x82", b"x" * 1500, ("é" * 1200).encode()]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "data binary")
    got = df.select(payload_excerpt(F.col("data")), is_valid_utf8(F.col("data"))).collect()
    for body, row in zip(bodies, got):
        assert row[0] == body.decode("utf-8", errors="replace")[:1000]
        try:
            body.decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        assert row[1] == ok


def test_parse_iso_time_against_python(spark):
    import re

    rng = random.Random(11)
    shape = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d+)?)?)?(Z|[+-]\d{2}:\d{2})?)?$")
    texts = []
    for _ in range(600):
        y, mo, d = rng.randrange(1990, 2040), rng.randrange(0, 14), rng.randrange(0, 33)
        h, mi, s = rng.randrange(0, 26), rng.randrange(0, 62), rng.randrange(0, 62)
        text = f"{y:04d}-{mo:02d}-{d:02d}"
        form = rng.randrange(6)
        if form >= 1:
            text += rng.choice("T ") + f"{h:02d}"
        if form >= 2:
            text += f":{mi:02d}"
        if form >= 3:
            text += f":{s:02d}"
        if form >= 4:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randrange(1, 9)))
        if form >= 1 and rng.random() < 0.4:
            text += rng.choice(["Z", f"+{rng.randrange(0, 15):02d}:{rng.choice([0, 30, 45]):02d}", f"-{rng.randrange(0, 15):02d}:00"])
        texts.append(text)

    def expected(text):
        if not shape.match(text):
            return None
        normal = re.sub(r"[.,](\d{1,6})\d*", r".\1", text.replace("Z", "+00:00"))
        try:
            t = dt.datetime.fromisoformat(normal)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(UTC).replace(tzinfo=None)
        return t

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_iso_time(F.col("s")).cast("timestamp_ntz")).collect()}
    mismatches = [(t, got[t], expected(t)) for t in texts if got[t] != expected(t)]
    assert not mismatches, mismatches[:5]
