"""Whole-table results against plain-Python versions of the same rules."""

import datetime as dt
import json
import math
import re

import pytest

from tripyard.plans import messages as message_jobs

AS_OF = dt.datetime(2024, 2, 1)


_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d+)?)?)?(Z|[+-]\d{2}:\d{2})?)?$")


def _py_time(v):
    if not isinstance(v, str) or not _ISO.match(v):
        raise ValueError("time")
    text = re.sub(r"[.,](\d{1,6})\d*", r".\1", v.replace("Z", "+00:00"))
    t = dt.datetime.fromisoformat(text)
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _py_int(v):
    if isinstance(v, bool):
        raise ValueError("int")
    if isinstance(v, int):
        return v
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v):
        return int(v)
    raise ValueError("int")


def _py_parse(body):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "parse_error", None
    try:
        doc = json.loads(text)
    except json.JSONDecodeError:
        return "json_decode_error", None
    try:
        if not isinstance(doc, dict):
            raise ValueError("not an object")
        out = {}
        if not isinstance(doc.get("trip_id"), str):
            raise ValueError("trip_id")
        out["trip_id"] = doc["trip_id"]
        for name in ("pickup_datetime", "dropoff_datetime", "ingestion_timestamp"):
            v = doc.get(name)
            if name not in doc:
                out[name] = AS_OF if name == "ingestion_timestamp" else None
                if name == "pickup_datetime":
                    raise ValueError("required")
            elif v is None:
                if name != "dropoff_datetime":
                    raise ValueError("null")
                out[name] = None
            else:
                out[name] = _py_time(v)
        bounds = {"vendor_id": (1, 6), "pickup_location_id": (1, 265), "dropoff_location_id": (1, 265),
                  "passenger_count": (0, 9), "payment_type": (0, 6)}
        for name, (lo, hi) in bounds.items():
            v = doc.get(name)
            if v is None:
                if name == "pickup_location_id":
                    raise ValueError("required")
                out[name] = None
                continue
            out[name] = _py_int(v)
            if not lo <= out[name] <= hi:
                raise ValueError("bound")
        for name in ("trip_distance", "fare_amount", "tip_amount", "total_amount"):
            v = doc.get(name)
            if v is None:
                out[name] = None
                continue
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                raise ValueError("number")
            out[name] = float(v)
            if name in ("trip_distance", "tip_amount") and out[name] < 0:
                raise ValueError("bound")
        out["pickup_date"] = out["pickup_datetime"].date()
        return None, out
    except (ValueError, TypeError, OverflowError):
        return "parse_error", None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_parse_classes_and_values(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    msgs = {r["message_id"]: bytes(r["data"]) for r in message_jobs.read_messages(spark, sf_dir).collect()}
    parsed = {r["message_id"]: r for r in message_jobs.parse_messages(spark, sf_dir).collect()}
    dead = {r["message_id"]: r["error"] for r in message_jobs.parse_dead_letters(spark, sf_dir).collect()}
    classes = {}
    for mid, body in msgs.items():
        error, event = _py_parse(body)
        classes[error] = classes.get(error, 0) + 1
        if error is None:
            row = parsed[mid]
            for name, value in event.items():
                assert row[name] == value, (mid, name, body[:200])
        else:
            assert dead[mid] == error, (mid, body[:200])
    assert classes.get("json_decode_error") and classes.get("parse_error") and classes.get(None)
