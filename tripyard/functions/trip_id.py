"""Deterministic trip id: a content hash of the six fields that identify a trip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.numbers import fixed_decimals
from tripyard.functions.times import iso_text


def _int_part(value: Column) -> Column:
    # NULL and 0 both give an empty part
    return F.when(value.isNull() | (value == 0), F.lit("")).otherwise(value.cast("string"))


def _time_part(value: Column) -> Column:
    return F.coalesce(iso_text(value), F.lit(""))


def id_text(
    vendor: Column, pickup: Column, dropoff: Column, pickup_zone: Column, dropoff_zone: Column, fare: Column
) -> Column:
    """The hashed text: six parts joined by '|', every NULL part empty so no separator is lost."""
    fare_part = F.coalesce(fixed_decimals(fare, 2), F.lit(""))
    return F.concat_ws(
        "|",
        _int_part(vendor),
        _time_part(pickup),
        _time_part(dropoff),
        _int_part(pickup_zone),
        _int_part(dropoff_zone),
        fare_part,
    )


def trip_id(
    vendor: Column, pickup: Column, dropoff: Column, pickup_zone: Column, dropoff_zone: Column, fare: Column
) -> Column:
    """First 32 lower-case hex digits of SHA-256 over the UTF-8 id text."""
    text = id_text(vendor, pickup, dropoff, pickup_zone, dropoff_zone, fare)
    return F.substring(F.sha2(text, 256), 1, 32)
