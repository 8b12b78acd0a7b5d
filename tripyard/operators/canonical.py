"""Raw trips to canonical trip events: required fields, renaming, ids and domain bounds.

Rows that lack a required field or break a bound are dropped from the canonical output but
stay visible with a ``reject_reason``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import as_of_column, utc_day
from tripyard.functions.trip_id import trip_id
from tripyard.schemas import CLEAN_COLUMNS, MAX_ZONE_ID, MIN_ZONE_ID, RAW_COLUMNS
from tripyard.sources.raw_files import conform_with_flag

# Domain bounds of the canonical event, inclusive; NULL passes. Checked in this order.
BOUNDS: list[tuple[str, float | None, float | None]] = [
    ("vendor_id", 1, 6),
    ("pickup_location_id", MIN_ZONE_ID, MAX_ZONE_ID),
    ("dropoff_location_id", MIN_ZONE_ID, MAX_ZONE_ID),
    ("passenger_count", 0, 9),
    ("trip_distance", 0, None),
    ("tip_amount", 0, None),
    ("payment_type", 0, 6),
]


def passengers(raw_count: Column) -> Column:
    """NULL when the raw count is NULL or 0, else truncated toward zero (0.5 gives 0)."""
    return F.when(raw_count != 0, raw_count.try_cast("long"))


def bound_holds(value: Column, lo: float | None, hi: float | None) -> Column:
    """True when ``value`` is NULL or within the inclusive bounds."""
    cond = value.isNull()
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (value >= F.lit(lo))
    if hi is not None:
        inside = inside & (value <= F.lit(hi))
    return cond | inside


def bad_bound_columns(cols: dict[str, Column]) -> Column:
    """Names of the fields that break a bound, in bound order; empty when all hold."""
    names = [F.when(~bound_holds(cols[name], lo, hi), F.lit(name)) for name, lo, hi in BOUNDS]
    return F.array_compact(F.array(*names))


def canonical_columns(as_of: dt.datetime | str | None = None) -> dict[str, Column]:
    """Canonical columns computed from conformed raw columns, in table order."""
    pickup = F.col("tpep_pickup_datetime")
    raw_passengers = F.col("passenger_count")
    # a raw count that is not 0 but cannot be truncated into a long (infinity) breaks the bound
    passenger = F.when(
        raw_passengers.isNotNull() & (raw_passengers != 0) & passengers(raw_passengers).isNull(),
        F.lit(-1).cast("long"),
    ).otherwise(passengers(raw_passengers))
    return {
        "trip_id": trip_id(
            F.col("VendorID"),
            pickup,
            F.col("tpep_dropoff_datetime"),
            F.col("PULocationID"),
            F.col("DOLocationID"),
            F.col("fare_amount"),
        ),
        "pickup_datetime": pickup,
        "dropoff_datetime": F.col("tpep_dropoff_datetime"),
        "pickup_date": utc_day(pickup),
        "pickup_location_id": F.col("PULocationID"),
        "dropoff_location_id": F.col("DOLocationID"),
        "vendor_id": F.col("VendorID"),
        "passenger_count": passenger,
        "trip_distance": F.col("trip_distance"),
        "fare_amount": F.col("fare_amount"),
        "tip_amount": F.col("tip_amount"),
        "total_amount": F.col("total_amount"),
        "payment_type": F.col("payment_type"),
        "ingestion_timestamp": as_of_column(as_of),
    }


def classify_raw(conformed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Conformed raw rows with their canonical columns (``c_`` prefix), ``reject_reason`` and
    ``bad_columns``. One narrow projection: no shuffle."""
    cols = canonical_columns(as_of)
    bad = bad_bound_columns(cols)
    reason = (
        F.when(F.col("tpep_pickup_datetime").isNull(), F.lit("missing_pickup_datetime"))
        .when(F.col("PULocationID").isNull(), F.lit("missing_pickup_location_id"))
        .when(F.size(bad) > 0, F.lit("out_of_bounds"))
    )
    return conformed.select(
        *[F.col(c) for c in RAW_COLUMNS],
        *[cols[name].alias("c_" + name) for name in CLEAN_COLUMNS],
        reason.alias("reject_reason"),
        F.when(reason == "out_of_bounds", bad).otherwise(F.array().cast("array<string>")).alias(
            "bad_columns"
        ),
    )


def canonicalize(conformed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Canonical trip events of the rows that pass; the others are dropped silently."""
    classified = classify_raw(conformed, as_of)
    return classified.where(F.col("reject_reason").isNull()).select(
        *[F.col("c_" + name).alias(name) for name in CLEAN_COLUMNS]
    )


def rejected_rows(conformed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The raw rows canonicalization drops, with ``reject_reason`` and ``bad_columns``."""
    classified = classify_raw(conformed, as_of)
    return classified.where(F.col("reject_reason").isNotNull()).select(
        *RAW_COLUMNS, "reject_reason", "bad_columns"
    )


def with_trip_ids(conformed: DataFrame) -> DataFrame:
    """The six identifying raw fields of every row and its trip id."""
    return conformed.select(
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
        trip_id(
            F.col("VendorID"),
            F.col("tpep_pickup_datetime"),
            F.col("tpep_dropoff_datetime"),
            F.col("PULocationID"),
            F.col("DOLocationID"),
            F.col("fare_amount"),
        ).alias("trip_id"),
    )


def first_rows(raw: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` raw rows in file order (file path, then row position) that conform.

    ``None`` keeps every conforming row and 0 keeps none. The limit is a distributed top-n
    (each task keeps its first ``n``), not a global sort.
    """
    positioned = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    conformed = conform_with_flag(positioned, keep=["_file", "_row"]).where("conformed")
    if n is not None:
        conformed = conformed.orderBy("_file", "_row").limit(n)
    return conformed.drop("_file", "_row", "conformed")


def ingest_counts(flagged: DataFrame) -> DataFrame:
    """One row accounting for a raw load, from all rows carrying the ``conformed`` flag.

    raw_rows, conformed, transformed (kept by canonicalization), skipped (dropped by it) and
    published (one message per transformed row), from one scan and one global aggregate.
    """
    bad = bad_bound_columns(canonical_columns())
    kept = (
        F.col("conformed")
        & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("PULocationID").isNotNull()
        & (F.size(bad) == 0)
    )
    counts = flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("conformed")).alias("conformed"),
        F.count_if(kept).alias("transformed"),
    )
    return counts.select(
        "raw_rows",
        "conformed",
        "transformed",
        (F.col("conformed") - F.col("transformed")).alias("skipped"),
        F.col("transformed").alias("published"),
    )
