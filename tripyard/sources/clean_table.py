"""The clean-trip table: day-partitioned Parquet with date-scoped reads and idempotent appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import to_date_value
from tripyard.schemas import CLEAN_COLUMNS, CLEAN_REQUIRED, CLEAN_SCHEMA
from tripyard.sources.tables import path_exists


def read_clean_range(
    spark: SparkSession, path: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Read the clean-trip table for ``start`` to ``end`` only; a read without both is refused.

    The range is a filter on the partition column, so only partitions in range are listed and
    read (and row groups are skipped on an unpartitioned export).
    """
    if start is None or end is None:
        raise ValueError("a clean-trip read needs a start and an end date")
    lo, hi = to_date_value(start), to_date_value(end)
    df = spark.read.parquet(path)
    return df.where(F.col("pickup_date").between(F.lit(lo), F.lit(hi))).select(*CLEAN_COLUMNS)


def read_clean_days(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame:
    """Read the clean-trip table for the given days only; no other partition is listed or read."""
    return spark.read.parquet(path).where(F.col("pickup_date").isin(days)).select(*CLEAN_COLUMNS)


def checked_rows(rows: DataFrame) -> DataFrame:
    """Cast to the table schema and fail the write when a not-null column is NULL."""
    missing = None
    for name in CLEAN_REQUIRED:
        cond = F.col(name).isNull()
        missing = cond if missing is None else missing | cond
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields]
    ).withColumn(
        "trip_id",
        F.when(missing, F.raise_error(F.lit("clean trip row lacks a not-null column"))).otherwise(
            F.col("trip_id")
        ),
    )


def layout_for_write(rows: DataFrame) -> DataFrame:
    """Group rows by day for few files per partition, and sort within files by day and both zones so
    Parquet min/max statistics cluster on zones.

    A rebalance lets Spark size the writers from the shuffled bytes: a large day is split into as
    many as it needs (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each), small days share one.
    """
    return rows.hint("rebalance", "pickup_date").sortWithinPartitions(
        "pickup_date", "pickup_location_id", "dropoff_location_id"
    )


def touched_dates(rows: DataFrame, column: str = "pickup_date") -> list[dt.date]:
    """Distinct days in ``rows``; bounded by the calendar, so safe to bring to the driver."""
    return sorted(r[0] for r in rows.select(column).distinct().collect() if r[0] is not None)


def new_rows_only(spark: SparkSession, rows: DataFrame, path: str, dates: list[dt.date]) -> DataFrame:
    """Drop rows whose (trip_id, pickup_date) the table already holds, reading only ``dates``."""
    if not dates or not path_exists(spark, path):
        return rows
    # distinct keys first: repeats of one stored trip are combined map-side, so no join task
    # receives a hot key's whole history
    stored = (
        spark.read.schema(CLEAN_SCHEMA)
        .parquet(path)
        .where(F.col("pickup_date").isin(dates))
        .select("trip_id", "pickup_date")
        .distinct()
    )
    return rows.join(stored, ["trip_id", "pickup_date"], "left_anti").select(*rows.columns)


def fresh_rows(
    spark: SparkSession, rows: DataFrame, path: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """The rows of ``rows`` the table at ``path`` does not hold yet (by trip id and day), cast
    to the table schema and checked for not-null columns.

    ``dates`` are the days ``rows`` touch (any superset will do); when absent they are
    computed from ``rows``, which is then read twice. Callers store the result before they
    append it: evaluated again after the append, it would be empty.
    """
    checked = checked_rows(rows)
    if dates is None:
        dates = touched_dates(checked)
    return new_rows_only(spark, checked, path, dates)


def write_clean(rows: DataFrame, path: str) -> None:
    """Append rows to the table, partitioned by ``pickup_date``; stored partitions are untouched."""
    layout_for_write(rows).write.mode("append").partitionBy("pickup_date").parquet(path)


def append_clean(
    spark: SparkSession, rows: DataFrame, path: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """Append trips to the table at ``path``, partitioned by ``pickup_date``, append only.

    Stored partitions are never rewritten. Rows already stored under the same trip id and day
    are skipped, so retrying a load that committed adds nothing. A row lacking a not-null
    column fails the write before anything is committed. ``rows`` must hold one row per trip
    id and day. Returns the appended rows, read from a reliable checkpoint in the session's
    checkpoint folder.
    """
    fresh = fresh_rows(spark, rows, path, dates).checkpoint()
    write_clean(fresh, path)
    return fresh
