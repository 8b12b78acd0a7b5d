"""Rewriting stored days of the clean-trip table without ever holding the only copy of a row.

Overwriting a partition removes its files before the new ones are in place, so a job that stops in
between leaves the day empty. Here the new rows are first saved as a replacement: a complete table in
the hidden folder ``_replacements`` inside the clean table, which readers of the table pass over. It
counts as unfinished until the job that made it marks it done, and until then its rows count as stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tripyard.sources.clean_table import checked_rows, layout_for_write, touched_dates
from tripyard.sources.tables import folders_in, path_exists


@dataclass
class StoredTrips:
    """All rows of a clean table, with those of replacements that were not finished."""

    trips: DataFrame
    unfinished: list[str]
    unfinished_days: list[dt.date]


def unfinished_replacements(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete replacements whose job didn't come to its end."""
    return [
        folder
        for folder in folders_in(spark, f"{path}/_replacements")
        if path_exists(spark, f"{folder}/rows/_SUCCESS") and not path_exists(spark, f"{folder}/done")
    ]


def replacement_rows(spark: SparkSession, replacement: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{replacement}/rows").select(*CLEAN_COLUMNS)


def read_with_unfinished(spark: SparkSession, path: str) -> StoredTrips:
    """The table and what an interrupted job saved for it; rows of both can be there twice."""
    unfinished = unfinished_replacements(spark, path)
    trips = spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)
    days: set[dt.date] = set()
    for folder in unfinished:
        rows = replacement_rows(spark, folder)
        days.update(touched_dates(rows))
        trips = trips.unionByName(rows)
    return StoredTrips(trips, unfinished, sorted(days))


def new_replacement(path: str) -> str:
    """The folder for a new replacement of days of the table at ``path``."""
    return f"{path}/_replacements/{uuid.uuid4().hex}"


def save_replacement(spark: SparkSession, rows: DataFrame, path: str, folder: str | None = None) -> str:
    """Save all rows that some days are to have; returns the replacement's folder.

    What else a job wants to find there after it broke off, it writes before this.
    """
    folder = folder or new_replacement(path)
    checked_rows(rows).write.parquet(f"{folder}/rows")
    return folder


def replace_days(
    spark: SparkSession, replacement: str, path: str, layout: Callable[[DataFrame], DataFrame] = layout_for_write
) -> None:
    """Overwrite exactly the days that the replacement has rows for."""
    writer = layout(replacement_rows(spark, replacement)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("pickup_date").parquet(path)


def empty_days(spark: SparkSession, days: list[dt.date], path: str) -> None:
    """Leave the given days without rows."""
    nothing = spark.createDataFrame([], CLEAN_SCHEMA).drop("pickup_date")
    for day in days:
        nothing.write.mode("overwrite").parquet(f"{path}/pickup_date={day}")


def finish_replacements(spark: SparkSession, replacements: list[str]) -> None:
    """Mark replacements as done. Those of earlier runs stay in the folder and are passed over."""
    for folder in replacements:
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}/done")
