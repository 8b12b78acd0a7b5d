"""Mart tables: day-partitioned Parquet written with upsert semantics on their keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.times import to_date_value
from tripyard.operators.upsert import merge_rows
from tripyard.sources.clean_table import touched_dates
from tripyard.sources.tables import path_exists


def read_mart(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a mart in its declared column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_mart_range(
    spark: SparkSession, path: str, schema: T.StructType, start: dt.date | str | None, end: dt.date | str | None
) -> DataFrame:
    """Read a mart for ``start`` to ``end`` only; a read without both is refused."""
    if start is None or end is None:
        raise ValueError("a mart read needs a start and an end date")
    days = F.col("stat_date").between(F.lit(to_date_value(start)), F.lit(to_date_value(end)))
    return read_mart(spark, path, schema).where(days)


def upsert_mart(
    spark: SparkSession, source: DataFrame, path: str, key: list[str], schema: T.StructType
) -> list[dt.date]:
    """Upsert ``source`` into the mart at ``path`` and rewrite only the touched ``stat_date``s.

    A matching key takes every column from the source, a new key is inserted and every other
    row is kept, so nothing is ever deleted. A missing mart is created. Returns the dates that
    were rewritten (none when the source is empty). Source keys must be unique.
    """
    columns = [f.name for f in schema.fields]
    source = source.select(*columns).persist()
    try:
        dates = touched_dates(source, "stat_date")
        if not dates:
            return []
        if path_exists(spark, path):
            target = read_mart(spark, path, schema).where(F.col("stat_date").isin(dates))
            merged = merge_rows(target, source, key)
        else:
            merged = source
        (
            merged.repartition("stat_date")
            .sortWithinPartitions(*key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("stat_date")
            .parquet(path)
        )
        return dates
    finally:
        source.unpersist()


def load_mart(df: DataFrame, path: str, key: list[str]) -> None:
    """Write a whole mart export as a fresh day-partitioned table (replaces what is there)."""
    df.repartition("stat_date").sortWithinPartitions(*key).write.mode("overwrite").partitionBy(
        "stat_date"
    ).parquet(path)
