"""The JSON-lines archive of stored trips: its lines as typed trips again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.times import parse_iso_time
from tripyard.schemas import CLEAN_REQUIRED, CLEAN_SCHEMA


def trips_of_lines(lines: DataFrame) -> DataFrame:
    """Rows of ``value`` with the archived ``trip``, as it was stored, or NULL when the line can't be read.

    A line can't be read when it isn't a JSON object, a value has another type, or one is missing that
    every stored trip has.
    """
    text = {T.TimestampType(): T.StringType(), T.DateType(): T.StringType()}
    fields = [T.StructField(f.name, text.get(f.dataType, f.dataType)) for f in CLEAN_SCHEMA.fields]
    parsed = F.from_json("value", T.StructType([*fields, T.StructField("_damaged", T.StringType())]), {"columnNameOfCorruptRecord": "_damaged"})

    def stored(field: T.StructField) -> Column:
        value = F.col("_line")[field.name]
        if isinstance(field.dataType, T.TimestampType):
            value = parse_iso_time(value)
        return value.try_cast(field.dataType).alias(field.name)

    rows = lines.select("value", parsed.alias("_line"))
    rows = rows.select("value", "_line", F.struct(*map(stored, CLEAN_SCHEMA.fields)).alias("trip"))
    whole = F.col("_line._damaged").isNull()
    for name in CLEAN_REQUIRED:
        whole = whole & F.col("trip")[name].isNotNull()
    return rows.select("value", F.when(whole, F.col("trip")).alias("trip"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All lines below ``path`` with their trips, whatever load or micro-batch wrote them."""
    return trips_of_lines(spark.read.option("recursiveFileLookup", "true").text(path))


def stream_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The trips of a streaming ingest, batch by batch as it archives them."""
    lines = spark.readStream.text(f"{archive_root}/query=*/batch_id=*").select("value")
    return trips_of_lines(lines).where(F.col("trip").isNotNull()).select("trip.*")
