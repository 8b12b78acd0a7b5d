"""The zone lookup and the zone dimension table loaded from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import ZONE_DIM_SCHEMA


def read_zone_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the delivered lookup with the declared schema; values stay as delivered.

    ``fmt`` is ``parquet`` or ``csv`` (with a header line).
    """
    if fmt == "csv":
        return spark.read.csv(
            path,
            header=True,
            schema=ZONE_DIM_SCHEMA,
            mode="FAILFAST",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    raw = spark.read.parquet(path)
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_DIM_SCHEMA.fields]
    )


def replace_zone_dimension(lookup: DataFrame, table_path: str) -> None:
    """Replace the dimension table as a whole. The lookup is small and never grows, so one file."""
    lookup.coalesce(1).write.mode("overwrite").parquet(table_path)
