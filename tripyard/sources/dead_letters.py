"""Dead-letter records stored as JSON: read back under their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripyard.schemas import CLEAN_SCHEMA

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(f.name, f.dataType) for f in CLEAN_SCHEMA.fields]
)


# Dead-letter JSON keeps times to the microsecond (the default JSON format stops at milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Dead letters written by the batch or streaming ingest."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def load_folder(root: str, load: str) -> str:
    """Where a batch load keeps its own dead letters or archive lines."""
    return f"{root.rstrip('/')}/load={load}"
