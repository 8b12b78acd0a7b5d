"""Raw trip files: the scan and the conformance step that fixes the 19-column raw schema."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import RAW_SCHEMA


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw trip Parquet from a folder, file or object-store path; a missing path raises.

    Monthly files differ in columns and types. Files that give every column one type are read together;
    a column that some files lack is NULL only for those, and one with several types takes a common one.
    """
    whole = spark.read.parquet(path)
    files = sorted(whole.inputFiles())
    if len(files) < 2:
        return whole
    layouts: list[tuple[dict[str, T.DataType], list[str]]] = []
    for types, names in _layouts(spark, files):
        for known, others in layouts:
            if all(known.get(name, kind) == kind for name, kind in types.items()):
                known.update(types)
                others.extend(names)
                break
        else:
            layouts.append((types, names))
    kinds: dict[str, set[T.DataType]] = {}
    for types, _ in layouts:
        for name, kind in types.items():
            kinds.setdefault(name, set()).add(kind)
    common = {name: _common_type(found) for name, found in kinds.items()}
    union = None
    for types, names in layouts:
        part = spark.read.schema(T.StructType([T.StructField(*field) for field in types.items()])).parquet(*names)
        part = part.select(*(F.col(c).cast(common[c]).alias(c) for c in part.columns), F.col("_metadata").alias("_metadata"))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    return union


def _layouts(spark: SparkSession, files: list[str]) -> list[tuple[dict[str, T.DataType], list[str]]]:
    """Column types of files, and the files that have them.

    Spark reads and merges the schemas of many files in one job. Only where types clash are the files
    halved, so a folder whose layout changes now and then takes a few jobs, however many files it has.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*files).schema
    except Py4JJavaError as clash:
        if "CANNOT_MERGE_SCHEMAS" not in str(clash.java_exception):
            raise
        half = len(files) // 2
        return _layouts(spark, files[:half]) + _layouts(spark, files[half:])
    return [({field.name: field.dataType for field in merged}, files)]


def _common_type(kinds: set[T.DataType]) -> T.DataType:
    """A type that holds the values of all kinds: text where numbers or times meet anything else."""
    if len(kinds) == 1:
        return next(iter(kinds))
    if all(isinstance(k, T.IntegralType) for k in kinds):
        return T.LongType()
    if all(isinstance(k, T.NumericType) for k in kinds):
        return T.DoubleType()
    if all(isinstance(k, (T.TimestampType, T.TimestampNTZType, T.DateType)) for k in kinds):
        return T.TimestampType()
    return T.StringType()


def _conform_column(df: DataFrame, field: T.StructField) -> tuple[Column, Column]:
    """The conformed value of one raw column and a flag that is false when it cannot be held."""
    target = field.dataType
    if field.name not in df.columns:
        return F.lit(None).cast(target), F.lit(True)
    src = F.col(field.name)
    source_type = df.schema[field.name].dataType
    if isinstance(target, T.TimestampType):
        if isinstance(source_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            # zone-less times are UTC wall-clock values (UTC session)
            return src.cast(target), F.lit(True)
        value = F.try_to_timestamp(src.cast("string"))
        return value, src.isNull() | value.isNotNull()
    if isinstance(target, T.LongType):
        if isinstance(source_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return src.cast(target), F.lit(True)
        as_double = src.try_cast("double")
        value = as_double.try_cast(target)
        whole = as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double))
        return value, src.isNull() | (whole & value.isNotNull())
    if isinstance(target, T.DoubleType):
        value = src if isinstance(source_type, T.DoubleType) else src.try_cast(target)
        ok = F.lit(True) if isinstance(source_type, T.DoubleType) else src.isNull() | value.isNotNull()
        # NaN becomes NULL
        return F.when(~F.isnan(value), value), ok
    if isinstance(source_type, T.StringType):
        return src, F.lit(True)
    return src.cast(target), F.lit(True)


def conform_with_flag(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All input rows with the 19 raw columns and ``conformed``, false when a value cannot be held.

    Columns named in ``keep`` are carried along after the flag.
    """
    values, flags = [], []
    for field in RAW_SCHEMA.fields:
        value, ok = _conform_column(df, field)
        values.append(value.alias(field.name))
        flags.append(ok)
    conformed = flags[0]
    for flag in flags[1:]:
        conformed = conformed & flag
    return df.select(*values, conformed.alias("conformed"), *(keep or []))


def conform_raw(df: DataFrame) -> DataFrame:
    """Rows in the fixed 19-column raw schema: NaN to NULL, absent columns NULL, extras dropped.

    A row with a value its column type cannot hold (a fractional integer, an unparseable time)
    is skipped.
    """
    flagged = conform_with_flag(df)
    return flagged.where("conformed").drop("conformed")
