"""Calendar-day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_literal(value: dt.date | None) -> Column:
    return F.lit(value).cast("date") if value is not None else F.lit(None).cast("date")


def day_sequence(start: Column, end: Column) -> Column:
    """Every day from start to end, both included; empty when start is after end (never backwards)."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day, column ``stat_date``."""
    return spark.range(1).select(
        F.explode(day_sequence(date_literal(start), date_literal(end))).alias("stat_date")
    )


def date_series_over(
    dates: DataFrame, column: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Day series whose absent ends default to the least and greatest ``column`` in ``dates``.

    The span comes from one distributed aggregate; with no rows an absent end gives no series.
    """
    span = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = F.coalesce(date_literal(start), F.col("lo")) if start is not None else F.col("lo")
    hi = F.coalesce(date_literal(end), F.col("hi")) if end is not None else F.col("hi")
    return span.select(
        F.explode(F.when(lo.isNotNull() & hi.isNotNull(), day_sequence(lo, hi))).alias("stat_date")
    )
