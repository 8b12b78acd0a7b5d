"""Comparison of a stored mart with a freshly computed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def _differs(stored: Column, fresh: Column, is_double: bool) -> Column:
    unequal = ~stored.eqNullSafe(fresh)
    if not is_double:
        return unequal
    gap = F.abs(stored - fresh)
    # a gap of infinity or NaN is never within the tolerance; a NULL gap means one side is NULL
    far = (gap > F.greatest(F.abs(stored), F.abs(fresh)) * F.lit(TOLERANCE)) | (gap >= F.lit(float("inf")))
    return unequal & F.coalesce(far, F.lit(True))


def compare(stored: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """The keys on which two marts disagree, with ``drift`` and both trip counts.

    ``drift`` is 'missing' when only ``fresh`` has the key, 'orphan' when only ``stored`` has it and
    'stale' when a measure differs. Doubles may differ by ``TOLERANCE`` of the larger magnitude, and
    ``updated_at`` isn't compared. Keys must be unique and not NULL on both sides.
    """
    measures = [f for f in stored.schema.fields if f.name not in (*key, "updated_at")]

    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*key, F.struct(*[f.name for f in measures]).alias(name))

    stale = F.lit(False)
    for field in measures:
        is_double = field.dataType.typeName() == "double"
        stale = stale | _differs(F.col("stored")[field.name], F.col("fresh")[field.name], is_double)
    drift = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("fresh").isNull(), F.lit("orphan"))
        .when(stale, F.lit("stale"))
    )
    return (
        side(stored, "stored")
        .join(side(fresh, "fresh"), key, "full")
        .select(
            *key,
            drift.alias("drift"),
            F.col("stored.trip_count").alias("stored_trips"),
            F.col("fresh.trip_count").alias("fresh_trips"),
        )
        .where(F.col("drift").isNotNull())
    )
