"""Bounded samples of labelled rows, to train small models on the Spark driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: Column, parts: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``parts``; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")), F.lit(0)) % parts


def training_sample(rows: DataFrame, most: int) -> pd.DataFrame:
    """About ``most`` rows, never more, drawn evenly by a hash of ``doc_id`` with whole texts."""
    share = most * 0.95 / max(rows.count(), 1)
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    return rows.filter(turn < share).limit(most).toPandas()
