"""Intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripyard.sources.tables import shared_work_dir


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared work folder and read again.

    Like a checkpoint this cuts the lineage and outlives lost executors, but columns are
    compressed and later steps read only those that they use.
    """
    path = f"{shared_work_dir(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
