"""Keyed upsert of one DataFrame into another: replace matching keys, insert new ones, keep the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_rows(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Target rows whose key is absent from the source, plus every source row.

    No target row is deleted unless the source replaces it. Source keys must be unique.
    """
    kept = target.join(source.select(*key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))
