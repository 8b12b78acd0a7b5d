"""Upkeep of the stored history: taking out trips that break the rules, and merging small files.

Both rewrite only the days that need it, and save the new rows first (see ``sources.replacements``), so
a run that breaks off loses nothing and the next one ends its work. No other job may write to these
days meanwhile.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import use_utc
from tripyard.operators import rules
from tripyard.plans.builds import update_marts
from tripyard.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tripyard.sources.clean_table import read_clean_days, touched_dates
from tripyard.sources.dead_letters import JSON_TIMESTAMP_FORMAT, load_folder
from tripyard.sources.replacements import (
    empty_days,
    finish_replacements,
    new_replacement,
    replace_days,
    replacement_rows,
    save_replacement,
    unfinished_replacements,
)
from tripyard.sources.tables import path_exists

REMOVED_SCHEMA = f"errors array<string>, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CLEAN_SCHEMA)}"


def history_revalidation(
    spark: SparkSession,
    clean_path: str,
    dead_letter_path: str,
    zone_mart_path: str,
    hourly_mart_path: str,
    as_of: dt.datetime | str | None = None,
    limits: rules.Limits = rules.USUAL,
) -> DataFrame:
    """Judge every stored trip again, and move those with errors from the clean table to the dead letters.

    Both marts are upserted for the days that lost trips; a key left without trips keeps its old row.
    Returns the removed rows with their ``errors``, those of an interrupted earlier run included.
    """
    use_utc(spark)

    def carry_out(folder: str) -> DataFrame:
        removed = spark.createDataFrame([], REMOVED_SCHEMA)
        if path_exists(spark, f"{folder}/removed"):
            removed = spark.read.schema(REMOVED_SCHEMA).parquet(f"{folder}/removed")
            letters = removed.select(F.lit("validation_failed").alias("error"), *removed.columns)
            target = load_folder(dead_letter_path, folder.rsplit("/", 1)[-1])
            letters.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(target)
        left = touched_dates(replacement_rows(spark, folder))
        emptied = sorted({*touched_dates(removed)} - {*left})
        replace_days(spark, folder, clean_path)
        empty_days(spark, emptied, clean_path)
        update_marts(spark, read_clean_days(spark, clean_path, left), zone_mart_path, hourly_mart_path, as_of)
        finish_replacements(spark, [folder])
        return removed

    found = spark.createDataFrame([], REMOVED_SCHEMA)
    for folder in unfinished_replacements(spark, clean_path):
        found = found.unionByName(carry_out(folder))
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*CLEAN_COLUMNS)
    days = touched_dates(stored.where(~rules.is_valid_condition(as_of, limits)))
    if not days:
        return found
    judged = rules.validate(stored.where(F.col("pickup_date").isin(days)), as_of, limits)
    folder = new_replacement(clean_path)
    judged.where("NOT is_valid").select("errors", *CLEAN_COLUMNS).write.parquet(f"{folder}/removed")
    save_replacement(spark, judged.where("is_valid").select(*CLEAN_COLUMNS), clean_path, folder)
    return found.unionByName(carry_out(folder))


def _files(spark: SparkSession, clean_path: str) -> DataFrame:
    """Per day of the table: its rows, its files and their bytes."""
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
    files = stored.groupBy("pickup_date", "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("pickup_date").agg(
        F.sum("rows").alias("trips"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def clean_table_compaction(spark: SparkSession, clean_path: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each day into as few as hold ``file_bytes`` each, ordered by pickup and dropoff zone.

    Days that have no more files than that are left alone. Returns per day ``trips``, ``files_before``
    and ``files_after``.
    """
    use_utc(spark)
    before = _files(spark, clean_path).collect()  # one row per day
    needed = {r["pickup_date"]: -(-r["bytes"] // file_bytes) for r in before}
    unfinished = unfinished_replacements(spark, clean_path)

    def few_files(rows: DataFrame) -> DataFrame:
        """One task for each file of a day; the rows of a day with several files are dealt out evenly."""
        days = touched_dates(rows)
        parts = [needed.get(day, 1) for day in days]
        places = [(day, first - n, n) for day, first, n in zip(days, accumulate(parts), parts)]
        sizes = spark.createDataFrame(places, "pickup_date date, first int, parts int")
        task = (F.col("first") + F.pmod(F.xxhash64(*CLEAN_COLUMNS), F.col("parts"))).cast("int")
        dealt = rows.join(F.broadcast(sizes), "pickup_date").repartitionById(sum(parts), task)
        return dealt.select(*CLEAN_COLUMNS).sortWithinPartitions("pickup_date", "pickup_location_id", "dropoff_location_id")

    for folder in unfinished:
        replace_days(spark, folder, clean_path, few_files)
        finish_replacements(spark, [folder])
    done = {day for folder in unfinished for day in touched_dates(replacement_rows(spark, folder))}
    crowded = [r["pickup_date"] for r in before if r["files"] > needed[r["pickup_date"]] and r["pickup_date"] not in done]
    if crowded:
        folder = save_replacement(spark, read_clean_days(spark, clean_path, crowded), clean_path)
        replace_days(spark, folder, clean_path, few_files)
        finish_replacements(spark, [folder])
    earlier = spark.createDataFrame([(r["pickup_date"], r["files"]) for r in before], "pickup_date date, files_before long")
    after = _files(spark, clean_path).select("pickup_date", "trips", F.col("files").alias("files_after"))
    return after.join(earlier, "pickup_date", "left").select("pickup_date", "trips", "files_before", "files_after")
