"""Load jobs that write: raw files to messages, raw files straight to the clean table, and
the batch message ingest with dead letters and archive.

Every job takes explicit paths. A job that feeds several outputs from one computation
persists it once (memory and disk; lost blocks are recomputed from lineage) and counts rows
with ``Observation`` metrics collected by the writes themselves, not by extra scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.event_json import event_json
from tripyard.functions.times import use_utc
from tripyard.operators import canonical, dedup, messages, rules
from tripyard.sources.archive import read_archive
from tripyard.sources.clean_table import append_clean, touched_dates
from tripyard.sources.dead_letters import JSON_TIMESTAMP_FORMAT, load_folder
from tripyard.sources.raw_files import conform_with_flag, read_raw_files
from tripyard.sources.tables import balance_partitions


@dataclass
class LoadReport:
    """What a load wrote: the appended rows (persisted) and its counts. Stored before or not, the load's
    trips have pickups on ``days``, and ``events`` are those that it archived."""

    appended: DataFrame
    counts: dict = field(default_factory=dict)
    days: list[dt.date] = field(default_factory=list)
    events: DataFrame | None = None


def _observed_ingest(flagged: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach the raw-load counters to ``flagged``; they fill in when it is first computed."""
    bad = canonical.bad_bound_columns(canonical.canonical_columns())
    kept = (
        F.col("conformed")
        & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("PULocationID").isNotNull()
        & (F.size(bad) == 0)
    )
    obs = Observation("raw_load")
    observed = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("conformed")).alias("conformed"),
        F.count_if(kept).alias("transformed"),
    )
    return observed, obs


def _ingest_counts(obs: Observation) -> dict:
    got = obs.get
    counts = {k: int(got[k]) for k in ("raw_rows", "conformed", "transformed")}
    counts["skipped"] = counts["conformed"] - counts["transformed"]
    counts["published"] = counts["transformed"]
    return counts


def raw_to_messages(
    spark: SparkSession, raw_path: str, out_path: str, as_of: dt.datetime | str | None = None
) -> LoadReport:
    """Canonicalize raw trip files and write one message per kept trip to ``out_path``.

    A message is the JSON body in ``value`` and the attributes ``trip_id`` and ``pickup_date``.
    Dropped raw rows are only counted. One narrow stage, no shuffle; rewriting ``out_path``
    makes a rerun replace the earlier output.
    """
    use_utc(spark)
    flagged, obs = _observed_ingest(conform_with_flag(balance_partitions(read_raw_files(spark, raw_path))))
    events = canonical.canonicalize(flagged.where("conformed").drop("conformed"), as_of)
    bodies = events.select(
        F.create_map(
            F.lit("trip_id"), F.col("trip_id"), F.lit("pickup_date"), F.date_format("pickup_date", "yyyy-MM-dd")
        ).alias("attributes"),
        event_json().alias("value"),
    )
    bodies.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    return LoadReport(written, _ingest_counts(obs))


def raw_batch_load(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    dead_letter_path: str,
    load: str,
    as_of: dt.datetime | str | None = None,
) -> LoadReport:
    """Load raw trip files into the clean table: canonicalize, validate, dead-letter rule
    failures, deduplicate within one-day windows and append.

    Dead letters go to a subfolder named after ``load``, so a rerun under the same name replaces
    its own and no other's. Clean rows already stored under the same trip id and day are not
    appended again, so a rerun adds nothing.
    """
    use_utc(spark)
    flagged, obs = _observed_ingest(conform_with_flag(balance_partitions(read_raw_files(spark, raw_path))))
    events = canonical.canonicalize(flagged.where("conformed").drop("conformed"), as_of)
    validated = rules.validate(events, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rules.rule_dead_letters(validated).write.mode("overwrite").option(
            "timestampFormat", JSON_TIMESTAMP_FORMAT
        ).json(load_folder(dead_letter_path, load))
        valid = validated.where(F.col("is_valid"))
        # the days come from the persisted rows, so the dedup shuffle runs once
        days = touched_dates(valid)
        appended = append_clean(spark, dedup.dedup_in_windows(valid), clean_path, days)
    finally:
        validated.unpersist()
    return LoadReport(appended, _ingest_counts(obs), days)


def message_batch_ingest(
    spark: SparkSession,
    messages_df: DataFrame,
    clean_path: str,
    dead_letter_path: str,
    archive_path: str,
    load: str,
    as_of: dt.datetime | str | None = None,
) -> LoadReport:
    """Ingest a bounded batch of broker messages: parse, validate, dead-letter, deduplicate
    per trip id and UTC day, append to the clean table and archive the events as JSON lines.

    ``messages_df`` needs ``message_id`` and ``data``. Dead letters and archive files
    go to subfolders named after ``load``, and stored clean rows are not appended twice, so a
    rerun under the same name changes nothing and other loads keep their files. Nothing is late in a batch.
    """
    use_utc(spark)
    classified = messages.classify_messages(balance_partitions(messages_df), as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages.dead_letters(classified, as_of).write.mode("overwrite").option(
            "timestampFormat", JSON_TIMESTAMP_FORMAT
        ).json(load_folder(dead_letter_path, load))
        valid = messages.valid_events(classified)
        events, days = write_archive(dedup.dedup_in_windows(valid), archive_path, load), touched_dates(valid)
        counts = messages.message_counts(classified).first().asDict()
    finally:
        classified.unpersist()
    # from the archive, so both hold the same one of a trip's duplicates
    appended = append_clean(spark, events, clean_path, days)
    return LoadReport(appended, counts, days, events)


def write_archive(events: DataFrame, archive_path: str, load: str) -> DataFrame:
    """Write the events of a load as its JSON-lines files; returns the trips as the files hold them."""
    folder = load_folder(archive_path, load)
    events.select(event_json().alias("value")).write.mode("overwrite").text(folder)
    return read_archive(events.sparkSession, folder).select("trip.*")
