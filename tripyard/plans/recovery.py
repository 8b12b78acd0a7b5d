"""Jobs that bring trips back into the clean table: those a stream lost to lateness, those judged too
early, and those that only the archive still has. Each can run again without adding anything twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import to_date_value, use_utc
from tripyard.operators import messages, rules
from tripyard.schemas import CLEAN_COLUMNS
from tripyard.sources.archive import read_archive
from tripyard.sources.clean_table import append_clean
from tripyard.sources.dead_letters import JSON_TIMESTAMP_FORMAT, load_folder
from tripyard.streaming.lateness import arrival_key, with_lateness

TRIP = ["trip_id", "pickup_date"]


def lost_trips(valid: DataFrame) -> DataFrame:
    """The trips of which every valid arrival came too late for a stream, whole from the first one.

    ``valid`` are all valid events with ``message_id`` and ``publish_time``. A trip of which one arrival
    was on time isn't lost, even if others were late.
    """
    judged = with_lateness(valid).withColumn("arrival", arrival_key())
    first = F.min_by(F.struct(*CLEAN_COLUMNS), "arrival").alias("trip")
    return judged.groupBy(*TRIP).agg(first, F.every("late").alias("lost")).where("lost").select("trip.*")


def late_trip_recovery(
    spark: SparkSession, messages_df: DataFrame, clean_path: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Append the trips that a stream over these messages lost; returns the appended rows."""
    use_utc(spark)
    classified = messages.classify_messages(messages_df, as_of, carry=["publish_time"])
    valid = messages.valid_events(classified, carry=["message_id", "publish_time"]).persist()
    try:
        return append_clean(spark, lost_trips(valid), clean_path)
    finally:
        valid.unpersist()


def dead_letter_replay(
    spark: SparkSession,
    messages_df: DataFrame,
    clean_path: str,
    dead_letter_path: str,
    load: str,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Judge trips that broke a rule when their message was published again, now at ``as_of``.

    Trips that pass, that had no valid arrival and that aren't stored are appended, each whole from its
    first such arrival. Events that fail again are written as dead letters of ``load`` with their
    errors of today. Returns the appended rows.
    """
    use_utc(spark)
    own_clock = messages.classify_messages(messages_df, F.col("publish_time"), carry=["publish_time"])
    parsed = own_clock.where(F.col("parse_error").isNull())
    events = parsed.select("message_id", "publish_time", *CLEAN_COLUMNS, F.col("is_valid").alias("was_valid"))
    again = rules.validate(events, as_of).persist()
    try:
        failed = rules.rule_dead_letters(again.where("NOT was_valid"), carry=["message_id"])
        failed.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(load_folder(dead_letter_path, load))
        passed = F.when(~F.col("was_valid") & F.col("is_valid"), F.struct(*CLEAN_COLUMNS))
        arrival = F.when(passed.isNotNull(), arrival_key())
        trips = again.groupBy(*TRIP).agg(F.min_by(passed, arrival).alias("trip"), F.some("was_valid").alias("known"))
        return append_clean(spark, trips.where("NOT known AND trip IS NOT NULL").select("trip.*"), clean_path)
    finally:
        again.unpersist()


def archive_restore(
    spark: SparkSession,
    archive_path: str,
    clean_path: str,
    unread_path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Append archived trips that the clean table lacks, for pickup days from ``start`` to ``end`` (absent:
    all). Lines that can't be read are set aside at ``unread_path``. Returns the appended rows."""
    use_utc(spark)
    lines = read_archive(spark, archive_path).persist()
    try:
        lines.where(F.col("trip").isNull()).select("value").write.mode("overwrite").text(unread_path)
        trips = lines.where(F.col("trip").isNotNull()).select("trip.*")
        if start is not None:
            trips = trips.where(F.col("pickup_date") >= F.lit(to_date_value(start)))
        if end is not None:
            trips = trips.where(F.col("pickup_date") <= F.lit(to_date_value(end)))
        # loads and streams may have archived the same trip
        return append_clean(spark, trips.dropDuplicates(TRIP), clean_path)
    finally:
        lines.unpersist()
