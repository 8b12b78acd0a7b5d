"""Table-level jobs over the delivered broker message table, read as one bounded batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.event_json import event_json
from tripyard.functions.times import use_utc
from tripyard.operators import dedup, messages, rules
from tripyard.sources.tables import balance_partitions, table_path


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return balance_partitions(spark.read.parquet(table_path(data_dir, "trip_messages")))


def parse_messages(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Message id and canonical event of every body that parses and meets the bounds."""
    parsed = messages.parse_bodies(read_messages(spark, data_dir), as_of)
    return messages.parsed_events(parsed)


def parse_dead_letters(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One dead letter per body that fails to parse."""
    parsed = messages.parse_bodies(read_messages(spark, data_dir), as_of)
    return messages.parse_dead_letters(parsed, as_of)


def message_attribute_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of both publishers whose attributes disagree with the body."""
    partner = spark.read.parquet(table_path(data_dir, "partner_messages"))
    both = read_messages(spark, data_dir).unionByName(partner)
    return messages.attribute_mismatches(messages.parse_bodies(both, carry=["attributes"]))


def iso_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup-time text of each JSON object body and its UTC instant."""
    return messages.iso_time_texts(read_messages(spark, data_dir))


def payload_excerpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded, lossy UTF-8 excerpt of every body."""
    return messages.excerpts(read_messages(spark, data_dir))


def validated_messages(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Parsed events with all rules applied."""
    return rules.validate(parse_messages(spark, data_dir, as_of), as_of)


def rule_dead_letters(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Dead letters of parsed events that break a rule."""
    return rules.rule_dead_letters(validated_messages(spark, data_dir, as_of), carry=["message_id"])


def dead_letters(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Parse and rule failures together, from one scan of the messages."""
    classified = messages.classify_messages(read_messages(spark, data_dir), as_of)
    return messages.dead_letters(classified, as_of)


def message_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One row accounting for a message load."""
    classified = messages.classify_messages(read_messages(spark, data_dir), as_of)
    return messages.message_counts(classified)


def ingest_events(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Valid message events, one per trip id and UTC pickup day: what a batch ingest appends."""
    classified = messages.classify_messages(read_messages(spark, data_dir), as_of)
    return dedup.dedup_in_windows(messages.valid_events(classified))


def archive_lines(events: DataFrame) -> DataFrame:
    """``trip_id``, ``pickup_date`` and the JSON line of each event."""
    return events.select("trip_id", "pickup_date", event_json().alias("line"))


def json_archive(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Archive lines of the valid, deduplicated message events."""
    return archive_lines(ingest_events(spark, data_dir, as_of))
