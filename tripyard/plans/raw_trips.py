"""Table-level jobs over delivered raw trip files.

Each function takes a session and the folder holding the delivered tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import use_utc
from tripyard.operators import canonical, dedup, rules
from tripyard.sources.raw_files import conform_raw, conform_with_flag, read_raw_files
from tripyard.sources.tables import balance_partitions, table_path

DEFAULT_INPUT_LIMIT = 1000


def _conformed(spark: SparkSession, data_dir: str, balanced: bool = True) -> DataFrame:
    """Conformed raw rows; ``balanced`` spreads a single-split scan before per-row work that
    is heavier than the shuffle (hashing, formatting, rules)."""
    use_utc(spark)
    raw = read_raw_files(spark, table_path(data_dir, "raw_trips"))
    return conform_raw(balance_partitions(raw) if balanced else raw)


def raw_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in the fixed 19-column schema, NaN as NULL."""
    return _conformed(spark, data_dir, balanced=False)


def canonical_trips(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Canonical trip events of the raw rows that carry the required fields and meet the bounds."""
    return canonical.canonicalize(_conformed(spark, data_dir), as_of)


def raw_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows canonicalization drops, with the reason and the failing fields."""
    return canonical.rejected_rows(_conformed(spark, data_dir))


def trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six identifying fields and the trip id of every conformed raw row."""
    return canonical.with_trip_ids(_conformed(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row accounting for a raw load: read, conformed, transformed, skipped, published."""
    use_utc(spark)
    flagged = conform_with_flag(balance_partitions(read_raw_files(spark, table_path(data_dir, "raw_trips"))))
    return canonical.ingest_counts(flagged)


def input_limit(
    spark: SparkSession, data_dir: str, n: int | None = DEFAULT_INPUT_LIMIT, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Canonical events of the first ``n`` conforming raw rows in file order."""
    use_utc(spark)
    taken = canonical.first_rows(read_raw_files(spark, table_path(data_dir, "raw_trips")), n)
    return canonical.canonicalize(taken, as_of)


def validated_trips(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Canonical events with every rule's errors and warnings and the validity flag."""
    return rules.validate(canonical_trips(spark, data_dir, as_of), as_of)


def rule_hits(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """How often each of the fourteen rules fires over the canonical events."""
    return rules.rule_hit_counts(canonical_trips(spark, data_dir, as_of), as_of)


def valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validated event once, tagged with its branch."""
    return rules.split_branch(validated_trips(spark, data_dir))


def annotated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their validation error and warning lists."""
    return rules.annotate(validated_trips(spark, data_dir))


def raw_load_dead_letters(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rule-failure dead letters of a raw batch load."""
    return rules.rule_dead_letters(validated_trips(spark, data_dir, as_of))


def valid_trips(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return validated_trips(spark, data_dir, as_of).where(F.col("is_valid"))


def dedup_trips(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Valid events with one row per trip id and one-day pickup window."""
    return dedup.dedup_in_windows(valid_trips(spark, data_dir, as_of))


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day: valid rows, distinct trips and duplicates removed."""
    return dedup.dedup_counts(valid_trips(spark, data_dir))


# Expected-result SQL for the conformance step over the delivered raw table: NaN becomes NULL.
RAW_CONFORMANCE_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
       CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
       CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
       CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
       CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
       CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS airport_fee
FROM raw_trips
"""

# Expected-result SQL for the trip ids of the delivered raw table: SHA-256 over the six
# identifying parts joined by '|', NULL and 0 integers empty, ISO times with microseconds only
# when non-zero, the fare with two decimals. The id expression is shared by both statements.
_TRIP_ID_SQL_EXPR = """substr(sha256(concat_ws('|',
         CASE WHEN coalesce(VendorID, 0) = 0 THEN '' ELSE CAST(VendorID AS VARCHAR) END,
         coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(tpep_pickup_datetime) % 1000000 = 0 THEN ''
                   ELSE '.' || lpad(CAST(epoch_us(tpep_pickup_datetime) % 1000000 AS VARCHAR), 6, '0') END, ''),
         coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(tpep_dropoff_datetime) % 1000000 = 0 THEN ''
                   ELSE '.' || lpad(CAST(epoch_us(tpep_dropoff_datetime) % 1000000 AS VARCHAR), 6, '0') END, ''),
         CASE WHEN coalesce(PULocationID, 0) = 0 THEN '' ELSE CAST(PULocationID AS VARCHAR) END,
         CASE WHEN coalesce(DOLocationID, 0) = 0 THEN '' ELSE CAST(DOLocationID AS VARCHAR) END,
         coalesce(printf('%.2f', fare_amount), ''))), 1, 32)"""

TRIP_IDS_SQL = """
WITH r AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount
  FROM raw_trips
)
SELECT VendorID, CAST(tpep_pickup_datetime AS TIMESTAMPTZ) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMPTZ) AS tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       """ + _TRIP_ID_SQL_EXPR + """ AS trip_id
FROM r
"""

# Expected-result SQL for the canonical trips of the delivered raw table: required fields,
# bounds, passengers (0 becomes NULL, others truncated) and the fixed clock.
CANONICAL_TRIPS_SQL = """
WITH r AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(passenger_count) OR passenger_count = 0 THEN NULL
              ELSE CAST(trunc(passenger_count) AS BIGINT) END AS passengers,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist,
         CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total
  FROM raw_trips
)
SELECT """ + _TRIP_ID_SQL_EXPR + """ AS trip_id,
       CAST(tpep_pickup_datetime AS TIMESTAMPTZ) AS pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMPTZ) AS dropoff_datetime,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, VendorID AS vendor_id,
       passengers AS passenger_count, dist AS trip_distance, fare_amount, tip AS tip_amount,
       total AS total_amount, payment_type, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS ingestion_timestamp
FROM r
WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  AND (VendorID IS NULL OR VendorID BETWEEN 1 AND 6)
  AND PULocationID BETWEEN 1 AND 265
  AND (DOLocationID IS NULL OR DOLocationID BETWEEN 1 AND 265)
  AND (passengers IS NULL OR passengers BETWEEN 0 AND 9)
  AND (dist IS NULL OR dist >= 0)
  AND (tip IS NULL OR tip >= 0)
  AND (payment_type IS NULL OR payment_type BETWEEN 0 AND 6)
"""
