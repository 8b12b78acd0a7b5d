"""Declared schemas and column orders of every table the library reads or writes.

Each schema is declared once here and reused by the readers, the writers and the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a raw trip file, in file order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The canonical trip event as stored in the clean-trip table, in table order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("pickup_datetime", T.TimestampType(), False),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("pickup_date", T.DateType(), False),
        T.StructField("pickup_location_id", T.LongType(), False),
        T.StructField("dropoff_location_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("ingestion_timestamp", T.TimestampType(), False),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
CLEAN_REQUIRED = [f.name for f in CLEAN_SCHEMA.fields if not f.nullable]

# Field order of a trip event written as one JSON object (message bodies and archive lines).
EVENT_JSON_FIELDS = [
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "ingestion_timestamp",
    "pickup_date",
]

ZONE_MART_SCHEMA = T.StructType(
    [
        T.StructField("stat_date", T.DateType(), False),
        T.StructField("zone_id", T.LongType(), False),
        T.StructField("trip_count", T.LongType(), False),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("total_distance", T.DoubleType()),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("total_tip", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_tip_pct", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)
ZONE_MART_COLUMNS = [f.name for f in ZONE_MART_SCHEMA.fields]
ZONE_MART_KEY = ["stat_date", "zone_id"]

HOURLY_MART_SCHEMA = T.StructType(
    [
        T.StructField("stat_date", T.DateType(), False),
        T.StructField("hour_of_day", T.LongType(), False),
        T.StructField("day_of_week", T.LongType(), False),
        T.StructField("pickup_location_id", T.LongType(), False),
        T.StructField("trip_count", T.LongType(), False),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_trip_duration_minutes", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)
HOURLY_MART_COLUMNS = [f.name for f in HOURLY_MART_SCHEMA.fields]
HOURLY_MART_KEY = ["stat_date", "hour_of_day", "day_of_week", "pickup_location_id"]

ZONE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType(), False),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
ZONE_DIM_COLUMNS = [f.name for f in ZONE_DIM_SCHEMA.fields]

# Dead letters of both kinds share one nullable superset schema.
DEAD_LETTER_HEAD = ["message_id", "error", "message", "raw", "timestamp", "errors"]
DEAD_LETTER_COLUMNS = DEAD_LETTER_HEAD + CLEAN_COLUMNS

# Zone ids are 1 to 265; 264 and 265 stand for unknown zones.
MIN_ZONE_ID = 1
MAX_ZONE_ID = 265
