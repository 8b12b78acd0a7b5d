"""Trips and revenue per pickup zone and hour, brought up to date while trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.times import use_utc
from tripyard.sources.archive import stream_archive
from tripyard.sources.marts import upsert_mart

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("stat_date", T.DateType(), False),
        T.StructField("hour_start", T.TimestampType(), False),
        T.StructField("pickup_location_id", T.LongType(), False),
        T.StructField("trip_count", T.LongType(), False),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)
ACTIVITY_KEY = ["stat_date", "hour_start", "pickup_location_id"]


def zone_activity(trips: DataFrame) -> DataFrame:
    """Per clock hour of pickup and pickup zone: trips, and the sum of their known totals."""
    hour = F.date_trunc("hour", "pickup_datetime").alias("hour_start")
    return trips.groupBy(F.to_date("pickup_datetime").alias("stat_date"), hour, "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )


def start_activity_stream(
    spark: SparkSession, archive_root: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the activity table at ``table_path`` in step with the trips that a streaming ingest archives.

    Each trip is archived once, so it counts once. The totals are in the query's state; a micro-batch
    writes the whole figures of the hours and zones it changed over the old ones, so that a repeated
    batch changes nothing. The state has one entry per hour and zone with trips and is kept, since
    recovered trips may belong to any hour.
    """
    use_utc(spark)

    def store(changed: DataFrame, _: int) -> None:
        upsert_mart(changed.sparkSession, changed, table_path, ACTIVITY_KEY, ACTIVITY_SCHEMA)

    totals = zone_activity(stream_archive(spark, archive_root))
    query = totals.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="60 seconds")).start()
