"""Streaming ingest from the broker stream, restartable from checkpoints at any point.

Two queries read the same stream. The first accounts for every message: it writes dead letters, lists
the rows that arrive too late and counts. The second stores trips. Spark's state store keeps one entry
for each trip and window, with the trip's first arrival, until no row of the window can be on time any
more; so repeats are known without reading the clean table. Each micro-batch judges the trips that are
new in it exactly (see ``lateness``) and writes the on-time ones once, as the batch's record; archive
and append come from it, so a batch that is retried after a failure ends with the same files and rows.
Only such a retry looks into the clean table, to see what was appended before the failure.

The greatest pickup so far is carried from batch to batch in a small progress table. All files are kept
under the streaming query's id, which belongs to its checkpoint: with a new checkpoint, batch ids start
again without touching the files of the old one. A new checkpoint also starts without known trips, and
trips that other loads stored are not looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.event_json import event_json
from tripyard.functions.times import as_of_column
from tripyard.operators import messages
from tripyard.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from tripyard.sources.clean_table import checked_rows, new_rows_only, touched_dates, write_clean
from tripyard.sources.dead_letters import JSON_TIMESTAMP_FORMAT
from tripyard.sources.tables import path_exists, remove_written
from tripyard.streaming.lateness import (
    DEFAULT_LATENESS_SECONDS,
    DEFAULT_WINDOW_SECONDS,
    arrival_key,
    with_lateness,
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField(
            "attributes",
            T.StructType([T.StructField("trip_id", T.StringType()), T.StructField("pickup_date", T.StringType())]),
        ),
        T.StructField("data", T.BinaryType()),
    ]
)
PROGRESS_SCHEMA = "batch_id long, messages long, valid_rows long, late_rows long, emitted_rows long, seen_max timestamp"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_message_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """The broker stream as a file stream of message Parquet files, oldest file first."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def as_message_stream(stream: DataFrame) -> DataFrame:
    """Adapt any stream carrying message bodies in ``value`` (such as a Kafka source) to the
    message shape: ``data`` from ``value``; ``publish_time`` from the source ``timestamp``
    when there is no publish time; and, without a broker id, ``message_id`` made from the
    source position (topic, partition, offset) or, failing that, the body hash."""
    df = stream
    if "data" not in df.columns and "value" in df.columns:
        df = df.withColumn("data", F.col("value").cast("binary"))
    if "publish_time" not in df.columns:
        source_time = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
        df = df.withColumn("publish_time", source_time.cast("timestamp"))
    if "message_id" not in df.columns:
        if {"topic", "partition", "offset"} <= set(df.columns):
            mid = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
        else:
            mid = F.sha2(F.col("data"), 256)
        df = df.withColumn("message_id", mid)
    return df


class _Progress:
    """What a query's micro-batches counted, and the greatest pickup before each of them."""

    def __init__(self, root: str, part: str):
        self.folder = f"{root}/counts/part={part}"
        # query, batch id and greatest pickup after it, of the last batch this process finished
        self._last: tuple[str, int, dt.datetime | None] | None = None

    def seen_before(self, spark: SparkSession, query: str, batch_id: int) -> dt.datetime | None:
        if self._last is not None and self._last[:2] == (query, batch_id - 1):
            return self._last[2]
        counts = f"{self.folder}/{query}"
        if not path_exists(spark, counts):
            return None
        earlier = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{counts}/batch_*").where(F.col("batch_id") < batch_id)
        return earlier.agg(F.max("seen_max")).first()[0]

    def record(self, spark: SparkSession, query: str, batch_id: int, counts: dict, seen: list[dt.datetime | None]) -> None:
        """Store a finished batch; ``seen`` are the greatest pickups before and in it."""
        seen_max = max([t for t in seen if t is not None], default=None)
        names = [part.split()[0] for part in PROGRESS_SCHEMA.split(", ")]
        row = tuple({"batch_id": batch_id, "seen_max": seen_max, **counts}.get(name) for name in names)
        path = f"{self.folder}/{query}/batch_{batch_id:012d}"
        spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
        self._last = (query, batch_id, seen_max)


def _query_folder(spark: SparkSession) -> str:
    return f"query={spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'none'}"


class MessageBatchWriter:
    """``foreachBatch`` handler for every message: dead letters, late rows and counts."""

    def __init__(
        self,
        dead_letter_path: str,
        late_root: str,
        progress_root: str,
        window_seconds: int = DEFAULT_WINDOW_SECONDS,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    ):
        self.dead_letter_path = dead_letter_path
        self.late_root = late_root
        self.progress = _Progress(progress_root, "messages")
        self.window_seconds = window_seconds
        self.lateness_seconds = lateness_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds classified messages and the time ``clock`` at which each was judged."""
        spark = batch.sparkSession
        query = _query_folder(spark)
        seen = self.progress.seen_before(spark, query, batch_id)
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            failed = messages.dead_letters(rows, F.col("clock"))
            failed.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(
                f"{self.dead_letter_path}/{query}/batch_id={batch_id}"
            )
            valid = messages.valid_events(rows, carry=["message_id", "publish_time"])
            late = with_lateness(valid, seen, self.window_seconds, self.lateness_seconds).where("late")
            path = f"{self.late_root}/{query}/batch_id={batch_id}"
            late.select("message_id", "trip_id", "pickup_datetime", "publish_time").write.mode("overwrite").parquet(path)
            top = valid.agg(F.count(F.lit(1)), F.max("pickup_datetime")).first()
            counts = {"messages": rows.count(), "valid_rows": top[0], "late_rows": spark.read.parquet(path).count()}
            self.progress.record(spark, query, batch_id, counts, [seen, top[1]])
        finally:
            rows.unpersist()


def start_message_stream(
    stream: DataFrame,
    writer: MessageBatchWriter,
    checkpoint: str,
    as_of: dt.datetime | str | Column,
    available_now: bool = True,
) -> StreamingQuery:
    """Every message of the stream into ``writer``: parse and rule failures become dead letters, once each."""
    classified = messages.classify_messages(stream, as_of, carry=["publish_time"])
    return _start(classified.withColumn("clock", as_of_column(as_of)), writer, checkpoint, available_now)


def _start(rows: DataFrame, writer: object, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    query = rows.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="60 seconds")).start()


def trip_arrivals(
    valid: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Per trip and window its first arrival, and when the first and the last arrival were processed.

    On a stream this is Spark's keyed state. It expires with event time: once the greatest pickup is
    ``lateness_seconds`` past the end of a window, its rows are late and its entries are dropped.
    """
    seen = valid.withColumn("arrival", arrival_key()).withColumn("processed", F.current_timestamp())
    return (
        seen.withWatermark("pickup_datetime", f"{lateness_seconds} seconds")
        .groupBy("trip_id", F.window("pickup_datetime", f"{window_seconds} seconds"))
        .agg(
            F.min_by(F.struct("message_id", "publish_time", *CLEAN_COLUMNS), "arrival").alias("first"),
            F.min("processed").alias("first_processed"),
            F.max("processed").alias("last_processed"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


class CleanBatchWriter:
    """``foreachBatch`` handler for ``trip_arrivals``: archive and clean-table append of new trips."""

    def __init__(
        self,
        clean_path: str,
        archive_root: str | None,
        progress_root: str,
        window_seconds: int = DEFAULT_WINDOW_SECONDS,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    ):
        self.clean_path = clean_path
        self.archive_root = archive_root
        self.rows_root = f"{progress_root}/rows"
        self.progress = _Progress(progress_root, "trips")
        self.window_seconds = window_seconds
        self.lateness_seconds = lateness_seconds
        # query, batch id and folder of the last record this process wrote
        self._own_record: tuple[str, int, str] | None = None

    def _record(self, arrivals: DataFrame, seen: dt.datetime | None, query: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batch's new trips, and those of them that are still to be appended."""
        spark = arrivals.sparkSession
        path = f"{self.rows_root}/{query}/batch_{batch_id:012d}"
        retried = path_exists(spark, f"{path}/_SUCCESS")
        if not retried:
            new = arrivals.where("first_processed = last_processed").select("first.*")
            judged = with_lateness(new, seen, self.window_seconds, self.lateness_seconds)
            checked_rows(judged.where("NOT late")).write.mode("overwrite").parquet(path)
            self._own_record = (query, batch_id, path)
        record = spark.read.schema(CLEAN_SCHEMA).parquet(path)
        return record, new_rows_only(spark, record, self.clean_path, touched_dates(record)) if retried else record

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = _query_folder(spark)
        if self._own_record and self._own_record[0] == query and self._own_record[1] < batch_id:
            remove_written(spark, self._own_record[2])  # Spark has committed the batches before this one
            self._own_record = None
        seen = self.progress.seen_before(spark, query, batch_id)
        arrivals = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            record, missing = self._record(arrivals, seen, query, batch_id)
            archive = f"{self.archive_root}/{query}/batch_id={batch_id}"
            # Written once: streams may read the archive, and would take new files for new lines.
            if self.archive_root and not path_exists(spark, f"{archive}/_SUCCESS"):
                record.select(event_json().alias("value")).write.mode("overwrite").text(archive)
            write_clean(missing, self.clean_path)
            top = arrivals.agg(F.max("last_pickup")).first()[0]
            self.progress.record(spark, query, batch_id, {"emitted_rows": record.count()}, [seen, top])
        finally:
            arrivals.unpersist()


def start_trip_stream(valid: DataFrame, writer: CleanBatchWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """A stream of valid events into ``writer``, with the known trips in a RocksDB state store.

    The store has ``spark.sql.shuffle.partitions`` parts, as set when the checkpoint is made.
    """
    valid.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # fenced, since Spark loses track of a file source's own columns when they are keys of a state
    arrivals = trip_arrivals(messages.fence(valid), writer.window_seconds, writer.lateness_seconds)
    return _start(arrivals, writer, checkpoint, available_now, "update")


def start_clean_stream(
    stream: DataFrame,
    writer: CleanBatchWriter,
    checkpoint: str,
    as_of: dt.datetime | str | Column,
    available_now: bool = True,
) -> StreamingQuery:
    """The valid trips of the message stream into ``writer``."""
    classified = messages.classify_messages(stream, as_of, carry=["publish_time"])
    valid = messages.valid_events(classified, carry=["message_id", "publish_time"])
    return start_trip_stream(valid, writer, checkpoint, available_now)


def read_archive_lines(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archive lines with the trip id and pickup day they carry."""
    lines = spark.read.text(archive_root).select(F.col("value").alias("line"))
    return lines.select(
        F.get_json_object("line", "$.trip_id").alias("trip_id"),
        F.to_date(F.get_json_object("line", "$.pickup_date")).alias("pickup_date"),
        "line",
    )


def read_progress(spark: SparkSession, progress_root: str) -> DataFrame:
    """Per micro-batch of each ``part`` (``messages`` or ``trips``): its counts and the greatest pickup after it."""
    counts = spark.read.schema(PROGRESS_SCHEMA).option("basePath", f"{progress_root}/counts")
    return counts.parquet(f"{progress_root}/counts/part=*/query=*/batch_*").drop("query")
