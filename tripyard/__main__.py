"""Command line for the table jobs: ``python -m tripyard <job> [options]`` or the same module
under ``spark-submit``. Paths may be local, HDFS or object-store URIs; the session's
checkpoint folder must be a shared folder for the jobs that append."""

from __future__ import annotations

import argparse
import datetime as dt
import hashlib
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripyard.plans import builds, loads
from tripyard.streaming import ingest
from tripyard.streaming.activity import start_activity_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__)
    parser.add_argument("--as-of", help="the clock, ISO-8601 (UTC when naive); default: now")
    jobs = parser.add_subparsers(dest="job", required=True)

    publish = jobs.add_parser("publish", help="raw trip files to one JSON message per canonical trip")
    publish.add_argument("--raw", required=True)
    publish.add_argument("--out", required=True)

    raw_load = jobs.add_parser("raw-load", help="raw trip files straight into the clean-trip table")
    raw_load.add_argument("--raw", required=True)
    raw_load.add_argument("--clean", required=True)
    raw_load.add_argument("--dead-letters", required=True)

    message_load = jobs.add_parser("message-load", help="a bounded batch of broker messages into the clean table")
    message_load.add_argument("--messages", required=True)
    message_load.add_argument("--clean", required=True)
    message_load.add_argument("--dead-letters", required=True)
    message_load.add_argument("--archive", required=True)

    for job in (raw_load, message_load):
        job.add_argument("--load", help="name of the load's output subfolders; default: made from the source path")

    stream = jobs.add_parser("stream", help="the streaming ingest from a folder of message files")
    stream.add_argument("--messages", required=True)
    stream.add_argument("--clean", required=True)
    stream.add_argument("--dead-letters", required=True)
    stream.add_argument("--archive", help="folder for the JSON lines of stored trips; default: no archive")
    stream.add_argument("--activity", help="table of trips per zone and hour to keep up to date; needs --archive, not with --continuous")
    stream.add_argument("--message-clock", action="store_true", help="judge each message at its own publish time")
    stream.add_argument("--state", required=True, help="folder for checkpoints, progress and late rows")
    stream.add_argument("--files-per-trigger", type=int, default=1)
    stream.add_argument("--continuous", action="store_true", help="run every 60 s instead of once over what is there")

    for name, text in (("build", "build both marts for one day when its data is ready"), ("backfill", "rebuild both marts over a date range")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--clean", required=True)
        job.add_argument("--zone-mart", required=True)
        job.add_argument("--hourly-mart", required=True)
        if name == "build":
            job.add_argument("--run-date", required=True)
        else:
            job.add_argument("--start", required=True)
            job.add_argument("--end", required=True)

    quality = jobs.add_parser("quality", help="check one day, store the report, fail on a failing day")
    quality.add_argument("--clean", required=True)
    quality.add_argument("--zone-mart", required=True)
    quality.add_argument("--hourly-mart", required=True)
    quality.add_argument("--run-date", required=True)
    quality.add_argument("--end-date", help="check every day from --run-date to this one")
    quality.add_argument("--reports", required=True)

    zones = jobs.add_parser("zones", help="replace the zone dimension from the delivered lookup")
    zones.add_argument("--lookup", required=True)
    zones.add_argument("--dimension", required=True)
    zones.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    return parser


def _load_name(args: argparse.Namespace, source: str) -> str:
    return args.load or hashlib.sha256(source.encode()).hexdigest()[:16]


def run(argv: list[str], spark: SparkSession) -> dict:
    """Run one job and return what it reports."""
    args = _parser().parse_args(argv)
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc)
    if args.job == "publish":
        return loads.raw_to_messages(spark, args.raw, args.out, as_of).counts
    if args.job == "raw-load":
        report = loads.raw_batch_load(spark, args.raw, args.clean, args.dead_letters, _load_name(args, args.raw), as_of)
        return {**report.counts, "appended": report.appended.count()}
    if args.job == "message-load":
        msgs = spark.read.parquet(args.messages)
        load = _load_name(args, args.messages)
        report = loads.message_batch_ingest(spark, msgs, args.clean, args.dead_letters, args.archive, load, as_of)
        return {**report.counts, "appended": report.appended.count()}
    if args.job == "stream":
        # without a clock of their own, messages are judged at the time of their micro-batch
        as_of = F.col("publish_time") if args.message_clock else args.as_of or F.current_timestamp()
        source = ingest.read_message_stream(spark, args.messages, args.files_per_trigger)
        progress, once = f"{args.state}/progress", not args.continuous
        sorting = ingest.MessageBatchWriter(args.dead_letters, f"{args.state}/late", progress)
        storing = ingest.CleanBatchWriter(args.clean, args.archive, progress)
        running = [
            ingest.start_message_stream(source, sorting, f"{args.state}/cp_messages", as_of, once),
            ingest.start_clean_stream(source, storing, f"{args.state}/cp_trips", as_of, once),
        ]
        for query in running:
            query.awaitTermination()
        if args.activity and once:
            start_activity_stream(spark, args.archive, args.activity, f"{args.state}/cp_activity").awaitTermination()
        return {"stopped": True}
    if args.job == "build":
        result = builds.daily_mart_build(spark, args.clean, args.zone_mart, args.hourly_mart, args.run_date, as_of)
        return {"ready": result.ready, "zone_dates": [str(d) for d in result.zone_dates]}
    if args.job == "backfill":
        result = builds.mart_backfill(spark, args.clean, args.zone_mart, args.hourly_mart, args.start, args.end, as_of)
        return {"zone_dates": [str(d) for d in result.zone_dates], "hourly_dates": [str(d) for d in result.hourly_dates]}
    if args.job == "quality":
        end = args.end_date or args.run_date
        days = builds.quality_range_job(
            spark, args.clean, args.zone_mart, args.hourly_mart, args.run_date, end, args.reports
        )
        if args.end_date:
            return {"statuses": {str(r["stat_date"]): r["status"] for r in days.orderBy("stat_date").collect()}}
        row = days.first()
        return {"status": row["status"], "failures": row["failures"], "warnings": row["warnings"]}
    dim = builds.zone_dimension_load(spark, args.lookup, args.dimension, args.format)
    return {"zones": dim.count()}


def main() -> None:
    spark = SparkSession.builder.appName("tripyard").getOrCreate()
    try:
        print(json.dumps(run(sys.argv[1:], spark), default=str))
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
