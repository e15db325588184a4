"""Start a streaming job from the command line, e.g. with spark-submit.

    python -m fleetstream.streaming notification-counts \\
        --kafka broker:9092 --topics hb_feed,fc_feed \\
        --counters /shared/counters/notifications --stored /shared/notification_counters.parquet \\
        --rejects /shared/rejects/notifications --checkpoint /shared/checkpoints/notifications

Feeds come from Kafka (``--kafka`` and ``--topics``) or from a folder of
Parquet files (``--input``).  Runs on the 5-second trigger until stopped;
``--available-now`` drains what is there and exits.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetstream.functions.times import DEFAULT_ZONE
from fleetstream.operators import counters
from fleetstream.session import build_session
from fleetstream.sinks.counters import CounterStore
from fleetstream.sinks.feeds import FeedSink
from fleetstream.sources import lookups, messages
from fleetstream.streaming import jobs
from fleetstream.streaming.lookups import LookupCache, table_loader

JOBS = ("position-feed", "fuel-rate", "fuel-rate-feed", "notification-counts", "notification-statements", "packet-counts")


def _sources(args) -> list[messages.Source]:
    if args.kafka:
        return [messages.kafka_topics(args.kafka, args.topics.split(","), args.starting_offsets)]
    return [messages.parquet_files(path) for path in args.input]


def _sink(args, path: str) -> FeedSink:
    if args.kafka_out:
        return FeedSink("kafka", options={"kafka.bootstrap.servers": args.kafka_out, "topic": path})
    return FeedSink(args.sink_format, path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m fleetstream.streaming")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--kafka", help="bootstrap servers of the input topics")
    parser.add_argument("--topics", default="", help="comma-separated input topics")
    parser.add_argument("--starting-offsets", default="earliest", help="first run only")
    parser.add_argument("--input", action="append", default=[], help="Parquet feed: a folder of files or one file")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--zone", default=DEFAULT_ZONE)
    parser.add_argument("--output", help="feed output: folder, or topic with --kafka-out")
    parser.add_argument("--kafka-out", help="bootstrap servers of the output topic")
    parser.add_argument("--sink-format", default="parquet")
    parser.add_argument("--rejects", help="quarantine folder")
    parser.add_argument("--lookups", help="folder holding vehicles, field_dictionary, field_settings; or a jdbc: URL")
    parser.add_argument("--lookup-format", default="parquet", help="file format of the lookup folder")
    parser.add_argument("--lookup-option", action="append", default=[], metavar="NAME=VALUE",
                        help="reader option of the lookups, such as a database user")
    parser.add_argument("--app-id", default="fleet_portal")
    parser.add_argument("--target", default="notification_counters", help="table named in statements")
    parser.add_argument("--counters", help="counter store folder")
    parser.add_argument("--stored", help="stored counter table (Parquet) the store starts from")
    parser.add_argument("--dedupe-within", help='forget delivered keys after this broker time, e.g. "1 day"')
    parser.add_argument("--available-now", action="store_true")
    return parser


def _lookups(spark: SparkSession, args):
    options = dict(option.split("=", 1) for option in args.lookup_option)
    if args.lookups.startswith("jdbc:"):
        return lookups.tables(spark, "jdbc", url=args.lookups, **options)
    return lookups.tables(spark, args.lookup_format, args.lookups, **options)


def start(spark: SparkSession, argv: list[str] | None = None) -> StreamingQuery:
    """Start the job that the arguments describe."""
    args = _parser().parse_args(argv)
    sources = _sources(args)
    rejects = FeedSink("parquet", args.rejects)
    common = dict(available_now=args.available_now)
    if args.job == "position-feed":
        cache = LookupCache(table_loader(_lookups(spark, args), args.app_id))
        return jobs.start_position_feed(spark, sources[0], cache, _sink(args, args.output), rejects,
                                        args.checkpoint, args.zone, **common)
    if args.job == "fuel-rate":
        return jobs.start_fuel_rate(spark, sources[0], _sink(args, args.output), args.checkpoint, **common)
    if args.job == "fuel-rate-feed":
        return jobs.start_fuel_rate_feed(spark, sources[0], _sink(args, args.output), rejects, args.checkpoint, **common)
    common["dedupe_within"] = args.dedupe_within
    if args.job == "notification-statements":
        return jobs.start_notification_statements(spark, sources, args.target, _sink(args, args.output), rejects,
                                                  args.checkpoint, args.zone, **common)
    of_notifications = args.job == "notification-counts"
    columns = counters.NOTIFICATION_COUNTER_COLUMNS if of_notifications else counters.PACKET_COUNTER_COLUMNS
    store = CounterStore(spark, args.counters, spark.read.parquet(args.stored), columns)
    if of_notifications:
        return jobs.start_notification_counts(spark, sources, store, rejects, args.checkpoint, args.zone, **common)
    return jobs.start_packet_counts(spark, sources[0], store, rejects, args.checkpoint, args.zone, **common)


def main() -> None:
    spark = build_session("fleetstream")
    counter = jobs.count_ingested(spark)
    try:
        start(spark).awaitTermination()
    finally:
        spark.streams.removeListener(counter)
        spark.stop()


if __name__ == "__main__":
    main()
