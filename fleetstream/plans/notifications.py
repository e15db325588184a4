"""Notification-feed jobs: unpacking, parsing, daily counts and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions.times import DEFAULT_ZONE
from fleetstream.operators import counters
from fleetstream.operators import notifications as ops
from fleetstream.plans import inputs
from fleetstream.session import run_folder
from fleetstream.sinks.counters import CounterStore
from fleetstream.sinks.feeds import FeedSink, publish

DEFAULT_TARGET = "notification_counters"


def unpack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notification line of every decodable batch."""
    return ops.unpack_batches(inputs.batches(spark, data_dir))


def batch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that cannot be decoded, with the reason."""
    return ops.batch_rejects(inputs.batches(spark, data_dir))


def parse_notifications(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Notification lines as vehicle, local day, type, emission standard and key."""
    return ops.parse_notifications(inputs.batches(spark, data_dir), zone)


def notification_rejects(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Lines that cannot be read, with the reason."""
    return ops.notification_rejects(inputs.batches(spark, data_dir), zone)


def _counts(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    return ops.daily_counts(ops.parse_notifications(inputs.batches(spark, data_dir), zone))


def notification_counts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                        sink: FeedSink | None = None) -> DataFrame:
    """Daily heartbeat and fault notifications per vehicle, written to ``sink``."""
    return publish(_counts(spark, data_dir, zone), "notification_counts", sink)


def notification_statements(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                            zone: str = DEFAULT_ZONE, sink: FeedSink | None = None) -> DataFrame:
    """One counter upsert statement per notification, published to ``sink``."""
    statements = ops.upsert_statements(ops.parse_notifications(inputs.batches(spark, data_dir), zone), target)
    return publish(statements, "notification_statements", sink)


def merge_notification_counts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                              folder: str | None = None, batch: str = "backfill") -> DataFrame:
    """The stored notification counters after adding the feeds' counts.

    The counts are written to the counter store at ``folder`` (by default a new
    one) as ``batch``; a batch that the store has already changes nothing.
    """
    store = CounterStore(spark, folder or run_folder(spark, "notification_counters"),
                         inputs.table(spark, data_dir, "notification_counters"), counters.NOTIFICATION_COUNTER_COLUMNS)
    store.apply(_counts(spark, data_dir, zone), batch)
    return store.table()


def pack_batches(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Accepted lines packed back into compressed batches of 50."""
    return ops.pack_batches(ops.accepted_lines(inputs.batches(spark, data_dir), zone))


def daily_counts_by_standard(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily notifications and reporting vehicles per emission standard and type."""
    return ops.counts_by_standard(ops.parse_notifications(inputs.batches(spark, data_dir), zone))
