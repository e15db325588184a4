"""Jobs over all feeds of a fleet: trips, faults, latest contacts, outages and recounts."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.times import DEFAULT_ZONE
from fleetstream.operators import counters, faults, fleet, risk, signals, trips
from fleetstream.operators import frames as frame_ops
from fleetstream.operators import notifications as note_ops
from fleetstream.operators import packets as packet_ops
from fleetstream.plans import inputs
from fleetstream.plans.notifications import merge_notification_counts
from fleetstream.plans.packets import merge_packet_counts
from fleetstream.session import run_folder
from fleetstream.sinks.counters import CounterStore
from fleetstream.sinks.feeds import FeedSink, publish, write_batch
from fleetstream.sinks.tables import append_new

# The end and the start of the reporting month.
DEFAULT_LAST_DAY = dt.date(2026, 3, 28)
DEFAULT_FIRST_DAY = "2026-03-01"
# The start of a local day, with a week of messages after it to compare with.
DEFAULT_AS_OF = dt.datetime(2026, 3, 22, tzinfo=dt.timezone(dt.timedelta(hours=8)))

STORED_TABLES = {"notifications": "notification_counters", "packets": "packet_counters"}


def vehicle_trips(spark: SparkSession, data_dir: str, pause_minutes: float = trips.DEFAULT_PAUSE_MINUTES,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Trips per vehicle, cut at pauses longer than ``pause_minutes``."""
    points = trips.trip_points(inputs.frames(spark, data_dir), zone)
    return trips.trips(points, pause_minutes).select(*trips.TRIP_COLUMNS)


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each fault of each truck appeared, how long it stayed and when it was gone."""
    return faults.episodes(faults.fault_lists(inputs.packets(spark, data_dir)))


def fault_positions(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Where each truck was, and how fast it drove, when a fault appeared."""
    frames = frame_ops.accepted(frame_ops.decode_frames(inputs.frames(spark, data_dir)))
    return faults.fault_positions(fault_episodes(spark, data_dir), fleet.fixes(frames, zone))


def fault_risk(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each truck's chance of a new fault in the week after ``as_of``."""
    return risk.fault_risk(inputs.packets(spark, data_dir), as_of)


def signal_history(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, folder: str | None = None) -> DataFrame:
    """The table of every single-valued signal of every frame, after adding the given frames.

    The table lives under ``folder`` (by default a new one), in a partition per
    local day, with rejected frames beside it.  Messages that it holds already
    add nothing.
    """
    folder = folder or run_folder(spark, "signal_history")
    messages = inputs.frames(spark, data_dir)
    append_new(frame_ops.frame_rejects(messages), f"{folder}/rejects", ["partition", "offset"])
    return append_new(signals.signal_rows(messages, zone), f"{folder}/signals", ["partition", "offset"], "day")


def trip_fuel(spark: SparkSession, data_dir: str, pause_minutes: float = trips.DEFAULT_PAUSE_MINUTES,
              zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distance by odometer, fuel used and new faults of every trip."""
    points = trips.trip_points(inputs.frames(spark, data_dir), zone)
    return trips.trip_costs(trips.trips(points, pause_minutes), inputs.registry(spark, data_dir), fault_episodes(spark, data_dir))


def heartbeat_outages(spark: SparkSession, data_dir: str, last_day: dt.date = DEFAULT_LAST_DAY,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """Days on which vehicles that had sent heartbeats sent none, by the updated daily counters."""
    return fleet.heartbeat_outages(
        [merge_notification_counts(spark, data_dir, zone), merge_packet_counts(spark, data_dir, zone)], last_day)


def fleet_status(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, sink: FeedSink | None = None) -> DataFrame:
    """The fleet table, written to ``sink``: plate, last position and last contact of every vehicle."""
    frames = frame_ops.accepted(frame_ops.decode_frames(inputs.frames(spark, data_dir)))
    notes = note_ops.parse_notifications(inputs.batches(spark, data_dir), zone)
    status = fleet.fleet_status(frames, notes, inputs.packets(spark, data_dir), inputs.registry(spark, data_dir), zone)
    return publish(status, "fleet_status", sink)


def rebuild_daily_counters(spark: SparkSession, data_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                           zone: str = DEFAULT_ZONE, folder: str | None = None) -> DataFrame:
    """Both stored counter tables, recounted from ``first_day`` on out of the retained messages.

    The tables live in counter stores under ``folder`` (by default a new one),
    where unreadable batches, lines and packets are set aside too.  Each table
    changes in one commit.  Stop the counting streams meanwhile: a batch that
    lands during a recount is added to it.
    """
    folder = folder or run_folder(spark, "rebuilt_counters")
    lines = note_ops.classified_lines(inputs.batches(spark, data_dir), zone).persist(StorageLevel.DISK_ONLY)
    packets = packet_ops.classify(inputs.packets(spark, data_dir), zone).persist(StorageLevel.DISK_ONLY)
    recounts = {
        "notifications": (counters.NOTIFICATION_COUNTER_COLUMNS, note_ops.daily_counts(lines.filter(F.col("reason").isNull())),
                          lines.filter(F.col("reason").isNotNull()).select(*note_ops.LINE_KEY, "reason", "raw")),
        "packets": (counters.PACKET_COUNTER_COLUMNS, packet_ops.daily_counts(packet_ops.counted(packets)),
                    packets.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")),
    }
    tables = []
    try:
        for name, (columns, recount, rejects) in recounts.items():
            stored = inputs.table(spark, data_dir, STORED_TABLES[name])
            store = CounterStore(spark, f"{folder}/{name}", stored, columns)
            fresh = recount.filter(F.col("datetime") >= first_day).select(*columns)
            if not store.rewrite(lambda table: table.filter(F.col("datetime") < first_day).unionByName(fresh)):
                raise RuntimeError(f"another job wrote the {name} counters during the recount")
            write_batch(rejects, FeedSink("parquet", f"{folder}/rejects/{name}"), "recount")
            tables.append(store.table().withColumn("counter", F.lit(name)))
    finally:
        lines.unpersist()
        packets.unpersist()
    both = tables[0].unionByName(tables[1], allowMissingColumns=True)
    return both.select("counter", *counters.NOTIFICATION_COUNTER_COLUMNS)
