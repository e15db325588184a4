"""Cross-feed reports: quarantine summary, ingest counters, vehicle activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.times import DEFAULT_ZONE
from fleetstream.operators import frames as frame_ops
from fleetstream.operators import notifications
from fleetstream.operators import packets
from fleetstream.operators import quality
from fleetstream.plans import inputs


def reject_summary(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rejected messages, batches, lines and packets per reason."""
    notes = notifications.all_rejects(inputs.batches(spark, data_dir), zone)
    source = F.when(F.col("kind") == "batch", F.lit("batches")).otherwise(F.lit("notification_lines"))
    return quality.reject_summary([
        frame_ops.frame_rejects(inputs.frames(spark, data_dir)).withColumn("source", F.lit("frames")),
        notes.withColumn("source", source),
        packets.packet_rejects(inputs.packets(spark, data_dir), zone).withColumn("source", F.lit("packets")),
    ])


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received per source before parsing, and distinct messages."""
    return quality.ingest_counts({
        "telemetry_frames": (inputs.frames(spark, data_dir), ["partition", "offset"]),
        "notification_batches": (inputs.batches(spark, data_dir), ["topic", "partition", "offset"]),
        "packets": (inputs.packets(spark, data_dir), ["partition", "offset"]),
    })


def vehicle_day_activity(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per vehicle and day: heartbeat and fault totals from both feeds."""
    notes = notifications.daily_counts(
        notifications.parse_notifications(inputs.batches(spark, data_dir), zone))
    packs = packets.daily_counts(packets.parse_packets(inputs.packets(spark, data_dir), zone))
    return quality.vehicle_day_activity(notes, packs)
