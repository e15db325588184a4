"""Fleet-wide tables: each vehicle's latest contact and its days without heartbeat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import times
from fleetstream.operators import frames as frame_ops
from fleetstream.operators import notifications as note_ops

# Texts that stand for a missing vehicle id.
MISSING_IDS = ["", note_ops.MISSING_VEHICLE]

FEEDS = ["frame", "notification", "packet"]


def heartbeat_outages(counters: list[DataFrame], last_day: dt.date) -> DataFrame:
    """Runs of days on which a vehicle that had sent heartbeats sent none.

    ``counters`` are daily counter tables.  Days are counted up to ``last_day``;
    an outage that lasts until then is ``ongoing``.
    """
    days = None
    for table in counters:
        beats = table.filter((F.col("type") == note_ops.HEARTBEAT) & ~F.col("vclid").isin(MISSING_IDS)).select(
            "vclid", F.try_to_date("datetime", "yyyy-MM-dd").alias("day"))
        days = beats if days is None else days.unionByName(beats)
    seen = days.filter(F.col("day") <= F.lit(last_day)).distinct()
    following = F.lead("day").over(Window.partitionBy("vclid").orderBy("day"))
    until = F.coalesce(F.date_sub("_next", 1), F.lit(last_day))
    return (seen.withColumn("_next", following)
            .select("vclid", F.date_add("day", 1).alias("from_day"), until.alias("to_day"),
                    F.col("_next").isNull().alias("ongoing"))
            .filter(F.col("from_day") <= F.col("to_day"))
            .select("vclid", "from_day", "to_day", (F.date_diff("to_day", "from_day") + 1).alias("days"), "ongoing"))


def fixes(frames: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Points with a time and a place, by vehicle: the registry key of accepted ``frames``."""
    named = frames.select("partition", "offset", "kafka_ts", F.col("vehicle_key").alias("vehicle"), "gps_points", "alt_points", "gps", "alt")
    return (frame_ops.explode_track(named, zone)
            .filter(F.col("point_instant").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .select("vehicle", "point_instant", "kafka_ts", "partition", "offset", "point_no", "utc_time", "lon", "lat", "speed"))


def fleet_status(frames: DataFrame, notifications: DataFrame, packets: DataFrame, registry: DataFrame,
                 zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """One row per vehicle that is registered or was heard from on any feed.

    ``frames`` are accepted frames, ``notifications`` readable lines, ``packets``
    raw packets; repeated deliveries change nothing.  The feeds are stacked and
    reduced once per vehicle instead of joined, so that a busy vehicle adds one
    row per task.
    """
    def contacts(df: DataFrame, vehicle: str, feed: str) -> DataFrame:
        return (df.groupBy(F.col(vehicle).alias("vehicle")).agg(F.max("kafka_ts").alias("_at"))
                .select("vehicle", F.col("_at").alias(f"last_{feed}")))

    latest = F.max(F.struct("point_instant", "kafka_ts", "partition", "offset", "point_no", "utc_time", "lon", "lat", "speed"))
    parts = [
        registry.select(F.col("device_key").alias("vehicle"), F.struct("plate", "imei").alias("_registered")),
        contacts(frames, "vehicle_key", "frame"),
        contacts(notifications, "vclid", "notification"),
        contacts(packets, "device_id", "packet"),
        fixes(frames, zone).groupBy("vehicle").agg(latest.alias("fix")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    reduced = (stacked.filter(F.col("vehicle").isNotNull() & ~F.col("vehicle").isin(MISSING_IDS))
               .groupBy("vehicle").agg(F.max("_registered").alias("_registered"), F.max("fix").alias("fix"),
                                       *[F.max(f"last_{feed}").alias(f"last_{feed}") for feed in FEEDS]))
    registered = F.col("_registered").isNotNull()
    own = lambda name: F.when(registered, F.col(f"_registered.{name}")).otherwise(F.lit("")).alias(name)
    return reduced.select(
        "vehicle", registered.alias("registered"), own("plate"), own("imei"),
        *[f"last_{feed}" for feed in FEEDS], F.greatest(*[f"last_{feed}" for feed in FEEDS]).alias("last_contact"),
        F.col("fix.utc_time").alias("fix_time"), "fix.lon", "fix.lat", "fix.speed")
