"""Trips: a vehicle's GPS points cut at long pauses.

One vehicle can send a large share of all points.  Points are therefore first
joined inside time slices, where no task holds more than one slice of a
vehicle, and the few stretches that this leaves are joined across slices by the
same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import times
from fleetstream.operators import frames as frame_ops

EARTH_RADIUS_KM = 6371.0088
DEFAULT_PAUSE_MINUTES = 30
DEFAULT_SLICE_SECONDS = 3600

POINT_KEY = ["partition", "offset", "point_no"]

# What a trip keeps of its frames' usable readings: their extent, and two frame
# keys that differ if there is more than one such frame.
READINGS = ["distance", "fuel", "partition", "offset"]

TRIP_COLUMNS = ["device_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
                "points", "km", "top_speed"]


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    north = F.radians(lat_b - lat_a) / 2
    east = F.radians(lon_b - lon_a) / 2
    chord = (F.pow(F.sin(north), F.lit(2.0))
             + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), F.lit(2.0)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def trip_points(messages: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Points with a time and a place on earth, copies of messages kept."""
    frames = (frame_ops.accepted(frame_ops.decode_frames(messages))
              .select("partition", "offset", "device_id", "fuel", "distance", "gps_points", "alt_points", "gps", "alt"))
    return (frame_ops.explode_track(frames, zone)
            .filter(F.col("point_instant").isNotNull() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
            .select("device_id", *POINT_KEY, F.col("point_instant").alias("at"), "lon", "lat", "speed", "fuel", "distance"))


def _join_near(stretches: DataFrame, within: list[str], order: list[str], pause_minutes: float) -> DataFrame:
    """Join successive stretches of points that lie no more than the pause apart.

    All aggregates are over plain numbers and times, so Spark keeps them in hash tables.
    """
    following = Window.partitionBy(*within).orderBy(*order)
    previous = F.lag(F.struct("end_time", "end_lon", "end_lat")).over(following)
    linked = stretches.withColumn("_before", previous)
    gap = F.unix_micros("start_time") - F.unix_micros("_before.end_time")
    starts = F.coalesce(gap > F.lit(int(pause_minutes * 60_000_000)), F.lit(True))
    way = great_circle_km(F.col("_before.end_lon"), F.col("_before.end_lat"), F.col("start_lon"), F.col("start_lat"))
    runs = (linked.withColumn("_starts", starts)
            .withColumn("_km", F.col("km") + F.when(F.col("_starts"), F.lit(0.0)).otherwise(way))
            .withColumn("_ends", F.coalesce(F.lead("_starts").over(following), F.lit(True)))
            .withColumn("_run", F.sum(F.col("_starts").cast("long")).over(following)))
    return runs.groupBy(*within, "_run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        *[F.max(F.when(F.col("_starts"), F.col(c))).alias(c) for c in ("start_lon", "start_lat")],
        *[F.max(F.when(F.col("_ends"), F.col(c))).alias(c) for c in ("end_lon", "end_lat")],
        F.sum("points").alias("points"), F.sum("_km").alias("km"), F.max("top_speed").alias("top_speed"),
        *[F.min(f"least_{c}").alias(f"least_{c}") for c in READINGS],
        *[F.max(f"most_{c}").alias(f"most_{c}") for c in READINGS]).drop("_run")


def trips(points: DataFrame, pause_minutes: float = DEFAULT_PAUSE_MINUTES,
          slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per trip of each device: TRIP_COLUMNS and the extent of its readings.

    ``points`` are those of :func:`trip_points`.  A point more than
    ``pause_minutes`` after the one before it starts a new trip.
    """
    sliced = points.withColumn("_slice", F.floor(F.unix_seconds("at") / F.lit(slice_seconds)))
    order = ["start_time", *POINT_KEY]
    in_slice = Window.partitionBy("device_id", "_slice").orderBy(*order)
    usable = (F.col("fuel") > 0) & (F.col("distance") > 0)
    single = sliced.select(
        "device_id", "_slice", *POINT_KEY,
        F.col("at").alias("start_time"), F.col("at").alias("end_time"),
        F.col("lon").alias("start_lon"), F.col("lat").alias("start_lat"),
        F.col("lon").alias("end_lon"), F.col("lat").alias("end_lat"),
        F.lit(1).cast("long").alias("points"), F.lit(0.0).alias("km"), F.col("speed").alias("top_speed"),
        *[F.when(usable, F.col(c)).alias(f"{side}_{c}") for side in ("least", "most") for c in READINGS])
    # Copies of a message sort next to each other; keep the first.
    key = F.struct(*POINT_KEY)
    distinct = (single.withColumn("_repeat", F.coalesce(F.lag(key).over(in_slice) == key, F.lit(False)))
                .filter(~F.col("_repeat")).drop("_repeat"))
    stretches = _join_near(distinct, ["device_id", "_slice"], order, pause_minutes)
    return _join_near(stretches, ["device_id"], ["start_time"], pause_minutes)


def _days(start: Column, end: Column) -> Column:
    """The UTC days, as numbers, that a time span touches."""
    return F.sequence(F.floor(F.unix_seconds(start) / 86400), F.floor(F.unix_seconds(end) / 86400))


def trip_costs(trip_rows: DataFrame, registry: DataFrame, episodes: DataFrame) -> DataFrame:
    """Distance by odometer, fuel used and new faults of each trip.

    ``episodes`` are fault episodes; one counts for the trips of its truck that
    it begins in.  A trip joins them by day, and has at least one point for
    every ``pause`` of a day, so the days of a trip never outnumber its points.
    """
    truck = F.substring("device_id", frame_ops.PREFIX_LENGTH + 1, 1 << 30)
    named = trip_rows.withColumn("truck", truck)
    several = (F.col("least_partition") != F.col("most_partition")) | (F.col("least_offset") != F.col("most_offset"))
    extent = lambda c: F.when(several, F.col(f"most_{c}") - F.col(f"least_{c}"))
    begun = episodes.select(
        F.col("device_id").alias("truck"), "first_ms",
        F.floor(F.col("first_ms") / 86_400_000).alias("day"))
    days = named.select("truck", "device_id", "start_time", "end_time", F.explode(_days(F.col("start_time"), F.col("end_time"))).alias("day"))
    faults = (days.join(begun, ["truck", "day"])
              .filter(F.col("first_ms").between(F.unix_millis("start_time"), F.unix_millis("end_time")))
              .groupBy("device_id", "start_time").agg(F.count(F.lit(1)).alias("new_faults")))
    plates = registry.select(F.col("device_key").alias("truck"), F.col("plate").alias("_plate"), F.lit(True).alias("_known"))
    return (named.withColumns({"odometer_km": extent("distance"), "litres": extent("fuel")})
            .join(plates, "truck", "left").join(faults, ["device_id", "start_time"], "left")
            .select("device_id", "start_time", "end_time",
                    F.when(F.col("_known"), F.col("_plate")).otherwise(F.lit("")).alias("plate"),
                    "odometer_km", "litres",
                    F.when(F.col("odometer_km") != 0, F.col("litres") / F.col("odometer_km") * 100).alias("litres_per_100km"),
                    F.coalesce("new_faults", F.lit(0)).cast("long").alias("new_faults")))
