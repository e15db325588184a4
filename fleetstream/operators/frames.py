"""Telemetry frames: parsing, quarantine, readings and GPS tracks.

A frame is ``{"DeviceID": ..., "Parameter": {signal: [{"Value": ...}, ...]}}``.
The message is parsed once into VARIANT, which keeps the difference between
a quoted and a bare number that the reading rules depend on; every field is
then read with an explicit target type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import numbers, times, variants

# Reject reasons, in the order they are tested.
BAD_JSON = "bad_json"
NO_DEVICE_ID = "no_device_id"
SHORT_DEVICE_ID = "short_device_id"
NO_PARAMETER = "no_parameter"
EMPTY_SAMPLE = "empty_sample"

PREFIX_LENGTH = 4  # DeviceID = 4-character source prefix + registry key

ENVELOPE = ["partition", "offset", "kafka_ts"]
ARRIVAL = ["kafka_ts", "partition", "offset"]

_GPS_STRUCT = ", ".join(f"{name}: string" for name in schemas.GPS_POINT_FIELDS)


def _samples(params: Column, signal: str) -> Column:
    return F.try_element_at(params, F.lit(signal))


def _first_value(params: Column, signal: str) -> Column:
    return F.try_variant_get(_samples(params, signal), "$[0].Value", "variant")


def _value_array(params: Column, signal: str) -> Column:
    return F.try_variant_get(_samples(params, signal), "$[0].Value", "array<variant>")


def decode_frames(messages: DataFrame, with_signals: bool = False) -> DataFrame:
    """One row per delivered message with its reject reason and frame columns.

    ``with_signals`` adds ``signals``, all members of Parameter by name.

    ``reason`` is null for an accepted frame.  Copies of a message are not
    removed here; they are identical rows and give identical results.
    """
    variants.allow_repeated_keys(messages.sparkSession)
    keep = [*ENVELOPE, "value"]
    docs = variants.evaluate_once(messages, keep, _doc=variants.parse_object(F.col("value")))
    parsed = variants.evaluate_once(
        docs, keep,
        _null_doc=F.col("_doc").isNull(),
        _device=variants.field(F.col("_doc"), "DeviceID"),
        _params=F.try_variant_get("_doc", "$.Parameter", "map<string, variant>"))
    params = F.col("_params")
    device_id = variants.as_text(F.col("_device"))
    empty_sample = F.lit(False)
    for signal in schemas.SCALAR_SIGNALS.values():
        count = F.size(F.try_variant_get(_samples(params, signal), "$", "array<variant>"))
        empty_sample = empty_sample | F.coalesce(count == 0, F.lit(False))
    reason = (F.when(F.col("_null_doc"), F.lit(BAD_JSON))
              .when(~variants.present(F.col("_device")), F.lit(NO_DEVICE_ID))
              .when(F.char_length(device_id) < PREFIX_LENGTH, F.lit(SHORT_DEVICE_ID))
              .when(params.isNull(), F.lit(NO_PARAMETER))
              .when(empty_sample, F.lit(EMPTY_SAMPLE)))

    gps = _value_array(params, schemas.GPS_SIGNAL)
    alt = _value_array(params, schemas.ALTITUDE_SIGNAL)
    return parsed.select(
        *ENVELOPE, "value",
        reason.alias("reason"),
        device_id.alias("device_id"),
        F.substring(device_id, PREFIX_LENGTH + 1, 1 << 30).alias("vehicle_key"),
        F.size(params).alias("n_signals"),
        numbers.reading(_first_value(params, schemas.FUEL_SIGNAL)).alias("fuel"),
        numbers.reading(_first_value(params, schemas.DISTANCE_SIGNAL)).alias("distance"),
        *[F.coalesce(numbers.plain_text(_first_value(params, schemas.SCALAR_SIGNALS[name])),
                     F.lit("")).alias(name)
          for name in ("door", "engine", "key_state")],
        F.when(gps.isNotNull(), F.size(gps)).alias("gps_points"),
        F.when(alt.isNotNull(), F.size(alt)).alias("alt_points"),
        F.transform(gps, lambda p: F.struct(*[
            F.try_variant_get(p, f"$.{name}", "string").alias(name)
            for name in schemas.GPS_POINT_FIELDS])).alias("gps"),
        F.transform(alt, lambda a: F.try_variant_get(a, "$.Altitude", "string")).alias("alt"),
        *[params.alias("signals")] * with_signals,
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull())


def parse_frames(messages: DataFrame) -> DataFrame:
    """Accepted frames, one row per distinct (partition, offset)."""
    return (accepted(decode_frames(messages))
            .select(*ENVELOPE, "device_id", "vehicle_key", F.col("n_signals").cast("int"))
            .distinct())


def frame_rejects(messages: DataFrame) -> DataFrame:
    """Quarantined messages with the first reason that applies and the raw text."""
    return (rejected(decode_frames(messages))
            .select("partition", "offset", "reason", F.col("value").alias("raw"))
            .distinct())


def frame_readings(messages: DataFrame) -> DataFrame:
    """Fuel and distance as numbers, door, engine and key state as text."""
    return (accepted(decode_frames(messages))
            .select("partition", "offset", "device_id", "fuel", "distance",
                    "door", "engine", "key_state")
            .distinct())


def completeness(frames: DataFrame) -> DataFrame:
    """Adds ``complete``: both arrays present and of equal length."""
    return frames.withColumn(
        "complete", F.coalesce(F.col("gps_points") == F.col("alt_points"), F.lit(False)))


def track_completeness(messages: DataFrame) -> DataFrame:
    return completeness(
        accepted(decode_frames(messages))
        .select("partition", "offset", "device_id", "gps_points", "alt_points")
        .distinct())


def explode_track(frames: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """One row per GPS point of frames whose GPS and altitude arrays pair up.

    Keeps every other column of ``frames``; adds point_no, pstn_time,
    utc_time (text), point_instant and the rounded measures.
    """
    kept = completeness(frames).filter(F.col("complete"))
    other = [c for c in kept.columns
             if c not in ("gps", "alt", "complete", "gps_points", "alt_points")]
    pairs = kept.select(*other, F.posexplode(F.arrays_zip("gps", "alt")).alias("point_no", "_pair"))
    point = F.col("_pair.gps")
    # The parsed time and its UTC clock feed several output fields and later
    # filters; each is evaluated once per point behind a generator.
    timed = variants.evaluate_once(
        pairs, [*other, "point_no", "_pair"],
        point_instant=times.local_text_to_instant(point["PstnTime"], zone))
    clocked = variants.evaluate_once(
        timed, [*other, "point_no", "_pair", "point_instant"],
        _utc=times.utc_wall_clock(F.col("point_instant")))
    return clocked.select(
        *other,
        F.col("point_no").cast("int").alias("point_no"),
        point["PstnTime"].alias("pstn_time"),
        "point_instant",
        times.format_utc_clock(F.col("_utc")).alias("utc_time"),
        numbers.round_half_even(numbers.measure(point["Lo"]), 6).alias("lon"),
        numbers.round_half_even(numbers.measure(point["La"]), 6).alias("lat"),
        numbers.round_half_even(numbers.measure(F.col("_pair.alt")), 1).alias("alt"),
        numbers.round_half_even(numbers.measure(point["Direction"]), 1).alias("ang"),
        numbers.round_half_even(numbers.measure(point["Speed"]), 1).alias("speed"),
    )


TRACK_POINT_COLUMNS = ["partition", "offset", "point_no", "device_id", "pstn_time", "utc_time",
                       "lon", "lat", "alt", "ang", "speed"]


def distinct_tracks(messages: DataFrame) -> DataFrame:
    """Accepted frames with their GPS and altitude arrays, one row per message."""
    return (accepted(decode_frames(messages))
            .select(*ENVELOPE, "device_id", "gps_points", "alt_points", "gps", "alt")
            .distinct())


def point_table(messages: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """GPS points of distinct accepted frames, with the parsed point instant."""
    return explode_track(distinct_tracks(messages), zone)


def track_points(messages: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    return point_table(messages, zone).select(*TRACK_POINT_COLUMNS)


def late_frames(frames: DataFrame, minutes: int, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Frames that reached the broker more than ``minutes`` after their last GPS point.

    Only frames with a complete track and at least one readable point time
    are measured.  Late frames are the ones that push a device's odometer
    backwards in arrival order, so this report explains blank fuel rates.
    """
    measured = completeness(frames).filter(F.col("complete"))
    last_point = F.array_max(F.transform(
        "gps", lambda p: times.local_text_to_instant(p["PstnTime"], zone)))
    delay = (F.unix_micros("kafka_ts") - F.unix_micros("_last")) / F.lit(60_000_000.0)
    return (measured.withColumn("_last", last_point)
            .filter(F.col("_last").isNotNull())
            .select("partition", "offset", "device_id", "kafka_ts",
                    times.format_utc_iso(F.col("_last")).alias("last_point_utc"),
                    delay.alias("delay_minutes"))
            .filter(F.col("delay_minutes") > minutes))
