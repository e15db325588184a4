"""Telemetry-frame jobs: parsing, quarantine, readings, tracks and fuel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions.times import DEFAULT_ZONE
from fleetstream.operators import frames as frame_ops
from fleetstream.operators import fuel as fuel_ops
from fleetstream.operators import times as time_ops
from fleetstream.plans import inputs

# Default clock for the time-correction jobs: the end of the reporting month.
DEFAULT_AS_OF = dt.datetime(2026, 3, 29, 0, 0, tzinfo=dt.timezone.utc)


def parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted telemetry frames with device id, registry key and signal count."""
    return frame_ops.parse_frames(inputs.frames(spark, data_dir))


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry messages set aside, with the first reason that applies."""
    return frame_ops.frame_rejects(inputs.frames(spark, data_dir))


def frame_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: fuel and distance readings, door, engine and key state."""
    return frame_ops.frame_readings(inputs.frames(spark, data_dir))


def track_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: GPS and altitude sample counts and whether they pair up."""
    return frame_ops.track_completeness(inputs.frames(spark, data_dir))


def track_points(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per GPS point of complete tracks, rounded, time in UTC."""
    return frame_ops.track_points(inputs.frames(spark, data_dir), zone)


def fuel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel per 100 km of each frame since the device's previous frame."""
    accepted = frame_ops.accepted(frame_ops.decode_frames(inputs.frames(spark, data_dir)))
    return fuel_ops.fuel_rate(accepted)


def fuel_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: the state the next frame's fuel rate would use."""
    accepted = frame_ops.accepted(frame_ops.decode_frames(inputs.frames(spark, data_dir)))
    return fuel_ops.fuel_state(accepted)


def daily_fuel_use(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distance driven, fuel used and litres per 100 km per vehicle and local day."""
    accepted = frame_ops.accepted(frame_ops.decode_frames(inputs.frames(spark, data_dir)))
    return fuel_ops.daily_usage(accepted, zone)


def late_frames(spark: SparkSession, data_dir: str, minutes: int = 60,
                zone: str = DEFAULT_ZONE) -> DataFrame:
    """Frames delivered more than ``minutes`` after their last GPS point."""
    distinct = (frame_ops.accepted(frame_ops.decode_frames(inputs.frames(spark, data_dir)))
                .select(*frame_ops.ENVELOPE, "device_id", "gps_points", "alt_points", "gps")
                .distinct())
    return frame_ops.late_frames(distinct, minutes, zone)


def _points(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    return frame_ops.point_table(inputs.frames(spark, data_dir), zone)


def normalize_gps_times(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """GPS point times parsed with a fallback clock, as local, UTC and epoch text."""
    return time_ops.normalize_times(_points(spark, data_dir, zone), as_of, zone)


def shift_gps_times(spark: SparkSession, data_dir: str, hours: int = 8, days: int = 1,
                    as_of: dt.datetime = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """GPS point clocks corrected by whole hours and by calendar days."""
    return time_ops.shift_times(_points(spark, data_dir, zone), hours, days, as_of, zone)


def recent_points(spark: SparkSession, data_dir: str, hours: int = 72,
                  as_of: dt.datetime = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """GPS points of the last ``hours`` hours before ``as_of``."""
    return time_ops.recent(_points(spark, data_dir, zone), hours, as_of).select(
        *frame_ops.TRACK_POINT_COLUMNS)


# The frame jobs restated in SQL (DuckDB dialect) over the tables registered
# as views under their names; the test suite checks the jobs against them.
# Asia/Shanghai has kept UTC+8 without daylight saving since 1991.
def _signal(name: str) -> str:
    return f"'$.Parameter.\"{name}\"'"


def _first_value(name: str) -> str:
    return f"'$.Parameter.\"{name}\"[0].Value'"


def _reading_sql(name: str) -> str:
    path = _first_value(name)
    return (f"CASE WHEN json_type(doc, {path}) = 'VARCHAR' "
            f"AND regexp_full_match(doc->>{path}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(doc->>{path} AS DOUBLE) "
            f"WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND abs(CAST(doc->>{path} AS DOUBLE)) < 1e7 THEN CAST(doc->>{path} AS DOUBLE) ELSE 0.0 END")


def _empty_sql(name: str) -> str:
    return (f"coalesce(json_type(doc, {_signal(name)}) = 'ARRAY' "
            f"AND json_array_length(doc, {_signal(name)}) = 0, false)")


def _length_sql(name: str) -> str:
    path = _first_value(name)
    return f"CASE WHEN json_type(doc, {path}) = 'ARRAY' THEN CAST(json_array_length(doc, {path}) AS INTEGER) END"


_FUEL, _DIST = "J_0001_00_250_Timing@double", "J_0001_EE_917_Timing@double"
_DOOR, _ENGINE, _KEY = "TY_0002_00_16@int", "TY_0002_00_15@int", "TY_0002_00_12@int"
_GPS, _ALT = "TY_0002_00_4@string", "TY_0002_00_4_GeoAltitude@double"

DECODED_FRAMES_SQL = f"""
WITH m AS (
  SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
j AS (
  SELECT partition, "offset", kafka_ts, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc
  FROM m),
f AS (
  SELECT *, json_type(doc, '$.DeviceID') AS device_type, doc->>'$.DeviceID' AS device_id,
         json_type(doc, '$.Parameter') AS parameter_type
  FROM j)
SELECT partition, "offset", kafka_ts, value,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN device_type IS NULL OR device_type = 'NULL' THEN 'no_device_id'
            WHEN length(device_id) < 4 THEN 'short_device_id'
            WHEN parameter_type IS DISTINCT FROM 'OBJECT' THEN 'no_parameter'
            WHEN {' OR '.join(_empty_sql(s) for s in (_FUEL, _DIST, _DOOR, _ENGINE, _KEY))} THEN 'empty_sample'
       END AS reason,
       device_id, substr(device_id, 5) AS vehicle_key,
       CAST(len(json_keys(doc, '$.Parameter')) AS INTEGER) AS n_signals,
       {_reading_sql(_FUEL)} AS fuel, {_reading_sql(_DIST)} AS distance,
       coalesce(doc->>{_first_value(_DOOR)}, '') AS door,
       coalesce(doc->>{_first_value(_ENGINE)}, '') AS engine,
       coalesce(doc->>{_first_value(_KEY)}, '') AS key_state,
       {_length_sql(_GPS)} AS gps_points, {_length_sql(_ALT)} AS alt_points
FROM f
"""

PARSED_FRAMES_SQL = f"""
SELECT partition, "offset", CAST(kafka_ts AS TIMESTAMP) AS kafka_ts, device_id, vehicle_key, n_signals
FROM ({DECODED_FRAMES_SQL}) d WHERE reason IS NULL
"""

FRAME_REJECTS_SQL = f"""
SELECT partition, "offset", reason, value AS raw FROM ({DECODED_FRAMES_SQL}) d WHERE reason IS NOT NULL
"""

FRAME_READINGS_SQL = f"""
SELECT partition, "offset", device_id, fuel, distance, door, engine, key_state
FROM ({DECODED_FRAMES_SQL}) d WHERE reason IS NULL
"""

TRACK_COMPLETENESS_SQL = f"""
SELECT partition, "offset", device_id, gps_points, alt_points,
       coalesce(gps_points = alt_points, false) AS complete
FROM ({DECODED_FRAMES_SQL}) d WHERE reason IS NULL
"""

_PREVIOUS_READINGS = f"""
SELECT partition, "offset", device_id, fuel, distance,
       coalesce(lag(fuel) OVER w, 0.0) AS pf, coalesce(lag(distance) OVER w, 0.0) AS pk
FROM ({DECODED_FRAMES_SQL}) d WHERE reason IS NULL
WINDOW w AS (PARTITION BY device_id ORDER BY kafka_ts, partition, "offset")
"""

# Two decimals, half-up on the shortest decimal text of the double; a
# negative rate that rounds to zero prints as -0.00, as the job's formatter
# prints it.
FUEL_RATES_SQL = f"""
SELECT partition, "offset", device_id,
       CASE WHEN pf = 0 OR pk = 0 OR distance <= pk THEN ''
            WHEN (fuel - pf) / (distance - pk) * 100 < 0
                 AND CAST(CAST((fuel - pf) / (distance - pk) * 100 AS VARCHAR) AS DECIMAL(38, 2)) = 0
            THEN '-0.00'
            ELSE CAST(CAST(CAST((fuel - pf) / (distance - pk) * 100 AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR)
       END AS fuel_rate
FROM ({_PREVIOUS_READINGS}) p
"""

FUEL_STATE_SQL = f"""
SELECT device_id, arg_max(fuel, (kafka_ts, partition, "offset")) AS last_fuel,
       arg_max(distance, (kafka_ts, partition, "offset")) AS last_distance, count(*) AS frames
FROM ({DECODED_FRAMES_SQL}) d WHERE reason IS NULL
GROUP BY device_id
"""

SQL = {
    "parse_frames": PARSED_FRAMES_SQL,
    "frame_rejects": FRAME_REJECTS_SQL,
    "frame_readings": FRAME_READINGS_SQL,
    "track_completeness": TRACK_COMPLETENESS_SQL,
    "fuel_rate": FUEL_RATES_SQL,
    "fuel_state_snapshot": FUEL_STATE_SQL,
}
