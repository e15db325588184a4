"""Explicit schemas of the message tables and of the telemetry frame."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType,
                               TimestampType)

# Message envelope of every feed: broker partition, offset and receive time.
ENVELOPE = [
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("kafka_ts", TimestampType()),
]

FRAME_MESSAGES = StructType(ENVELOPE + [StructField("value", StringType())])

NOTIFICATION_BATCHES = StructType(
    [StructField("topic", StringType())] + ENVELOPE + [StructField("value", StringType())])

PACKETS = StructType(ENVELOPE + [
    StructField("device_id", StringType()),
    StructField("base_info", MapType(StringType(), StringType())),
    StructField("work_status", MapType(StringType(), ArrayType(StringType()))),
])

VEHICLES = StructType([
    StructField("vcl_id", StringType()),
    StructField("vcl_no", StringType()),
    StructField("tmnl_id", StringType()),
])

LOOKUPS = {
    "vehicles": VEHICLES,
    "field_dictionary": StructType([StructField("tpd_id", IntegerType()), StructField("tpd_key", StringType())]),
    "field_settings": StructType([StructField("tus_tpd_id", IntegerType()), StructField("tus_appid", StringType()),
                                  StructField("tus_sendparam", StringType())]),
}

# Telemetry frame: {"DeviceID": ..., "Parameter": {signal: [{"Value": ...}, ...]}}.
# Signal names end in their declared type; only sample 0 of a signal is read.
FUEL_SIGNAL = "J_0001_00_250_Timing@double"       # cumulative fuel, litres
DISTANCE_SIGNAL = "J_0001_EE_917_Timing@double"   # cumulative distance, km
DOOR_SIGNAL = "TY_0002_00_16@int"
ENGINE_SIGNAL = "TY_0002_00_15@int"
KEY_SIGNAL = "TY_0002_00_12@int"
GPS_SIGNAL = "TY_0002_00_4@string"                # Value: [{PstnTime, Lo, La, Direction, Speed}]
ALTITUDE_SIGNAL = "TY_0002_00_4_GeoAltitude@double"  # Value: [{Altitude}]

SCALAR_SIGNALS = {
    "fuel": FUEL_SIGNAL,
    "distance": DISTANCE_SIGNAL,
    "door": DOOR_SIGNAL,
    "engine": ENGINE_SIGNAL,
    "key_state": KEY_SIGNAL,
}

# Fields of one GPS point and of one altitude sample, read as text and cast
# afterwards so that quoted and bare numbers are both accepted.
GPS_POINT_FIELDS = ("PstnTime", "Lo", "La", "Direction", "Speed")
ALTITUDE_FIELDS = ("Altitude",)

# Packet keys.
PACKET_CODE_KEY = "kmxTimeStamp3"      # 18: fault list; above 10000: heartbeat
PACKET_TIME_KEY = "MsgTime@long"       # epoch milliseconds as text
PACKET_FAULTS_KEY = "TY_0002_00_1193_2@string"
