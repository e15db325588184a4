"""fleetstream: vehicle-fleet telemetry analytics on Spark.

Three jobs share one set of DataFrame operators that run unchanged on batch
backfills and on Structured Streaming micro-batches:

* the position feed turns nested telemetry frames into one record per GPS
  point, enriched with plate, terminal IMEI and fuel use per 100 km, shaped to
  each subscribing application's chosen fields;
* the notification counts unpack compressed heartbeat/fault feeds and keep
  daily counters per vehicle;
* the packet counts filter decoded CAN/terminal packets, expand fault lists and
  keep daily counters per vehicle.

Bad input is never fatal: every job sets unreadable records aside with a
reason, and counter updates are applied exactly once per batch.
"""

__version__ = "0.1.0"
