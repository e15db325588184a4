"""Packet jobs: filtering, quarantine and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions.times import DEFAULT_ZONE
from fleetstream.operators import counters
from fleetstream.operators import packets as ops
from fleetstream.plans import inputs
from fleetstream.session import run_folder
from fleetstream.sinks.counters import CounterStore
from fleetstream.sinks.feeds import FeedSink, publish


def parse_packets(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Heartbeat and fault-list packets as vehicle, local day, type and count."""
    return ops.parse_packets(inputs.packets(spark, data_dir), zone)


def packet_rejects(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Packets that cannot be decoded or read, with the reason."""
    return ops.packet_rejects(inputs.packets(spark, data_dir), zone)


def _counts(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    return ops.daily_counts(ops.parse_packets(inputs.packets(spark, data_dir), zone))


def packet_counts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, sink: FeedSink | None = None) -> DataFrame:
    """Daily heartbeat packets and fault entries per vehicle, written to ``sink``."""
    return publish(_counts(spark, data_dir, zone), "packet_counts", sink)


def merge_packet_counts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                        folder: str | None = None, batch: str = "backfill") -> DataFrame:
    """The stored packet counters after adding the packets' counts.

    The counts are written to the counter store at ``folder`` (by default a new
    one) as ``batch``; a batch that the store has already changes nothing.
    """
    store = CounterStore(spark, folder or run_folder(spark, "packet_counters"),
                         inputs.table(spark, data_dir, "packet_counters"), counters.PACKET_COUNTER_COLUMNS)
    store.apply(_counts(spark, data_dir, zone), batch)
    return store.table()


# The packet jobs restated in SQL (DuckDB dialect) over the tables registered
# as views under their names; the test suite checks the jobs against them.
# Asia/Shanghai has kept UTC+8 without daylight saving since 1991, so the
# local day is the UTC time plus eight hours.
_CLASSIFIED = """
WITH d AS (
  SELECT * FROM packets QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1),
c AS (
  SELECT partition, "offset", device_id,
         device_id IS NULL AND base_info IS NULL AND work_status IS NULL AS undecodable,
         coalesce(list_contains(map_keys(base_info), 'kmxTimeStamp3'), false) AS has_code,
         CASE WHEN regexp_full_match(base_info['kmxTimeStamp3'], '[+-]?[0-9]+')
              THEN try_cast(base_info['kmxTimeStamp3'] AS INTEGER) END AS code,
         CASE WHEN regexp_full_match(base_info['MsgTime@long'], '[+-]?[0-9]+')
              THEN try_cast(base_info['MsgTime@long'] AS BIGINT) END AS ms,
         work_status['TY_0002_00_1193_2@string'][1] AS faults_text
  FROM d),
k AS (
  SELECT *, (code = 18 OR code > 10000) AS kept,
         CASE WHEN try(json_type(faults_text)) = 'ARRAY' THEN json_array_length(faults_text) END AS faults,
         strftime(epoch_ms(ms) + INTERVAL 8 HOUR, '%Y-%m-%d') AS day
  FROM c),
r AS (
  SELECT *, CASE WHEN undecodable THEN 'undecodable'
                 WHEN has_code AND code IS NULL THEN 'bad_code'
                 WHEN NOT coalesce(kept, false) THEN NULL
                 WHEN ms IS NULL THEN 'bad_time'
                 WHEN code = 18 AND faults IS NULL THEN 'bad_faults' END AS reason
  FROM k)
"""

PARSED_PACKETS_SQL = _CLASSIFIED + """
SELECT partition, "offset", coalesce(device_id, 'null') AS vclid, day AS datetime,
       CASE WHEN code = 18 THEN 'FC' ELSE 'HB' END AS type,
       CASE WHEN code = 18 THEN faults ELSE 1 END AS n,
       coalesce(device_id, 'null') || day || CASE WHEN code = 18 THEN 'FC' ELSE 'HB' END AS flag
FROM r
WHERE reason IS NULL AND kept AND NOT undecodable AND (CASE WHEN code = 18 THEN faults ELSE 1 END) >= 1
"""

PACKET_REJECTS_SQL = _CLASSIFIED + """
SELECT partition, "offset", reason FROM r WHERE reason IS NOT NULL
"""

PACKET_COUNTS_SQL = f"""
SELECT vclid, datetime, type, CAST(sum(n) AS BIGINT) AS amount, vclid || datetime || type AS flag
FROM ({PARSED_PACKETS_SQL}) p
GROUP BY vclid, datetime, type
"""

MERGED_PACKET_COUNTERS_SQL = f"""
WITH new AS ({PACKET_COUNTS_SQL})
SELECT coalesce(s.flag, n.flag) AS flag, coalesce(s.vclid, n.vclid) AS vclid,
       coalesce(s.datetime, n.datetime) AS datetime, coalesce(s.type, n.type) AS type,
       CAST(coalesce(s.amount, 0) + coalesce(n.amount, 0) AS BIGINT) AS amount
FROM packet_counters s FULL OUTER JOIN new n ON s.flag = n.flag
"""

SQL = {
    "parse_packets": PARSED_PACKETS_SQL,
    "packet_rejects": PACKET_REJECTS_SQL,
    "packet_counts": PACKET_COUNTS_SQL,
    "merge_packet_counts": MERGED_PACKET_COUNTERS_SQL,
}
