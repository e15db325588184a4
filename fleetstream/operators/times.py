"""Clock corrections and recency filters over GPS point times.

``as_of`` stands in for the current time so that results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import times


def _instant_literal(as_of: dt.datetime) -> F.Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def normalize_times(point_rows: DataFrame, as_of: dt.datetime, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Parsed instant (as_of when unreadable), local text, UTC text and epoch ms.

    Unreadable times keep their original text in ``epoch_ms``.
    """
    readable = F.col("point_instant").isNotNull()
    parsed = F.when(readable, F.col("point_instant")).otherwise(_instant_literal(as_of))
    return point_rows.select(
        "partition", "offset", "point_no", "pstn_time",
        parsed.alias("parsed"),
        times.format_clock(times.wall_clock(parsed, zone)).alias("local_text"),
        times.format_utc_iso(parsed).alias("utc_text"),
        F.when(readable, F.unix_millis(parsed).cast("string"))
        .otherwise(F.col("pstn_time")).alias("epoch_ms"))


def shift_times(point_rows: DataFrame, hours: int, days: int, as_of: dt.datetime,
                zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Local wall clock plus whole hours, and plus calendar days."""
    readable = F.col("point_instant").isNotNull()
    local = times.wall_clock(F.col("point_instant"), zone)
    start = F.when(readable, local).otherwise(times.wall_clock(_instant_literal(as_of), zone))
    return point_rows.select(
        "partition", "offset", "point_no", "pstn_time",
        F.when(readable, times.format_clock(F.timestamp_add("HOUR", F.lit(hours), local)))
        .alias("plus_hours"),
        times.format_clock(F.timestamp_add("DAY", F.lit(days), start)).alias("plus_days"))


def recent(point_rows: DataFrame, hours: int, as_of: dt.datetime) -> DataFrame:
    """Points at or after ``as_of`` minus ``hours``; later points are kept too."""
    cutoff = F.timestamp_add("HOUR", F.lit(-hours), _instant_literal(as_of))
    return point_rows.filter(F.col("point_instant") >= cutoff)
