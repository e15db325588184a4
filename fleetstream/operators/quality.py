"""Data-quality and cross-feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_summary(rejects: list[DataFrame]) -> DataFrame:
    """Rows per (source, reason) over quarantine tables given as (source, reason)."""
    union = rejects[0].select("source", "reason")
    for part in rejects[1:]:
        union = union.unionByName(part.select("source", "reason"))
    return union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def ingest_counts(feeds: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Messages received per source before parsing, and distinct message keys."""
    parts = []
    for source, (df, key) in feeds.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("received"),
                            F.count_distinct(F.struct(*key)).alias("distinct_messages"))
                     .select(F.lit(source).alias("source"), "received", "distinct_messages"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def vehicle_day_activity(notification_counts: DataFrame, packet_counts: DataFrame) -> DataFrame:
    """HB and FC totals per (vclid, datetime) from both feeds side by side.

    The two count tables are stacked and aggregated once instead of joined.
    """
    def measures(df: DataFrame, prefix: str) -> DataFrame:
        cols = {}
        for kind in ("HB", "FC"):
            for src in ("notifications", "packets"):
                name = f"{kind.lower()}_{src}"
                cols[name] = (F.when(F.col("type") == kind, F.col("amount")).otherwise(F.lit(0))
                              if src == prefix else F.lit(0)).cast("bigint")
        return df.select("vclid", "datetime", *[c.alias(n) for n, c in cols.items()])

    stacked = measures(notification_counts, "notifications").unionByName(
        measures(packet_counts, "packets"))
    return stacked.groupBy("vclid", "datetime").agg(
        *[F.sum(c).alias(c) for c in ("hb_notifications", "fc_notifications",
                                      "hb_packets", "fc_packets")])
