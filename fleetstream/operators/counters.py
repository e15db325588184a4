"""Merging new daily counts into stored counter tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTIFICATION_COUNTER_COLUMNS = ["flag", "vclid", "datetime", "type", "amount", "gj"]
PACKET_COUNTER_COLUMNS = ["flag", "vclid", "datetime", "type", "amount"]

STORED_ORDER = -1  # stored rows precede every applied batch


def counter_order(seq: Column, first: Column | None = None) -> Column:
    """Order of a counter row's origin: batch sequence, then the arrival key
    (kafka_ts, topic, partition, offset, line_no) of its first line."""
    first = first if first is not None else F.lit(None).cast(
        "struct<kafka_ts: timestamp, topic: string, partition: int, offset: bigint, line_no: int>")
    return F.struct(seq.cast("bigint").alias("seq"), first.alias("first"))


def merge(stored: DataFrame, deltas: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``deltas`` into ``stored`` by flag.

    A flag in both keeps the stored vclid, datetime, type (and gj) with the
    amounts summed; a new flag takes the attributes of its earliest delta.
    Both inputs carry ``_order`` (see :func:`counter_order`); rows combine
    map-side before the shuffle on flag.
    """
    attrs = [c for c in columns if c not in ("flag", "amount")]
    union = stored.select(*columns, "_order").unionByName(deltas.select(*columns, "_order"))
    merged = union.groupBy("flag").agg(
        F.sum("amount").cast("bigint").alias("amount"),
        F.min_by(F.struct(*attrs), "_order").alias("_attrs"))
    return merged.select(*[F.col("amount") if c == "amount" else
                           F.col("flag") if c == "flag" else F.col(f"_attrs.{c}").alias(c)
                           for c in columns])


def stored_rows(stored: DataFrame, columns: list[str]) -> DataFrame:
    return stored.select(*columns).withColumn("_order", counter_order(F.lit(STORED_ORDER)))
