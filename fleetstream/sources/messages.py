"""Message feeds as DataFrames with the broker envelope.

Production reads Kafka topics; backfills and tests read the same envelope
from Parquet.  Both give the columns of :mod:`fleetstream.schemas`.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetstream import schemas
from fleetstream.session import table_path


@dataclass(frozen=True)
class Source:
    """Where a feed comes from.

    ``format`` is "kafka" (``options`` holds kafka.bootstrap.servers and
    subscribe or subscribePattern) or a file format such as "parquet" read
    from ``path``.
    """
    format: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def parquet_files(path: str) -> Source:
    """Parquet feed files: a folder of them, or one file."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return Source("parquet", folder, {"pathGlobFilter": name})
    return Source("parquet", path)


def parquet_table(data_dir: str, name: str) -> Source:
    """A table ``<name>.parquet`` of a data folder, a file or a folder of files.

    A file stream source watches a folder, so a single-file table is read as
    its folder filtered to that file name.
    """
    return parquet_files(table_path(data_dir, name))


def kafka_topics(servers: str, topics: list[str], starting_offsets: str = "earliest",
                 **options: str) -> Source:
    """A Kafka source.  Spark resumes from its checkpoint; ``starting_offsets``
    applies to the first run only."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets, **options}
    return Source("kafka", options=opts)


def _kafka_envelope(raw: DataFrame, with_topic: bool) -> DataFrame:
    cols = [F.col("topic")] if with_topic else []
    return raw.select(*cols, F.col("partition").cast("int"), F.col("offset").cast("bigint"),
                      F.col("timestamp").alias("kafka_ts"), F.col("value"))


def read_feed(spark: SparkSession, source: Source, schema: StructType,
              streaming: bool = False) -> DataFrame:
    """Read a feed with an explicit schema, as a batch or a streaming DataFrame."""
    reader = spark.readStream if streaming else spark.read
    if source.format == "kafka":
        raw = reader.format("kafka").options(**source.options).load()
        env = _kafka_envelope(raw, "topic" in schema.fieldNames())
        return env.withColumn("value", F.col("value").cast("string"))
    return reader.format(source.format).schema(schema).options(**source.options).load(source.path)


def read_frames(spark: SparkSession, source: Source, streaming: bool = False) -> DataFrame:
    return read_feed(spark, source, schemas.FRAME_MESSAGES, streaming)


def read_notification_batches(spark: SparkSession, sources: list[Source],
                              streaming: bool = False) -> DataFrame:
    """Union of all notification feeds, duplicates kept; the feed name is the topic."""
    feeds = [read_feed(spark, s, schemas.NOTIFICATION_BATCHES, streaming) for s in sources]
    union = feeds[0]
    for feed in feeds[1:]:
        union = union.unionByName(feed)
    return union


def read_packets(spark: SparkSession, source: Source, streaming: bool = False,
                 decoder: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Decoded packets.  A Kafka source carries encoded packets: ``decoder``
    turns the envelope with a binary ``value`` into the packet columns; without
    one the value is read as JSON with the packet schema."""
    if source.format != "kafka":
        return read_feed(spark, source, schemas.PACKETS, streaming)
    reader = spark.readStream if streaming else spark.read
    raw = _kafka_envelope(reader.format("kafka").options(**source.options).load(), False)
    if decoder is not None:
        return decoder(raw)
    body = StructType([f for f in schemas.PACKETS.fields if f.name not in ("partition", "offset", "kafka_ts")])
    parsed = F.from_json(F.col("value").cast("string"), body)
    return raw.select("partition", "offset", "kafka_ts", parsed.alias("_p")).select(
        "partition", "offset", "kafka_ts", "_p.*")
