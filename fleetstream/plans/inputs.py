"""Loading the feed and lookup tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream import schemas
from fleetstream.session import spread, table_path
from fleetstream.sources import messages
from fleetstream.sources.lookups import vehicle_registry


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(messages.read_frames(spark, messages.parquet_table(data_dir, "telemetry_frames")))


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.read_notification_batches(
        spark, [messages.parquet_table(data_dir, "notification_batches")])


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(messages.read_packets(spark, messages.parquet_table(data_dir, "packets")))


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.VEHICLES).parquet(table_path(data_dir, "vehicles"))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_registry(vehicles(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
