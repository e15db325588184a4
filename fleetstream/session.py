"""Session settings and the shared working folder used by jobs and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at run time; Arrow carries the few
# Python stages (batch codec, fuel state) in columnar batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Per-device fuel state and delivered-message keys grow with the fleet
    # and the feeds; RocksDB keeps them off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "fleetstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and sink ledgers.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session may
    run without one; it then gets a fresh folder of its own.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="fleetstream-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/fleetstream/{name}/{uuid.uuid4().hex}"


# A scan with fewer splits than this is spread over the cluster before parsing.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Give a scan with only a handful of splits enough tasks for the cluster.

    A table stored as one or two row groups would otherwise put all parsing
    in one or two tasks.  Inputs that already arrive in several splits are
    left alone: re-shuffling raw messages only to raise parallelism costs
    about as much as parsing them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(FEW_SPLITS, max(2, parallelism // 2)):
        return df.repartition(parallelism)
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
