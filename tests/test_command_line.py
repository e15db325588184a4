"""The streaming jobs start from command-line arguments and give the batch results."""

import tempfile

from fleetstream.plans import frames, packets
from fleetstream.streaming.__main__ import start
from tables import data_dirs

DATA = data_dirs()[-1]


def drained(spark, job, *args):
    folder = tempfile.mkdtemp(prefix=f"{job}-")
    query = start(spark, [job, "--available-now", "--checkpoint", f"{folder}/ck", "--rejects", f"{folder}/rejects", *args])
    query.awaitTermination()
    assert query.exception() is None


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_fuel_rate(spark):
    out = tempfile.mkdtemp(prefix="rates-")
    drained(spark, "fuel-rate", "--input", f"{DATA}/telemetry_frames.parquet", "--output", out)
    assert same(spark.read.parquet(out), frames.fuel_rate(spark, DATA))


def test_packet_counts(spark):
    store = tempfile.mkdtemp(prefix="counters-")
    drained(spark, "packet-counts", "--input", f"{DATA}/packets.parquet", "--counters", store,
            "--stored", f"{DATA}/packet_counters.parquet")
    assert not spark.read.parquet(f"{store}/deltas").isEmpty()
