"""All single-valued signals of telemetry frames as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import numbers, times, variants
from fleetstream.operators import frames as frame_ops


def signal_rows(messages: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """One row per sample of every signal of each distinct accepted frame.

    Columns: partition, offset, signal, sample_no, device_id, kafka_ts, day (of
    arrival, in ``zone``), text (of a JSON text or boolean) and number (of a JSON
    number or a text in plain decimal notation).  Tracks, whose values are
    arrays, are left out.
    """
    frames = frame_ops.accepted(frame_ops.decode_frames(messages.distinct(), with_signals=True))
    keep = [*frame_ops.ENVELOPE, "device_id"]
    named = frames.select(*keep, F.explode("signals").alias("signal", "_samples"))
    samples = named.select(*keep, "signal", F.posexplode(
        F.try_variant_get("_samples", "$", "array<variant>")).alias("sample_no", "_sample"))
    valued = variants.evaluate_once(samples, [*keep, "signal", "sample_no"], _value=F.try_variant_get("_sample", "$.Value", "variant"))
    value = F.col("_value")
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return valued.filter(~kind.rlike("^(ARRAY|OBJECT)")).select(
        "partition", "offset", "signal", "sample_no", "device_id", "kafka_ts",
        times.wall_clock(F.col("kafka_ts"), zone).cast("date").alias("day"),
        F.when(kind.isin("STRING", "BOOLEAN"), variants.as_text(value)).alias("text"),
        numbers.any_number(value).alias("number"))
