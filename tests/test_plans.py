"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io

from tables import data_dirs
from fleetstream.operators import notifications as note_ops
from fleetstream.operators import trips
from fleetstream.plans import frames, notifications, packets

DATA = data_dirs()[0]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def final_plan(df) -> str:
    df.collect()
    return plan_of(df).split("== Final Plan ==")[1].split("== Initial Plan ==")[0]


def test_frame_scan_reads_only_needed_columns(spark):
    plan = plan_of(frames.parse_frames(spark, DATA))
    assert "ReadSchema: struct<partition:int,offset:bigint,kafka_ts:timestamp,value:string>" in plan


def test_fuel_window_shuffles_frames_once(spark):
    df = frames.fuel_rate(spark, DATA)
    df.collect()
    plan = plan_of(df)
    # The per-slice carry table reads the frames' shuffle instead of parsing
    # the input a second time.
    assert "isFinalPlan=true" in plan
    assert "ReusedExchange" in plan
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1


def test_notification_decoding_is_the_only_python_stage(spark):
    plan = plan_of(note_ops.daily_counts(notifications.parse_notifications(spark, DATA)))
    assert plan.count("ArrowEvalPython (") == 1
