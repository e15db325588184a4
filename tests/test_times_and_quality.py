"""Time-column jobs, reports, and small made-up cases for the edge rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brute_force import frames as bf_frames, notifications as bf_notes, packets as bf_packets
from brute_force import track_points as bf_points
from tables import data_dirs, keyed, rows
from fleetstream.functions import numbers, times
from fleetstream.plans import frames, quality

AS_OF = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)
SH = dt.timedelta(hours=8)


@pytest.fixture(scope="module", params=data_dirs())
def case(request):
    d = request.param
    accepted, rejects = bf_frames(rows(d, "telemetry_frames"))
    return d, accepted, rejects, bf_points(accepted)


def fmt(t):
    return t.strftime("%Y-%m-%d %H:%M:%S")


def test_normalize_gps_times(spark, case):
    d, _, _, points = case
    got = keyed(frames.normalize_gps_times(spark, d, as_of=AS_OF), ["partition", "offset", "point_no"])
    assert set(got) == set(points)
    for k, r in got.items():
        p = points[k]
        inst = p["instant"] or AS_OF
        naive = inst.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r["local_text"] == fmt(naive + SH)
        assert r["utc_text"] == naive.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        assert r["epoch_ms"] == (str(int(inst.timestamp() * 1000)) if p["instant"] else p["pstn_time"])


def test_shift_and_recent(spark, case):
    d, _, _, points = case
    got = keyed(frames.shift_gps_times(spark, d, hours=-5, days=3, as_of=AS_OF),
                ["partition", "offset", "point_no"])
    for k, r in got.items():
        p = points[k]
        if p["instant"]:
            local = p["instant"].replace(tzinfo=None) + SH
            assert (r["plus_hours"], r["plus_days"]) == (fmt(local - dt.timedelta(hours=5)),
                                                         fmt(local + dt.timedelta(days=3)))
        else:
            assert r["plus_hours"] is None
            assert r["plus_days"] == fmt(AS_OF.replace(tzinfo=None) + SH + dt.timedelta(days=3))
    recent = keyed(frames.recent_points(spark, d, hours=48, as_of=AS_OF), ["partition", "offset", "point_no"])
    assert set(recent) == {k for k, p in points.items()
                           if p["instant"] and p["instant"] >= AS_OF - dt.timedelta(hours=48)}


def test_reject_summary_and_ingest_counts(spark, case):
    d, _, frame_rejects, _ = case
    _, batch_rejects, _, line_rejects = bf_notes(rows(d, "notification_batches"))
    _, packet_rejects = bf_packets(rows(d, "packets"))
    expected = {}
    for source, rej in (("frames", frame_rejects), ("batches", batch_rejects),
                        ("notification_lines", line_rejects)):
        for reason, _ in rej.values():
            expected[(source, reason)] = expected.get((source, reason), 0) + 1
    for reason in packet_rejects.values():
        expected[("packets", reason)] = expected.get(("packets", reason), 0) + 1
    got = keyed(quality.reject_summary(spark, d), ["source", "reason"])
    assert {k: r["rejects"] for k, r in got.items()} == expected

    ingest = keyed(quality.ingest_counts(spark, d), ["source"])
    for name, key in (("telemetry_frames", ["partition", "offset"]),
                      ("notification_batches", ["topic", "partition", "offset"]),
                      ("packets", ["partition", "offset"])):
        raw = rows(d, name)
        assert (ingest[(name,)]["received"], ingest[(name,)]["distinct_messages"]) == \
            (len(raw), len({tuple(r[c] for c in key) for r in raw}))


def test_vehicle_day_activity(spark, case):
    d = case[0]
    _, _, parsed, _ = bf_notes(rows(d, "notification_batches"))
    packet_rows, _ = bf_packets(rows(d, "packets"))
    expected = {}
    for n in parsed.values():
        e = expected.setdefault((n["vclid"], n["datetime"]), [0, 0, 0, 0])
        e[0 if n["type"] == "HB" else 1] += 1
    for p in packet_rows.values():
        e = expected.setdefault((p["vclid"], p["datetime"]), [0, 0, 0, 0])
        e[2 if p["type"] == "HB" else 3] += p["n"]
    got = keyed(quality.vehicle_day_activity(spark, d), ["vclid", "datetime"])
    assert {k: [r["hb_notifications"], r["fc_notifications"], r["hb_packets"], r["fc_packets"]]
            for k, r in got.items()} == expected


def test_reading_and_rounding_rules(spark):
    # Made-up sample values covering the reading and rounding rules.
    df = spark.createDataFrame([('"12.5"',), ('12.5',), ('"1.0E7"',), ('12000000.5',), ('" 12.5"',),
                                ('"+1"',), ('".5"',), ('null',), ('"-3"',), ('1e3',)], "j string")
    got = [r[0] for r in df.select(numbers.reading(F.parse_json("j"))).collect()]
    assert got == [12.5, 12.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -3.0, 1000.0]
    vals = spark.createDataFrame([(0.15,), (0.25,), (60.05,), (0.45,)], "x double")
    assert [r[0] for r in vals.select(numbers.round_half_even(F.col("x"), 1)).collect()] == [0.1, 0.2, 60.0, 0.5]
    assert spark.range(1).select(numbers.two_decimals(F.lit(1.005)), numbers.two_decimals(F.lit(-0.001))).first() \
        == ("1.01", "-0.00")
    texts = spark.createDataFrame([("2026-3-4 8:12:05xyz",), ("2026-02-29 01:00:00",), ("",),
                                   ("2026-03-08 02:30:00",)], "s string")
    got = [r[0] for r in texts.select(times.format_utc_iso(times.local_text_to_instant(F.col("s")))).collect()]
    assert got == ["2026-03-04T00:12:05.000Z", None, None, "2026-03-07T18:30:00.000Z"]
