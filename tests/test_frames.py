"""Frame jobs against the plain-Python restatement, on the test tables."""

import pytest

from tables import data_dirs, keyed, rows
from brute_force import fuel_rates, frames as bf_frames, track_points as bf_points
from fleetstream.plans import frames


@pytest.fixture(scope="module", params=data_dirs())
def case(request):
    d = request.param
    raw = rows(d, "telemetry_frames")
    accepted, rejects = bf_frames(raw)
    return d, raw, accepted, rejects


def test_parse_frames_and_rejects_partition_the_messages(spark, case):
    d, raw, accepted, rejects = case
    got = keyed(frames.parse_frames(spark, d), ["partition", "offset"])
    assert set(got) == set(accepted)
    for k, row in got.items():
        f = accepted[k]
        assert (row["device_id"], row["vehicle_key"], row["n_signals"], row["kafka_ts"]) == \
            (f["device_id"], f["vehicle_key"], f["n_signals"], f["kafka_ts"])
    rej = keyed(frames.frame_rejects(spark, d), ["partition", "offset"])
    assert {k: (r["reason"], r["raw"]) for k, r in rej.items()} == rejects
    distinct = {(r["partition"], r["offset"]) for r in raw}
    assert len(got) + len(rej) == len(distinct)


def test_frame_readings(spark, case):
    d, _, accepted, _ = case
    got = keyed(frames.frame_readings(spark, d), ["partition", "offset"])
    assert set(got) == set(accepted)
    for k, row in got.items():
        f = accepted[k]
        assert (row["fuel"], row["distance"], row["door"], row["engine"], row["key_state"]) == \
            (f["fuel"], f["distance"], f["door"], f["engine"], f["key_state"]), k


def test_fuel_rate_and_state(spark, case):
    d, _, accepted, _ = case
    expected, state = fuel_rates(accepted)
    got = keyed(frames.fuel_rate(spark, d), ["partition", "offset"])
    assert {k: r["fuel_rate"] for k, r in got.items()} == expected
    snap = keyed(frames.fuel_state_snapshot(spark, d), ["device_id"])
    assert {k[0]: (r["last_fuel"], r["last_distance"], r["frames"]) for k, r in snap.items()} == state


def test_track_points_and_completeness(spark, case):
    d, _, accepted, _ = case
    expected = bf_points(accepted)
    got = keyed(frames.track_points(spark, d), ["partition", "offset", "point_no"])
    assert set(got) == set(expected)
    for k, row in got.items():
        e = expected[k]
        for c in ("device_id", "pstn_time", "utc_time", "lon", "lat", "alt", "ang", "speed"):
            assert row[c] == e[c], (k, c, row[c], e[c])
    comp = keyed(frames.track_completeness(spark, d), ["partition", "offset"])
    assert set(comp) == set(accepted)
    for k, row in comp.items():
        f = accepted[k]
        g = None if f["gps"] is None else len(f["gps"])
        a = None if f["alt"] is None else len(f["alt"])
        assert (row["gps_points"], row["alt_points"], row["complete"]) == (g, a, g is not None and g == a)
