"""Daily fuel use and late-frame reports against the plain-Python restatement."""

import datetime as dt

import pytest

from brute_force import SHANGHAI, frames as bf_frames, local_instant
from tables import data_dirs, keyed, rows
from fleetstream.plans import frames


@pytest.fixture(scope="module", params=data_dirs())
def case(request):
    d = request.param
    accepted, _ = bf_frames(rows(d, "telemetry_frames"))
    return d, accepted


def test_daily_fuel_use(spark, case):
    d, accepted = case
    by_device = {}
    for f in accepted.values():
        by_device.setdefault(f["device_id"], []).append(f)
    expected = {}
    for device, fs in by_device.items():
        fs.sort(key=lambda f: (f["kafka_ts"], f["partition"], f["offset"]))
        pf = pk = 0.0
        for f in fs:
            day = (f["kafka_ts"] + SHANGHAI).strftime("%Y-%m-%d")
            e = expected.setdefault((device, day), [0, 0, 0.0, 0.0])
            e[0] += 1
            if pf != 0 and pk != 0 and f["distance"] > pk:
                e[1] += 1
                e[2] += f["distance"] - pk
                e[3] += f["fuel"] - pf
            pf, pk = f["fuel"], f["distance"]
    got = keyed(frames.daily_fuel_use(spark, d), ["device_id", "datetime"])
    assert set(got) == set(expected)
    for k, r in got.items():
        e = expected[k]
        assert (r["frames"], r["measured_frames"]) == (e[0], e[1])
        if e[1] == 0:
            assert r["distance_km"] is None and r["l_per_100km"] is None
        else:
            assert r["distance_km"] == pytest.approx(e[2]) and r["fuel_l"] == pytest.approx(e[3])
            if e[2] > 0:
                assert r["l_per_100km"] == pytest.approx(e[3] / e[2] * 100)


def test_late_frames(spark, case):
    d, accepted = case
    expected = {}
    for k, f in accepted.items():
        gps, alt = f["gps"], f["alt"]
        if gps is None or alt is None or len(gps) != len(alt):
            continue
        times = [local_instant(g.get("PstnTime")) for g in gps if isinstance(g, dict)]
        times = [t.replace(tzinfo=None) for t in times if t is not None]
        if not times:
            continue
        delay = (f["kafka_ts"] - max(times)) / dt.timedelta(minutes=1)
        if delay > 60:
            expected[k] = delay
    got = keyed(frames.late_frames(spark, d), ["partition", "offset"])
    assert set(got) == set(expected)
    for k, r in got.items():
        assert r["delay_minutes"] == pytest.approx(expected[k])
