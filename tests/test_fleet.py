"""Trips, fault episodes, outages, the fleet table and recounts agree with plain Python."""

import datetime as dt
import json
import math
import re
import tempfile

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from fleetstream import schemas
from fleetstream.functions import times
from fleetstream.operators import risk, trips
from fleetstream.plans import fleet, inputs, notifications, packets
from tables import data_dirs, keyed, rows


@pytest.fixture(scope="module", params=data_dirs())
def data(request):
    return request.param


@pytest.fixture(scope="module")
def accepted(data):
    return bf.frames(rows(data, "telemetry_frames"))[0]


def naive(instant):
    return instant.astimezone(dt.timezone.utc).replace(tzinfo=None)


def utc(df):
    """Timestamps as UTC wall clocks, whatever the session zone."""
    return df.select(*[times.utc_wall_clock(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else f.name
                       for f in df.schema.fields])


def haversine(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def python_trips(accepted, pause):
    """{(device, start): points of the trip in order}"""
    points = {}
    for key, p in bf.track_points(accepted).items():
        if p["instant"] and p["lon"] is not None and p["lat"] is not None and abs(p["lon"]) <= 180 and abs(p["lat"]) <= 90:
            points.setdefault(p["device_id"], []).append((naive(p["instant"]), key, p))
    found = {}
    for device, own in points.items():
        own.sort(key=lambda x: x[:2])
        last = None
        for at, key, p in own:
            if last is None or at - last > pause:
                trip = found[device, at] = []
            trip.append((at, key, p))
            last = at
    return found


@pytest.mark.parametrize("minutes", [30, 600])
def test_vehicle_trips(spark, data, accepted, minutes):
    expected = python_trips(accepted, dt.timedelta(minutes=minutes))
    got = keyed(utc(fleet.vehicle_trips(spark, data, minutes)), ["device_id", "start_time"])
    assert got.keys() == expected.keys()
    for key, own in expected.items():
        trip, places = got[key], [(p["lon"], p["lat"]) for _, _, p in own]
        speeds = [p["speed"] for _, _, p in own if p["speed"] is not None]
        assert (trip["end_time"], trip["points"], trip["top_speed"]) == (own[-1][0], len(own), max(speeds, default=None))
        assert [(trip[f"{s}_lon"], trip[f"{s}_lat"]) for s in ("start", "end")] == [places[0], places[-1]]
        assert trip["km"] == pytest.approx(sum(map(haversine, places, places[1:])), abs=1e-9)


def test_trips_do_not_depend_on_the_slices(spark, data):
    points = trips.trip_points(inputs.frames(spark, data)).persist()
    whole, fine = (trips.trips(points, 30, s).select("device_id", "start_time", "end_time", "points", F.round("km", 6)) for s in (10**9, 60))
    assert whole.exceptAll(fine).isEmpty() and fine.exceptAll(whole).isEmpty()
    points.unpersist()


def python_lists(data):
    """{device: [(ms, faults)] in order}"""
    lists = {}
    for p in bf.distinct_messages(rows(data, "packets"), ["partition", "offset"]):
        reason, found = bf.classify_packet(p)
        if reason or not found or found[0] != "FC" or not p["device_id"]:
            continue
        ms = int(dict(p["base_info"])["MsgTime@long"])
        elements = json.loads(dict(p["work_status"])["TY_0002_00_1193_2@string"][0])
        named = {(e["spn"], e["fmi"]) for e in elements if isinstance(e, dict)
                 and isinstance(e.get("spn"), str) and isinstance(e.get("fmi"), str)}
        lists.setdefault(p["device_id"], []).append(((ms, p["kafka_ts"], p["partition"], p["offset"]), named))
    return {d: [(key[0], named) for key, named in sorted(own, key=lambda x: x[0])] for d, own in lists.items()}


def python_episodes(lists):
    found = {}
    for device, own in lists.items():
        open_, numbers = {}, {}
        for ms, named in own:
            for fault in open_.keys() - named:
                open_.pop(fault)["cleared_ms"] = ms
            for fault in named:
                if fault not in open_:
                    numbers[fault] = numbers.get(fault, 0) + 1
                    open_[fault] = found[device, *fault, numbers[fault]] = {"lists": 0, "first_ms": ms, "cleared_ms": None}
                open_[fault]["lists"] += 1
                open_[fault]["last_ms"] = ms
    return found


EPISODE = ["device_id", "spn", "fmi", "episode"]


def test_fault_episodes(spark, data):
    got = keyed(fleet.fault_episodes(spark, data), EPISODE)
    assert {k: {c: v[c] for c in ("lists", "first_ms", "cleared_ms", "last_ms")} for k, v in got.items()} == python_episodes(python_lists(data))


def test_fault_positions(spark, data, accepted):
    fixes = {}
    for (p, o, i), point in bf.track_points(accepted).items():
        if point["instant"] and point["lon"] is not None and point["lat"] is not None:
            ms = int(point["instant"].timestamp()) * 1000
            fixes.setdefault(point["device_id"][4:], []).append(
                ((ms, accepted[p, o]["kafka_ts"], p, o, i), tuple(point[c] for c in ("utc_time", "lon", "lat", "speed"))))
    expected = {}
    for key, e in python_episodes(python_lists(data)).items():
        before = [f for f in fixes.get(key[0], []) if f[0][0] <= e["first_ms"]]
        expected[key] = max(before)[1] if before else (None,) * 4
    got = keyed(fleet.fault_positions(spark, data), EPISODE)
    assert {k: tuple(v[c] for c in ("fix_time", "lon", "lat", "speed")) for k, v in got.items()} == expected


def test_signal_history(spark, data, accepted):
    folder = tempfile.mkdtemp(prefix="signals-")
    values = {(r["partition"], r["offset"]): r["value"] for r in rows(data, "telemetry_frames")}
    expected = {}
    for (p, o), f in accepted.items():
        for signal, samples in json.loads(values[p, o])["Parameter"].items():
            for i, sample in enumerate(samples if isinstance(samples, list) else []):
                v = sample.get("Value") if isinstance(sample, dict) else None
                if isinstance(v, (list, dict)):
                    continue
                text = str(v).lower() if isinstance(v, bool) else v if isinstance(v, str) else None
                plain = isinstance(v, str) and re.fullmatch(r"-?[0-9]+([.][0-9]+)?", v)
                number = float(v) if plain or isinstance(v, (int, float)) and not isinstance(v, bool) else None
                expected[p, o, signal, i] = (f["device_id"], (f["kafka_ts"] + bf.SHANGHAI).date(), text, number)
    for _ in range(2):  # stored messages add nothing
        got = keyed(fleet.signal_history(spark, data, folder=folder), ["partition", "offset", "signal", "sample_no"])
        assert {k: tuple(v[c] for c in ("device_id", "day", "text", "number")) for k, v in got.items()} == expected
    rejects = [tuple(r) for r in spark.read.parquet(f"{folder}/rejects").select("partition", "offset").collect()]
    assert sorted(rejects) == sorted(values.keys() - accepted.keys())


def test_trip_fuel(spark, data, accepted):
    plates = bf.registry(rows(data, "vehicles"))
    begun = {}
    for (device, *_), e in python_episodes(python_lists(data)).items():
        begun.setdefault(device, []).append(e["first_ms"])
    got = keyed(utc(fleet.trip_fuel(spark, data)), ["device_id", "start_time"])
    expected = python_trips(accepted, dt.timedelta(minutes=30))
    assert got.keys() == expected.keys()
    for (device, start), own in expected.items():
        used = {key[:2]: accepted[key[:2]] for _, key, _ in own}
        used = [f for f in used.values() if f["fuel"] > 0 and f["distance"] > 0]
        extent = lambda c: max(f[c] for f in used) - min(f[c] for f in used) if len(used) > 1 else None
        span = [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1) for t in (start, own[-1][0])]
        row, km, litres = got[device, start], extent("distance"), extent("fuel")
        assert (row["odometer_km"], row["litres"], row["end_time"]) == (km, litres, own[-1][0])
        assert row["litres_per_100km"] == (pytest.approx(litres / km * 100) if km else None)
        assert row["plate"] == plates.get(device[4:], ("", ""))[0]
        assert row["new_faults"] == sum(span[0] <= ms <= span[1] for ms in begun.get(device[4:], []))


def test_heartbeat_outages(spark, data):
    last = dt.date(2026, 3, 20)
    days = {}
    for table in (notifications.merge_notification_counts(spark, data), packets.merge_packet_counts(spark, data)):
        for r in table.filter("type = 'HB' and vclid not in ('', 'null')").collect():
            day = dt.date.fromisoformat(r["datetime"])
            if day <= last:
                days.setdefault(r["vclid"], set()).add(day)
    expected = {}
    for vehicle, own in days.items():
        day = min(own)
        while day <= last:
            if day not in own:
                start = day
                while day <= last and day not in own:
                    day += dt.timedelta(1)
                expected[vehicle, start] = (day - dt.timedelta(1), (day - start).days, day > last)
            day += dt.timedelta(1)
    got = keyed(fleet.heartbeat_outages(spark, data, last), ["vclid", "from_day"])
    assert {k: (v["to_day"], v["days"], v["ongoing"]) for k, v in got.items()} == expected


def test_recounted_counters(spark, data):
    first, folder = "2026-03-02", tempfile.mkdtemp(prefix="recount-")
    expected = {}
    for counter, counts in (("notification", notifications.notification_counts(spark, data)), ("packet", packets.packet_counts(spark, data))):
        for r in rows(data, f"{counter}_counters"):
            if r["datetime"] < first:
                expected[f"{counter}s", r["flag"]] = (r["amount"], r.get("gj"))
        for r in counts.collect():
            if r["datetime"] >= first:
                expected[f"{counter}s", r["flag"]] = (r["amount"], r.asDict().get("gj"))
    for _ in range(2):  # again on its own result
        got = keyed(fleet.rebuild_daily_counters(spark, data, first, folder=folder), ["counter", "flag"])
        assert {k: (v["amount"], v["gj"]) for k, v in got.items()} == expected
    lines = spark.read.parquet(f"{folder}/rejects/notifications")
    assert lines.filter("line_no is not null").count() == notifications.notification_rejects(spark, data).count()
    assert lines.filter("line_no is null").count() == notifications.batch_rejects(spark, data).count()
    assert spark.read.parquet(f"{folder}/rejects/packets").count() == packets.packet_rejects(spark, data).count()


def test_fault_risk_is_learned_from_earlier_packets_only(spark):
    data, as_of = data_dirs()[0], fleet.DEFAULT_AS_OF
    found = {r["device_id"]: r["risk"] for r in fleet.fault_risk(spark, data).collect()}
    earlier = [p for p in rows(data, "packets") if p["kafka_ts"] < naive(as_of)]
    assert found.keys() == {p["device_id"] for p in earlier} - {None, ""}
    again = risk.fault_risk(inputs.packets(spark, data).filter(F.col("kafka_ts") < as_of), as_of)
    assert {r["device_id"]: r["risk"] for r in again.collect()} == pytest.approx(found)
    start = int(as_of.timestamp() * 1000)
    hit = {k[0] for k, e in python_episodes(python_lists(data)).items() if start <= e["first_ms"] < start + 7 * 86_400_000}
    share = sum(d in hit for d in found) / len(found)
    error = sum((r - (d in hit)) ** 2 for d, r in found.items()) / len(found)
    assert error < 0.95 * share * (1 - share)


def test_fault_risk_without_any_faults(spark):
    # Made up: heartbeats only, so that there is nothing to learn.
    beats = [(0, i, dt.datetime(2026, 3, 1 + i), "T", {"kmxTimeStamp3": "10001", "MsgTime@long": "0"}, None) for i in range(15)]
    packets_ = spark.createDataFrame(beats, schemas.PACKETS)
    assert [tuple(r) for r in risk.fault_risk(packets_, fleet.DEFAULT_AS_OF).collect()] == [("T", 0.0)]
    assert risk.fault_risk(packets_.limit(0), fleet.DEFAULT_AS_OF).count() == 0
