"""Registry, subscription and position jobs against the plain-Python restatement."""

import json

import pytest

from brute_force import (frames as bf_frames, fuel_rates, registry,
                         subscription, track_points as bf_points)
from tables import data_dirs, rows
from fleetstream import fields


@pytest.fixture(scope="module", params=data_dirs())
def case(request):
    d = request.param
    accepted, _ = bf_frames(rows(d, "telemetry_frames"))
    reg = registry(rows(d, "vehicles"))
    return d, accepted, reg


def expected_points(d, accepted, reg):
    rates, _ = fuel_rates(accepted)
    points = bf_points(accepted)
    for (p, o, i), pt in points.items():
        f = accepted[(p, o)]
        plate, imei = reg.get(f["vehicle_key"], ("", ""))
        pt.update(imei=imei, plate=plate, door=f["door"], engine=f["engine"],
                  key_state=f["key_state"], fuel_rate=rates[(p, o)])
    return points


def test_output_names_rules():
    names = dict(fields.output_names({"GPSjd": "pos", "GPSwd": "pos", "czjsd": None, "sdsd": "vert",
                                      "GPScjsj": "imei", "nope": "x"}))
    assert list(names) == ["plate", "pos", "imei", "vert"]
    assert names["pos"].key == "GPSwd" and names["imei"].key == "GPScjsj"
