"""Plain-Python restatements of the jobs, row by row, used as test oracles.

They follow the written rules directly, with no Spark and no shared code, so
that a disagreement points at one of the two readings.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math
import re
import zlib
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

FUEL = "J_0001_00_250_Timing@double"
DIST = "J_0001_EE_917_Timing@double"
DOOR = "TY_0002_00_16@int"
ENGINE = "TY_0002_00_15@int"
KEY = "TY_0002_00_12@int"
GPS = "TY_0002_00_4@string"
ALT = "TY_0002_00_4_GeoAltitude@double"
SHANGHAI = dt.timedelta(hours=8)


class Num(str):
    """A JSON number, kept as written."""


def loads(text):
    return json.loads(text, parse_int=Num, parse_float=Num)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def first_value(params, sig):
    samples = params.get(sig)
    if isinstance(samples, list) and samples and isinstance(samples[0], dict):
        return samples[0].get("Value")
    return None


def reading(v):
    if isinstance(v, Num):
        x = float(v)
        return x if abs(x) < 1e7 else 0.0
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return float(v)
    return 0.0


def decode_frame(value):
    """(reason, frame dict)"""
    if value is None:
        return "bad_json", None
    try:
        doc = loads(value)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    if doc.get("DeviceID") is None:
        return "no_device_id", None
    device = as_text(doc["DeviceID"])
    if len(device) < 4:
        return "short_device_id", None
    params = doc.get("Parameter")
    if not isinstance(params, dict):
        return "no_parameter", None
    for sig in (FUEL, DIST, DOOR, ENGINE, KEY):
        if isinstance(params.get(sig), list) and len(params[sig]) == 0:
            return "empty_sample", None
    gps = first_value(params, GPS)
    alt = first_value(params, ALT)
    frame = {
        "device_id": device, "vehicle_key": device[4:], "n_signals": len(params),
        "fuel": reading(first_value(params, FUEL)), "distance": reading(first_value(params, DIST)),
        "door": as_text(first_value(params, DOOR)) or "",
        "engine": as_text(first_value(params, ENGINE)) or "",
        "key_state": as_text(first_value(params, KEY)) or "",
        "gps": gps if isinstance(gps, list) else None,
        "alt": alt if isinstance(alt, list) else None,
    }
    return None, frame


def distinct_messages(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


def frames(rows):
    """accepted: {(p, o): row + frame}, rejects: {(p, o): reason}"""
    accepted, rejects = {}, {}
    for r in distinct_messages(rows, ["partition", "offset"]):
        reason, frame = decode_frame(r["value"])
        k = (r["partition"], r["offset"])
        if reason:
            rejects[k] = (reason, r["value"])
        else:
            accepted[k] = {**r, **frame}
    return accepted, rejects


def two_decimals(x):
    return format(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP), "f")


def fuel_rates(accepted):
    by_device = {}
    for k, f in accepted.items():
        by_device.setdefault(f["device_id"], []).append(f)
    out = {}
    state = {}
    for device, fs in by_device.items():
        fs.sort(key=lambda f: (f["kafka_ts"], f["partition"], f["offset"]))
        pf, pk = 0.0, 0.0
        for f in fs:
            k, fu = f["distance"], f["fuel"]
            if pf == 0 or pk == 0 or k <= pk:
                rate = ""
            else:
                rate = two_decimals((fu - pf) / (k - pk) * 100)
            out[(f["partition"], f["offset"])] = rate
            pf, pk = fu, k
        state[device] = (pf, pk, len(fs))
    return out, state


def measure(v):
    text = as_text(v)
    if text is None:
        return None
    try:
        x = float(text)
    except ValueError:
        return None
    if "_" in text or not math.isfinite(x):
        return None
    return x


def round_binary(x, places):
    if x is None:
        return None
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN))


def local_instant(text):
    if not isinstance(text, str):
        return None
    m = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    try:
        local = dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return (local - SHANGHAI).replace(tzinfo=dt.timezone.utc)


def utc_iso(instant):
    return instant.strftime("%Y-%m-%dT%H:%M:%S.") + f"{instant.microsecond // 1000:03d}Z"


def track_points(accepted):
    out = {}
    for (p, o), f in accepted.items():
        gps, alt = f["gps"], f["alt"]
        if gps is None or alt is None or len(gps) != len(alt):
            continue
        for i, (g, a) in enumerate(zip(gps, alt)):
            g = g if isinstance(g, dict) else {}
            a = a if isinstance(a, dict) else {}
            pst = as_text(g.get("PstnTime"))
            inst = local_instant(pst)
            out[(p, o, i)] = {
                "device_id": f["device_id"], "pstn_time": pst, "instant": inst,
                "utc_time": utc_iso(inst) if inst else None,
                "lon": round_binary(measure(g.get("Lo")), 6), "lat": round_binary(measure(g.get("La")), 6),
                "alt": round_binary(measure(a.get("Altitude")), 1),
                "ang": round_binary(measure(g.get("Direction")), 1),
                "speed": round_binary(measure(g.get("Speed")), 1),
            }
    return out


def registry(vehicles):
    best = {}
    for v in vehicles:
        key = (v["vcl_no"] is not None, v["vcl_no"] or "", v["tmnl_id"] is not None, v["tmnl_id"] or "")
        cur = best.get(v["vcl_id"])
        if cur is None or key > cur[0]:
            best[v["vcl_id"]] = (key, v["vcl_no"], v["tmnl_id"])
    return {k: (b[1], b[2]) for k, b in best.items()}


def subscription(dictionary, settings, app_id):
    ids = {}
    for d in dictionary:
        ids.setdefault(d["tpd_id"], []).append(d["tpd_key"])
    out = {}
    for s in settings:
        if s["tus_appid"] != app_id:
            continue
        for key in ids.get(s["tus_tpd_id"], []):
            alias = s["tus_sendparam"]
            cur = out.get(key, None)
            if key not in out:
                out[key] = alias
            elif alias is not None and (cur is None or alias > cur):
                out[key] = alias
    return out


DEFAULTS = [("sjc", "date", "utc_time"), ("GPSjd", "lon", "lon"), ("GPSwd", "lat", "lat"),
            ("hb", "alt", "alt"), ("GPSfx", "ang", "ang"), ("GPSsd", "v", "speed"),
            ("GPScjsj", "gpstime", "pstn_time")] + [
    (k, n, None) for k, n in [("sbsd", "dv"), ("hxjsd", "xAcc"), ("zxjsd", "yAcc"), ("czjsd", "zAcc"),
                              ("fdjzs", "rpm"), ("fdjsw", "wTemp"), ("syyl", "rFuel"), ("xczyh", "tFuel"),
                              ("ssyh", "dFuel"), ("lc", "odometer"), ("fdjzh", "lv"),
                              ("ymxdwz", "throttle"), ("fdjyxsj", "ert")]] + [
    ("mkzt", "gateState", "door"), ("fdjzt", "engine", "engine"), ("yszt", "acc", "key_state"),
    ("bglyh", "realTimeFuel", "fuel_rate")]


def record(sub, point):
    rec = {}
    if point["imei"] is not None:
        rec["imei"] = point["imei"]
    if point["plate"] is not None:
        rec["plate"] = point["plate"]
    for key, default, src in DEFAULTS:
        if key not in sub:
            continue
        alias = sub[key]
        if key == "czjsd" and sub.get("sdsd") is not None:
            alias = sub["sdsd"]
        name = default if alias is None else alias
        value = 0 if src is None else point[src]
        rec.pop(name, None)
        if value is not None:
            rec[name] = value
    return rec


def first_missing(sub, point):
    for key, _, src in DEFAULTS[:7]:
        if key in sub and point[src] is None:
            return key
    return None


# ---- notifications ------------------------------------------------------------------

def decode_batch(value):
    if value is None or value == "":
        return "no_value", None
    s = value.replace("-", "+").replace("_", "/").rstrip("=")
    if len(value) - len(value.rstrip("=")) > 2 or not re.fullmatch(r"[A-Za-z0-9+/]*", s) or len(s) % 4 == 1:
        return "bad_base64", None
    try:
        raw = base64.b64decode(s + "=" * (-len(s) % 4), validate=True)
    except binascii.Error:
        return "bad_base64", None
    d = zlib.decompressobj()
    try:
        data = d.decompress(raw) + d.flush()
    except zlib.error:
        return "bad_zlib", None
    if not d.eof:
        return "bad_zlib", None
    try:
        return None, data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None


def unpack(rows):
    lines, rejects = {}, {}
    for r in distinct_messages(rows, ["topic", "partition", "offset"]):
        k = (r["topic"], r["partition"], r["offset"])
        reason, text = decode_batch(r["value"])
        if reason:
            rejects[k] = (reason, r["value"])
            continue
        kept = [ln for ln in re.split(r"\r\n|\r|\n", text) if not re.fullmatch(r"[ \t\n\x0b\f\r]*", ln)]
        for i, ln in enumerate(kept):
            lines[k + (i,)] = {"kafka_ts": r["kafka_ts"], "line": ln}
    return lines, rejects


ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})(Z|[+-][0-9]{2}:[0-9]{2})")
VERSIONS = {"2.004.004": "G5", "2.601.000": "G6", "2.602.002": "G4"}


def read_line(line):
    try:
        doc = loads(line)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    eq = doc.get("Equipment_ID")
    if eq is not None and (isinstance(eq, Num) or not isinstance(eq, str)):
        return "bad_equipment_id", None
    t = doc.get("Occurrence_Date_Time")
    if not isinstance(t, str) or isinstance(t, Num):
        return "bad_time", None
    m = ISO.fullmatch(t)
    if not m:
        return "bad_time", None
    try:
        y, mo, d, h, mi, s, ms = map(int, m.groups()[:7])
        inst = dt.datetime(y, mo, d, h, mi, s, ms * 1000)
    except ValueError:
        return "bad_time", None
    off = m.group(8)
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        inst -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    day = (inst + SHANGHAI).strftime("%Y-%m-%d")
    vclid = eq if isinstance(eq, str) else "null"
    mt = doc.get("Message_Type")
    typ = "HB" if isinstance(mt, str) and not isinstance(mt, Num) and mt == "HB" else "FC"
    ver = doc.get("Notification_Version")
    gj = VERSIONS.get(ver, "") if isinstance(ver, str) and not isinstance(ver, Num) else ""
    return None, {"vclid": vclid, "datetime": day, "type": typ, "gj": gj, "flag": vclid + day + typ}


def notifications(rows):
    lines, batch_rejects = unpack(rows)
    parsed, line_rejects = {}, {}
    for k, ln in lines.items():
        reason, n = read_line(ln["line"])
        if reason:
            line_rejects[k] = (reason, ln["line"])
        else:
            parsed[k] = {**n, "kafka_ts": ln["kafka_ts"]}
    return lines, batch_rejects, parsed, line_rejects


def notification_counts(parsed):
    groups = {}
    for k, n in sorted(parsed.items(), key=lambda kv: (kv[1]["kafka_ts"],) + kv[0]):
        g = groups.setdefault((n["vclid"], n["datetime"], n["type"]), {"amount": 0, "gj": n["gj"]})
        g["amount"] += 1
    return groups


# ---- packets ------------------------------------------------------------------------

def classify_packet(p):
    if p["device_id"] is None and p["base_info"] is None and p["work_status"] is None:
        return "undecodable", None
    base = dict(p["base_info"] or [])
    code = None
    if "kmxTimeStamp3" in base:
        text = base["kmxTimeStamp3"]
        if text is None or not re.fullmatch(r"[+-]?[0-9]+", text) or not -2**31 <= int(text) < 2**31:
            return "bad_code", None
        code = int(text)
    if code is None or not (code == 18 or code > 10000):
        return None, None
    ms = base.get("MsgTime@long")
    if ms is None or not re.fullmatch(r"[+-]?[0-9]+", ms) or not -2**63 <= int(ms) < 2**63:
        return "bad_time", None
    day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms)) + SHANGHAI).strftime("%Y-%m-%d")
    if code == 18:
        ws = dict(p["work_status"] or [])
        arr = ws.get("TY_0002_00_1193_2@string")
        first = arr[0] if arr is not None and len(arr) > 0 else None
        try:
            faults = json.loads(first) if first is not None else None
        except ValueError:
            faults = None
        if not isinstance(faults, list):
            return "bad_faults", None
        return None, ("FC", len(faults), day)
    return None, ("HB", 1, day)


def packets(rows):
    parsed, rejects = {}, {}
    for p in distinct_messages(rows, ["partition", "offset"]):
        k = (p["partition"], p["offset"])
        reason, res = classify_packet(p)
        if reason:
            rejects[k] = reason
        elif res is not None and res[1] >= 1:
            typ, n, day = res
            vclid = "null" if p["device_id"] is None else p["device_id"]
            parsed[k] = {"vclid": vclid, "datetime": day, "type": typ, "n": n, "flag": vclid + day + typ}
    return parsed, rejects


def packet_counts(parsed):
    out = {}
    for v in parsed.values():
        k = (v["vclid"], v["datetime"], v["type"])
        out[k] = out.get(k, 0) + v["n"]
    return out
