"""The catalogue of subscribable position fields.

Each position record always starts with ``imei`` and ``plate``; the other
fields follow in catalogue order, each only when the application subscribes
its key.  A subscribed key with no alias is emitted under its default name.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PositionField:
    key: str            # dictionary key an application subscribes to
    default_name: str   # output name when the subscription gives no alias
    source: str | None  # column of the point table, None for a constant 0
    required: bool      # a point without this measure cannot be published


# The 24 position fields in output order: (key, default name, point column).
# Thirteen device measures are never read from the frames and are always 0.
POSITION_FIELDS: tuple[PositionField, ...] = (
    PositionField("sjc", "date", "utc_time", True),
    PositionField("GPSjd", "lon", "lon", True),
    PositionField("GPSwd", "lat", "lat", True),
    PositionField("hb", "alt", "alt", True),
    PositionField("GPSfx", "ang", "ang", True),
    PositionField("GPSsd", "v", "speed", True),
    PositionField("GPScjsj", "gpstime", "pstn_time", True),
    PositionField("sbsd", "dv", None, False),
    PositionField("hxjsd", "xAcc", None, False),
    PositionField("zxjsd", "yAcc", None, False),
    PositionField("czjsd", "zAcc", None, False),
    PositionField("fdjzs", "rpm", None, False),
    PositionField("fdjsw", "wTemp", None, False),
    PositionField("syyl", "rFuel", None, False),
    PositionField("xczyh", "tFuel", None, False),
    PositionField("ssyh", "dFuel", None, False),
    PositionField("lc", "odometer", None, False),
    PositionField("fdjzh", "lv", None, False),
    PositionField("ymxdwz", "throttle", None, False),
    PositionField("fdjyxsj", "ert", None, False),
    PositionField("mkzt", "gateState", "door", False),
    PositionField("fdjzt", "engine", "engine", False),
    PositionField("yszt", "acc", "key_state", False),
    PositionField("bglyh", "realTimeFuel", "fuel_rate", False),
)

# The vertical-acceleration field is named by the alias given to "sdsd" when
# that key is subscribed with one; "sdsd" is not a field of its own.
ALIAS_DONORS = {"czjsd": "sdsd"}

FIELDS_BY_KEY = {f.key: f for f in POSITION_FIELDS}


def output_names(subscription: dict[str, str | None]) -> list[tuple[str, PositionField]]:
    """Resolve (output name, field) pairs for one application's subscription.

    ``subscription`` maps subscribed keys to their alias (None for none).
    Unknown keys are ignored.  When two fields share an output name the later
    one replaces the earlier, ``imei`` and ``plate`` included, so the result
    lists each name once, at the position of its last field.
    """
    resolved: list[tuple[str, PositionField | None]] = [("imei", None), ("plate", None)]
    for field in POSITION_FIELDS:
        if field.key not in subscription:
            continue
        alias = subscription[field.key]
        donor = ALIAS_DONORS.get(field.key)
        if donor is not None and subscription.get(donor) is not None:
            alias = subscription[donor]
        resolved.append((field.default_name if alias is None else alias, field))
    last: dict[str, int] = {name: i for i, (name, _) in enumerate(resolved)}
    return [(name, field) for i, (name, field) in enumerate(resolved) if last[name] == i]
