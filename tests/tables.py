"""Tables of the test data folder, and results as dictionaries."""

import datetime as dt
import os

import pyarrow.parquet as pq


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs() -> list[str]:
    root = data_root()
    return [d for d in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


def _naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(data_dir: str, name: str) -> list[dict]:
    """Table rows as dicts; timestamps as naive UTC, as Spark returns them here."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in table]


def keyed(df, key: list[str]) -> dict:
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = d
    return out
