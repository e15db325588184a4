"""Packet jobs against the plain-Python restatement, and the SQL statements."""

import duckdb
import pytest

from brute_force import packet_counts as bf_counts, packets as bf_packets
from tables import data_dirs, keyed, rows
from fleetstream.plans import packets


@pytest.fixture(scope="module", params=data_dirs())
def case(request):
    d = request.param
    raw = rows(d, "packets")
    return (d, raw) + bf_packets(raw)


def test_parse_and_rejects(spark, case):
    d, raw, parsed, rejects = case
    got = keyed(packets.parse_packets(spark, d), ["partition", "offset"])
    assert {k: {c: r[c] for c in ("vclid", "datetime", "type", "n", "flag")} for k, r in got.items()} == parsed
    rej = keyed(packets.packet_rejects(spark, d), ["partition", "offset"])
    assert {k: r["reason"] for k, r in rej.items()} == rejects


def test_counts_and_merge(spark, case):
    d, _, parsed, _ = case
    expected = bf_counts(parsed)
    got = keyed(packets.packet_counts(spark, d), ["vclid", "datetime", "type"])
    assert {k: r["amount"] for k, r in got.items()} == expected
    stored = {r["flag"]: r for r in rows(d, "packet_counters")}
    merged = keyed(packets.merge_packet_counts(spark, d), ["flag"])
    new = {"".join(k): v for k, v in expected.items()}
    assert set(merged) == {(f,) for f in set(stored) | set(new)}
    for (flag,), r in merged.items():
        assert r["amount"] == stored.get(flag, {"amount": 0})["amount"] + new.get(flag, 0)


@pytest.mark.parametrize("name", ["parse_packets", "packet_counts", "merge_packet_counts", "packet_rejects"])
def test_sql_statement_agrees(spark, name):
    d = data_dirs()[0]
    con = duckdb.connect()
    for table in ("packets", "packet_counters"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{d}/{table}.parquet')")
    sql = packets.SQL[name]
    expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
    df = getattr(packets, name)(spark, d)
    got = sorted(tuple(r) for r in df.collect())
    assert got == expected


def test_a_merge_is_written_and_applied_once(spark, tmp_path):
    folder = str(tmp_path / "store")
    first = {tuple(r) for r in packets.merge_packet_counts(spark, data_dirs()[0], folder=folder, batch="march").collect()}
    again = {tuple(r) for r in packets.merge_packet_counts(spark, data_dirs()[0], folder=folder, batch="march").collect()}
    assert again == first and spark.read.parquet(f"{folder}/deltas").count() > 0
