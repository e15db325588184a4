"""The counter store applies every batch exactly once, across replays and a
failure between writing a batch and recording it."""

import tempfile

import pytest

from fleetstream.operators import counters
from fleetstream.sinks.counters import CounterStore

COLUMNS = counters.PACKET_COUNTER_COLUMNS
SCHEMA = "flag string, vclid string, datetime string, type string, amount bigint"


def rows(spark, data):
    return spark.createDataFrame([(v + d + t, v, d, t, n) for v, d, t, n in data], SCHEMA)


def table(store):
    return {r["flag"]: r["amount"] for r in store.table().collect()}


def test_replays_and_a_failed_commit_count_once(spark, monkeypatch):
    # Made-up counters: one stored row and three batches of new counts.
    stored = rows(spark, [("V1", "2026-03-01", "HB", 5)])
    store = CounterStore(spark, tempfile.mkdtemp(prefix="store-"), stored, COLUMNS)
    b1 = rows(spark, [("V1", "2026-03-01", "HB", 2), ("V2", "2026-03-01", "FC", 1)])
    b2 = rows(spark, [("V2", "2026-03-01", "FC", 4)])
    b3 = rows(spark, [("V3", "2026-03-02", "HB", 7)])

    assert store.apply(b1, "q-1")
    assert not store.apply(b1, "q-1")

    calls = {"n": 0}
    real_record = CounterStore._record

    def failing_record(self, batch, seq, kind):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("lost before the batch was recorded")
        return real_record(self, batch, seq, kind)

    monkeypatch.setattr(CounterStore, "_record", failing_record)
    with pytest.raises(RuntimeError):
        store.apply(b2, "q-2")
    # Written but not recorded: not visible yet.
    assert table(store) == {"V12026-03-01HB": 7, "V22026-03-01FC": 1}
    assert store.apply(b2, "q-2")
    monkeypatch.undo()
    assert store.apply(b3, "q-3")
    assert not store.apply(b2, "q-2")
    expected = {"V12026-03-01HB": 7, "V22026-03-01FC": 5, "V32026-03-02HB": 7}
    assert table(store) == expected
    store.compact()
    assert table(store) == expected
    assert not store.apply(b3, "q-3")
    assert table(store) == expected
    # A new stream starts its batch numbers again; its batches still count.
    assert store.apply(rows(spark, [("V3", "2026-03-02", "HB", 1)]), "other-0")
    assert table(store) == {**expected, "V32026-03-02HB": 8}


def test_first_seen_attributes_come_from_the_earliest_batch(spark):
    schema = "flag string, vclid string, datetime string, type string, amount bigint, gj string"
    stored = spark.createDataFrame([], schema)
    store = CounterStore(spark, tempfile.mkdtemp(prefix="store-"), stored,
                         counters.NOTIFICATION_COUNTER_COLUMNS)
    store.apply(spark.createDataFrame([("F", "V", "D", "HB", 1, "G5")], schema), "z-batch")
    store.apply(spark.createDataFrame([("F", "V", "D", "HB", 2, "G6")], schema), "a-batch")
    assert [(r["amount"], r["gj"]) for r in store.table().collect()] == [(3, "G5")]


def test_a_clock_that_goes_back_hides_nothing(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="store-")
    store = CounterStore(spark, folder, rows(spark, []), COLUMNS)
    store.apply(rows(spark, [("V1", "2026-03-01", "HB", 10)]), "q-1")
    store.compact()
    # Another machine takes over, with its clock far behind.
    monkeypatch.setattr("time.time_ns", lambda: 1_000_000)
    again = CounterStore(spark, folder, rows(spark, []), COLUMNS)
    again.apply(rows(spark, [("V1", "2026-03-01", "HB", 1)]), "q-2")
    assert table(again) == {"V12026-03-01HB": 11}


def test_a_batch_that_lands_during_compaction_counts_once(spark):
    store = CounterStore(spark, tempfile.mkdtemp(prefix="store-"), rows(spark, []), COLUMNS)
    store.apply(rows(spark, [("V1", "2026-03-01", "HB", 1)]), "q-1")

    def while_a_batch_lands(current):
        assert store.apply(rows(spark, [("V1", "2026-03-01", "HB", 10)]), "q-2")
        return current

    assert store.rewrite(while_a_batch_lands)
    assert table(store) == {"V12026-03-01HB": 11}


def test_compacting_twice_in_a_row_keeps_the_table(spark):
    store = CounterStore(spark, tempfile.mkdtemp(prefix="store-"), rows(spark, [("V1", "2026-03-01", "HB", 5)]), COLUMNS)
    assert not store.compact()
    store.apply(rows(spark, [("V1", "2026-03-01", "HB", 1)]), "q-1")
    assert store.compact()
    assert not store.compact()
    assert store.rewrite(lambda current: current)
    assert table(store) == {"V12026-03-01HB": 6}


def test_two_writers_with_a_compaction_between_them(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    one, other = (CounterStore(spark, folder, rows(spark, []), COLUMNS) for _ in range(2))
    one.apply(rows(spark, [("V1", "2026-03-01", "HB", 100)]), "one-0")
    # Both have taken their first number from the same ledger and count on from there.
    assert one._next_commit() == other._next_commit() == 2
    one.apply(rows(spark, [("V1", "2026-03-01", "HB", 20)]), "one-1")
    assert one.compact()
    assert other.apply(rows(spark, [("V1", "2026-03-01", "HB", 3)]), "other-0")
    assert table(one) == table(other) == {"V12026-03-01HB": 123}
    # Two snapshots at once: the one recorded later gives way.
    assert not one.rewrite(lambda current: [other.compact(), current][1])
    assert table(one) == {"V12026-03-01HB": 123}


def test_a_batch_without_rows_is_applied(spark):
    store = CounterStore(spark, tempfile.mkdtemp(prefix="store-"), rows(spark, [("V1", "2026-03-01", "HB", 5)]), COLUMNS)
    assert store.apply(rows(spark, []), "q-0")
    assert not store.apply(rows(spark, [("V1", "2026-03-01", "HB", 1)]), "q-0")
    assert table(store) == {"V12026-03-01HB": 5}
