"""Shared helpers: reading tables, folds, shared storage and text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import run_folder, table_path

#: Texts are handled in slices of about this many bytes, so that the working
#: arrays of a task stay small; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing the steps before it again, and sees the same rows each time.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Rows of a membership filter, each of 64 bits: a table of at most 32 MB.
FILTER_ROWS = 1 << 20


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``members``, and few others, without a shuffle.

    To be used before a join that would shuffle large rows for a short list.  The
    filter has a fixed size, whatever the number of members; the more there are,
    the more other rows pass.
    """
    place = F.xxhash64(F.lit("member"), key)
    row, bit = F.pmod(place, F.lit(FILTER_ROWS)), F.pmod(F.shiftrightunsigned(place, 32), F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = members.groupBy(row.alias("_row")).agg(F.bit_or(one).alias("_bits"))
    return (rows.join(F.broadcast(bits), row == F.col("_row"))
            .where(F.col("_bits").bitwiseAND(one) != 0).select(*rows.columns))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Whole texts of at most ``per_class`` documents of each class: doc_id, label (0 or 1), weight and text.

    The weight is how many labelled documents of its class a row stands for, so
    that weighted rows have the class ratio of all labels, however many there are.

    The documents are chosen by a hash of their ids among the labels, so that
    only their texts are picked out of the corpus, and are written to shared
    storage.  Rows with a null label or text are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    sizes = {r["label"]: r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, F.lit(max(1.0, sizes.get(1, 0) / per_class))).otherwise(F.lit(max(1.0, sizes.get(0, 0) / per_class)))
    # At most 2 * per_class rows.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).withColumn("weight", weight))
    return stored(docs.select("doc_id", "text").where("text is not null").join(sample, "doc_id")
                  .select("doc_id", "label", "weight", "text"), "labelled-texts")


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text boundaries of consecutive texts; a null is an empty text.

    Yields (bytes, bounds): text i of the slice is bytes[bounds[i]:bounds[i + 1]].
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def _byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = _byte_table(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20_260_301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the text each belongs to."""
    inside = ~SPACES[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, from differences of one running polynomial sum."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])
