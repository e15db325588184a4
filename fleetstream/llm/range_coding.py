"""Token files: static range asymmetric numeral system over document tokens.

One frequency table of the whole corpus is shared by all blocks.  A block holds
the ids of consecutive documents, coded in interleaved lanes: numpy codes one
token of every lane at a time.  Blocks are independent: each row is a checkpoint
with the coder's states, its place in the corpus and checksums of its bytes and
its tokens, so any number of tasks can decode in parallel.

A token file is a Parquet folder of blocks in ascending document order:
``shard``, ``first_doc`` (its first document), ``start`` (tokens of the corpus
before it), ``doc_ids`` and ``lengths`` (little-endian 64- and 32-bit integers),
``states`` (64-bit), ``words`` (32-bit), ``payload_crc32``, ``tokens_crc32``.
Beside it lies ``frequencies`` (id, frequency), which sums to 2**20.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import read_table, stored
from fleetstream.llm.tokens import encoder, tokenizer_path
from fleetstream.session import run_folder

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
LANES = 1024
#: A block is closed once it has this many tokens; a longer document is not cut.
BLOCK_TOKENS = 1 << 18

_RAW = "shard int, first_doc long, start_in_shard long, doc_ids binary, lengths binary, n_tokens long, ids binary"
_CODED = ("shard int, first_doc long, start long, doc_ids binary, lengths binary, n_tokens long, "
          "states binary, words binary, payload_crc32 long, tokens_crc32 long")
_DECODED = "doc_id long, start long, n_tokens long, ids_crc32 long"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS, at least 1 for every id that occurs."""
    total = counts.sum()
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.maximum((counts * (1 << SCALE_BITS) / total).astype(np.int64), counts > 0)
    excess = int(scaled.sum()) - (1 << SCALE_BITS)
    for i in np.argsort(-scaled, kind="stable"):
        step = min(excess, int(scaled[i]) // 2) if excess > 0 else excess
        scaled[i] -= step
        excess -= step
        if not excess:
            break
    return scaled


class BlockCoder:
    """Codes and decodes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.filler = int(frequencies.argmax()) if len(frequencies) else 0

    @staticmethod
    def lanes(n: int) -> int:
        return int(min(LANES, max(1, n // 64)))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lanes = self.lanes(len(ids))
        rows = -(-len(ids) // lanes)
        table = np.full(rows * lanes, self.filler, np.int64)
        table[:len(ids)] = ids
        state, words = np.full(lanes, LOWEST, np.uint64), []
        for row in table.reshape(rows, lanes)[::-1]:
            frequency = self.frequency[row]
            full = state >= frequency << np.uint64(63 - SCALE_BITS)
            words.append(state[full].astype("<u4"))
            state = np.where(full, state >> np.uint64(32), state)
            quotient = state // frequency
            state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * frequency) + self.below[row]
        return state.astype("<u8"), np.concatenate(words[::-1] or [np.empty(0, "<u4")])

    def decode(self, n: int, state: np.ndarray, words: np.ndarray) -> np.ndarray:
        lanes = self.lanes(n)
        rows = -(-n // lanes)
        out = np.empty((rows, lanes), np.uint32)
        state, words, at = state.astype(np.uint64), words.astype(np.uint64), 0
        for row in out:
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            row[:] = self.symbols[slot]
            state = self.frequency[row] * (state >> np.uint64(SCALE_BITS)) + slot - self.below[row]
            low = np.flatnonzero(state < LOWEST)
            state[low] = (state[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
        return out.reshape(-1)[:n]


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Uncoded blocks of token ids, documents in ascending order; a null text is empty."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        end = np.array([end_id], own.dtype).tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        names: list[int] = []
        parts: list[bytes] = []

        def block() -> pa.RecordBatch:
            lengths = np.array([len(p) // own.dtype.itemsize for p in parts], "<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first_doc": names[0], "start_in_shard": start,
                "doc_ids": np.array(names, "<i8").tobytes(), "lengths": lengths.tobytes(),
                "n_tokens": int(lengths.sum()), "ids": b"".join(parts)}], schema=schema)

        schema = pa.schema([("shard", pa.int32()), ("first_doc", pa.int64()), ("start_in_shard", pa.int64()),
                            ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("n_tokens", pa.int64()),
                            ("ids", pa.binary())])
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for doc, raw in zip(rows.column(0).to_pylist(), own.encode(rows.column(1).to_pylist())):
                    names.append(doc)
                    parts.append(raw + end)
                    size += len(parts[-1]) // own.dtype.itemsize
                    if size >= BLOCK_TOKENS:
                        yield block()
                        start, size, names, parts = start + size, 0, [], []
        if names:
            yield block()

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id").mapInArrow(build, _RAW)


def write_token_file(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Code all documents with an id into a new token file at ``folder``."""
    spark = docs.sparkSession
    blocks = stored(token_blocks(docs, tokenizer, end_id), "token-blocks")
    dtype = encoder(tokenizer).dtype

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                own = np.bincount(np.frombuffer(raw.as_buffer(), dtype), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    # One row per vocabulary entry at most.
    found = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    table = scaled_frequencies(counts)
    used = np.flatnonzero(table)
    spark.createDataFrame([(int(i), int(table[i])) for i in used], "id long, frequency long").coalesce(1).write.parquet(
        f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row.pop("ids"), dtype)
                states, words = coder.encode(ids)
                row |= {"states": states.tobytes(), "words": words.tobytes(),
                        "tokens_crc32": zlib.crc32(ids.astype("<u4").tobytes())}
                row["payload_crc32"] = zlib.crc32(row["words"], zlib.crc32(row["states"]))
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _CODED.split(", ")])
    # One row per shard: how many tokens lie in the shards before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    placed = blocks.join(F.broadcast(shards), "shard").select(
        "shard", "first_doc", (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
        "doc_ids", "lengths", "n_tokens", "ids")
    placed.mapInArrow(code, _CODED).write.parquet(f"{folder}/blocks")


def read_token_file(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Decode a token file: one row per document, with its ids on request.

    A block whose bytes or tokens do not match their checksums raises an error.
    """
    found = spark.read.parquet(f"{folder}/frequencies").toPandas()
    table = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    table[found["id"].to_numpy(np.int64)] = found["frequency"]
    shared = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["words"], zlib.crc32(row["states"])) != row["payload_crc32"]:
                    raise ValueError(f"damaged block at document {row['first_doc']}")
                ids = coder.decode(row["n_tokens"], np.frombuffer(row["states"], "<u8"),
                                   np.frombuffer(row["words"], "<u4")).astype("<u4")
                raw = ids.tobytes()
                if zlib.crc32(raw) != row["tokens_crc32"]:
                    raise ValueError(f"wrong tokens in the block at document {row['first_doc']}")
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                texts = [raw[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), lengths.tolist())]
                columns = [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(row["start"] + ends - lengths),
                           pa.array(lengths), pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.binary())] * with_ids,
                                                 names=names + ["ids"] * with_ids)

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(decode, _DECODED + ", ids binary" * with_ids)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token file of all documents and read it back: where each document's tokens lie."""
    folder = run_folder(spark, "token-file")
    write_token_file(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir), folder)
    return read_token_file(spark, folder)
