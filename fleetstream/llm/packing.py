"""Pack documents into fixed-length training sequences by linear grouping.

Longer documents are cut; what is left are pieces of at most ``capacity``
lengths, so a histogram of lengths, bounded by the capacity, tells all that a
packing plan needs.  Large lengths are put in groups of equal cardinality and
rounded up to their group's largest; a linear program over the few rounded
sizes finds how many sequences of each configuration to fill.  Then the actual
lengths take their places, and the small ones go where they fit best.  The plan
is a short table of slots; Spark ranks the pieces of each length and joins them
to their slots, so any number of documents is packed by the same plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import read_table, stored
from fleetstream.llm.tokens import MEMO_PIECES, encoder, tokenizer_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, end_rank long, per_sequence long, place long, first_sequence long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False,
                 memo_pieces: int = MEMO_PIECES) -> DataFrame:
    """Token pieces of every document with its end id, each at most ``capacity`` long.

    A null text is empty and gives the end id alone.  Where a document does
    not divide evenly, its first piece is the shorter one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer, memo_pieces)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                out: list[list] = [[] for _ in range(6)]
                for doc, raw in zip(rows.column(0).to_pylist(), own.encode(rows.column(1).to_pylist())):
                    ids = np.concatenate([np.frombuffer(raw, own.dtype).astype("<u4"), end])
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        data = ids[a:b].tobytes()
                        for column, value in zip(out, (doc, piece, a, b - a, zlib.crc32(data), data)):
                            column.append(value)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:5 + with_ids]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 2e-3) -> list[tuple[np.ndarray, int]]:
    """How often to fill each configuration of the given sizes, rounded down.

    Solves the configuration linear program by column generation: a knapsack
    over the sizes' current prices offers the next configuration, until the
    plan is within ``tolerance`` of the fewest sequences possible.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    most = int(capacity // sizes.min())
    for _ in range(30 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        best = np.zeros(capacity + 1)
        choices = []
        for _ in range(most):
            options = np.full((k + 1, capacity + 1), -np.inf)
            options[k] = best
            for i, size in enumerate(sizes):
                options[i, size:] = best[:capacity + 1 - size] + prices[i]
            pick = options.argmax(axis=0)
            best = options[pick, np.arange(capacity + 1)]
            choices.append(pick)
        if best[capacity] <= 1 + tolerance:
            break
        column, room = np.zeros(k), capacity
        for pick in reversed(choices):
            if pick[room] < k:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        change, now = np.linalg.solve(basis, column), np.linalg.solve(basis, demand)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(change > 1e-9, np.maximum(now, 0) / change, np.inf)
        basis[:, ratio.argmin()] = column
    uses = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-7).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(uses) if n]


def packing_plan(histogram: dict[int, int], capacity: int, groups: int = 96, small: float = 1 / 8) -> list[tuple]:
    """Slots for every piece, from the number of pieces of each length.

    A slot row says: of the pieces of ``length``, ranks ``first_rank`` to
    ``end_rank`` fill sequences from ``first_sequence`` on, ``per_sequence``
    in each, from token ``place``.  The number of rows depends on the capacity
    and the groups, not on the number of pieces.
    """
    used = dict.fromkeys(histogram, 0)
    left = dict(histogram)
    slots: list[tuple] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def fill(length: int, run: tuple[int, int], gap: int, each: int) -> int:
        first, n = run
        slots.append((length, used[length], used[length] + each * n, each, capacity - gap, first))
        used[length] += each * n
        left[length] -= each * n
        return gap - each * length

    # Large lengths, longest first, in groups of equal cardinality.
    large = [x for x in sorted(histogram, reverse=True) if capacity * small < x < capacity]
    total = sum(histogram[x] for x in large)
    share = max(1, -(-total // groups))
    members: list[list[list[int]]] = []
    room = 0
    for length in large:
        count = histogram[length]
        while count:
            if not room:
                members.append([])
                room = share
            take = min(count, room)
            members[-1].append([length, take])
            count, room = count - take, room - take
    if members:
        sizes = np.array([m[0][0] for m in members])
        demand = np.array([sum(n for _, n in m) for m in members])
        distinct = np.unique(sizes)[::-1]
        queues = [[x for m, s in zip(members, sizes) if s == size for x in m] for size in distinct]
        needs = np.array([demand[sizes == size].sum() for size in distinct], float)
        for pattern, n in configurations(distinct, needs, capacity):
            runs = [((opened, n), capacity)]
            opened += n
            for i in np.repeat(np.arange(len(distinct)), pattern):
                following = []
                for (first, bins), gap in runs:
                    while bins and queues[i]:
                        take = min(bins, queues[i][0][1])
                        following.append(((first, take), fill(queues[i][0][0], (first, take), gap, 1)))
                        first, bins = first + take, bins - take
                        queues[i][0][1] -= take
                        if not queues[i][0][1]:
                            queues[i].pop(0)
                    if bins:
                        following.append(((first, bins), gap))
                runs = following
            for run, gap in runs:
                gaps.setdefault(gap, []).append(run)

    # What rounding left over and the small lengths: longest first, best fit.
    for length in sorted(left, reverse=True):
        while left[length]:
            gap = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if gap is None:
                gap, n = capacity, max(1, left[length] // (capacity // length))
                gaps.setdefault(gap, []).append((opened, n))
                opened += n
            first, n = gaps[gap].pop()
            each = min(gap // length, left[length])
            take = min(n, left[length] // each)
            if take < n:
                gaps[gap].append((first + take, n - take))
            rest = fill(length, (first, take), gap, each)
            gaps.setdefault(rest, []).append((first, take))
    return slots


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False,
         memo_pieces: int = MEMO_PIECES) -> DataFrame:
    """Place every token piece of the documents in a sequence of ``capacity`` tokens.

    Columns: doc_id, piece, start, length, ids_crc32, (ids,) sequence_id, offset.
    Repeated rows are packed each; an empty table gives no rows.  Every Python
    worker remembers the tokens of about ``memo_pieces`` words.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, with_ids, memo_pieces), "packing-pieces")
    # Parts keep the pieces of a frequent length out of one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame([tuple(map(int, s)) for s in packing_plan(histogram, capacity)], SLOTS)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("own_rank", F.row_number().over(order) - 1).join(firsts, ["length", "part"])
              .withColumn("rank", F.col("own_rank") + F.col("ranks_before")))
    # A few rows per length, whatever the number of documents: safe to broadcast.
    placed = ranked.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")),
                         (F.col("length") == F.col("slot_length"))
                         & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    step = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("place") + F.pmod(step, F.col("per_sequence")) * F.col("length")).cast("long").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """Packed sequences themselves: their token ids, as little-endian 32-bit integers.

    Takes the result of ``pack(..., with_ids=True)``; a sequence holds at most
    ``capacity`` tokens, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        parts.alias("parts")).select(
        "sequence_id", "length",
        F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens of the byte-level vocabulary."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
