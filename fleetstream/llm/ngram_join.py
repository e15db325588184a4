"""Documents whose sets of word n-grams are nearly equal, by a prefix-tree join.

Equal sets are made one first.  To bring sets together that may be similar, each is
dealt by hash into more parts than two similar sets can differ in, so that such
sets have a part in common that is not empty.  Sets that share parts form families,
which are divided further by short sketches that bound how far two sets differ: many
texts with a passage in common are chained to one another without being similar.
A family's sets, each in one global order of the n-grams, are stored in a prefix tree; walking it
counts the overlap with all other sets at once, shared prefixes a single time, and
leaves a branch as soon as too few n-grams remain to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import LOWER, likely_members, mix, read_table, stored, text_slices, word_hashes, word_spans
from fleetstream.llm.components import connected_components

#: A family is walked in chunks of at most this many sets and about this many n-grams.
CHUNK_SETS, CHUNK_GRAMS = 256, 1 << 17
#: Sketches take about a thirtieth of the room of n-grams or less, so more are compared at once.
CHUNK_SKETCHES, CHUNK_SKETCHED_GRAMS = 8192, 1 << 22
#: Bytes of text at a time.  Hashing their words takes some thirty times as much, and
#: what a worker once took it hardly gives back.
_SLICE_BYTES = 1 << 18
#: Size classes grow by half; similar sets lie in the same class or the next.
_CLASS_STARTS = np.unique(np.ceil(1.5 ** np.arange(90)).astype(np.float64)).astype(np.int64)


def gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of words; a shorter text is one run."""
    for data, bounds in text_slices(texts, _SLICE_BYTES):
        data = LOWER[data]
        first, end, text = word_spans(data, bounds)
        hashes = word_hashes(data, first, end)
        cuts = np.searchsorted(text, np.arange(len(bounds)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, width = hashes[a:b], min(words, b - a)
            if not width:
                yield own
                continue
            grams = np.full(len(own) - width + 1, width, np.uint64)
            for i in range(width):
                grams = mix(grams * np.uint64(0x2545F4914F6CDD1D) + own[i:len(own) - width + 1 + i])
            yield np.unique(grams)


def shared_parts(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts.  Unequal sets that are similar enough have one in common.

    Each n-gram in which two sets differ changes one part.  A set with more filled
    parts than that has one unchanged.  Parts are put in an order that depends on
    their n-grams alone, larger ones first: fewer changed parts than two sets can
    differ in come before the first unchanged one, so the rest needs no keys.  These
    are the small parts, which unrelated sets often share.  A set with too few
    filled parts gives them all and is dealt again by another hash.
    """
    size = len(grams)
    own = int(np.searchsorted(_CLASS_STARTS, size, side="right")) - 1
    keys = []
    for c in (own, own + 1):
        if c > own and size * 100 < percent * int(_CLASS_STARTS[c]):
            break
        # How far similar sets of the class differ, and how far any set similar to this one does.
        most = (100 - percent) * 2 * (int(_CLASS_STARTS[c + 1]) - 1) // (100 + percent)
        differ = min(most, size * (100 - percent) // percent)
        if not differ:
            continue  # only equal sets are similar
        parts = most + 1 + most // 10
        filled, turn = 0, 0
        while filled <= differ:
            turn += 1
            name = mix(np.array([c << 32 | turn], np.uint64))
            dealt = mix(grams ^ name)
            part = (dealt % np.uint64(parts)).astype(np.int64)
            total = np.zeros(parts, np.uint64)
            np.add.at(total, part, mix(dealt))
            sizes = np.bincount(part, minlength=parts)
            where = np.flatnonzero(sizes)
            found = mix(total[where] + mix(where.astype(np.uint64) + name))
            filled = len(where)
            keys.append(found if filled <= differ else found[np.lexsort((found, -sizes[where]))[:differ + 1]])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def sketch(grams: np.ndarray) -> bytes:
    """For each of some places, whether an odd number of the set's n-grams is dealt there.

    Each n-gram in which two sets differ changes one place, so they differ in at
    least as many n-grams as places.  There are at least 64 places and one to two
    for each n-gram, a power of two.
    """
    places = 1 << max(6, len(grams).bit_length())
    dealt = (mix(grams) % np.uint64(places)).astype(np.int64)
    return np.packbits((np.bincount(dealt, minlength=places) & 1).astype(np.uint8)).tobytes()


def summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n (set size), same (equal for equal sets), parts and sketch of every document."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                sets = list(gram_sets(rows.column(1), words))
                parts = [shared_parts(g, percent) if len(g) else g for g in sets]
                offsets = np.cumsum([0] + [len(p) for p in parts])
                same = np.array([mix(g).sum(dtype=np.uint64) for g in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(g) for g in sets], pa.int64()), pa.array(same.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts).view(np.int64))),
                     pa.array([sketch(g) for g in sets], pa.binary())],
                    names=["doc_id", "n", "same", "parts", "sketch"])

    return docs.mapInArrow(summarise, "doc_id long, n long, same long, parts array<long>, sketch binary")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each set to the first with the same key, over rows sorted by key.

    The first and last key of a task may go on in another one: their first sets
    are given with the key, to be linked afterwards.
    """
    key, star, opening = None, None, True
    for batch in batches:
        if not len(batch):
            continue
        keys, docs = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        first = np.where(starts, np.arange(len(keys)), -1)
        first = np.maximum.accumulate(first)
        stars = np.where(first >= 0, docs[first], star if star is not None else 0)
        edges = np.unique(np.column_stack([docs, stars])[docs != stars], axis=0)
        ends = [(stars[0], keys[0])] if opening else []
        key, star, opening = keys[-1], stars[-1], False
        a = np.concatenate([edges[:, 0], [e[0] for e in ends]]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array([*edges[:, 1].tolist(), *[None] * len(ends)], pa.int64()),
             pa.array([*[None] * len(edges), *[int(e[1]) for e in ends]], pa.int64())], names=["a", "b", "key"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([int(star)]), pa.array([None], pa.int64()), pa.array([int(key)])],
                                         names=["a", "b", "key"])


def families(parts: DataFrame) -> DataFrame:
    """node and component: sets that share parts, from (doc_id, parts) rows.

    Keys are sorted over all tasks, so one shared by any number of sets is split.
    """
    spark = parts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = parts.select(F.explode("parts").alias("key"), "doc_id")
    found = stored(rows.repartitionByRange(tasks, "key", "doc_id").sortWithinPartitions("key", "doc_id")
                   .mapInArrow(_stars, "a long, b long, key long"), "shared-parts")
    # Two rows per task at most.
    ends = found.where("key is not null").select("a", "key")
    across = ends.join(ends.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b")
    return connected_components(found.where("key is null").select("a", "b").union(across))


def chunked(members: DataFrame, most_sets: int, most_grams: int) -> DataFrame:
    """Adds chunk: sets of similar size within each component, numbered apart for each range of sizes."""
    size_range = F.floor(F.log2("n") * 4)
    order = Window.partitionBy("component", size_range).orderBy("n", "doc_id")
    return members.withColumn("chunk", F.shiftleft(size_range, 40) + F.greatest(
        F.floor((F.row_number().over(order) - 1) / most_sets), F.floor((F.sum("n").over(order) - F.col("n")) / most_grams)))


def chunk_sides(members: DataFrame, percent: int) -> DataFrame:
    """The chunks of all pairs that may hold similar sets: component, left, right, chunk (either), is_left, is_right."""
    chunks = members.groupBy("component", "chunk").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    right = chunks.select("component", F.col("chunk").alias("right"), F.col("least").alias("right_least"))
    pairs = chunks.withColumnRenamed("chunk", "left").join(right, "component").where(
        (F.col("left") <= F.col("right")) & (F.col("right_least") * percent <= F.col("most") * 100))
    return (pairs.select("component", "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("chunk"))
            .withColumns({"is_left": F.col("chunk") == F.col("left"), "is_right": F.col("chunk") == F.col("right")}))


def _folded(sketches: list[bytes], places: int) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, brought to the same number of places."""
    rows = np.empty((len(sketches), places // 64), np.uint64)
    for i, s in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, places // 64), axis=0)
    return rows


def _join_sketches(percent: int):
    def join(table: pa.Table) -> pa.Table:
        docs, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        sketches = table["sketch"].to_pylist()
        rows = _folded(sketches, 8 * min(map(len, sketches)))
        left, right = (np.flatnonzero(table[c].to_numpy(zero_copy_only=False)) for c in ("is_left", "is_right"))
        others, sizes = rows[right], n[right]
        group, edges = np.arange(len(docs)), []
        for i in left:
            differ = np.bitwise_count(others ^ rows[i]).sum(axis=1, dtype=np.int64)
            near = right[differ * (100 + percent) <= (sizes + n[i]) * (100 - percent)]
            # One edge to each group not linked yet keeps all of them together.
            groups, first = np.unique(group[near], return_index=True)
            apart = groups != group[i]
            if apart.any():
                edges += [(docs[i], docs[j]) for j in near[first[apart]]]
                group[np.isin(group, groups)] = group[i]
        return pa.table({c: pa.array([int(e[k]) for e in edges], pa.int64()) for k, c in enumerate("ab")})

    return join


def divided(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """node and component: the sets of each component that sketches cannot tell apart, directly or in steps."""
    members = stored(chunked(members, CHUNK_SKETCHES, CHUNK_SKETCHED_GRAMS), "wide-families")
    rows = members.select("doc_id", "component", "chunk", "n").join(sketches, ["doc_id", "n"])
    edges = (rows.join(chunk_sides(members, percent), ["component", "chunk"]).groupBy("component", "left", "right")
             .applyInArrow(_join_sketches(percent), "a long, b long"))
    return connected_components(stored(edges, "alike-sketches"))


def walk_tree(tree: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of the tree, which of the others are similar enough.

    Sets are arrays of n-gram ranks in the global order, ascending.
    """
    sizes = np.array([len(o) for o in others])
    width = max((int(s[-1]) for s in tree if len(s)), default=-1) + 1
    has = np.zeros((width, len(others)), np.uint8)
    for i, other in enumerate(others):
        has[other[other < width], i] = 1
    names = [s.astype(">u4").tobytes() for s in tree]
    order = sorted(range(len(tree)), key=names.__getitem__)
    common = []
    for a, b in zip(order, order[1:]):
        n = min(len(tree[a]), len(tree[b]))
        differ = np.flatnonzero(tree[a][:n] != tree[b][:n])
        common.append(int(differ[0]) if len(differ) else n)
    common.append(0)
    # Overlaps at the branches above the current set.
    branches = [(0, np.zeros(len(others), np.int64))]
    for at, i in enumerate(order):
        own, depth = tree[i], common[at]
        top, overlap = branches[-1]
        if depth > top:
            overlap = overlap + has[own[top:depth]].sum(axis=0, dtype=np.int64)
            branches.append((depth, overlap))
            top = depth
        needed = -(-percent * (len(own) + sizes) // (100 + percent))
        open_ = np.flatnonzero(overlap + np.minimum(len(own) - top, sizes - overlap) >= needed)
        if len(open_):
            total = overlap[open_] + (has[own[top:]][:, open_].sum(axis=0, dtype=np.int64) if len(own) > top else 0)
            yield i, open_[total >= needed[open_]]
        while branches[-1][0] > depth:
            below, _ = branches.pop()
            if branches[-1][0] < depth < below:
                top, overlap = branches[-1]
                branches.append((depth, overlap + has[own[top:depth]].sum(axis=0, dtype=np.int64)))


def _join_chunks(percent: int):
    def join(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])  # repeated rows
        docs, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
        left, right = (np.flatnonzero(table[c].to_numpy(zero_copy_only=False)) for c in ("is_left", "is_right"))
        across = left[0] not in right
        # Frequent n-grams come first, so that near copies share long prefixes.
        found, inverse, n = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        rank = np.empty(len(found), np.int64)
        rank[np.lexsort((found, -n))] = np.arange(len(found))
        cuts = np.cumsum([0] + [len(g) for g in grams])
        sets = [np.sort(rank[inverse[a:b]]) for a, b in zip(cuts, cuts[1:])]
        group = np.arange(len(docs))
        links, edges = np.zeros(len(docs), np.int64), []

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        tree = [sets[i] for i in right]
        room = max(1, (1 << 26) // max(1, len(found)))
        for start in range(0, len(left), room):
            part = left[start:start + room]
            for i, near in walk_tree(tree, [sets[j] for j in part], percent):
                i, near = right[i], part[near]
                near = near[near != i]
                links[i] += copies[near].sum()
                if across:
                    links[near] += copies[i]
                for j in near:
                    a, b = root(i), root(j)
                    if a != b:
                        group[max(a, b)] = min(a, b)
                        edges.append((docs[i], docs[j], 0))
        edges += [(d, d, n) for d, n in zip(docs, links) if n]
        return pa.table({c: pa.array([int(e[k]) for e in edges], pa.int64()) for k, c in enumerate(("a", "b", "links"))})

    return join


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Columns: doc_id, n_shingles (distinct runs of ``words`` words), component_id (the
    smallest doc_id that links lead to, the document's own included) and n_links.
    A text with fewer words is one run; one without words, or null, is linked with
    nothing.  Repeated rows give one row each; rows without a doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    every = stored(summaries(texts, words, percent), "gram-summaries")
    equal = stored(every.where("n > 0").groupBy("same", "n").agg(
        F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies")), "equal-sets")
    # One of each set of equals stands for all.
    distinct = every.where("size(parts) > 0").join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    wide = families(distinct.select("doc_id", "parts")).withColumnRenamed("node", "doc_id")
    sized = equal.select(F.col("first").alias("doc_id"), "n", "copies")
    sketches = likely_members(every.select("doc_id", "n", "sketch"), wide, "doc_id").distinct()
    found = divided(sized.join(wide, "doc_id"), sketches, percent).withColumnRenamed("node", "doc_id")
    members = stored(chunked(sized.join(found, "doc_id"), CHUNK_SETS, CHUNK_GRAMS), "families")

    def to_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                sets = [g.tobytes() for g in gram_sets(rows.column(4), words)]
                yield pa.RecordBatch.from_arrays([*[rows.column(i) for i in range(4)], pa.array(sets, pa.large_binary()).cast(pa.binary())],
                                                 names=["doc_id", "component", "chunk", "copies", "grams"])

    rows = (members.select("doc_id", "component", "chunk", "copies").join(likely_members(texts, members, "doc_id"), "doc_id")
            .mapInArrow(to_grams, "doc_id long, component long, chunk long, copies long, grams binary"))
    joined = stored(rows.join(chunk_sides(members, percent), ["component", "chunk"])
                    .groupBy("component", "left", "right").applyInArrow(_join_chunks(percent), "a long, b long, links long"), "links")
    groups = connected_components(joined.where("a <> b").select("a", "b")).withColumnRenamed("node", "first")
    links = joined.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    classes = equal.join(groups, "first", "left").join(links, "first", "left").select(
        "same", "n", F.coalesce("component", "first").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return every.select("doc_id", "n", "same").join(classes, ["same", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their runs of three words."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
