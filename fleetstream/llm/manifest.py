"""Merkle manifests of document tables, with a proof for every document.

A document's leaf digests its columns.  The leaves of a language, in the order of
their ids, form a tree in which every run of ``FANOUT`` nodes is digested into
their parent; the subroots of the languages form one more tree.  Whoever knows
the root can check a document with the siblings on its way up.

Trees are cut into superblocks of a few levels, small enough for one task.
Going up, each superblock is reduced to one outer node.  Going down, superblocks
are cogrouped with what lies outside them: one Python call finishes the local
reduction, joins the proofs and folds the received leaves to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import stored

FANOUT = 8
#: Levels of a superblock; it has FANOUT ** LEVELS nodes at most.
LEVELS = 4

PATH = "tree long, place long, lefts array<string>, rights array<string>, subroot string, root string"
PROOF = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
         "verified boolean")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values: "-" for a null, else the UTF-8 byte count, ":" and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str], within: list[str]) -> DataFrame:
    """Adds ``place``, from 0 in each group of ``within`` columns by ``order``, and the group's size ``n``.

    Rows are sorted over all tasks; only a count per task and group is summed up.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*within, *order]
    sorted_rows = stored(rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
                         .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    parts = sorted_rows.groupBy(F.shiftright("_at", 33).alias("_task"), *within).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_own"))
    group = Window.partitionBy(*[F.col(c) for c in within])
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("_task").alias("_start_task"), *[F.col(c).alias(f"_start_{c}") for c in within],
        (F.coalesce(F.sum("_own").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_own").over(group).alias("n"))
    same = F.shiftright("_at", 33) == F.col("_start_task")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_start_{c}"))
    return sorted_rows.join(starts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "n")


def levels(block: pd.DataFrame, height: int) -> list[list[str]]:
    """All levels of a sorted superblock, from its nodes to its one top.

    A tree of one block ends where one node remains.  In a larger tree every
    block goes up all levels, even with a single node.
    """
    found = [block["node"].tolist()]
    several = block["n"].iat[0] > FANOUT ** height
    while len(found) <= height if several else len(found[-1]) > 1:
        below = found[-1]
        found.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def _in_blocks(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT ** height).alias("block"))


def layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of every superblock layer, from the given (tree, place, n, node) rows to one node per tree."""
    size = FANOUT ** height

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": first["place"] // size, "n": -(-first["n"] // size),
                             "node": levels(block, height)[-1][0]})

    found = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while len(found) == 1 or most > 1:
        below = _in_blocks(found[-1].select("tree", "place", "n", "node"), height)
        found.append(stored(below.applyInPandas(top, "tree long, place long, n long, node string"), "manifest-layer"))
        most = -(-most // size)
    return found


def siblings(block: pd.DataFrame, height: int) -> list[tuple[list[str], list[str]]]:
    """For each node of a sorted superblock, what stands left and right of its way up, level by level."""
    steps = levels(block, height)[:-1]
    ways = []
    for at in range(len(block)):
        lefts, rights = [], []
        for nodes in steps:
            run = at - at % FANOUT
            lefts.append("".join(nodes[run:at]))
            rights.append("".join(nodes[at + 1:run + FANOUT]))
            at //= FANOUT
        ways.append((lefts, rights))
    return ways


def _paths(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Siblings of nodes up to the root: those in their superblock, then those outside it."""
    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        ways = siblings(block, height)
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "lefts": [[*own, *above["lefts"]] for own, _ in ways],
                             "rights": [[*own, *above["rights"]] for _, own in ways],
                             "subroot": above["subroot"], "root": above["root"]})

    return stored(_exchange(nodes, outer, height).applyInPandas(extend, PATH), "manifest-paths")


def _prove(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Proofs of leaves, and the roots that their received versions give."""
    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        rows = []
        for (lefts, rights), doc_id, leaf, received in zip(siblings(block, height), block["doc_id"], block["node"], block["received"]):
            proof = sha256()
            for left, right in zip([*lefts, *above["lefts"]], [*rights, *above["rights"]]):
                proof.update((left + right).encode())
                received = digest(left + received + right)
            rows.append((doc_id, leaf, above["subroot"], above["root"], proof.hexdigest(), received, received == above["root"]))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in PROOF.split(", ")])

    return _exchange(leaves, outer, height).applyInPandas(prove, PROOF)


def _exchange(nodes: DataFrame, outer: DataFrame, height: int):
    """Each superblock beside what lies outside it; every superblock has both."""
    return _in_blocks(nodes, height).cogroup(outer.groupBy("tree", F.col("place").alias("block")))


def proofs(leaves: DataFrame, height: int = LEVELS) -> DataFrame:
    """Proofs of all documents, checked against what was received.

    ``leaves`` has doc_id, lang, leaf (the document's digest) and received (the
    digest of the version to check); a superblock has ``height`` levels.  Gives
    the columns of ``PROOF``.  Rows with the same doc_id are leaves of their own,
    in the order of their digests; a null lang is a language of its own; an
    empty table gives no rows.
    """
    hashed = stored(leaves.select("doc_id", "lang", "leaf", "received"), "manifest-leaves")
    ordered = numbered(hashed, ["doc_id", "leaf"], ["lang"])
    # Languages are numbered in the order of their subroots.
    langs = stored(numbered(hashed.select("lang").distinct(), ["lang"], []).select(
        F.col("lang").alias("_lang"), F.col("place").alias("tree"), F.col("n").alias("trees")), "manifest-languages")
    nodes = stored(ordered.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", "place", "n", F.col("leaf").alias("node"), "doc_id", "received"), "manifest-nodes")
    up = layers(nodes, height)
    subroots = stored(up.pop().join(langs, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("n"), "node"), "manifest-subroots")
    top = layers(subroots, height)
    none = F.array().cast("array<string>")
    outer = top.pop().select("tree", "place", none.alias("lefts"), none.alias("rights"),
                             F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for layer in reversed(top):
        outer = _paths(layer, outer, height)
    # What lies outside a language's tree.
    outer = outer.join(subroots.select("place", "node"), "place").select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("node").alias("subroot"), "root")
    for layer in reversed(up[1:]):
        outer = _paths(layer, outer, height)
    return _prove(up[0], outer, height)
