"""Merkle manifests against a plain recursive tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetstream.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root, and each node's siblings as (left, right) per level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = i - i % 8
            way.append((nodes[run:i], nodes[i + 1:run + 8]))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], ways


def expected(rows):
    """doc_id -> result columns, from (doc_id, lang, leaf, received) rows."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted(r for r in rows if r[1] == lang) for lang in langs}
    roots = {lang: climb([r[2] for r in own]) for lang, own in trees.items()}
    root, tops = climb([roots[lang][0] for lang in langs])
    found = {}
    for lang, top in zip(langs, tops):
        for (doc, _, leaf, received), way in zip(trees[lang], roots[lang][1]):
            node = received
            for left, right in way + top:
                node = h(*left, node, *right)
            proof = h(*[s for left, right in way + top for s in left + right])
            found[doc] = (leaf, roots[lang][0], root, proof, node, node == root)
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "": 1, "de": 9, "é": 64, "z": 65}, {"en": 700, "de": 8}, {f"l{i}": 2 for i in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            doc = (len(rows) * 7919) % 100_003 - 50
            leaf = h(str(doc))
            rows.append((doc, lang, leaf, h("changed", leaf) if doc % 3 == 0 else leaf))
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string")
    got = {r[0]: tuple(r)[1:] for r in manifest.proofs(table, height=1).collect()}  # trees have several layers
    assert got == expected(rows)


def test_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, lang string, leaf string, received string, root string"
    rows = [(1, "en", h("a"), h("a"), "x"), (1, "en", h("a"), h("a"), "x"), (1, "en", h("b"), h("c"), "y")]
    got = manifest.proofs(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["verified"] for r in got) == [False, True, True]
    assert manifest.proofs(spark.createDataFrame([], schema)).count() == 0


def test_leaves_tell_nulls_from_texts(spark):
    rows = [(1, None, ""), (1, "", None), (12, "é:-", "-"), (None, "x" * 100_000, "y")]
    digests = [r[0] for r in spark.createDataFrame(rows, "a int, b string, c string").select(
        manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    encoded = ["".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row) for row in rows]
    assert digests == [h(e) for e in encoded]
