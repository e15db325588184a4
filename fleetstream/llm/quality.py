"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every
passage is encoded; learned gates say how much attention each deserves, and the
document is scored on the attention-weighted sum of its passages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.common import SPACES, fold, labelled_texts, mix, read_table, stored, text_slices, word_hashes, word_spans

PASSAGE_BYTES = 512
PAIR_BUCKETS = 128
#: Labelled documents of each class that the model is fitted on.
SAMPLE_DOCUMENTS = 4000
#: The sample is learned in shards, whose models are averaged after each round of steps.
SHARDS, ROUNDS, ROUND_STEPS = 4, 6, 50


def _ranges(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for a, b in spans:
        table[a:b + 1] = True
    return table


_KINDS = [_ranges((65, 90)), _ranges((97, 122)), _ranges((48, 57)), _ranges((33, 47), (58, 64), (91, 96), (123, 126)),
          _ranges((128, 255)), SPACES]


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all passages of some texts, and where each text's passages start.

    A null or empty text has one passage of nothing.
    """
    for data, bounds in text_slices(texts):
        sizes = np.diff(bounds)
        numbers = np.maximum(1, -(-sizes // PASSAGE_BYTES))
        starts = np.concatenate([[0], np.cumsum(numbers)])
        text = np.repeat(np.arange(len(sizes)), sizes)
        passage = starts[text] + (np.arange(len(data)) - bounds[text]) // PASSAGE_BYTES
        count = lambda where, n=starts[-1]: np.bincount(where, minlength=n).astype(float)
        length = np.maximum(count(passage), 1)
        pair = (data[:-1].astype(np.int64) * 31 + data[1:]) * 40503 % 65537 % PAIR_BUCKETS
        pairs = count(passage[:-1] * PAIR_BUCKETS + pair, starts[-1] * PAIR_BUCKETS).reshape(-1, PAIR_BUCKETS)
        kinds = [count(passage[kind[data]]) / length for kind in _KINDS]
        first, end, _ = word_spans(data, bounds)
        owner = passage[first]
        distinct = np.unique(word_hashes(data, first, end) ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        words = count(owner)
        extra = [count(owner[distinct]) / np.maximum(words, 1), words / length, np.log(length) / 6]
        yield np.column_stack([np.sqrt(pairs / length[:, None]), *kinds, *extra]), starts


class AttentionModel:
    """Encoder, gated attention and output weights, trained with Adam on whole bags."""

    def __init__(self, width: int = 16, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        n = PAIR_BUCKETS + len(_KINDS) + 3
        self.mean, self.spread = np.zeros(n), np.ones(n)
        shapes = {"encode": (n, width), "shift": (width,), "look": (width, width), "gate": (width, width),
                  "attend": (width,), "out": (width,), "bias": ()}
        self.weights = {k: random.normal(0, (s[0] if len(s) == 2 else width) ** -0.5, s) for k, s in shapes.items()}
        self.weights["bias"] = np.zeros(())

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        w, bag = self.weights, np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        weight = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        weight /= np.add.reduceat(weight, starts[:-1])[bag]
        z = np.add.reduceat(weight[:, None] * h, starts[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))
        return bag, h, look, gate, weight, z, score

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.spread, starts)[-1]

    def train(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None,
              steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Learn labels y of bags; bag i counts as ``counts[i]`` bags, or as one."""
        share = np.full(len(y), 1 / len(y)) if counts is None else counts / counts.sum()
        x, w = (x - self.mean) / self.spread, self.weights
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
        for step in range(1, steps + 1):
            bag, h, look, gate, weight, z, score = self._forward(x, starts)
            miss = (score - y) * share
            to_z = (miss[:, None] * w["out"])[bag]
            pull = (to_z * h).sum(axis=1)
            pull = weight * (pull - np.add.reduceat(weight * pull, starts[:-1])[bag])
            both = pull[:, None] * w["attend"]
            to_look, to_gate = both * gate * (1 - look ** 2), both * look * gate * (1 - gate)
            to_h = (weight[:, None] * to_z + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - h ** 2)
            slopes = {"encode": x.T @ to_h, "shift": to_h.sum(axis=0), "look": h.T @ to_look, "gate": h.T @ to_gate,
                      "attend": (look * gate).T @ pull, "out": z.T @ miss, "bias": miss.sum()}
            for k, slope in slopes.items():
                first, second = moments[k]
                slope = slope + decay * w[k]
                moments[k] = first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
                w[k] = w[k] - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)


def bags(texts: DataFrame) -> DataFrame:
    """Passage features of whole texts: doc_id, label, weight and features (32-bit, passage after passage)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [x[a:b].astype("<f4").tobytes() for x, starts in passages(batch.column(3)) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(3)], pa.array(parts, pa.binary())],
                                             names=["doc_id", "label", "weight", "features"])

    return texts.select("doc_id", "label", "weight", "text").mapInArrow(describe, "doc_id long, label int, weight double, features binary")


def _matrix(features: pa.ChunkedArray | pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each document's passages start."""
    own = [np.frombuffer(f, "<f4").reshape(-1, width) for f in features.to_pylist()]
    return np.concatenate([np.zeros((0, width)), *own]), np.cumsum([0] + [len(x) for x in own])


def _moments(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every feature over all passages."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, width))
        for batch in batches:
            x, _ = _matrix(batch.column(0), width)
            total += np.stack([np.full(width, len(x)), x.sum(axis=0), (x ** 2).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    parts = rows.select("features").mapInArrow(add, "total binary").toLocalIterator()
    n, first, second = sum(np.frombuffer(r["total"]).reshape(3, width) for r in parts)
    return first / n, np.sqrt(np.maximum(second / n - (first / n) ** 2, 0))


def fit(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on a bounded sample of documents whose ``quality`` label is known, on their whole texts.

    Tasks compute the features and learn; only models come to the driver.
    """
    rows = stored(bags(labelled_texts(docs, labels, "quality", SAMPLE_DOCUMENTS)), "text-passages")
    model = AttentionModel()
    if rows.isEmpty():
        return model
    width = len(model.mean)
    mean, spread = _moments(rows, width)
    model.mean, model.spread = mean, spread + 1e-3

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        x, starts = _matrix(table["features"], width)
        counts = table["weight"].to_numpy()
        model.train(x, starts, table["label"].to_numpy().astype(float), counts, steps=ROUND_STEPS, rate=0.02 / (1 + turn))
        return pa.table({"shard": table["shard"][:1], "weight": [counts.sum()], "weights": [pickle.dumps(model.weights)]})

    shards = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)))
    for turn in range(ROUNDS):
        found = sorted(shards.groupBy("shard").applyInArrow(learn, "shard long, weight double, weights binary").collect())
        share = np.array([r["weight"] for r in found]) / sum(r["weight"] for r in found)
        learned = [pickle.loads(r["weights"]) for r in found]
        model.weights = {name: sum(s * w[name] for s, w in zip(share, learned)) for name in model.weights}
    return model


def quality_of(spark: SparkSession, model: AttentionModel, text: str = "text") -> Column:
    """A column expression: how likely a text is of good quality, from 0 to 1, nulls and empty texts too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.score(*p) for p in passages(texts)] or [np.zeros(0)]))

    return score(F.col(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of them is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_of(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
