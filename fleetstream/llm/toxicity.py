"""Toxic text, told by how well two zstandard dictionaries compress it.

One dictionary holds words of ordinary text, the other holds words of toxic text
as well.  Every word of a document is compressed with both, in a window of the
same common words, so that the difference in length comes from the word alone.
How telling a difference is depends on what the word costs without toxic words;
this is calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.common import fold, labelled_texts, read_table, stored

#: Labelled documents of each class that the model is fitted on.
SAMPLE_DOCUMENTS = 6000
#: Common words in the ordinary dictionary.
ORDINARY_WORDS = 4000
MEMO_WORDS = 250_000
#: Texts whose words are held at once; they take many times the room of the texts.
TEXTS_AT_ONCE = 100
FEATURES = 6
#: Bytes of a compressed word, and of a difference, that are told apart.
_LONGEST, _WIDEST = 48, 30


def _marked(word: str) -> bytes:
    """A word between marks, so that a whole word of a dictionary matches better than a part of one."""
    return b"\x01\x02" + word.encode("utf-8", "replace") + b"\x03\x04"


def _content(words: list[str]) -> bytes:
    """Dictionary content; the first words come last, where they are cheapest to refer to."""
    return b" " + b" ".join(map(_marked, reversed(words))) + b" "


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A deep search: a shallow one stops among later words that begin alike.
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, strategy=zstandard.STRATEGY_BTOPT, search_log=9, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def word_list(text: str | None) -> list[str]:
    return (text or "").lower().split()


@dataclass
class ToxicityModel:
    toxic: list[str]
    ordinary: list[str]
    evidence: np.ndarray  # by a word's cost and difference: log of how much likelier in toxic text
    weights: np.ndarray  # of a document's features

    def __post_init__(self) -> None:
        self._memo: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in self.__dataclass_fields__}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, _memo={})

    def cells(self, words: list[str]) -> np.ndarray:
        """For each word its compressed bytes and how many of them the toxic dictionary saves."""
        if "_tools" not in self.__dict__:
            around = self.ordinary[:12] or ["a"]
            self._before, self._after = f"{' '.join(around[:6])} ".encode(), f" {' '.join(around[6:])}".encode()
            common = _content(self.ordinary) + self._before + self._after
            self._tools = _compressor(common), _compressor(_content(self.toxic) + common)
            self._around = len(self._tools[0].compress(self._before + self._after))
        plain, toxic = self._tools
        out = np.empty((len(words), 2), np.int64)
        for i, word in enumerate(words):
            window = self._before + _marked(word) + self._after
            cost = len(plain.compress(window))
            out[i] = cost - self._around, cost - len(toxic.compress(window))
        return np.clip(out, [0, 0], [_LONGEST, _WIDEST])

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the strongest evidence of a word, how many words have some, its sum, and the number of words."""
        if len(self._memo) > MEMO_WORDS:
            self._memo.clear()
        sets = [set(word_list(t)) for t in texts]
        new = list(set().union(*sets) - self._memo.keys())
        if new:
            cells = self.cells(new)
            self._memo.update(zip(new, self.evidence[cells[:, 0], cells[:, 1]].tolist()))
        out = np.zeros((len(texts), FEATURES))
        out[:, 0] = 1
        for row, words in zip(out, sets):
            found = np.array([e for e in map(self._memo.__getitem__, words) if e > 0])
            row[1:] = (found.max(initial=0), np.log1p((found > 1).sum()), np.log1p((found > 0.5).sum()),
                       np.sqrt(found.sum()), np.log1p(len(words)))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def by_parts(of: Callable[[list[str | None]], np.ndarray], texts: pa.Array) -> np.ndarray:
    """The rows that ``of`` gives for all texts, from a few texts at a time."""
    parts = [of(texts.slice(i, TEXTS_AT_ONCE).to_pylist()) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    return np.concatenate(parts or [np.zeros(0)])


def logistic_weights(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; x has a column of ones first.

    Row i counts as ``counts[i]`` rows, in proportion: all together weigh as much as there are rows.
    """
    counts = counts / counts.mean()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def surprise(having: tuple[int, int], sizes: tuple[int, int]) -> float:
    """How surely two classes differ in their share of documents with a word: the G statistic.

    Above 15, chance alone gives such a difference for one word in ten thousand.
    """
    share = sum(having) / sum(sizes)
    cells = [(x, size * part) for n, size in zip(having, sizes) for x, part in ((n, share), (size - n, 1 - share))]
    return 2 * sum(x * np.log(x / expected) for x, expected in cells if x > 0)


def word_counts(texts: DataFrame) -> DataFrame:
    """word, and how many ordinary and toxic documents have it, from (label, text) rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows, found = batch.slice(at, 500), (Counter(), Counter())
                for label, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                    found[label].update(set(word_list(text.as_py())))
                words = list(found[0].keys() | found[1].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), *[pa.array([found[k][w] for w in words], pa.int64()) for k in (0, 1)]],
                    names=["word", "ordinary", "toxic"])

    return (texts.select("label", "text").mapInArrow(count, "word string, ordinary long, toxic long")
            .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def evidence(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """How much likelier toxic documents have a word of each cost and difference: logarithms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, total, memo = np.zeros((2, _LONGEST + 1, _WIDEST + 1)), np.zeros(2), {}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                words = set(word_list(text.as_py()))
                new = [w for w in words if w not in memo]
                memo.update(zip(new, map(tuple, model.cells(new).tolist())))
                total[label] += 1
                for cell in {memo[w] for w in words}:
                    having[(label, *cell)] += 1
        yield pa.RecordBatch.from_arrays([pa.array([having.tobytes()]), pa.array([total.tobytes()])], names=["having", "total"])

    having, total = np.zeros((2, _LONGEST + 1, _WIDEST + 1)), np.ones(2)
    for row in texts.select("label", "text").mapInArrow(count, "having binary, total binary").toLocalIterator():
        having += np.frombuffer(row["having"]).reshape(having.shape)
        total += np.frombuffer(row["total"])
    found = np.log((having[1] + 0.5) / total[1]) - np.log((having[0] + 0.5) / total[0])
    found[:, 0] = 0
    return found


def fit(docs: DataFrame, labels: DataFrame, least_surprise: float = 15.0, least_ratio: float = 15.0) -> ToxicityModel:
    """Fit on documents whose ``toxic`` label is known: a bounded sample, half of it for each step.

    A word enters the toxic dictionary if at least three toxic documents have it,
    ``least_ratio`` times the rate of the others, and chance hardly explains that
    (``least_surprise``).  No share of all toxic documents is asked for, so that
    words of languages with few documents enter too.

    Whole texts are read, in tasks; only word counts and a few numbers per
    document come to the driver.
    """
    sample = labelled_texts(docs, labels, "toxic", SAMPLE_DOCUMENTS)
    first_half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    seen, unseen = sample.where(first_half), sample.where(~first_half)
    sizes = {0: 1, 1: 1} | {r["label"]: r["count"] + 1 for r in seen.groupBy("label").count().collect()}
    counts = stored(word_counts(seen), "toxic-words")
    rate = lambda count, label: (F.col(count) + 0.5) / sizes[label]
    telling = counts.where((F.col("toxic") >= 3) & (rate("toxic", 1) > least_ratio * rate("ordinary", 0))).toPandas()
    telling = telling.sort_values(["toxic", "word"], ascending=[False, True])
    toxic = [r.word for r in telling.itertuples() if surprise((r.ordinary, r.toxic), (sizes[0], sizes[1])) >= least_surprise]
    ordinary = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS)
    model = ToxicityModel(toxic, [r["word"] for r in ordinary.collect()], np.zeros((_LONGEST + 1, _WIDEST + 1)), np.eye(FEATURES)[0] * -1.0)
    model.evidence = evidence(unseen, model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = by_parts(model.features, batch.column(3))
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(3)], pa.array(features.tolist())],
                                             names=["doc_id", "label", "weight", "features"])

    # Six numbers for each document of the sample.
    rows = unseen.mapInArrow(describe, "doc_id long, label int, weight double, features array<double>").toPandas().sort_values("doc_id")
    if len(rows):
        model.weights = logistic_weights(np.stack(rows["features"]), rows["label"].to_numpy(float), rows["weight"].to_numpy())
    return model


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """A column expression: how likely a text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(by_parts(shared.value.score, texts))

    return score(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_of(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
