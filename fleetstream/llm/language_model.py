"""Log-probabilities of texts under a log-bilinear neural language model.

Words are counted over the whole corpus.  The most frequent ones are classes of
their own; the others share classes by their last two bytes, which tell their
language, and are drawn by their counts within the class.  How often a class follows
another is counted over all training text, and a log-bilinear model of the two is
fitted to these counts by noise-contrastive estimation.  One matrix product then
gives the normalised log-probabilities of every class after every other, so a text
is scored by lookups; only its rare words are joined to the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.common import LOWER, fold, read_table, stored, text_slices, word_hashes, word_spans

#: Words with a class of their own, classes of all other words, and the class of text ends.
FREQUENT, ENDINGS = 895, 128
END = FREQUENT + ENDINGS
CLASSES = END + 1
#: Most frequent words whose counts every task holds; others are joined.
KNOWN_COUNTS = 200_000


def tokens(texts: pa.Array) -> Iterator[tuple]:
    """Per slice of texts: word hashes, the class of their ending, the text of each, the number of texts."""
    for data, bounds in text_slices(texts):
        data = LOWER[data]
        first, end, text = word_spans(data, bounds)
        last = data[end - 1].astype(np.int64) * 31 + np.where(end - first > 1, data[np.maximum(end - 2, 0)], 0)
        yield word_hashes(data, first, end).view(np.int64), FREQUENT + last * 40503 % 65537 % ENDINGS, text, len(bounds) - 1


def count_words(texts: DataFrame) -> DataFrame:
    """word (a 64-bit hash), ending (its class) and n over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ending, _, _ in tokens(batch.column(0)):
                found, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ending[first]), pa.array(n)],
                                                 names=["word", "ending", "n"])

    return (texts.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Lexicon:
    """The most frequent words, sorted by hash: their counts and classes (-1: by ending)."""
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0: not held) and classes of words."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), ending
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        own = np.where(held, self.classes[at], -1)
        return np.where(held, self.counts[at], 0), np.where(own >= 0, own, ending)


def with_ends(values: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes with the end class after each text, and the text of each."""
    ends = np.searchsorted(text, np.arange(size), side="right")
    return np.insert(values, ends, END), np.insert(text, ends, np.arange(size))


def count_pairs(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each class follows each other in all texts; a text starts after an end."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for words, ending, text, size in tokens(batch.column(0)):
                classes, _ = with_ends(shared.value.find(words, ending)[1], text, size)
                total += np.bincount(np.concatenate([[END], classes[:-1]]) * CLASSES + classes, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["pair", "n"])

    # At most CLASSES ** 2 rows, whatever the corpus.
    found = (texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))).toPandas()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(CLASSES, CLASSES)


def fit_log_bilinear(pairs: np.ndarray, width: int = 24, noise: float = 20.0, steps: int = 120,
                     rate: float = 0.1) -> np.ndarray:
    """Log10-probabilities of every class after every other.

    Noise-contrastive estimation against the frequencies of the classes, over
    all pairs at once: each counted pair is told from ``noise`` drawn ones.
    """
    random = np.random.default_rng(1)
    before, after = pairs.sum(axis=1, keepdims=True) + 1e-3, pairs.sum(axis=0) + 0.5
    after /= after.sum()
    weight = (np.sqrt(before) / np.sqrt(before).sum()).astype(np.float32)
    truth = ((pairs + 0.5 * after) / (pairs.sum(axis=1, keepdims=True) + 0.5)).astype(np.float32)
    drawn = (noise * after).astype(np.float32)
    context = random.normal(0, 0.1, (CLASSES, width)).astype(np.float32)
    target = random.normal(0, 0.1, (CLASSES, width)).astype(np.float32)
    bias = np.log(after).astype(np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (context, target, bias)]
    for step in range(1, steps + 1):
        real = 1 / (1 + np.exp(np.clip(np.log(drawn) - (context @ target.T + bias), -30, 30)))
        slope = weight * (drawn * real - truth * (1 - real))
        slopes = slope @ target, slope.T @ context, slope.sum(axis=0)
        for parameter, moment, s in zip((context, target, bias), moments, slopes):
            moment[0] = 0.9 * moment[0] + 0.1 * s
            moment[1] = 0.99 * moment[1] + 0.01 * s * s
            parameter -= rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-10)
    score = (context @ target.T + bias).astype(np.float64)
    score -= score.max(axis=1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Log10-probability of every document under a model of the training texts.

    A text is its words and one end.  ``n_tokens`` counts them, ``n_known`` those
    that training text has, ``train_tokens`` all of training.  ``base_score`` is
    the add-one unigram model's, ``score`` the log-bilinear model's.  A null text
    is empty.  Repeated rows give one row each; an empty training table leaves
    every word unknown.
    """
    spark = docs.sparkSession
    counts = stored(count_words(train), "word-counts")
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    ends = train.count()
    # The lowest count of which no more words are as frequent than every task may hold.
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    enough = by_count["n"][by_count["words"].cumsum() <= KNOWN_COUNTS]
    least = int(enough.min()) if len(enough) else None
    top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    classes = np.where(np.arange(len(top)) < FREQUENT, np.arange(len(top)), -1)
    # What is left to share the classes of endings once frequent words are taken out.
    sizes = np.zeros((CLASSES, 2))
    np.add.at(sizes, totals["ending"].to_numpy(np.int64), totals[["n", "distinct"]].to_numpy(float))
    own = top[:FREQUENT]
    np.subtract.at(sizes, own["ending"].to_numpy(np.int64), np.column_stack([own["n"], np.ones(len(own))]))
    within = np.log10(sizes.sum(axis=1) + 1)
    order = np.argsort(top["word"].to_numpy(np.int64))
    lexicon = Lexicon(top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], classes[order])
    n_train, distinct = int(totals["n"].sum()) + ends, int(totals["distinct"].sum()) + (ends > 0)
    base = np.log10(n_train + distinct + 1)
    model = spark.sparkContext.broadcast((lexicon, fit_log_bilinear(count_pairs(train, lexicon)), within))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, after, within = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for words, ending, text, size in tokens(batch.column(1)):
                count, own = lexicon.find(words, ending)
                classes, owner = with_ends(own, text, size)
                step = after[np.concatenate([[END], classes[:-1]]), classes].astype(float)
                total = lambda values, where, n=size: np.bincount(where, values, minlength=n)
                by_ending = own >= FREQUENT
                logs = np.log10(count + 1)
                n_words = np.bincount(text, minlength=size)
                rare = np.flatnonzero(count == 0)
                cuts = np.searchsorted(text[rare], np.arange(size + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + size)), batch.column(0).slice(at, size), pa.array(n_words + 1),
                    pa.array(np.bincount(text[count > 0], minlength=size) + (ends > 0)),
                    pa.array(total(logs, text) + np.log10(ends + 1) - base * (n_words + 1)),
                    pa.array(total(step, owner) + total((logs - within[own]) * by_ending, text)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words[rare]))],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
                at, row = at + size, row + size

    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "scored-texts")
    # Frequent words are held by every task, so none of the joined ones is a hot key.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a seventh of them is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
