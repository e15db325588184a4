"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every task counts the hashed n-grams of its labelled texts per language; Spark
sums the counts.  The log-probability matrix (buckets x languages, a size fixed
by its parameters) is broadcast, and whole texts are scored in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.llm.common import fold, read_table, text_slices

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"

#: Letters and lower case of the first four Unicode planes; none beyond them is a letter.
_PLANES = 0x40000
_tables: list[np.ndarray] = []
#: Bytes of text at a time.  The working arrays take about a hundred times as much,
#: and what a worker once took it hardly gives back.
_SLICE_BYTES = 1 << 17


def _letters(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with every non-letter as a space; where letters are."""
    if not _tables:
        _tables.append(np.fromiter((i < _PLANES and chr(i).isalpha() for i in range(_PLANES + 1)), bool, _PLANES + 1))
        _tables.append(np.fromiter((ord(chr(i).lower()[0]) for i in range(_PLANES + 1)), np.uint32, _PLANES + 1))
    index = np.minimum(text, _PLANES)
    alpha = _tables[0][index]
    lowered = np.where(index < _PLANES, _tables[1][index], text)
    return np.where(alpha, lowered, 32).astype(np.uint64), alpha


def ngram_slices(texts: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, list, np.ndarray]]:
    """Per slice of texts: their number, their starts, hashed n-grams per order, letter counts.

    An n-gram that reaches over the end of its text falls into bucket 0,
    which carries no weight.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    for data, bounds in text_slices(texts, limit):
        first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        starts = first_bytes[bounds]
        code = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        code, alpha = _letters(code)
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(code))
        grams = []
        key = np.zeros(len(code), np.uint64)
        for n in range(1, max(ORDERS) + 1):
            key[:len(code) - n + 1] = key[:len(code) - n + 1] * np.uint64(0x100000001B3) + code[n - 1:]
            if n in ORDERS:
                bucket = ((key + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)
                bucket[left < n] = 0
                grams.append(bucket)
        total = np.concatenate([[0], np.cumsum(alpha)])
        yield len(bounds) - 1, starts, grams, total[starts[1:]] - total[starts[:-1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            own = batch.column(1).filter(pa.compute.equal(langs.indices, code))
            for _, _, grams, _ in ngram_slices(own, _SLICE_BYTES):
                for bucket in grams:
                    total += np.bincount(bucket, minlength=len(total))
    for lang, total in counts.items():
        buckets = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(buckets), pa.string()), pa.array(buckets), pa.array(total[buckets])],
            names=["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    langs: list[str]
    weights: np.ndarray  # buckets x languages, log-probabilities


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows that have a language; rows without one are left out."""
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counts = (rows.where("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((1 << BUCKET_BITS, len(langs)), smoothing)
    np.add.at(table, (counts["bucket"].to_numpy(np.int64), counts["lang"].map(langs.index).to_numpy(np.int64)),
              counts["n"].to_numpy(np.float64))
    weights = np.log(table / table[1:].sum(axis=0))
    weights[0] = 0
    return LanguageModel(langs, weights.astype(np.float32))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Most likely language and its posterior probability, per text."""
    names = np.array([*model.langs, UNKNOWN], object)
    found, scores = [], []
    limit = min(_SLICE_BYTES, max(1 << 14, (1 << 20) // max(1, len(model.langs))))
    for size, starts, grams, letters in ngram_slices(texts, limit):
        best, score = np.full(size, len(model.langs)), np.zeros(size)
        own = np.flatnonzero(letters > 0) if model.langs else []
        if len(own):
            total = sum(np.add.reduceat(model.weights[bucket], starts[own], axis=0, dtype=np.float64)
                        for bucket in grams)
            total -= total.max(axis=1, keepdims=True)
            chance = np.exp(total)
            best[own] = total.argmax(axis=1)
            score[own] = 1 / chance.sum(axis=1)
        found.append(names[best])
        scores.append(score)
    return np.concatenate(found or [names[:0]]), np.concatenate(scores or [np.zeros(0)])


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A column expression: struct of ``lang`` and ``score`` for a text column.

    A null text or one without a letter gives ``und`` with score 0; so does
    every text where nothing was learned.
    """
    shared = spark.sparkContext.broadcast(model)
    result = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(result)
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = predict(shared.value, texts)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(F.col(text))


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """Documents in a language that can be told, with their own columns.

    A document goes if it has no letters, or if no language is likelier than
    all others together.
    """
    language = language_of(docs.sparkSession, model)
    return docs.where((language["lang"] != UNKNOWN) & (language["score"] >= least_score))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
