"""Language identification against a naive Bayes written out in plain Python."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetstream.llm import language

# Made-up training texts.
LEARNED = [(1, "The cat sat on the mat, and the dog", "en"), (2, "Der Hund und die Katze sitzen hier", "de"), (3, "the OTHER thing", "en"),
           (4, "über Straßen gehen", "de"), (5, None, "en"), (6, "no language", None), (7, "", "de")]


def grams(text):
    text = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    return Counter(text[i:i + n] for n in language.ORDERS for i in range(len(text) - n + 1))


def plain(text, smoothing=0.5):
    """Most likely language and its posterior, n-grams told apart by themselves and not by hashes."""
    counts = {"en": Counter(), "de": Counter()}
    for _, known, lang in LEARNED:
        if known and lang:
            counts[lang] += grams(known)
    logs = {}
    for lang, own in counts.items():
        total = sum(own.values()) + smoothing * ((1 << language.BUCKET_BITS) - 1)
        logs[lang] = sum(n * math.log((own[g] + smoothing) / total) for g, n in grams(text).items())
    best = max(logs, key=logs.get)
    return best, 1 / sum(math.exp(v - logs[best]) for v in logs.values())


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(spark.createDataFrame(LEARNED, "doc_id long, text string, lang string"))


def identify(spark, model, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = rows.select("doc_id", language.language_of(spark, model).alias("f")).orderBy("doc_id").collect()
    return [(r["f"]["lang"], r["f"]["score"]) for r in found]


def test_agrees_with_plain_naive_bayes(spark, model):
    texts = ["the hat", "die Hunde", "a", "ß", "Cat und dog 7", "qqq www", "the " * 5]
    for (lang, score), (best, chance) in zip(identify(spark, model, texts), map(plain, texts)):
        assert lang == best and score == pytest.approx(chance, rel=1e-3)


def test_texts_without_letters_have_no_language(spark, model):
    # The last ones: a variation selector, a private-use character, an emoji; then an ideograph of the third plane, a letter.
    texts = [None, "", "12 !?", "\n", "\U000E0100", "\U000F0000", "\U0001F600"]
    assert identify(spark, model, texts) == [("und", 0.0)] * len(texts)
    assert identify(spark, model, ["\U00030000"])[0][0] != "und"


def test_nothing_learned(spark):
    empty = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify(spark, empty, ["text", None]) == [("und", 0.0)] * 2


def test_documents_without_a_language_go(spark, model):
    rows = spark.createDataFrame([(1, "the cat", "x"), (1, "the cat", "x"), (2, None, "x"), (3, "...", "x")], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.keep_identified(rows, model).collect()] == [1, 1]


def test_learning_and_telling_take_little_memory():
    # Made up for the test: many short texts in one batch.
    text = "the cat sat on the mat, and über alles "
    texts = pa.array([text] * 50_000)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), texts], names=["lang", "text"])
    model = language.LanguageModel(["de", "en"], np.zeros((1 << language.BUCKET_BITS, 2), np.float32))
    language.predict(model, texts[:1])
    tracemalloc.start()
    try:
        counted = list(language._count(iter([batch])))
        language.predict(model, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counted[0].column(2).to_pylist()) == 3 * len(text) * len(texts)
    assert peak < 30e6
