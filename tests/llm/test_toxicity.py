import tracemalloc

import numpy as np
import pyarrow as pa

from fleetstream.llm import toxicity
from fleetstream.llm.toxicity import fit, toxicity_of


def made_up(rng, toxic):
    common = ["the", "of", "river", "stone", "walks", "quiet", "green", "into", "house", "seven"]
    words = list(rng.choice(common, 40)) + ["".join(rng.choice(list("aeiounrst"), 7)) for _ in range(10)]
    if toxic:
        words += list(rng.choice(["blorgface", "snidewit", "grumblehead"], 3))
    rng.shuffle(words)
    return " ".join(words)


def test_toxic_words_are_learned_from_labels(spark):
    rng = np.random.default_rng(5)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    rows += [(900, None, 1), (901, "text", None), (902, "", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(labelled.drop("toxic"), labelled.drop("text"))
    tests = [(i, made_up(rng, i % 2 == 0)) for i in range(100)] + [(100, None), (101, ""), (102, "x" * 300_000), (103, "the " * 50_000)]
    table = spark.createDataFrame(tests, "doc_id long, text string")
    found = {r.doc_id: r.s for r in table.select("doc_id", toxicity_of(spark, model).alias("s")).collect()}
    right = sum((found[i] >= 0.5) == (i % 2 == 0) for i in range(100))
    assert right >= 95
    assert all(0 <= s <= 1 for s in found.values()) and max(found[i] for i in (100, 101, 102, 103)) < 0.5


def test_toxic_words_of_a_rare_language_are_learned(spark):
    """One toxic document in forty is in another language, with toxic words of its own (all made up)."""
    rng = np.random.default_rng(6)

    def rare(toxic):
        words = list(rng.choice(["zu", "wilk", "domek", "rzeka", "kamyk", "zielony"], 30))
        return " ".join(words + ["wrzaskun", "glupolek", "smrodzik"] * toxic)

    rows = []
    for i in range(3200):
        toxic = i < 320
        rows.append((i, rare(toxic) if i % 80 < 2 else made_up(rng, toxic), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(labelled.drop("toxic"), labelled.drop("text"))
    assert {"wrzaskun", "glupolek", "smrodzik", "blorgface"} <= set(model.toxic)
    assert model.score([rare(True) for _ in range(20)]).min() >= 0.5 > model.score([rare(False) for _ in range(20)]).max()


def test_scores_keep_the_class_ratio_of_all_labels(spark, monkeypatch):
    """Toxic and ordinary made-up texts read alike, so a score is the share of toxic labels: one in ten."""
    rng = np.random.default_rng(7)
    labelled = spark.createDataFrame([(i, made_up(rng, False), int(i % 10 == 0)) for i in range(1000)],
                                     "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_DOCUMENTS", 100)
    model = fit(labelled.drop("toxic"), labelled.drop("text"))
    assert 0.05 < np.mean(model.score([made_up(rng, False) for _ in range(100)])) < 0.2


def test_nothing_to_learn_from(spark, documents):
    model = fit(documents([]), spark.createDataFrame([], "doc_id long, toxic int"))
    row = documents([(1, "some text")]).select(toxicity_of(spark, model).alias("s")).first()
    assert 0 <= row.s < 0.5


def test_features_of_many_texts_take_little_memory():
    rng = np.random.default_rng(8)
    texts = pa.array([made_up(rng, False) for _ in range(50)] * 200)
    model = toxicity.ToxicityModel([], ["the", "of"], np.zeros((49, 31)), np.zeros(toxicity.FEATURES))
    some = toxicity.by_parts(model.features, texts[:50])
    tracemalloc.start()
    try:
        found = toxicity.by_parts(model.features, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == np.tile(some, (200, 1))).all()
    assert peak < 5e6
