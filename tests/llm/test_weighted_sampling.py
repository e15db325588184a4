import hashlib
from collections import Counter

import numpy as np

from fleetstream.llm.weighted_sampling import SAMPLES, compare_edited


def similarity(a, b):
    weights = [Counter({w: n * len(w) for w, n in Counter(t.lower().split()).items()}) for t in (a, b)]
    union = sum((weights[0] | weights[1]).values())
    return sum((weights[0] & weights[1]).values()) / union if union else 1.0


def test_fingerprints_estimate_weighted_similarity(spark, documents):
    rng = np.random.default_rng(2)
    words = ["the", "of", "on"] * 30 + ["".join(rng.choice(list("abcdeéfgh"), 6)) for _ in range(400)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 300))) for _ in range(150)]
    texts += [None, "", "  ", "one", "x" * 100_000, "same text here", "same text here"]
    rows = [(3 * i - 40, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in compare_edited(documents([*rows[::-1], rows[4], (None, "no id")])).collect()}
    assert len(found) == len(rows)
    gaps = []
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", found[doc]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert len(row.fingerprint) == 4 * SAMPLES and 0 <= row.near_next <= 1
        gaps += [row.near_edited - similarity(text, edited), row.near_next - similarity(text, following)]
    assert found[rows[-1][0]].fingerprint == found[rows[-2][0]].fingerprint and found[rows[-2][0]].near_next == 1
    assert abs(np.mean(gaps)) < 0.01 and np.std(gaps) < 0.5 / SAMPLES ** 0.5 and np.abs(gaps).max() < 2.5 / SAMPLES ** 0.5


def test_one_and_no_documents(spark, documents):
    assert compare_edited(documents([])).count() == 0
    row = compare_edited(documents([(7, "abcd efgh")])).first()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"abcd efab").hexdigest()
