import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetstream.llm.packing import pack, packing_plan, sequences
from fleetstream.llm.tokens import Encoder

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: odd spaces, marks and lines.
ODD_TEXTS = ["", " ", "\n", "  two  spaces ", " lead", "tail ", "tail\n", "a\nb", "a \nb", "a\n b", "a\t b\tc", "x\n\n\ny",
             "It's 12 o'clock, isn't it?", "é ́x", "a b  c", "\x1c \x1cx y", "日本語 テスト。", "ß Éa İz Σας",
             "tab\t", "a   b", "###a$$$ b%%%", "a İ. b", "Ali İ, Veli", "a xİ. b", "end.\nNext line here\nand more", None]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    path = os.path.join(FOLDER, request.param)
    return Encoder(path), Tokenizer.from_file(path)


def check(coders, texts):
    own, plain = coders
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, own.dtype).tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_memo_gives_the_tokenizers_ids(coders):
    check(coders, ODD_TEXTS)
    check(coders, [" ".join(t for t in ODD_TEXTS if t), "\n".join(t for t in ODD_TEXTS if t)])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("ab '.\n\t é1Ź #")), max_size=25), max_size=6))
def test_memo_agrees_on_any_text(coders, texts):
    check(coders, texts)


def test_a_small_memo_stays_small_and_gives_the_same_ids(coders):
    _, plain = coders
    own = Encoder(os.path.join(FOLDER, "word_bpe_49k.json" if plain.get_vocab_size() < 50_000 else "byte_bpe_50k.json"), memo_pieces=200)
    for i in range(20):
        check((own, plain), [f"word x{i}y{j}, again z{j}." for j in range(50)])
        assert len(own._after_space) <= 200 + 4 * 50


def test_new_words_of_plain_letters_need_the_model_alone(coders):
    _, plain = coders
    own = Encoder(os.path.join(FOLDER, "word_bpe_49k.json" if plain.get_vocab_size() < 50_000 else "byte_bpe_50k.json"))
    seen = []

    class Watched:
        def encode(self, text, **options):
            seen.append(text)
            return plain.encode(text, **options)

    own._tokenizer = Watched()
    # Made up for the test: words that no text before them had.
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(2000)]
    check((own, plain), ["Start " + " ".join(f"qu{n} Or{n}, IT{n}" for n in names), "É " + " ".join(f"Z{n}." for n in names)])
    assert sum(map(len, seen)) < 100


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_plan_places_every_piece_once_without_gaps(histogram):
    used, filled = dict.fromkeys(histogram, 0), {}
    for length, first, end, each, place, sequence in packing_plan(histogram, 64, groups=6):
        assert first == used[length] and (end - first) % each == 0
        used[length] = end
        for s in range(sequence, sequence + (end - first) // each):
            filled.setdefault(s, []).append((place, place + each * length))
    assert used == histogram
    for spans in filled.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    total = sum(k * n for k, n in histogram.items())
    # Any-fit packing leaves at most one sequence less than half full.
    assert len(filled) <= 2 * total / 64 + 1


def test_packed_sequences_hold_all_tokens(spark, documents):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(90, "word " * 500), (91, "same"), (91, "same")]
    packed = pack(documents(rows), path, end_id=2, capacity=64, with_ids=True).cache()
    plain = Tokenizer.from_file(path)
    expected = sorted(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t in rows)
    docs = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        if r.doc_id != 91:
            assert r.start == len(docs.get(r.doc_id, b"")) // 4
            docs[r.doc_id] = docs.get(r.doc_id, b"") + bytes(r.ids)
    assert sorted([*docs.values(), *[expected_id(plain, "same")] * 2]) == expected
    built = {r.sequence_id: r for r in sequences(packed).collect()}
    for r in packed.collect():
        assert built[r.sequence_id].ids[4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert all(len(r.ids) == 4 * r.length <= 256 for r in built.values())


def expected_id(plain, text):
    return np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()


def test_no_documents(spark, documents):
    assert pack(documents([]), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
