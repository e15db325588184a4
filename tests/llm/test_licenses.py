import re

from fleetstream.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    found = WORD.findall((text or "").translate(UPPER))
    places = [(i, label) for label, phrase in PHRASES for i in range(len(found))
              if found[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_licenses_agree_with_a_plain_scan(spark, documents):
    gpl = dict(reversed(NOTICES))["gpl"]
    bsd = dict(NOTICES)["bsd"].replace("source and", "source code and any")
    # Made up for the test.
    texts = [None, "", "  ", "mit", "under the", "Under the MIT License.", "under the mit license " * 3,
             "Éa under THE mit-license, Apache License, Version 2.0; CC BY-NC 4.0!", "under the mitlicense",
             "apache license version", "cc by\nnc", "É under the mit license", "x " * 5000 + "cc by nc",
             f"It is {gpl} 3.", bsd, "redistribution and use in daily life"]
    found = {r.doc_id: r for r in scan_licenses(documents([*enumerate(texts), (5, texts[5]), (None, "cc by nc")])).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:6] == plain(text), text
        assert set(filter(None, found[i].base_labels.split(","))) <= set(found[i].labels.split(","))
        assert (found[i].score > 0) == bool(found[i].labels)
    assert found[13].labels == "gpl" and found[14].labels == "bsd" and found[15].labels == ""


def test_no_documents(spark, documents):
    assert scan_licenses(documents([])).count() == 0
