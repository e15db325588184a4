import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetstream.llm.range_coding import BlockCoder, read_token_file, scaled_frequencies, write_token_file

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=3000), st.integers(1, 40))
def test_blocks_decode_to_their_ids(ids, repeat):
    ids = np.array(ids * repeat)
    frequencies = scaled_frequencies(np.bincount(ids))
    assert frequencies.sum() == 1 << 20
    coder = BlockCoder(frequencies)
    states, words = coder.encode(ids)
    assert coder.decode(len(ids), states, words).tolist() == ids.tolist()


def test_code_length_is_near_the_entropy():
    ids = np.minimum(np.random.default_rng(1).geometric(0.01, 1 << 18), 3000)
    coder = BlockCoder(scaled_frequencies(np.bincount(ids)))
    p = np.bincount(ids) / len(ids)
    bits = -(p[p > 0] * np.log2(p[p > 0])).sum() * len(ids)
    states, words = coder.encode(ids)
    assert (states.nbytes + words.nbytes) * 8 < 1.05 * bits


def test_token_file_round_trip(spark, documents, tmp_path):
    rows = [(5, "Hello there, general."), (2, None), (9, ""), (-4, "a b " * 3000), (7, "same"), (7, "same"), (None, "no id")]
    write_token_file(documents(rows), PATH, str(tmp_path / "file"))
    found = sorted(read_token_file(spark, str(tmp_path / "file"), with_ids=True).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(PATH)
    start = 0
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    for row, (doc, text) in zip(found, ordered, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids), row.ids_crc32) == (
            doc, start, len(ids) // 4, ids, zlib.crc32(ids))
        start += len(ids) // 4


def test_empty_table(spark, documents, tmp_path):
    write_token_file(documents([]), PATH, str(tmp_path / "file"))
    assert read_token_file(spark, str(tmp_path / "file")).count() == 0


def test_damage_is_noticed(spark, documents, tmp_path):
    write_token_file(documents([(1, "one two three")]), PATH, str(tmp_path / "file"))
    blocks = spark.read.parquet(str(tmp_path / "file" / "blocks")).toPandas()
    blocks["payload_crc32"] += 1
    spark.createDataFrame(blocks).write.parquet(str(tmp_path / "bad" / "blocks"))
    spark.read.parquet(str(tmp_path / "file" / "frequencies")).write.parquet(str(tmp_path / "bad" / "frequencies"))
    with pytest.raises(Exception, match="damaged block"):
        read_token_file(spark, str(tmp_path / "bad")).collect()
