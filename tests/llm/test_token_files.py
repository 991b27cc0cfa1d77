"""Token files against the tokenizers library, and the packed bit-planes against plain arrays."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tokenizers

from ledgerstar.llm import token_files
from ledgerstar.llm.recent import Recent
from ledgerstar.llm.wavelet import WaveletMatrix
from ledgerstar.llm.word_codec import WordCodec, read_tokenizer

ODD = [None, "", " ", "It's DON'T 12a", "a\x1cb", "ΑΣ ß Éa", "<|endoftext|>x <|ENDOFTEXT|>", "中文 😀é", "y" * 20_000, "no " * 9_000, " x\xa0y\x00"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_str(read_tokenizer())


def test_words_encode_as_the_library_does(library):
    rng = random.Random(1)
    codec = WordCodec(read_tokenizer())
    texts = ODD[1:] + ["".join(rng.choices("abcDE's  ._1é́ÄΣ\n-", k=60)) for _ in range(500)]
    assert [codec.encode(t).tolist() for t in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("block", [1, 40_000])
def test_files_read_back_in_id_order(spark, tmp_path, library, block):
    rows = [(5 * i % 97, t, "kept", 1) for i, t in enumerate(ODD * 4)] + [(None, "no id", "", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string, `a.b` int").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "t"), block_tokens=block)
    found = sorted(token_files.read_documents(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    at = 0
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, token_files.END_ID] for i, t, *_ in rows}
    for r in found:
        assert r.start == at and np.frombuffer(r.tokens, "<u4").tolist() == expected[r.doc_id]
        at += len(r.tokens) // 4
    assert [r.doc_id for r in found] == [None, *sorted(i for i in expected if i is not None)]
    token = expected[15][0]
    places = {(i, k) for i, ids in expected.items() for k, x in enumerate(ids) if x == token}
    assert {tuple(r) for r in token_files.find_token(spark, str(tmp_path / "t"), token).collect()} == places
    assert token_files.count_token(spark, str(tmp_path / "t"), token) == len(places) > 0
    assert token_files.count_token(spark, str(tmp_path / "t"), 1 << 20) == 0


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "t"))
    assert token_files.read_documents(spark, str(tmp_path / "t")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 5, 511, 512, 513, 3000])
def test_wavelet_matrix_equals_an_array(size):
    values = np.random.default_rng(size).integers(0, 20, size)
    built = WaveletMatrix.build(values, 5)
    matrix = WaveletMatrix.load(size, built.planes.tobytes(), built.ranks.tobytes(), built.zeros.tobytes())
    assert matrix.values().tolist() == values.tolist() and [matrix.access(i) for i in range(size)] == values.tolist()
    for value in range(22):
        assert matrix.places(value) == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, size // 3, size // 2) == (values[size // 3:size // 2] == value).sum()


def test_recent_values_stay():
    made = []
    table = Recent(lambda k: made.append(k) or k.upper(), 6, longest=3)
    for key in ["a", "b", "a", "c", "a", "d", "a", "long", "long", "a"]:
        assert table[key] == key.upper() and len(table) <= 3
    assert made == ["a", "b", "c", "d", "long", "long"]
