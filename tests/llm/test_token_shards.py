"""Word-wise encoding against whole texts, and shards against plain arrays."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from palimpsest.llm.queries import TOKENIZER
from palimpsest.llm.token_shards import WordEncoder, encoder, read_documents, write_shards
from palimpsest.llm.wavelet import WaveletMatrix, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(PATH)


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


ODD = ["", " \n", "Hello, world!! It's we'll 'S dogs' x*** |a| 3,000.5", "É é J̌ ǰ İstanbul ΣΑΣ.",
       "a b c\u0085d\x1fe", "<|endoftext|> <|ENDOFTEXT|>, a<|startoftext|>b", "!" * 300, "x" * 5000,
       "don't, can't. THE the The", "日本語。テキスト 한국어 ١٢٣", "﻿word ​word ßẞ ﬁ", "\x00 a\x00b."]


def test_words_give_the_ids_of_whole_texts(plain):
    assert [ids_of(x) for x in encoder(PATH)(ODD + [None])] == [
        plain.encode(t, add_special_tokens=False).ids for t in ODD + [""]]


def test_letters_that_come_apart_before_marks(plain):
    texts = ["KARDEŞİ. İ!", "क़! क़, a", "ÉTÉ, été; É!"]
    assert [ids_of(x) for x in encoder(PATH)(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_repeated_words_are_looked_up_once(plain):
    class Counted(dict):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encode_texts, texts = WordEncoder(PATH), ["The cat, the CAT. 12 "] * 1000
    encode_texts.known = Counted()
    assert [ids_of(x) for x in encode_texts(texts)] == [plain.encode(texts[0], add_special_tokens=False).ids] * 1000
    assert encode_texts.known.lookups < 20


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8"), max_size=12)
                | st.text("abAB'é.,!|<> sştT", max_size=12), max_size=12))
def test_any_text(parts):
    text = " ".join(parts)
    want = Tokenizer.from_file(PATH) if not hasattr(test_any_text, "t") else test_any_text.t
    test_any_text.t = want
    assert ids_of(encoder(PATH)([text])[0]) == want.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n,symbols", [(1, 1), (7, 3), (5000, 1), (600_000, 300), (2000, 70_000)])
def test_wavelet_matrix(n, symbols):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, symbols, n) * rng.random(n)).astype(np.uint32)
    matrix = WaveletMatrix(io.BytesIO(b"".join(encode(ids, np.array([n]), [None]))))
    assert np.array_equal(matrix.decode(), ids) and matrix.names == [None]
    for i in {0, n - 1, *rng.integers(0, n, 20).tolist()}:
        token = int(ids[i])
        assert matrix[i] == token
        before = int((ids[:i] == token).sum())
        assert matrix.count(token, i) == before and matrix.locate(token, before) == i
    assert matrix.count(10**6) == 0
    with pytest.raises(IndexError):
        matrix.locate(int(ids[0]), matrix.count(int(ids[0])))


def test_shards_hold_every_document(spark, plain):
    rows = [(i, t, "x") for i, t in enumerate(ODD * 3)] + [(5, "again", "y"), (None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    shards = write_shards(docs, PATH, 2, shard_tokens=50)
    assert shards.count() > 3
    found = sorted(read_documents(shards).collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, left = 0, {}
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        left.setdefault(i, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for r in found:
        assert r.start == start
        left[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        start += r.n_tokens
    assert read_documents(write_shards(docs.limit(0), PATH, 2)).count() == 0
