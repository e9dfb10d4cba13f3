"""Token counts against the tokenizer's own library; the texts are made up."""

from __future__ import annotations

import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palimpsest.llm.queries import TOKENIZER, document_tokens
from palimpsest.llm.token_counts import TokenCounter, token_count
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def both(path):
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(path), TokenCounter(path)
    return lambda t: len(library.encode(t, add_special_tokens=False).ids), lambda t: counter([t.encode()])[0]


ODD = ["", " \n", "Hello, hello world's don't 12345", "<|endoftext|>x<|startoftext|><|endoftext|> <|ENDOFTEXT|>",
       "a b c\x1cd\u0085e", "ΣΑΣ ΟΣ. İstanbul STRAẞE", "é ́e", "日本語テキスト 한국어", "🙂🙂👩‍👩‍👧",
       "ab" * 5000, "!" * 3000, "a" * 70 + " " + "a" * 70, "\x00�", "''s''t <|endoftext|"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(both, text):
    library, counter = both
    assert counter(text) == library(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("ab es'<|>. ")), max_size=60))
def test_any_text(both, text):
    library, counter = both
    assert counter(text) == library(text)


def test_column_with_nulls(spark, path):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "the the")], "doc_id int, text string")
    assert [r[0] for r in rows.select(token_count("text", path)).collect()] == [0, 0, 2]
    assert rows.limit(0).select(token_count("text", path)).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_documents(spark, both, size):
    library, _ = both
    docs = duckdb.connect().execute(
        f"SELECT doc_id, coalesce(text, '') FROM '{data_dir(size)}/documents.parquet'").fetchall()
    want = sorted((i, len(t.encode()), n := library(t), n > 2048) for i, t in docs)
    assert sorted(map(tuple, document_tokens(spark, data_dir(size)).collect())) == want
