"""Counts against plain Python, cutoffs against exact binomial sums."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from palimpsest.llm import quality_rules as qr
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    spots = {j for i, w in enumerate(windows) if found[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n, repeats = len(words), len(spots)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            repeats, n < 50 or 100 * repeats > 50 * n)


ODD = [None, "", " \n\n ", "a b", "a b c", "a a a a", "a b c a b c\na b c", "x\u00a0y z\r\nx\u00a0y z\n\n x",
       "é|<># $%&* \x0b\x0c😀", "\nq\nq \nq", " ".join(["w x y"] * 3000), "long" * 50_000]


def test_counts(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)], "doc_id long, text string, n_words int")
    more = spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id", "text", F.lit(1).alias("n_words"))
    for rows in (docs, more):
        got = qr.with_signals(rows).collect()
        assert len(got) == rows.count()
        for r in got:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 5, 21, 300, 5000) for k in {0, n // 200, n // 40, n // 25}]
    got = (spark.createDataFrame(cases, "k long, n long")
           .select("k", "n", qr.binomial_tail(F.col("k"), F.col("n"), 0.04).alias("p")).collect())
    for r in got:
        want = float(sum(math.comb(r.n, i) * 4**i * 96**(r.n - i) for i in range(r.k + 1)) / Fraction(100**r.n))
        assert r.p == pytest.approx(want, rel=1e-9)


def test_cutoffs_bound_false_rejection(spark):
    """Good texts of language a have few symbols, those of b many, c has few labels."""
    rows = [("a", i % 2 == 0, 0.0 if i % 2 == 0 else 1.5) for i in range(4000)]
    rows += [("b", i % 2 == 0, 1.5 if i % 4 < 3 else 0.0) for i in range(4000)]
    rows += [("c", i % 2 == 0, 0.0 if i % 2 == 0 else 1.5) for i in range(60)] + [(None, None, 1.0)]
    table = spark.createDataFrame(rows, "lang string, good boolean, symbol_ratio double").withColumns(
        {"base_failed": F.lit(False), "dup_line_ratio": F.lit(0.0), "repeat_ratio": F.lit(0.0),
         "mean_word_chars": F.lit(5.0)})
    found = {r.stratum: r.max_symbol_ratio for r in qr.certified_cutoffs(table).collect()}
    assert found == {"a": 1.0}
    assert qr.certified_cutoffs(table.limit(0)).count() == 0


def test_judge_keeps_every_row(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, "en"), (1, good, "en"), (None, good, None), (2, None, "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    found = sorted((str(r.doc_id), r.kept) for r in qr.judge(docs, labels).collect())
    assert found == [("1", True), ("1", True), ("2", False), ("None", True)]
    assert qr.judge(docs.limit(0), labels).count() == 0


def test_copies_of_a_labelled_document_count_once(spark):
    """Made-up texts: one good document 3000 times over, and bad ones full of symbols."""
    text = lambda i, mark: " ".join(f"w{i}x{j}{mark}" for j in range(60))
    rows = [(1, text(1, ""))] * 3000 + [(i, text(0, "")) for i in range(5000, 8000)] + [(i, text(i, "##")) for i in range(10, 60)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id = 1 or doc_id >= 5000) AS quality").distinct()
    assert qr.judge(docs, labels).where("not kept").isEmpty()
