"""Strict finds against the plain patterns; added spans on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from palimpsest.llm import personal_data as pd
from tests.conftest import data_dir

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == pd.IP:
        return all(int(p) <= 255 for p in span.split("."))
    if kind == pd.CARD:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == pd.EMAIL or 10 <= len(digits) <= 15


def plain(text):
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS)
                  for m in re.finditer(p, text) if valid(k, m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.text("a.@-% +()0123456789é", max_size=60) | st.text("0142.- ", max_size=40))
def test_strict_spans(text):
    assert pd.strict_spans(text) == plain(text)


def test_strict_spans_of_documents(spark):
    rows = spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()
    assert sum(len(plain(r.text or "")) for r in rows) > 20
    got = {r.doc_id: r for r in pd.find(spark.createDataFrame(rows)).collect()}
    for r in rows:
        strict = [tuple(s) for s in got[r.doc_id].strict]
        assert strict == plain(r.text or "")
        assert set(strict) <= {tuple(s) for s in got[r.doc_id].spans}


def test_long_runs_are_linear():
    for text in ("12345 " * 10**5, "a" * 10**6 + "@", "1" * 10**6, "1." * 10**6, "+1" + " " * 10**6, "@" * 10**5, "a@b" * 10**5):
        assert sum(1 for _ in pd.scan_text(text)[1]) < len(text)


def test_long_lists_are_scanned_in_pieces(monkeypatch):
    """A made-up list of digits comes in bounded rows that hold what one row would."""
    text = "call +1 (212) 555-0100 or " + " ".join(str(i * i % 10) for i in range(3000))
    batch = pa.RecordBatch.from_pydict({"row": [7, 8], "doc_id": [1, 2], "text": [text, None]})
    whole = pa.Table.from_batches(pd._scan([batch])).to_pylist()
    monkeypatch.setattr(pd, "PIECE", 500)
    pieces = pa.Table.from_batches(pd._scan([batch])).to_pylist()
    assert len(whole) == 2 and len(pieces) > 20
    assert max(len(r["proposed"]) for r in pieces) <= 500
    assert [r["row"] for r in pieces if r["strict"] is not None] == [7, 8]
    for column in ("proposed", "examples"):
        assert [x for r in pieces for x in r[column]] == whole[0][column]


def test_trees_add_numbers_without_plus(spark):
    """Made-up phone numbers; every tenth text writes one without its plus sign."""
    rng = random.Random(4)
    rows, hidden = [], set()
    for i in range(2000):
        number = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        if i % 10 == 0:
            hidden.add(i)
            number = number[1:]
        elif i % 3 == 0:
            number = f"order {rng.randint(10**12, 10**13)} part {rng.randint(100, 999)}-{rng.randint(10**5, 10**6)}"
        rows.append((i, f"Some words {number} and more.", "x"))
    rows += [(5000, None, "x"), (5000, "", "x"), (None, "x@y.zz", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = pd.find(docs).collect()
    assert len(got) == len(rows)
    added = {r.doc_id for r in got if len(r.spans) > len(r.strict)}
    assert len(added & hidden) >= 0.9 * len(hidden) and len(added - hidden) <= 5
    assert pd.find(docs.limit(0)).count() == 0


def test_neighbouring_numbers(spark):
    """Made-up card and phone numbers; some texts have two numbers in a row."""
    rng = random.Random(8)

    def card():
        digits = str(rng.randint(10**14, 10**15 - 1))
        return next(digits + c for c in "0123456789" if pd.luhn(digits + c))

    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    ip = lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))
    rows, expected = [], {}
    for i in range(1500):
        numbers = [rng.choice([card, phone, ip, lambda: str(rng.randint(10**15, 10**16))])()]
        if i % 50 == 0:
            a, b = card(), card()
            while pd.strict_spans(f"{a} {b}"):
                b = card()
            numbers, expected[i] = [a, b], [(11, pd.CARD, 27), (28, pd.CARD, 44)]
        elif i % 50 == 1:
            numbers = [phone(), ip()]
            expected[i] = [(11, pd.PHONE, 28), (29, pd.IP, 29 + len(numbers[1]))]
        elif i % 50 == 2:
            numbers, expected[i] = [f"{rng.randint(100, 999)}.{rng.randint(10, 99)}" for _ in range(40)], []
        rows.append((i, f"Some words {' '.join(numbers)} and more."))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pd.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in expected} == expected


def test_rare_kinds_get_a_cutoff(spark, monkeypatch):
    """The trees see few examples; a kind with 1 in 1000 of all still has its cutoff."""
    monkeypatch.setattr(pd, "MAX_EXAMPLES", 400)
    examples = spark.range(40_000).selectExpr(
        "id", "double(id % 2) as label", "if(id % 1000 < 2, 2, 3) as kind", "array(double(id % 2), 1D) as features")
    model, cutoffs = pd.fit(examples)
    assert set(cutoffs) == {2, 3}
