"""Benchmark passages, licence texts and shard placement."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import numpy as np
import pytest

from palimpsest.llm import decontaminate as dc
from palimpsest.llm import license_scan as ls
from palimpsest.llm import shard_table
from palimpsest.llm.license_templates import TEMPLATES
from tests.conftest import data_dir


def nearest(item, text):
    """Smallest edit distance of ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randint(1, 4) for _ in range(rng.randint(1, 90))]
        text = [rng.randint(0, 4) for _ in range(rng.randint(0, 60))]
        assert dc.edit_distance_within(item, text)[0] == nearest(item, text)


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words))
        words[i:i + rng.randint(0, 1)] = rng.choice([[], ["changed"], ["the"]])
    return words


def test_passages_are_found(spark):
    """Made-up items are planted with up to a fifth of their words edited."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "in"] * 40 + [f"w{i}" for i in range(900)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 60)))) for i in range(80)]
    rows, planted = [], set()
    for d in range(600):
        text = rng.choices(vocabulary, k=rng.randint(0, 400))
        if d % 3 == 0:
            i, passage = rng.choice(items)
            words = passage.split()
            at = rng.randint(0, len(text))
            text[at:at] = edited(words, rng.randint(0, len(words) // 5), rng)
            planted.add((d, i))
        rows.append((d, " ".join(text).title() + ".", 1.5))
    rows += [(1000, None, 0.5), (1001, "", 0.5), (None, items[0][1], 0.5), (1002, items[1][1].replace(" ", ", "), 0.5)]
    benchmark = spark.createDataFrame(items + [(500, None), (501, ""), (502, "the of"), (None, "q r s t u v w x")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id double")
    found = {(r.doc_id, r.item_id) for r in dc.matches(docs, benchmark).collect()}
    expected = planted | {(None, 0), (1002, 1)}
    assert len(found & expected) >= 0.98 * len(expected)
    texts, names = dict((r[0], r[1]) for r in rows), dict(items)
    short = {(d, i) for d, i in found if i == 502}
    assert short == {(d, 502) for d, text in texts.items() if re.search(r"\bthe of\b", " ".join(map(bytes.decode, dc.plain_words(text))))}
    found -= short
    for d, i in found - {(None, 0)}:
        item, text = dc.plain_words(names[i]), dc.plain_words(texts[d])
        assert nearest(item, text) <= len(item) // 5
    clean = dc.without_matches(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in found}
    assert dc.matches(docs.limit(0), benchmark).count() == 0
    assert dc.matches(docs, benchmark.limit(0)).count() == 0
    assert dc.without_matches(docs, benchmark.limit(0)).count() == len(rows)


def test_recall_at_every_length():
    """Made-up items of 5 to 400 words, each with a fifth of its words edited."""
    rng = random.Random(8)
    vocabulary = ["the", "of", "and", "in"] * 40 + [f"w{i}" for i in range(900)]
    sizes = [n for n in (6, 16, 40, 150, 400) for _ in range(15)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate(sizes)]
    finder = dc.Finder(items)
    found = {m[:2] for m in finder([" ".join(["x"] + edited(t.split(), n // 5, rng)) for (_, t), n in zip(items, sizes)])}
    missed = [sizes[i] for i in range(len(items)) if (i, i) not in found]
    assert len(missed) <= 2


def test_alignment_is_increasing():
    rng = random.Random(5)
    for _ in range(200):
        text = [rng.choice("abcdefghijkl") for _ in range(rng.randint(0, 30))]
        template = [rng.choice("abcdefghijkl") for _ in range(rng.randint(0, 20))]
        pairs = ls.align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(ls.align(template, template)) == len(template)


def test_licence_texts(spark):
    rng = random.Random(6)
    mit = TEMPLATES["MIT"].split()
    some = mit[:]
    for i in rng.sample(range(1, len(some)), len(some) // 8):
        some[i] = "changed"
    filler = " ".join(rng.choices(["the", "software", "copy", "free", "words", "under"], k=300))
    line = TEMPLATES["CC-BY-NC-4.0 (statement)"]
    rows = [(1, f"{filler} {' '.join(some)} {filler}"), (2, filler), (3, None), (4, ""), (5, f"{line}\n{filler}\n{line.upper()}"),
            (5, " ".join(mit[:60])), (None, TEMPLATES["ISC"])]
    found = sorted((str(r.doc_id), r.license, r.first_word) for r in ls.scan(
        spark.createDataFrame(rows, "doc_id long, text string"), TEMPLATES).collect())
    assert found == [("1", "MIT", 300), ("5", "CC-BY-NC-4.0 (statement)", 0), ("5", "CC-BY-NC-4.0 (statement)", 307),
                     ("None", "ISC", 0)]
    assert ls.scan(spark.createDataFrame([], "doc_id long, text string"), TEMPLATES).count() == 0


def test_every_licence_is_told_from_the_others():
    scanner = ls.Scanner(TEMPLATES, 0.8)
    for name, text in TEMPLATES.items():
        assert [(m[0], m[1]) for m in scanner(f"some words {text} more words")] == [(name, 1.0)]
    assert not scanner("Released under the Example License.")


def test_short_licence_texts_stand_together():
    """Made-up sentences with the words of a licence line, and lines beside stray words."""
    scanner = ls.Scanner(TEMPLATES, 0.8)
    for text in ("All the rights reserved for women", "all of us have rights, all reserved", "the GPL and v3 of it",
                 "SPDX is a License list with an Identifier for MIT"):
        assert not scanner(text)
    for text, name, first in [
            ("all rights all rights reserved", "All rights reserved", 2), ("reserved. All, all rights reserved", "All rights reserved", 2),
            ("under the GNU GPL v3", "GPL-3.0 (short name)", 3), ("a GPLv2 tool", "GPL-2.0 (short name, one word)", 1),
            ("# SPDX-License-Identifier: MIT", "MIT (SPDX line)", 0),
            ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only (SPDX line)", 0),
            ("Licensed under the well known Apache License, Version 2.0", "Apache-2.0 (statement)", 0)]:
        expected = [] if "well known" in text else [(name, 1.0, first)]
        assert [m[:3] for m in scanner(text)] == expected


def test_alignment_of_distinct_words_is_longest():
    """Where no word repeats, the aligned words are a longest common subsequence."""
    rng = random.Random(9)
    for _ in range(300):
        text, template = (rng.sample(range(30), rng.randint(0, 25)) for _ in range(2))
        row = [0] * (len(template) + 1)
        for a in text:
            row = list(accumulate(range(1, len(row)), lambda left, j: max(left, row[j], row[j - 1] + (a == template[j - 1])), initial=0))
        assert len(ls.align(text, template)) == row[-1]


def test_licence_lines_of_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    lines = {(r.doc_id, line) for r in docs.collect() for line in (r.text or "").split("\n")
             if re.search("(?i)licen[sc]e|rights reserved", line)}
    assert len({line for _, line in lines}) == 5
    names = {text: name for name, text in TEMPLATES.items()}
    found = {(r.doc_id, r.license) for r in ls.scan(docs, TEMPLATES).collect()}
    assert found == {(i, names[line]) for i, line in lines}


def test_shard_table(spark):
    names = [f"s{i}" for i in range(50)]
    table = shard_table.lookup_table(names, 5003)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = shard_table.lookup_table(names[:-1], 5003)
    moved = ((table != fewer) & (table != 49)).mean()
    assert moved < 0.1
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            shard_table.lookup_table(bad)
    with pytest.raises(ValueError):
        shard_table.lookup_table(["a"], 5001)
    rows = spark.createDataFrame([(i % 70, "a") for i in range(140)] + [(None, None)] * 2, "doc_id long, shard string")
    placed = shard_table.place(rows, "doc_id", names, 5003).collect()
    assert len(placed) == 142 and len({(r.doc_id, r.shard) for r in placed}) == 71
    assert all(names[table[r.slot]] == r.shard for r in placed)
    held = shard_table.write_shards(rows, "doc_id", names, 5003)
    assert sorted(map(str, held.collect())) == sorted(map(str, placed))


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(900).selectExpr("CAST(NULL AS LONG) AS doc_id", "id AS n")
    counts = shard_table.place(rows, "doc_id", ["a", "b", "c"], 5003).groupBy("shard").count().collect()
    assert len(counts) == 3 and min(r["count"] for r in counts) > 200
