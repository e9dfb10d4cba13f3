"""Fingerprints against a plain count, tries against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from palimpsest.llm import simhash_dedup as sd


def slow_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [
    None, "", " \n\t", "one", "One two  three", "a b c d", "a b c d e", "É é A b c d e f",
    "x y " * 700, " ".join(map(str, range(1000)))])
def test_fingerprint(text):
    assert sd.fingerprint(text) == slow_fingerprint(text)


def slow_components(marks, bits):
    root = list(range(len(marks)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(marks):
        for j in range(i):
            if bin(a ^ marks[j]).count("1") <= bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(marks))]


def clustered_marks(rng, centres=60, near=6, lone=300):
    out = set()
    for _ in range(centres):
        mark = int(rng.integers(0, 2**64, dtype=np.uint64))
        for _ in range(near):
            for b in rng.choice(64, rng.integers(0, 6), replace=False):
                mark ^= 1 << int(b)
            out.add(mark)
    out |= {int(x) for x in rng.integers(0, 2**64, lone, dtype=np.uint64)}
    dense = int(rng.integers(0, 2**64, dtype=np.uint64))
    out |= {dense ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12)}
    return sorted(out | {0, 1, 2**64 - 1})


@pytest.mark.parametrize("bits,group", [(4, 10), (4, 10_000), (3, 20), (1, 20), (0, 20), (7, 30)])
def test_links_equal_all_pairs(spark, bits, group):
    marks = clustered_marks(np.random.default_rng(bits))
    signed = [(m - (m >> 63 << 64),) for m in marks]
    found = sd.links(spark.createDataFrame(signed, "fingerprint long"), bits, group).collect()
    at = {m[0]: i for i, m in enumerate(signed)}
    root = np.arange(len(marks))
    if found:
        root = sd._merge(root, np.array([at[r.src] for r in found]), np.array([at[r.dst] for r in found]))
    assert root.tolist() == slow_components(marks, bits)
    assert all(bin((r.src ^ r.dst) & sd._FULL).count("1") <= 64 for r in found)


def test_components_and_kept_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (9, text.upper(), "c"),
            (7, "other words in this one are here", "d"), (8, None, "e"), (6, "", "f"), (None, text, "g"),
            (None, "no id and no copy anywhere at all", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {(r.doc_id, r.component_id) for r in sd.components(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 6), (6, 6), (None, 3), (None, None)}
    kept = sorted(r.fingerprint for r in sd.drop_near_duplicates(docs).collect())
    assert kept == ["b", "d", "f", "h"]
    assert sd.components(docs.limit(0)).count() == 0
    assert sd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_unique_text_stays_where_ids_repeat(spark):
    """Made-up rows: id 5 has a copy of row 3, a unique text twice, and another one."""
    text = lambda k: " ".join(f"{k}{i}" for i in range(80))
    rows = [(3, text("a"), 1), (5, text("a"), 2), (5, text("b"), 3), (5, text("b"), 4), (5, text("c"), 5), (6, text("d"), 6)]
    kept = sd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, text("a")), (5, text("b")), (5, text("c")), (6, text("d"))]
