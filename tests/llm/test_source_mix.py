"""Targets against step-by-step sharing, budgets against their bounds."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palimpsest.llm import source_mix as sm
from tests.conftest import data_dir


def shared(sizes, weights, most):
    """Share by weight, cut at the limits, share the excess again."""
    total, target, open_ = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_ and left > 1e-9:
        unit = left / sum(weights[i] for i in open_)
        left = 0.0
        for i in list(open_):
            target[i] += unit * weights[i]
            if target[i] >= most * sizes[i]:
                left += target[i] - most * sizes[i]
                target[i] = float(most * sizes[i])
                open_.remove(i)
    return target


@pytest.mark.parametrize("sizes", [[5, 100, 7, 3000, 1], [1, 1, 1, 10_000], [10], [0, 4]])
def test_targets(spark, sizes):
    names = [*"zBaé"[:len(sizes) - 1], None] if len(sizes) < 6 else None
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    order = sorted(range(len(sizes)), key=lambda i: (names[i] is None, names[i] or ""))
    want = shared([sizes[i] for i in order], [k % 3 + 1 for k in range(len(sizes))], 3)
    got = {r.source: r.target for r in sm.targets(rows).collect()}
    assert [got[names[i]] for i in order] == pytest.approx(want)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 400), st.integers(1, 9), min_size=1, max_size=30), st.floats(0, 1), st.integers(1, 500))
def test_budget(lengths, part, table):
    sizes, counts = (np.array(x) for x in zip(*lengths.items()))
    budget = int((sizes * counts).sum() * part)
    take = sm.fit_budget(sizes, counts, budget, table=table)
    assert (take >= 0).all() and (take <= counts).all()
    assert budget - sizes.max() < (sizes * take).sum() <= budget


def check_mix(docs, tolerance):
    first = sm.mix(docs, group=20).collect()
    assert len(first) == docs.count()
    again = sm.mix(docs.repartition(7), group=20).collect()
    key = lambda rows: sorted((str(r.doc_id), r.size, r.copies) for r in rows)
    assert key(first) == key(again)
    for source in {r.source for r in first}:
        rows = [r for r in first if r.source == source]
        assert sum(r.size for r in rows) == rows[0].source_size
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= tolerance
        assert all(0 <= r.copies <= 3 for r in rows)


def test_mix_meets_targets(spark):
    check_mix(spark.read.parquet(data_dir("odd") + "/documents.parquet"), 30)


def test_hot_length_and_odd_rows(spark):
    rows = [(i, "a b c", "s", 1) for i in range(1000)] + [(i, "x " * (i % 50), "t", 2) for i in range(100)]
    rows += [(1, None, None, 3), (None, "one two", None, 4), (None, "one two", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    check_mix(docs, 50)
    assert sm.mix(docs.limit(0)).count() == 0
    taken = sum(r.size * r.copies for r in sm.mix(docs).collect())
    assert sum(len(r.text.split()) for r in sm.mixed_documents(docs).collect() if r.text) == taken
