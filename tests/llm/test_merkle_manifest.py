"""Merkle manifests against trees built level by level; the rows are made up."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from palimpsest.llm.merkle_manifest import folded, leaf_digest, manifest


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """Top node and the siblings of each leaf, level by level."""
    siblings, held = ["" for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    siblings[leaf] += "".join(digests[j] for j in run if j != i)
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        digests = [digest(digests[i] for i in run) for run in runs]
    return digests[0], siblings


def expected(rows):
    """{(doc_id, source, leaf, subroot, root, proof_sha256)} of (doc_id, source, leaf) rows."""
    key = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])
    groups = [list(g) for _, g in groupby(sorted(rows, key=key), key=lambda r: r[1])]
    tops = [tree([r[2] for r in g]) for g in groups]
    root, above = tree([top for top, _ in tops])
    return sorted(((*r, top, root, digest([own + up])) for g, (top, siblings), up in zip(groups, tops, above)
                   for r, own in zip(g, siblings)), key=str)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_digests_and_proofs(spark, levels):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "Z": 300, "é": 4100, **{f"s{i}": 1 for i in range(12)}}
    rows = [(i, source, digest([f"{source}{i}"])) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", digest("x")), *rows[3:6], (0, "a", digest("other"))]
    df = spark.createDataFrame(rows, "doc_id int, source string, leaf string").repartition(5)
    found = manifest(df, levels=levels, paths=True)
    assert sorted(map(tuple, found.drop("folded_root", "proof").collect()), key=str) == expected(rows)
    assert found.where("folded_root != root").isEmpty()
    assert found.where(folded("leaf", "proof") != F.col("root")).isEmpty()


def test_changed_copy_does_not_fold_to_the_root(spark):
    df = spark.range(40).selectExpr("id AS doc_id", "'s' AS source", "sha2(string(id), 256) AS leaf",
                                    "sha2(string(if(id = 7, 8, id)), 256) AS copy", "1 AS tree", "2 AS place")
    found = manifest(df, claimed="copy").where("folded_root != root").collect()
    assert [r.doc_id for r in found] == [7]


def test_lone_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id int, source string, leaf string")
    (row,) = manifest(one).collect()
    assert (row.subroot, row.root, row.folded_root, row.proof_sha256) == ("ab", "ab", "ab", digest(""))
    assert manifest(one.limit(0)).collect() == []


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("-", "ab"), ("é", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(leaf_digest("x", "y")).collect()]
    field = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert got == [digest(map(field, row)) for row in rows]
