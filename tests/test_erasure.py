"""Erased contributors against a plain version, and a second run that finds nothing."""

from __future__ import annotations

import pytest

from palimpsest import schemas
from palimpsest.plans.erasure import erase_contributors
from palimpsest.sources import tables
from tests.conftest import data_dir
from tests.wiki_builders import revision, write_history


def mentions(comment, words):
    for w in words:
        at = (comment or "").find(w)
        while at >= 0:
            around = comment[max(at - 1, 0):at] + comment[at + len(w):at + len(w) + 1]
            if not any(c.isalnum() for c in around):
                return True
            at = comment.find(w, at + 1)
    return False


def erased_again(spark, lake, again, **who):
    spark.read.schema(schemas.HISTORY_MASTER).parquet(lake + "/history_erased").write.parquet(again + "/page_history.parquet")
    return erase_contributors(spark, again, lake_dir=again + "/lake", **who)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_counts_and_second_run(spark, scratch_dir, size):
    rows = tables.read_table(spark, data_dir(size), tables.HISTORY).collect()
    mine = lambda r: r.r_contributor.r_contributor_id in (1, 8) or r.r_contributor.r_contributor_ip == "192.0.2.1"
    words = {r.r_contributor.r_username for p in rows for r in p.p_revisions if r.r_contributor.r_contributor_id in (1, 8)}
    words = {w for w in words if w} | {"192.0.2.1"}
    want = {(p.wiki, p.dump, p.p_id, sum(map(mine, p.p_revisions)), sum(mentions(r.r_comment, words) for r in p.p_revisions))
            for p in rows}
    found = erase_contributors(spark, data_dir(size), lake_dir=scratch_dir)
    assert {tuple(r) for r in found.collect()} == {w for w in want if w[3] + w[4]}
    assert spark.read.parquet(scratch_dir + "/history_erased").count() == len(rows)
    assert erased_again(spark, scratch_dir, scratch_dir + "/again").isEmpty()


def test_names_stand_alone_and_nothing_else_changes(spark, scratch_dir):
    """Made-up names with characters that patterns know."""
    comments = ["by A.B (x)* now", "by A.B (x)*s", "AxB (x)*", None, "from 10.0.0.1.", "10.0.0.12"]
    revisions = [revision(i, ("Eve", 2, None), comment=c) for i, c in enumerate(comments)]
    write_history(spark, scratch_dir, [(1, 0, "T", [*revisions, revision(9, ("A.B (x)*", 7, None)), revision(10, (None, None, "10.0.0.1"))])])
    who = {"user_ids": [7], "addresses": ["10.0.0.1"]}
    assert [tuple(r) for r in erase_contributors(spark, scratch_dir, lake_dir=scratch_dir, **who).collect()] == [("qywiki", "20260201", 1, 2, 2)]
    (page,) = spark.read.parquet(scratch_dir + "/history_erased").collect()
    assert [r.r_comment for r in page.p_revisions[:6]] == [None, comments[1], comments[2], None, None, comments[5]]
    assert [tuple(r.r_contributor) for r in page.p_revisions[5:]] == [("Eve", 2, None), (None,) * 3, (None,) * 3]
    assert erased_again(spark, scratch_dir, scratch_dir + "/again", **who).isEmpty()
