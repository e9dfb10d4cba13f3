"""History jobs on a hand-built wiki full of edge cases, each compared with
its SQL statement over the same rows."""

from __future__ import annotations

import time

import pytest

from palimpsest.plans import approx, growth, history_stats
from tests.conftest import assert_same_rows, duck
from tests.wiki_builders import revision, write_history, write_links, write_user_groups

# Contributors, addresses, hashes and edit summaries are made up for the test.
X, Y, Z = ("Xavier", 11, None), ("Yvonne Ély", 12, None), ("007", 13, None)
IP4, IP6, IP6_LOWER = (None, None, "192.0.2.7"), (None, None, "2001:DB8:0:0:0:0:0:1"), (None, None, "2001:db8:0:0:0:0:0:2")
NOBODY = (None, None, None)


def _rev(r_id, who, ts, sha, parent="auto", size=100, comment=None):
    return (r_id, who, ts, sha, parent, size, comment)


def _page(pid, ns, title, specs):
    revs, prev = [], None
    for r_id, who, ts, sha, parent, size, comment in specs:
        p = prev if parent == "auto" else parent
        revs.append(revision(r_id, who, parent=p, ts=ts, comment=comment, size=size, sha1=sha))
        prev = r_id
    return (pid, ns, title, revs)


def _pages():
    day = "2024-05-01T"
    war = [  # hashes a b a a c a b - b: reverts by two people on one day
        _rev(101, X, day + "10:00:00Z", "a"), _rev(102, Y, day + "10:05:00Z", "b"),
        _rev(103, X, day + "10:10:00Z", "a", comment="Révocation des modifications"),
        _rev(104, Y, day + "10:15:00Z", "a"), _rev(105, Y, day + "10:20:00Z", "c"),
        _rev(106, X, day + "10:25:00Z", "a", comment="révocation"),
        _rev(107, Y, day + "10:30:00Z", "b"), _rev(108, Z, day + "10:35:00Z", None),
        _rev(109, Y, day + "10:40:00Z", "b", comment="REVOCATION"),
    ]
    chain = [  # parents: first null, a sentinel, a wrong parent; sizes with sentinels
        _rev(201, X, "2024-05-01T23:30:00Z", "s1", parent=None, size=500),
        _rev(202, X, "2024-05-02T00:30:00Z", "s2", parent=-911, size=-911),
        _rev(203, X, "2024-05-02T01:30:01Z", "s3", parent=999, size=800),
        _rev(204, X, "2024-05-02T02:30:01Z", "s4", size=None),
        _rev(205, X, "2024-05-02T03:30:02Z", "s5", size=100),
        _rev(206, IP4, "2024-05-02T03:30:02Z", "s6", size=-40),
    ]
    people = [
        _rev(301, IP6, "2024-06-01T00:00:00Z", "p1"), _rev(302, IP6_LOWER, "2024-06-01T00:00:00Z", "p2"),
        _rev(303, NOBODY, "2024-06-15T12:00:00Z", "p3"), _rev(304, NOBODY, "not a time", "p4"),
        _rev(305, IP4, "2024-07-01T00:00:00Z", "p5"), _rev(306, Z, "2025-07-01T00:00:00Z", "p6"),
    ]
    return [
        _page(1, 0, "Guerre d'édition", war),
        _page(1, 0, "Guerre d'édition", war),          # an exact copy of the row
        _page(2, 0, "Chaîne", chain),
        _page(3, 1, "Discussion:Chaîne", people),
        _page(4, 0, "Vide", []),
        _page(5, 1, "Discussion:Guerre d'édition", [_rev(501, X, "2024-05-01T11:00:00Z", "t1")]),
    ]


@pytest.fixture(scope="module")
def wiki(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("edgecases"))
    write_history(spark, base, _pages())
    write_links(spark, base, [(1, 0, "Chaîne".encode().decode("latin-1"), 0)])
    write_user_groups(spark, base, [(11, "bot", None), (11, "bot", None), (12, "sysop", None)])
    return base


NAMES = ["contributor_totals", "page_edit_stats", "edits_per_month", "namespace_summary",
         "page_creators", "revert_detection", "edit_war_detection", "bot_edit_share",
         "top_pages_by_revisions", "ip_range_activity", "contributor_top_pages",
         "latest_revision_per_page", "parent_chain_check", "edit_sessions",
         "monthly_contributor_rank", "contributor_namespace_profile", "co_editor_pairs",
         "talk_article_activity", "comment_search", "contributor_retention",
         "largest_edits", "revision_gaps", "active_editors_per_month"]


@pytest.mark.parametrize("name", NAMES)
def test_edge_cases_match_sql(spark, wiki, name):
    job = getattr(history_stats, name)
    assert_same_rows(job(spark, wiki), duck(wiki), getattr(history_stats, name.upper() + "_SQL"))


def test_content_growth_edge_cases(spark, wiki):
    assert_same_rows(growth.content_growth(spark, wiki), duck(wiki), growth.CONTENT_GROWTH_SQL)
    rows = {(r.month, r.p_namespace): (r.pages, r.total_bytes)
            for r in growth.content_growth(spark, wiki).collect()}
    # Namespace 0 at the end of May 2024: the war page (100 bytes), the chain
    # page (sizes 500, -911, 800, null, 100 -> 100) and the empty page (none).
    assert rows[("2024-05", 0)] == (2, 200)


def test_expected_reverts_and_war(spark, wiki):
    reverts = {(r.r_id, r.reverted_to, r.undone) for r in history_stats.revert_detection(spark, wiki).collect()}
    assert reverts == {(103, 101, 1), (106, 104, 1), (107, 102, 4), (109, 107, 1)}
    wars = [tuple(r) for r in history_stats.edit_war_detection(spark, wiki).collect()]
    assert wars == [(1, "2024-05-01", 4, 2)]


def test_session_boundaries(spark, wiki):
    sessions = {(r.user_id, r.session_no): r.revisions
                for r in history_stats.edit_sessions(spark, wiki).collect() if r.user_id == 11}
    # X: the war (10:00-10:25), the talk page at 11:00 (35 min later: same
    # session), then 23:30, 00:30 (exactly one hour), 01:30:01 (over an hour),
    # 02:30:01 (exactly), 03:30:02 (over).
    assert sessions == {(11, 1): 4, (11, 2): 2, (11, 3): 2, (11, 4): 1}


def test_heavy_contributors_on_edge_cases(spark, wiki):
    shares = {(r.name, r.id, r.ip): r.share for r in approx.approx_heavy_contributors(spark, wiki).collect()}
    # Xavier: 3 revisions in the war (its copy counts once), 5 in the chain, 1 on the talk page.
    assert shares[("Xavier", 11, None)] == pytest.approx(9 / 22)


def test_gaps_of_a_very_long_history(spark, scratch_dir):
    """The work must not grow with the square of a page's revisions (made-up page, one revision a second)."""
    revs = [revision(i, X, ts=f"2024-05-01T{i // 3600:02}:{i // 60 % 60:02}:{i % 60:02}Z") for i in range(40_000)]
    write_history(spark, scratch_dir, [(1, 0, "Long", revs)])
    start = time.monotonic()
    assert [tuple(r) for r in history_stats.revision_gaps(spark, scratch_dir).collect()] == [(1, 39_999, 1.0, 1)]
    assert time.monotonic() - start < 30


def test_pairs_with_an_account_that_edits_everything(spark, scratch_dir):
    """Made-up pages: account 1 edits all, and each other account five of them."""
    people = [(f"U{n}", n, None) for n in range(1, 9)]
    pages = [(p, 0, f"P{p}", [revision(100 * p, people[0]), revision(100 * p + 1, people[1 + p // 5])]) for p in range(35)]
    write_history(spark, scratch_dir, pages)
    assert sorted(tuple(r) for r in history_stats.co_editor_pairs(spark, scratch_dir).collect()) == [
        (1, n, 5) for n in range(2, 9)]
