"""Topic rankings on a ten-page wiki built so that each rule of the
literal and resolved readings changes the answer."""

from __future__ import annotations

import pytest

from palimpsest.plans import topic
from tests.wiki_builders import revision, write_history, write_links, write_user_groups

# Pages, titles, contributors and addresses below are made up for the test.
ANA, BOB, CLEO, DAN, EVE = ("Ana", 1, None), ("Bob", 2, None), ("Cléo", 3, None), ("Dan", 4, None), ("Eve", 5, None)
IP, NONE = (None, None, "192.0.2.1"), (None, None, None)


def _pages():
    by_page = {
        1: (0, "Jazz manouche", [ANA, ANA, BOB]),
        2: (1, "Discussion:Jazz manouche", [BOB]),
        3: (0, "Guitare", [CLEO, CLEO, IP]),
        4: (0, "Django Reinhardt", [DAN, DAN, DAN, DAN]),
        5: (0, "Mélodie", [ANA]),
        6: (0, "Accueil", [NONE, IP]),
        7: (0, "Swing", [BOB, EVE]),
        8: (0, "L'Archet", [EVE]),
        9: (0, "Vide", []),
        10: (4, "Wikipédia:Accueil", [EVE]),
    }
    pages, rid = [], 100
    for pid, (ns, title, who) in by_page.items():
        revs = []
        for w in who:
            rid += 1
            revs.append(revision(rid, w))
        pages.append((pid, ns, title, revs))
    return pages


LINKS = [
    (1, 0, "Guitare", 0), (2, 0, "Guitare", 1), (1, 0, "Django_Reinhardt", 0),
    (1, 0, "MÃ©lodie", 0), (1, 4, "Accueil", 0), (1, 0, "L\\'Archet", 0),
    (1, 0, "Absente", 0), (1, 0, "Vide", 0), (7, 0, "Jazz_manouche", 0),
    (7, 1, "Jazz_manouche", 0), (2, 0, "Jazz_manouche", 1), (99, 0, "Jazz_manouche", 0),
    (3, 0, "Jazz_modal", 0),
]


@pytest.fixture(scope="module")
def wiki(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tenpages"))
    write_history(spark, base, _pages())
    write_links(spark, base, LINKS)
    write_user_groups(spark, base, [(5, "bot", None), (2, "bot", __import__("datetime").datetime(2020, 1, 1))])
    return base


def _ranking(df):
    return [(r["name"] or r["ip"] or "none", r["count"]) for r in df.collect()]


def test_literal_weights_jazz_manouche(spark, wiki):
    got = {r.p_id: r.weight for r in topic.topic_neighbourhood(spark, wiki, "jazz manouche").collect()}
    assert got == {1: 1, 2: 1, 3: 2, 6: 1, 9: 1}


def test_literal_ranking_jazz_manouche(spark, wiki):
    got = _ranking(topic.top_contributors(spark, wiki, "jazz manouche"))
    assert got == [("Cléo", 4), ("192.0.2.1", 3), ("Ana", 2), ("Bob", 2), ("none", 1)]


def test_literal_weights_and_ranking_jazz(spark, wiki):
    got = {r.p_id: r.weight for r in topic.topic_neighbourhood(spark, wiki, "jazz").collect()}
    assert got == {1: 1, 2: 2, 3: 3, 6: 1, 7: 2, 9: 1}
    assert _ranking(topic.top_contributors(spark, wiki, "jazz")) == [
        ("Cléo", 6), ("Bob", 5), ("192.0.2.1", 4), ("Ana", 2), ("Eve", 2), ("none", 1)]


def test_keyword_case_and_wildcards(spark, wiki):
    upper = _ranking(topic.top_contributors(spark, wiki, "JAZZ MANOUCHE"))
    assert upper == _ranking(topic.top_contributors(spark, wiki, "jazz manouche"))
    # '_' matches any one character and '%' any run, as in SQL LIKE, so these
    # patterns also match the stored link titles 'Jazz_manouche'.
    for pattern in ["jazz_manouche", "j%uche"]:
        got = {r.p_id: r.weight for r in topic.topic_neighbourhood(spark, wiki, pattern).collect()}
        assert got == {1: 1, 2: 2, 3: 2, 6: 1, 7: 2, 9: 1}


@pytest.mark.parametrize("keyword", ["jazz", "jazz manouche"])
def test_resolved_ranking(spark, wiki, keyword):
    got = _ranking(topic.top_contributors_resolved(spark, wiki, keyword))
    assert got == [("Dan", 4), ("Ana", 3), ("Bob", 3), ("Eve", 3), ("Cléo", 2), ("192.0.2.1", 1)]


def test_resolved_sets(spark, wiki):
    rows = {r.p_id: (r.is_seed, r.is_outgoing, r.is_incoming)
            for r in topic.topic_neighbourhood_resolved(spark, wiki, "jazz manouche").collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 7, 8, 9, 10}
    assert rows[1] == (True, True, False)
    assert rows[2] == (True, False, True)
    assert rows[7] == (False, False, True)
    assert rows[10] == (False, True, False)


def test_no_match_gives_no_rows(spark, wiki):
    assert topic.top_contributors(spark, wiki, "zzz").count() == 0
    assert topic.topic_neighbourhood(spark, wiki, "zzz").count() == 0
    assert topic.top_contributors_resolved(spark, wiki, "zzz").count() == 0


def test_multi_keyword_equals_single_runs(spark, wiki):
    multi = topic.multi_keyword_rankings(spark, wiki, ["jazz", "jazz manouche", "jazz"])
    for kw in ["jazz", "jazz manouche"]:
        rows = [r for r in multi.collect() if r.keyword == kw]
        rows.sort(key=lambda r: r["rank"])
        single = topic.top_contributors(spark, wiki, kw).collect()
        assert [(r["name"], r["id"], r["ip"], r["count"]) for r in rows] == [tuple(r) for r in single]


def test_without_bots_drops_active_bot_only(spark, wiki):
    got = _ranking(topic.top_contributors_without_bots(spark, wiki, "jazz"))
    # Eve holds the bot group without expiry; Bob's membership expired.
    assert ("Eve", 2) not in got and ("Bob", 5) in got
