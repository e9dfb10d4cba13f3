"""Related pages, redirect suggestions and surviving contributions against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from palimpsest.functions.text import normalize_text
from palimpsest.operators.links import distinct_pages, resolve, resolved_edges
from palimpsest.plans import suggestions, surviving
from palimpsest.sources import tables
from tests.conftest import data_dir
from tests.wiki_builders import write_history, write_links

DUMP = ("qywiki", "20260201")


def inputs(spark, size):
    return tables.history(spark, data_dir(size), *DUMP), tables.links(spark, data_dir(size), *DUMP)


@pytest.mark.parametrize("size,block", [("sf0.001", 3), ("odd", 512)])
def test_related_pages(spark, monkeypatch, size, block):
    monkeypatch.setattr(suggestions, "BLOCK", block)
    _, edges = resolved_edges(*inputs(spark, size))
    linking, targets = defaultdict(set), defaultdict(set)
    for r in edges.collect():
        linking[r.dst].add(r.src)
        targets[r.src].add(r.dst)
    shared = Counter(pair for found in targets.values() for pair in combinations(sorted(found), 2))
    related = defaultdict(list)
    for (a, b), n in shared.items():
        if n >= 2:
            for x, y in ((a, b), (b, a)):
                related[x].append((-n / len(linking[a] | linking[b]), y, n))
    want = {(a, i + 1, b, n, -s) for a, found in related.items() for i, (s, b, n) in enumerate(sorted(found)[:10])}
    assert {tuple(r) for r in suggestions.related_pages(spark, data_dir(size)).collect()} == want


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_shared_items(spark, at_least):
    """Every owner has item 0; owners also have the divisors of their number."""
    items = {owner: {0} | {i for i in range(2, 8) if owner % i == 0} for owner in range(100, 160)}
    members = spark.createDataFrame([(i, o) for o, found in items.items() for i in found], "item long, owner long")
    want = {(a, b, len(items[a] & items[b])) for a, b in combinations(items, 2) if len(items[a] & items[b]) >= at_least}
    assert {tuple(r) for r in suggestions.shared_items(members, at_least).collect()} == want


def test_owners_do_not_meet_at_an_item_that_all_have(spark):
    members = spark.createDataFrame([(0, o) for o in range(50)] + [(o + 1, o) for o in range(50)] + [(1, 7)], "item long, owner long")
    assert suggestions.with_last_item(members, 2).where("item = 0").isEmpty()
    assert [tuple(r) for r in suggestions.shared_items(members, 2).collect()] == [(0, 7, 2)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_redirect_suggestions(spark, size):
    history, links = inputs(spark, size)
    pages = [tuple(r) for r in distinct_pages(history).collect()]
    ids, red = {p for p, _, _ in pages}, defaultdict(set)
    for r in resolve(links, distinct_pages(history)).where("target_id IS NULL").collect():
        if r.pl_from in ids:
            red[r.pl_namespace, r.title].add(r.pl_from)
    keys = [(ns, normalize_text(title.partition(":")[2] if ns and ":" in title else title), p, title) for p, ns, title in pages]
    want = set()
    for (ns, title), linking in red.items():
        norm = normalize_text(title)
        near = [(distance(norm, key), p, name) for n, key, p, name in keys if n == ns and abs(len(key) - len(norm)) < 3]
        if near and min(near)[0] <= 2:
            d, p, name = min(near)
            want.add((ns, title, len(linking), p, name, d))
    assert {tuple(r) for r in suggestions.redirect_suggestions(spark, data_dir(size)).collect()} == want


def test_red_links_to_nearly_the_same_title(spark, scratch_dir):
    """A made-up wiki: links miss pages by case, accents, a letter, or too much."""
    write_history(spark, scratch_dir, [(1, 0, "Café Müller", []), (2, 0, "Cafe Muller!", []), (3, 1, "Discussion:Jazz", []),
                                       (4, 0, "Gare du Nord", []), (5, 0, "Ab", [])])
    write_links(spark, scratch_dir, [(1, 0, "CAFE_MULLER", 0), (2, 0, "CAFE_MULLER", 0), (9, 0, "CAFE_MULLER", 0),
                                     (1, 1, "Jaz", 0), (1, 0, "Jazz", 0), (3, 0, "Gare_de_Nrd", 0), (3, 0, "Gares_de_Nrd", 0),
                                     (4, 0, "A", 0), (9, 0, "Ac", 0)])
    got = {r.title: tuple(r)[2:] for r in suggestions.redirect_suggestions(spark, scratch_dir).collect()}
    assert got == {"CAFE MULLER": (2, 1, "Café Müller", 0), "Jaz": (1, 3, "Discussion:Jazz", 1),
                   "Gare de Nrd": (1, 4, "Gare du Nord", 2), "A": (1, 5, "Ab", 1)}


def test_near_titles_share_a_remainder():
    words = ["", "a", "ab", "ba", "abc", "xyz", "abcd", "badc", "aabb"]
    rest = {w: suggestions.remainders(w, 2) for w in words}
    assert all(rest[a] & rest[b] for a in words for b in words if distance(a, b) <= 2)


def test_missing_characters_give_the_distance(spark):
    words = ["", "a", "ab", "ba", "abc", "xyz", "abcd", "badc", "aabb", "aaab", "abxy", "cafe"]
    titles = spark.createDataFrame([(w, w) for w in words], "word string, text string")
    rest = suggestions.shortened(titles, "text", 2).toDF("word", "text", "cuts")
    assert {(r.word, r.text) for r in rest.collect()} == {(w, x) for w in words for x in suggestions.remainders(w, 2)}
    met = rest.join(rest.toDF("other", "text", "others"), "text").withColumn("d", suggestions.distance_at("cuts", "others", 2))
    got = {(r.word, r.other): r.d for r in met.groupBy("word", "other").agg({"d": "min"}).toDF("word", "other", "d").collect()}
    near = {(a, b): distance(a, b) for a in words for b in words if distance(a, b) <= 2}
    assert {pair: d for pair, d in got.items() if d <= 2} == near


def test_nested_reverts():
    """Made-up histories: letters are texts, ? an unknown one."""
    def stands(texts):
        return "".join(t for t, s in zip(texts, surviving.survivors([None if t == "?" else t for t in texts])) if s)

    assert stands("") == ""
    assert stands("abc") == "abc"
    assert stands("aba") == "a"
    assert stands("aab") == "aab"
    assert stands("abcbad") == "ad"
    assert stands("a?a") == "a"
    assert stands("abcacx") == "abcx"
    assert surviving.changes([None, 5, -911, 3]) == [0, 5, 0, -2]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_surviving_contributions(spark, size):
    history, _ = inputs(spark, size)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for page in {r.p_id: r.p_revisions for r in history.select("p_id", "p_revisions").collect()}.values():
        page = sorted(page, key=lambda r: r.r_id)
        i, stands = len(page) - 1, set()
        while i >= 0:
            text, earlier = page[i].r_sha1, None
            if text and i and page[i - 1].r_sha1 != text:
                earlier = max((j for j in range(i - 1) if page[j].r_sha1 == text), default=None)
            if earlier is None:
                stands.add(i)
            i = i - 1 if earlier is None else earlier
        sizes = [0]
        for r in page:
            sizes.append(sizes[-1] if r.r_text.r_text_bytes in (None, -911) else r.r_text.r_text_bytes)
        for i, (r, (before, after)) in enumerate(zip(page, pairwise(sizes))):
            row = want[tuple(r.r_contributor)]
            row[0] += 1
            if i in stands:
                row[1] += 1
                row[2] += max(after - before, 0)
                row[3] += max(before - after, 0)
    got = {tuple(r)[:3]: list(r)[3:] for r in surviving.surviving_contributions(spark, data_dir(size)).collect()}
    assert got == want
