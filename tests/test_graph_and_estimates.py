"""Graph jobs against brute-force Python versions, and estimates against
their stated error bounds."""

from __future__ import annotations

import math
import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from palimpsest.operators.graph import modular_clusters
from palimpsest.operators.links import resolved_edges
from palimpsest.plans import approx, classifier, graph_jobs
from palimpsest.sources import tables
from tests.conftest import data_dir

BASE = "sf0.001"


@pytest.fixture(scope="module")
def graph(spark):
    base = data_dir(BASE)
    history = tables.history(spark, base, "qywiki", "20260201")
    links = tables.links(spark, base, "qywiki", "20260201")
    nodes, edges = resolved_edges(history, links)
    ids = sorted(r.p_id for r in nodes.collect())
    pairs = [(r.src, r.dst) for r in edges.collect()]
    return ids, pairs


def test_components_match_union_find(spark, graph):
    ids, pairs = graph
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.p_id: (r.component, r.size) for r in graph_jobs.link_components(spark, data_dir(BASE)).collect()}
    assert got == want


def _bfs(start, adjacency, limit=None):
    dist = {s: 0 for s in start}
    queue = deque(start)
    while queue:
        u = queue.popleft()
        if limit is not None and dist[u] == limit:
            continue
        for v in adjacency[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


@pytest.mark.parametrize("start", [1, 5, 123456789])
def test_link_distance_matches_bfs(spark, graph, start):
    ids, pairs = graph
    adjacency = defaultdict(list)
    for a, b in pairs:
        adjacency[a].append(b)
    want = _bfs([start], adjacency) if start in set(ids) else {}
    got = {r.p_id: r.distance for r in graph_jobs.link_distance(spark, data_dir(BASE), start).collect()}
    assert got == want


def test_pagerank_within_relative_tolerance(spark, graph):
    ids, pairs = graph
    index = {p: i for i, p in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in pairs:
        out[index[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in pairs:
            nxt[index[b]] += 0.85 * r[index[a]] / out[index[a]]
        done = np.abs(nxt - r).max() < 1e-16
        r = nxt
        if done:
            break
    got = {row.p_id: row.rank for row in graph_jobs.pagerank(spark, data_dir(BASE)).collect()}
    assert set(got) == set(ids)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[p] - r[index[p]]) / r[index[p]] for p in ids) < 1e-4


def test_clusters_cover_every_page_once(spark, graph):
    ids, _ = graph
    for df, col in [(graph_jobs.topic_communities(spark, data_dir(BASE)), "community"),
                    (graph_jobs.page_topic_clusters(spark, data_dir(BASE)), "cluster")]:
        rows = df.collect()
        assert sorted(r.p_id for r in rows) == ids
        sizes = defaultdict(int)
        for r in rows:
            sizes[r[col]] += 1
        assert all(r["size"] == sizes[r[col]] and r[col] <= r.p_id for r in rows)


def test_planted_groups_are_found(spark):
    """Made-up graph: five groups, a hub that everybody links to, and some links across."""
    pick = random.Random(3)
    edges = [(g * 100 + a, g * 100 + b) for g in range(5) for a in range(30) for b in range(a) if pick.random() < 0.3]
    edges += [(pick.randrange(5) * 100 + pick.randrange(30), pick.randrange(5) * 100 + pick.randrange(30)) for _ in range(60)]
    edges += [(g * 100 + a, 999) for g in range(5) for a in range(30)]
    found = modular_clusters(spark.createDataFrame([(a, b, 1.0) for a, b in edges if a != b], "src long, dst long, w double"))
    groups = defaultdict(set)
    for node, cluster in found.collect():
        groups[cluster].add(node)
    assert len(groups) == 5
    assert sorted(max(range(5), key=[n // 100 for n in g].count) for g in groups.values()) == list(range(5))
    assert all(max([n // 100 for n in g].count(i) for i in range(5)) >= 28 for g in groups.values())


@pytest.mark.parametrize("job", [graph_jobs.topic_communities, graph_jobs.page_topic_clusters])
def test_no_cluster_swallows_the_wiki(spark, job):
    sizes = [r.size for r in job(spark, data_dir("sf0.01")).collect()]
    assert max(sizes) < len(sizes) / 2 and sum(1 / s for s in sizes) > 4


def test_pagerank_refuses_a_damping_that_never_settles(spark):
    with pytest.raises(ValueError):
        graph_jobs.pagerank(spark, data_dir(BASE), damping=1.0)


def _revision_rows(spark, base):
    history = tables.history(spark, base, "qywiki", "20260201")
    rows = (history.dropDuplicates(["p_id"]).select("p_id", "p_namespace", "p_revisions").collect())
    return rows


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, tables_name):
    base = data_dir(tables_name)
    rows = _revision_rows(spark, base)
    people, counts, total = defaultdict(set), defaultdict(int), 0
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.p_namespace].append(len(r.p_revisions))
        for rev in r.p_revisions:
            c = rev.r_contributor
            key = (c.r_username, c.r_contributor_id, c.r_contributor_ip) if c else (None, None, None)
            people[r.p_namespace].add(key)
            counts[key] += 1
            total += 1
    for r in approx.approx_distinct_contributors(spark, base).collect():
        exact = len(people[r.p_namespace])
        assert abs(r.contributors - exact) <= 0.05 * exact
    for r in approx.approx_revision_quantiles(spark, base).collect():
        x = sorted(sizes[r.p_namespace])
        n = len(x)
        assert r.pages == n and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, val in enumerate(x) if val == v]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1e-9
    heavy = {(r.name, r.id, r.ip): r.share for r in approx.approx_heavy_contributors(spark, base).collect()}
    for key, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert key in heavy
        if share < 0.005:
            assert key not in heavy
        if key in heavy:
            assert abs(heavy[key] - share) <= 0.001


def test_sample_is_reproducible_and_sized(spark):
    base = data_dir("sf0.01")
    first = sorted(r.p_id for r in approx.sample_pages(spark, base).collect())
    again = sorted(r.p_id for r in approx.sample_pages(spark, base).repartition(7).collect())
    assert first == again and len(first) == len(set(first))
    pages = tables.history(spark, base, "qywiki", "20260201").select("p_id", "p_namespace").distinct()
    by_ns = defaultdict(int)
    for r in pages.collect():
        by_ns[r.p_namespace] += 1
    kept = defaultdict(int)
    for r in approx.sample_pages(spark, base).collect():
        kept[r.p_namespace] += 1
    for ns, n in by_ns.items():
        assert abs(kept[ns] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_bot_classifier_separates_held_out_accounts(spark, scratch_dir):
    scores = classifier.bot_account_classifier(spark, data_dir("sf0.01"), lake_dir=scratch_dir).collect()
    assert all(r.user_id % 5 == 0 and 0.0 <= r.score <= 1.0 for r in scores)
    pos = [r.score for r in scores if r.label == 1]
    neg = [r.score for r in scores if r.label == 0]
    assert pos and neg
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.85


def test_bot_classifier_in_a_session_that_observed_metrics(spark, scratch_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scores = classifier.bot_account_classifier(spark, data_dir("sf0.01"), lake_dir=scratch_dir).collect()
    assert scores and all(0 <= r.score <= 1 for r in scores)
