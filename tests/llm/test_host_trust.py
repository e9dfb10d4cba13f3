"""Rules and hosts against plain Python, scores against a dense matrix."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest

from palimpsest.llm import host_trust as ht
from palimpsest.llm.queries import URL_RULES
from tests.conftest import data_dir


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return (host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
            re.match(r"[^?#]*", rest[len(host):])[0])


def rule_of(host, path):
    fits = [(len(r), v, r) for v, r in URL_RULES
            if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
    return max(fits)[1:] if fits else (None, None)


ODD = [None, "", "no scheme", "http://", "HTTP://EXAMPLE.org/es/x", "http://a.example.org/es", "http://a.example.org?/es/",
       "ftp://xorg/", "http://org/", "http://É.COM/fr/a?b#c", "a://b://c.com/de/", "http://x.com#/fr/", "http://.com/fr/",
       "http://a.example.org/en/12/3", "http://a.com/\nfr/", "http://a\n.org/x\ny?z"]


def test_rules(spark):
    urls = ODD + [r.url for r in spark.read.parquet(data_dir("odd") + "/pages.parquet").collect()]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in ht.judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = parts(url)
        verdict, rule = rule_of(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict in ("allow", "block") and verdict in (None, got[i].verdict)
    assert ht.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_links_carry_trust_and_distrust(spark):
    """Made-up sites: far.net is linked from an allowed site, bad.net links to a blocked one."""
    link = lambda *hosts: "".join(f'<a class=x HREF="https://{h}/p">' for h in hosts)
    rows = [(1, "http://good.org/", link("far.net")), (2, "http://far.net/", link("farther.net")), (3, "http://farther.net/", None),
            (4, "http://evil.com/de/", ""), (5, "http://bad.net/", link("evil.com", "evil.com")), (6, "http://lone.net/", link("lone.net")),
            (7, "http://m.bad.net/", ""), (8, "http://worse.net/", link("bad.net", "nowhere.net"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: r.verdict for r in ht.judge_urls(pages, URL_RULES).collect()}
    assert {h for h, v in got.items() if v == "block"} == {"evil.com", "bad.net", "m.bad.net", "worse.net"}


def test_distrust_reaches_far_hosts(spark):
    """Made-up sites: each links to the one before, and the first to a blocked one."""
    rows = [(i, f"http://site{i}.net/", f'<a href="http://{f"site{i - 1}.net" if i else "evil.com"}/">') for i in range(30)]
    pages = spark.createDataFrame([*rows, (30, "http://evil.com/de/", "")], "page_id long, url string, html string")
    assert {r.verdict for r in ht.judge_urls(pages, URL_RULES).collect()} == {"block"}


def test_scores_equal_power_iteration(spark):
    rng = np.random.default_rng(2)
    edges = {(int(a), int(b)) for a, b in rng.integers(0, 12, (40, 2)) if a != b}
    links = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")
    seeds = spark.createDataFrame([("3", "trust", 1.0), ("5", "distrust", 0.5), ("6", "distrust", 0.5)],
                                  "host string, kind string, weight double")
    got = {(r.host, r.kind): r.score for r in ht.spread_scores(seeds, links).collect()}
    for kind, start in (("trust", {3: 1.0}), ("distrust", {5: 0.5, 6: 0.5})):
        m = np.zeros((12, 12))
        for a, b in edges:
            m[(b, a) if kind == "trust" else (a, b)] = 1
        m /= np.maximum(m.sum(0), 1)
        seed = np.array([start.get(i, 0.0) for i in range(12)])
        want = np.linalg.solve(np.eye(12) - 0.7 * m, 0.3 * seed)
        assert [got.get((str(i), kind), 0.0) for i in range(12)] == pytest.approx(want, abs=1e-3)
