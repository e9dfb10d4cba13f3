"""URL filter: rules first, then trust and distrust spread over host links.

A rule such as ``example.org/es/`` fits its host and all subdomains where the
url's path starts with the rule's path; the longest fitting rule decides.
Pages without a rule are decided by their host.  Hosts with allowed pages are
trusted seeds, hosts with blocked pages are blocked seeds.  A personalised
PageRank carries trust along the links, and another carries distrust against
them (a host that links to blocked hosts is suspect).  Hosts are linked where
a page of one links to the other, and a subdomain is linked with the
hosts above it in both directions.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.storage import stored
from palimpsest.operators.sizing import broadcast_if_small, checkpointed

LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url or one without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return (_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _suffixes(host: Column) -> Column:
    """The host and every host above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst): links between hosts that have pages, without repeats."""
    hosts = pages.select("host").where("host <> ''").distinct()
    linked = (pages.select(F.col("host").alias("src"), F.explode("targets").alias("dst"))
              .where("src <> '' and src <> dst").distinct()
              .join(hosts.withColumnRenamed("host", "dst"), "dst", "left_semi"))
    above = (hosts.select(F.col("host").alias("src"), F.explode(_suffixes(F.col("host"))).alias("dst"))
             .where("src <> dst").join(hosts.withColumnRenamed("host", "dst"), "dst", "left_semi"))
    return (linked.select("src", "dst").union(above.select("src", "dst"))
            .union(above.select("dst", "src"))).distinct()


def _shares(scores: DataFrame) -> DataFrame:
    """(host, kinds, share): kinds of score that the host has, and distrust's share of their sum."""
    distrust = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg(F.count("*").alias("kinds"), F.try_divide(distrust, F.sum("score")).alias("share"))


def spread_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.7,
                  tolerance: float = 1e-3) -> DataFrame:
    """(host, kind, score): personalised PageRank of each kind of seed.

    ``seeds`` has host, kind (``trust`` or ``distrust``) and weight, which
    sum to 1 for each kind.  After k steps at most damping^k of the total
    score is still missing.  Steps go on until that is within ``tolerance``, and
    in the last four no host gained a score of either kind and no host's
    share of distrust changed by more than ``tolerance``.
    """
    both = (links.select(F.lit("trust").alias("kind"), "src", "dst")
            .union(links.select(F.lit("distrust"), "dst", "src")))
    degree = both.groupBy("kind", "src").agg(F.count("*").alias("n"))
    edges = checkpointed(both.join(degree, ["kind", "src"])
                         .select("kind", F.col("src").alias("host"), "dst", (damping / F.col("n")).alias("share")))
    start = checkpointed(seeds.select("host", "kind", (F.col("weight") * (1 - damping)).alias("score")))
    scores = last = start
    for step in count(1):
        passed = (edges.join(scores, ["kind", "host"])
                  .select(F.col("dst").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score")))
        scores = passed.union(start).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = checkpointed(scores)
            if damping ** step <= tolerance:
                before = _shares(last).toDF("host", "kinds_before", "share_before")
                moved = _shares(scores).join(before, "host", "left").where(
                    ~F.col("kinds").eqNullSafe(F.col("kinds_before"))
                    | (F.abs(F.col("share") - F.col("share_before")) > tolerance))
                if moved.isEmpty():
                    return scores
            last = scores


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", html: str = "html",
               max_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page.

    ``rules`` are (verdict, ``host/path``).  A host without a rule is blocked
    where distrust is more than ``max_distrust`` of its score; a host
    that neither reaches is allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    targets = F.transform(F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(LINK)),
                          lambda h: _lower(F.regexp_replace(h, r"^.*@|:\d*$", "")))
    pages = stored(pages.select("page_id", host.alias("host"), path.alias("path"),
                                F.array_distinct(targets).alias("targets")), "pages")
    known = spark.createDataFrame(
        [(r, r[:r.index("/")], r[r.index("/"):], v, len(r)) for v, r in rules],
        "rule string, rule_host string, rule_path string, rule_verdict string, size int")
    hosts = pages.groupBy("host").agg(F.count("*").alias("pages"))
    fitting = (hosts.select("host", F.explode(_suffixes(F.col("host"))).alias("rule_host"))
               .join(F.broadcast(known), "rule_host").groupBy("host")
               .agg(F.collect_list(F.struct("size", "rule_verdict", "rule", "rule_path")).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"])))
    ruled = stored(pages.join(broadcast_if_small(fitting), "host", "left")
                   .select("page_id", "host", "path", best["rule"].alias("rule"),
                           best["rule_verdict"].alias("rule_verdict")), "ruled")

    seeds = (ruled.where("rule is not null")
             .groupBy("host", F.when(F.col("rule_verdict") == "allow", "trust").otherwise("distrust").alias("kind"))
             .agg(F.count("*").alias("weight")))
    total = F.broadcast(seeds.groupBy("kind").agg(F.sum("weight").alias("total")))
    seeds = seeds.join(total, "kind").select("host", "kind", (F.col("weight") / F.col("total")).alias("weight"))
    scores = (spread_scores(seeds, host_links(pages)).groupBy("host")
              .pivot("kind", ["trust", "distrust"]).agg(F.sum("score")).na.fill(0.0))
    suspect = F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    return (ruled.join(broadcast_if_small(scores), "host", "left").na.fill(0.0, ["trust", "distrust"])
            .select("page_id", "host", "path", "rule",
                    F.coalesce("rule_verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
                    F.round("trust", 9).alias("trust"), F.round("distrust", 9).alias("distrust")))
