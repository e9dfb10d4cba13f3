"""Cheap estimates and samples over one wiki dump.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles the Greenwald-Khanna sketch behind ``percentile_approx``: both
aggregate partially on each task and merge small sketches, so one pass
with a tiny shuffle answers for any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.contributors import KEY, contributor_fields
from palimpsest.operators.revisions import revision_count, revisions, unique_pages
from palimpsest.operators.sizing import checkpointed
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"
# Relative standard deviation of the distinct-count sketches: about 1%,
# so estimates fall within 5% with overwhelming probability.
RSD = 0.01


def approx_distinct_contributors(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                                 dump: str = DUMP) -> DataFrame:
    """Estimated distinct contributors per namespace."""
    revs = revisions(tables.history(spark, base_dir, wiki, dump), ["c"],
                     page_cols=("p_id", "p_namespace"))
    return (revs.groupBy("p_namespace")
            .agg(F.approx_count_distinct(F.struct(*contributor_fields("c")), RSD)
                 .cast("double").alias("contributors")))


def approx_distinct_link_targets(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                                 dump: str = DUMP) -> DataFrame:
    """Estimated distinct (namespace, title) targets per source namespace."""
    links = tables.links(spark, base_dir, wiki, dump)
    return (links.groupBy("pl_from_namespace")
            .agg(F.approx_count_distinct(F.struct("pl_namespace", "pl_title"), RSD)
                 .cast("double").alias("targets")))


def approx_revision_quantiles(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                              dump: str = DUMP, accuracy: int = 10_000) -> DataFrame:
    """Pages and the 50th, 90th and 99th percentiles of revisions per page
    in each namespace (rank error at most 1/accuracy of the pages)."""
    pages = unique_pages(tables.history(spark, base_dir, wiki, dump), "p_id", "p_namespace",
                         revision_count().alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (pages.groupBy("p_namespace")
            .agg(F.count(F.lit(1)).alias("pages"), q.alias("q"))
            .select("p_namespace", "pages", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_heavy_contributors(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                              dump: str = DUMP, threshold: float = 0.01) -> DataFrame:
    """Contributors making at least ``threshold`` of all revisions.

    One aggregation pass: per-contributor counts are combined on each task
    before the shuffle, the total is taken from the (much smaller) counts,
    and only contributors at or above the threshold are kept, with their
    share.
    """
    revs = revisions(tables.history(spark, base_dir, wiki, dump), ["c"])
    counts = (revs.select(*contributor_fields("c")).groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("n")))
    counts = checkpointed(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select(*KEY, F.lit(0.0).alias("share")).limit(0)
    return (counts.where(F.col("n") >= F.lit(threshold * total))
            .select(*KEY, (F.col("n") / F.lit(float(total))).alias("share")))


def sample_pages(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42,
                 wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """A reproducible Bernoulli sample of pages.

    A page is kept when a 64-bit hash of (seed, p_id), read as a number in
    [0, 1), falls below ``fraction``: the decision depends on nothing else,
    so reruns and any partitioning give the same pages.
    """
    pages = tables.history(spark, base_dir, wiki, dump).select("p_id", "p_namespace", "p_title")
    u = (F.xxhash64(F.lit(seed), F.col("p_id")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return pages.where(u < F.lit(fraction)).distinct()


