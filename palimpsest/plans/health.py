"""Checks of a newly ingested dump before anyone queries it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators.revisions import unique_pages
from palimpsest.plans.topic import DUMP, WIKI
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path, write_and_read

CHECKS = ("repeated_page", "shared_title", "shared_revision", "time_backwards", "lost_parent", "unknown_size",
          "repeated_link", "unknown_source", "wrong_namespace")


def _verdict(check: str, bad: Column, *key: str, rows: Column | None = None) -> Column:
    """A tested thing: its key as JSON if it breaks the rule, and how many it stands for."""
    return F.struct(F.lit(check).alias("check_name"),
                    F.when(bad, F.to_json(F.struct(*key))).alias("violating"),
                    (F.lit(1) if rows is None else rows).cast("long").alias("tested"))


def _differs(column: str) -> list[Column]:
    return [F.min(column).alias("low"), F.max(column).alias("high")]


def _page_checks(history: DataFrame) -> list[DataFrame]:
    several = F.col("low") != F.col("high")
    times = F.col("p_revisions.r_timestamp")
    earlier = F.slice(times, F.lit(1), F.greatest(F.size(times) - 1, F.lit(0)))
    pages = unique_pages(history, "p_id", F.arrays_zip(
        F.col("p_revisions.r_id").alias("r_id"), F.col("p_revisions.r_parent_id").alias("parent"),
        times.alias("time"), F.concat(F.array(F.lit(None).cast("string")), earlier).alias("before"),
        F.col("p_revisions.r_text.r_text_bytes").alias("bytes")).alias("revisions"))
    # An empty history still has the one empty place before its first revision.
    revisions = pages.select("p_id", F.inline("revisions")).where(F.col("r_id").isNotNull())
    # Ids and the parents they name meet on (page, id), so long histories need no search in arrays.
    named = revisions.select("p_id", F.inline(F.array(
        F.struct(F.col("r_id").alias("parent"), F.lit(0).alias("naming")),
        F.struct("parent", F.lit(1).alias("naming")))))
    lost = (F.min("naming") == 1) & F.col("parent").isNotNull()
    return [
        history.groupBy("p_id").count().select(_verdict("repeated_page", F.col("count") > 1, "p_id").alias("v")),
        history.groupBy("p_namespace", "p_title").agg(*_differs("p_id"))
        .select(_verdict("shared_title", several, "p_namespace", "p_title").alias("v")),
        revisions.groupBy("r_id").agg(*_differs("p_id")).select(_verdict("shared_revision", several, "r_id").alias("v")),
        revisions.select(F.explode(F.array(
            _verdict("time_backwards", F.col("time") < F.col("before"), "p_id", "r_id"),
            _verdict("unknown_size", F.coalesce("bytes", F.lit(-911)) == -911, "p_id", "r_id"))).alias("v")),
        named.groupBy("p_id", "parent").agg(lost.alias("lost"), F.sum("naming").alias("revisions"))
        .select(_verdict("lost_parent", F.col("lost"), "p_id", "parent", rows=F.col("revisions")).alias("v")),
    ]


def _link_checks(history: DataFrame, links: DataFrame) -> list[DataFrame]:
    pages = history.groupBy(F.col("p_id").alias("pl_from")).agg(F.first("p_namespace").alias("p_namespace"))
    sources = (links.groupBy("pl_from").agg(*_differs("pl_from_namespace"))
               .join(pages.withColumn("known", F.lit(True)), "pl_from", "left"))
    other = (F.col("low") != F.col("p_namespace")) | (F.col("high") != F.col("p_namespace"))
    known = F.col("known").isNotNull()
    return [
        links.groupBy("pl_from", "pl_namespace", "pl_title").count()
        .select(_verdict("repeated_link", F.col("count") > 1, "pl_from", "pl_namespace", "pl_title").alias("v")),
        sources.select(F.explode(F.array(
            _verdict("unknown_source", ~known, "pl_from"),
            _verdict("wrong_namespace", known & other, "pl_from", rows=known.cast("long")))).alias("v")),
    ]


def dump_health_report(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                       lake_dir: str | None = None) -> DataFrame:
    """How many pages, revisions and links were tested by each check, and how many break its rule.

    The lake's table ``dump_health`` lists what breaks a rule: ``violating`` is its key
    as JSON (for lost_parent, the page and the missing revision) and ``tested`` the number of
    pages, revisions or links it stands for.  Where ``violating`` is null, ``tested`` counts those in order.
    A rerun replaces the rows of its wiki and dump.
    """
    history = tables.history(spark, base_dir, wiki, dump)
    verdicts, *more = _page_checks(history) + _link_checks(history, tables.links(spark, base_dir, wiki, dump))
    for checked in more:
        verdicts = verdicts.union(checked)
    # All that is in order falls into one row per check before the shuffle.
    found = (verdicts.select("v.*").groupBy("check_name", "violating").agg(F.sum("tested").alias("tested"))
             .withColumns({"wiki": F.lit(wiki), "dump": F.lit(dump)}))
    place = spark.range(1).select(F.lit(wiki).alias("wiki"), F.lit(dump).alias("dump"))
    stored = write_and_read(found, lake_path(spark, "dump_health", lake_dir), place)
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    broken = F.when(F.col("violating").isNotNull(), F.col("tested"))
    return names.join(stored, "check_name", "left").groupBy("check_name").agg(
        F.coalesce(F.sum("tested"), F.lit(0)).alias("tested"), F.coalesce(F.sum(broken), F.lit(0)).alias("violations"))


# Plain SQL (DuckDB dialect) for the same report.
DUMP_HEALTH_REPORT_SQL = """
WITH h AS (SELECT * FROM page_history WHERE wiki = 'qywiki' AND dump = '20260201'),
l AS (SELECT * FROM page_links WHERE wiki = 'qywiki' AND dump = '20260201'),
p AS (SELECT DISTINCT ON (p_id) * FROM h),
u AS (SELECT p_id, unnest(range(1, len(p_revisions) + 1)) AS i, unnest(p_revisions) AS r FROM p),
r AS (SELECT p_id, r.r_id AS r_id, r.r_parent_id AS parent, r.r_timestamp AS t, r.r_text.r_text_bytes AS bytes,
             lag(r.r_timestamp) OVER (PARTITION BY p_id ORDER BY i) AS before FROM u),
s AS (SELECT l.pl_from, bool_or(p.p_id IS NOT NULL) AS known, bool_or(l.pl_from_namespace <> p.p_namespace) AS other
      FROM l LEFT JOIN p ON p.p_id = l.pl_from GROUP BY 1)
SELECT 'repeated_page' AS check_name, count(*) AS tested, count(*) FILTER (n > 1) AS violations
FROM (SELECT count(*) AS n FROM h GROUP BY p_id)
UNION ALL SELECT 'shared_title', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT p_id) AS n FROM h GROUP BY p_namespace, p_title)
UNION ALL SELECT 'shared_revision', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT p_id) AS n FROM r GROUP BY r_id)
UNION ALL SELECT 'time_backwards', count(*), count(*) FILTER (t < before) FROM r
UNION ALL SELECT 'lost_parent', count(*), count(*) FILTER (parent IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM r o WHERE o.p_id = r.p_id AND o.r_id = r.parent)) FROM r
UNION ALL SELECT 'unknown_size', count(*), count(*) FILTER (bytes IS NULL OR bytes = -911) FROM r
UNION ALL SELECT 'repeated_link', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM l GROUP BY pl_from, pl_namespace, pl_title)
UNION ALL SELECT 'unknown_source', count(*), count(*) FILTER (NOT known) FROM s
UNION ALL SELECT 'wrong_namespace', count(*) FILTER (known), count(*) FILTER (known AND other) FROM s
"""
