"""Link resolution: from stored link titles to page ids.

A stored link names its target by (pl_namespace, pl_title) where pl_title
is in dump form (underscores, SQL escapes, UTF-8 bytes read as Latin-1).
A page is known by (p_namespace, p_title) with a namespace prefix in the
title.  Resolution repairs the link title, strips the page prefix and
equi-joins on (namespace, title).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.titles import page_key_title, repaired_link_title


def distinct_pages(history: DataFrame) -> DataFrame:
    """(p_id, p_namespace, p_title) once per page, revisions not read."""
    return history.select("p_id", "p_namespace", "p_title").distinct()


def page_index(pages: DataFrame) -> DataFrame:
    """(key_ns, key_title, target_id): the smallest p_id per page key."""
    return (pages
            .select(F.col("p_namespace").alias("key_ns"),
                    page_key_title("p_namespace", "p_title").alias("key_title"),
                    "p_id")
            .groupBy("key_ns", "key_title")
            .agg(F.min("p_id").alias("target_id")))


def with_repaired_title(links: DataFrame) -> DataFrame:
    return links.withColumn("title", repaired_link_title("pl_title"))


def resolve(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Every link row with ``title`` (repaired) and ``target_id`` (or null).

    A left outer equi-join on (namespace, title).  A heavily linked target
    makes one join key hot; adaptive skew-join handling splits that
    partition of the link side.
    """
    index = page_index(pages)
    repaired = with_repaired_title(links)
    cond = ((repaired["pl_namespace"] == index["key_ns"])
            & (repaired["title"] == index["key_title"]))
    return (repaired.join(index, cond, "left")
            .drop("key_ns", "key_title"))


def resolved_edges(history: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the resolved link graph of one wiki dump.

    nodes: distinct p_id.  edges: distinct (src, dst) node pairs, links to
    missing pages, from ids that are not pages, and self-links left out.
    """
    pages = distinct_pages(history)
    nodes = pages.select("p_id").distinct()
    resolved = resolve(links.select("pl_from", "pl_namespace", "pl_title").distinct(), pages)
    edges = (resolved.where(F.col("target_id").isNotNull())
             .select(F.col("pl_from").alias("src"), F.col("target_id").alias("dst"))
             .where(F.col("src") != F.col("dst"))
             .join(nodes.withColumnRenamed("p_id", "src"), "src", "left_semi")
             .distinct())
    return nodes, edges
