"""The lake in plain SQL: masters and topic stages under fixed view names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.plans import topic_stages
from palimpsest.sources import tables

WIKI, DUMP, KEYWORD = topic_stages.WIKI, topic_stages.DUMP, topic_stages.KEYWORD

# The page id of each view.
VIEWS = {"pagesHistory": "p_id", "pageslink": "src", "premier_result": "p_id",
         "deuxieme_result": "p_id", "troisieme_result": "p_id"}


def register_views(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                   wiki: str = WIKI, dump: str = DUMP) -> None:
    """Register one wiki dump and a topic search on it for ``spark.sql``.

    * ``pagesHistory``: pages with their revisions;
    * ``pageslink``: links as (src, dest_title);
    * ``premier_result``: pages whose title matches the keyword;
    * ``deuxieme_result``: pages that those link to, once for each link;
    * ``troisieme_result``: pages with a link whose title matches, once for each.

    The keyword is a value in the plan, so quotes in it are harmless; ``%`` and
    ``_`` are wildcards.  The views hold no rows: a query reads only the fields
    that it needs.  The narrow tables of page weights behind the last two are
    computed here once.
    """
    where = {"wiki": wiki, "dump": dump}
    columns = ["p_title", "p_namespace", "p_id", "p_revisions"]
    views = {
        "pagesHistory": tables.history(spark, base_dir, **where).select(*columns),
        "pageslink": topic_stages.link_edges(spark, base_dir, **where),
        "premier_result": topic_stages.seed_pages(spark, base_dir, keyword, **where),
        "deuxieme_result": topic_stages.outgoing_pages(spark, base_dir, keyword, **where),
        "troisieme_result": topic_stages.incoming_pages(spark, base_dir, keyword, **where),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def lake_sql_views(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                   wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Register the views; (view_name, column_names, rows, pages) of each."""
    register_views(spark, base_dir, keyword, wiki, dump)

    def described(name, page):
        view = spark.table(name)
        return view.agg(F.count("*").alias("rows"), F.count_distinct(page).alias("pages")).select(
            F.lit(name).alias("view_name"), F.lit(",".join(view.columns)).alias("column_names"), "rows", "pages")

    return reduce(DataFrame.unionByName, [described(*v) for v in VIEWS.items()])


# Plain SQL (DuckDB dialect) with default parameters.
LAKE_SQL_VIEWS_SQL = """
WITH h AS (SELECT p_id, p_title, lower(p_title) LIKE '%jazz%' AS hit
           FROM page_history WHERE wiki = 'qywiki' AND dump = '20260201'),
l AS (SELECT pl_from AS src, pl_title AS dest_title, lower(pl_title) LIKE '%jazz%' AS hit
      FROM page_links WHERE wiki = 'qywiki' AND dump = '20260201'),
outgoing AS (SELECT t.p_id FROM h JOIN l ON h.p_id = src JOIN h t ON t.p_title = dest_title WHERE h.hit),
incoming AS (SELECT p_id FROM h JOIN l ON p_id = src WHERE l.hit)
SELECT 'pagesHistory' AS view_name, 'p_title,p_namespace,p_id,p_revisions' AS column_names,
       count(*) AS rows, count(DISTINCT p_id) AS pages FROM h
UNION ALL SELECT 'pageslink', 'src,dest_title', count(*), count(DISTINCT src) FROM l
UNION ALL SELECT 'premier_result', 'p_id,p_title,p_revisions', count(*), count(DISTINCT p_id) FROM h WHERE hit
UNION ALL SELECT 'deuxieme_result', 'p_id,p_title,p_revisions', count(*), count(DISTINCT p_id) FROM outgoing
UNION ALL SELECT 'troisieme_result', 'p_id,p_title,p_revisions', count(*), count(DISTINCT p_id) FROM incoming
"""
