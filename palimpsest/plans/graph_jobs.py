"""Jobs on the resolved link graph of one wiki dump.

Nodes are the distinct pages; edges are distinct (source page, target page)
pairs of links that resolve to a page (see
:func:`palimpsest.operators.links.resolve`), self-links left out.
Defaults: wiki ``qywiki``, dump ``20260201``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.titles import contains_keyword
from palimpsest.operators import graph
from palimpsest.operators.links import distinct_pages, resolved_edges
from palimpsest.operators.revisions import revisions
from palimpsest.operators.sizing import checkpointed
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"


def _graph(spark, base_dir, wiki, dump):
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    nodes, edges = resolved_edges(history, links)
    return history, checkpointed(nodes), checkpointed(edges)


def pagerank(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
             damping: float = 0.85) -> DataFrame:
    """PageRank of every page; ranks sum to 1."""
    _, nodes, edges = _graph(spark, base_dir, wiki, dump)
    return graph.pagerank(nodes, edges, damping)


def k_hop_neighbourhood(spark: SparkSession, base_dir: str, keyword: str = "jazz", k: int = 3,
                        wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Pages within k links (either direction) of the keyword's pages."""
    history, nodes, edges = _graph(spark, base_dir, wiki, dump)
    seeds = (distinct_pages(history).where(contains_keyword("p_title", keyword))
             .select("p_id").distinct())
    return graph.bfs(seeds, graph.undirected(edges), max_hops=k)


def link_components(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                    dump: str = DUMP) -> DataFrame:
    """Weakly connected components: smallest member id and size."""
    _, nodes, edges = _graph(spark, base_dir, wiki, dump)
    comps = graph.connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("p_id", "component", "size")


def link_distance(spark: SparkSession, base_dir: str, start: int = 1, wiki: str = WIKI,
                  dump: str = DUMP) -> DataFrame:
    """Clicks from page ``start`` to every page it reaches by following links."""
    _, nodes, edges = _graph(spark, base_dir, wiki, dump)
    seeds = nodes.where(F.col("p_id") == F.lit(start))
    return graph.bfs(seeds, edges).select("p_id", F.col("hops").alias("distance"))


def topic_communities(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Communities of pages that link to each other more than to the rest.

    Returns (p_id, p_title, community, size); a community is named by its
    smallest page id.  Pages without links are communities of their own.
    """
    history, _, edges = _graph(spark, base_dir, wiki, dump)
    clusters = graph.modular_clusters(edges.withColumn("w", F.lit(1.0)))
    return _named_clusters(clusters.withColumnRenamed("node", "p_id"), distinct_pages(history), "community")


def _named_clusters(clusters: DataFrame, pages: DataFrame, name: str) -> DataFrame:
    """Every page with its cluster, named by its smallest page id, and the cluster's size."""
    titles = pages.groupBy("p_id").agg(F.min("p_title").alias("p_title"))
    clusters = clusters.withColumnRenamed("cluster", "label")
    named = (clusters.groupBy("label")
             .agg(F.min("p_id").alias(name), F.count(F.lit(1)).alias("size")))
    return (titles.join(clusters.join(named, "label"), "p_id", "left")
            .select("p_id", "p_title", F.coalesce(name, "p_id").alias(name),
                    F.coalesce("size", F.lit(1).cast("long")).alias("size")))


def page_topic_clusters(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Topic clusters of pages from title words, links and shared editors.

    Pages and their features -- title words, link targets (a page is also
    a target of itself) and registered editors -- form a graph in which each
    feature is linked to its pages, the more weakly the more pages it has.  Its
    clusters hold pages with the features that bind them.  Rare shared features
    pull pages together, while common words, hub pages and accounts editing
    everywhere weigh little.  No page pairs are ever formed: a feature shared by
    many pages costs one edge per page.
    Returns (p_id, p_title, cluster, size); a cluster is named by its
    smallest page id.
    """
    history, nodes, edges = _graph(spark, base_dir, wiki, dump)
    pages = distinct_pages(history)
    words = (pages.select("p_id", F.explode(F.split(F.lower("p_title"), r"[^\p{L}\p{N}]+")).alias("w"))
             .where("w <> ''")
             .select("p_id", F.concat(F.lit("w:"), "w").alias("f")))
    targets = (edges.select(F.col("src").alias("p_id"), F.concat(F.lit("p:"), F.col("dst").cast("string")).alias("f"))
               .unionByName(nodes.select("p_id", F.concat(F.lit("p:"), F.col("p_id").cast("string")).alias("f"))))
    editors = (revisions(history, ["user_id"]).where(F.col("user_id").isNotNull())
               .select("p_id", F.concat(F.lit("e:"), F.col("user_id").cast("string")).alias("f")))
    membership = words.unionByName(targets).unionByName(editors).distinct()
    sizes = membership.groupBy("f").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    page = F.concat(F.lit("="), F.col("p_id").cast("string"))
    linked = membership.join(sizes, "f").select(page.alias("src"), F.col("f").alias("dst"), (1 / F.col("n")).alias("w"))
    clusters = (graph.modular_clusters(linked).where(F.col("node").startswith("="))
                .select(F.expr("substring(node, 2)").cast("long").alias("p_id"), "cluster"))
    return _named_clusters(clusters, pages, "cluster")


_EDGES_SQL = r"""
WITH RECURSIVE pg AS (SELECT DISTINCT p_id, p_namespace, p_title FROM page_history
            WHERE wiki = 'qywiki' AND dump = '20260201'),
idx AS (SELECT p_namespace AS ns,
               CASE WHEN p_namespace <> 0 THEN regexp_replace(p_title, '^[^:]*:', '')
                    ELSE p_title END AS key,
               min(p_id) AS target_id
        FROM pg GROUP BY 1, 2),
lk AS (SELECT *, replace(regexp_replace(
          decode(from_hex(coalesce(list_aggregate(list_transform(string_split(pl_title, ''),
                 lambda x: printf('%02x', unicode(x))), 'string_agg', ''), ''))),
          '(?s)\\(.)', '\1', 'g'), '_', ' ') AS title
       FROM page_links WHERE wiki = 'qywiki' AND dump = '20260201'),
pe AS (SELECT DISTINCT lk.pl_from AS src, idx.target_id AS dst FROM lk
       JOIN idx ON idx.ns = lk.pl_namespace AND idx.key = lk.title
       WHERE lk.pl_from IN (SELECT p_id FROM pg) AND lk.pl_from <> idx.target_id)
"""

# Plain SQL (DuckDB dialect): breadth-first search as a recursive query.
K_HOP_NEIGHBOURHOOD_SQL = _EDGES_SQL + """,
u AS (SELECT src AS a, dst AS b FROM pe UNION SELECT dst AS a, src AS b FROM pe),
seeds AS (SELECT DISTINCT p_id FROM pg WHERE contains(lower(p_title), lower('jazz'))),
walk(p_id, hops) AS (SELECT p_id, 0 FROM seeds
                     UNION SELECT u.b, walk.hops + 1 FROM walk JOIN u ON u.a = walk.p_id
                     WHERE walk.hops < 3)
SELECT p_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY p_id
"""
