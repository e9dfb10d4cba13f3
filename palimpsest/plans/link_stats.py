"""Analytics over the link master of one wiki dump.

Links are resolved to pages as in :func:`resolved_links`: the stored title
is repaired (Latin-1 characters back to UTF-8 bytes, SQL escapes removed,
underscores as spaces) and matched on (namespace, title without prefix).
Defaults: wiki ``qywiki``, dump ``20260201``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.operators.links import distinct_pages, resolve
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path, write_and_read

WIKI, DUMP = "qywiki", "20260201"


def _inputs(spark, base_dir, wiki, dump):
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    return distinct_pages(history), links


def _resolved_distinct(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (pl_from, pl_namespace, pl_title) resolved, with a flag
    telling whether the source is a page."""
    resolved = resolve(links.select("pl_from", "pl_namespace", "pl_title").distinct(), pages)
    sources = pages.select(F.col("p_id").alias("pl_from"), F.lit(True).alias("from_page")).distinct()
    return (resolved.join(sources, "pl_from", "left")
            .withColumn("from_page", F.coalesce("from_page", F.lit(False))))


def resolved_links(spark: SparkSession, base_dir: str, dump: str = DUMP, wiki: str = WIKI,
                   lake_dir: str | None = None) -> DataFrame:
    """Every link row with its repaired title and the page it names.

    The table is written to the lake partitioned by wiki and dump (a rerun
    replaces only that partition) and returned as stored.
    """
    pages, links = _inputs(spark, base_dir, wiki, dump)
    out = (resolve(links, pages)
           .select("pl_from", "pl_namespace", "pl_title", "title", "target_id", "wiki", "dump"))
    stored = write_and_read(out, lake_path(spark, "resolved_links", lake_dir), links)
    return stored.select("wiki", "dump", "pl_from", "pl_namespace", "pl_title", "title", "target_id")


def wanted_pages(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                 k: int = 100) -> DataFrame:
    """Missing pages ranked by the number of pages linking to them."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    rl = _resolved_distinct(pages, links).where(F.col("target_id").isNull())
    counted = (rl.groupBy("pl_namespace", "title")
               .agg(F.countDistinct(F.when(F.col("from_page"), F.col("pl_from"))).alias("linking")))
    order = [F.col("linking").desc(), F.col("pl_namespace").asc(), F.col("title").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pl_namespace", "title", "linking")


def _in_links(pages: DataFrame, links: DataFrame, count_self: bool) -> DataFrame:
    """(p_id, in_links): distinct pages with a link resolving to the page."""
    rl = _resolved_distinct(pages, links).where(F.col("from_page") & F.col("target_id").isNotNull())
    if not count_self:
        rl = rl.where(F.col("pl_from") != F.col("target_id"))
    return (rl.select(F.col("target_id").alias("p_id"), "pl_from").distinct()
            .groupBy("p_id").agg(F.count(F.lit(1)).alias("in_links")))


def orphan_pages(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                 dump: str = DUMP) -> DataFrame:
    """Articles (namespace 0) that no other page links to."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    linked = _in_links(pages, links, count_self=False)
    articles = pages.where(F.col("p_namespace") == 0).select("p_id", "p_title")
    return articles.join(linked, "p_id", "left_anti")


def dead_end_pages(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                   dump: str = DUMP) -> DataFrame:
    """Articles with no link at all (links to missing pages count)."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    sources = links.select(F.col("pl_from").alias("p_id")).distinct()
    return (pages.where(F.col("p_namespace") == 0).select("p_id", "p_title")
            .join(sources, "p_id", "left_anti"))


def reciprocal_links(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                     dump: str = DUMP) -> DataFrame:
    """Pairs of distinct pages a < b that link to each other."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    edges = (_resolved_distinct(pages, links)
             .where(F.col("from_page") & F.col("target_id").isNotNull())
             .select(F.col("pl_from").alias("src"), F.col("target_id").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"])


def namespace_link_matrix(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                          dump: str = DUMP) -> DataFrame:
    """Links, sources and targets between each pair of namespaces."""
    links = tables.links(spark, base_dir, wiki, dump)
    rows = links.select("pl_from_namespace", "pl_namespace", "pl_from", "pl_title").distinct()
    return (rows.groupBy("pl_from_namespace", "pl_namespace")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.countDistinct("pl_from").alias("sources"),
                 F.countDistinct("pl_title").alias("targets")))


def top_linked_pages(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                     k: int = 100) -> DataFrame:
    """Existing pages ranked by distinct pages linking to them."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    counts = _in_links(pages, links, count_self=False)
    scored = (pages.groupBy("p_id").agg(F.min("p_title").alias("p_title"))
              .join(counts, "p_id", "left")
              .withColumn("in_links", F.coalesce("in_links", F.lit(0).cast("long"))))
    order = [F.col("in_links").desc(), F.col("p_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "p_id", "p_title", "in_links")


def link_match_loss(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                    dump: str = DUMP) -> DataFrame:
    """Per target namespace: links found by literal title matching, by
    resolved matching, and by both."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    titles = pages.select(F.col("p_title").alias("pl_title"), F.lit(1).alias("lit")).distinct()
    rl = resolve(links.select("pl_namespace", "pl_title"), pages).join(titles, "pl_title", "left")
    literal = F.col("lit").isNotNull()
    resolved = F.col("target_id").isNotNull()
    return (rl.groupBy("pl_namespace")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.sum(literal.cast("long")).alias("literal"),
                 F.sum(resolved.cast("long")).alias("resolved"),
                 F.sum((literal & resolved).cast("long")).alias("both")))


def link_degrees(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                 dump: str = DUMP) -> DataFrame:
    """Distinct outgoing, incoming and broken links of every page."""
    pages, links = _inputs(spark, base_dir, wiki, dump)
    rl = _resolved_distinct(pages, links).where(F.col("from_page"))
    out = (rl.groupBy(F.col("pl_from").alias("p_id"))
           .agg(F.countDistinct("target_id").alias("out_links"),
                F.countDistinct(F.when(F.col("target_id").isNull(),
                                       F.struct("pl_namespace", "title"))).alias("red_links")))
    inc = _in_links(pages, links, count_self=True)
    zero = F.lit(0).cast("long")
    return (pages.select("p_id").distinct()
            .join(out, "p_id", "left").join(inc, "p_id", "left")
            .select("p_id", F.coalesce("out_links", zero).alias("out_links"),
                    F.coalesce("in_links", zero).alias("in_links"),
                    F.coalesce("red_links", zero).alias("red_links")))


def links_dedup(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The link master with each link once per wiki and dump, written back."""
    links = tables.read_table(spark, base_dir, tables.LINKS)
    dedup = (links.groupBy("wiki", "dump", "pl_from", "pl_namespace", "pl_title")
             .agg(F.min("pl_from_namespace").alias("pl_from_namespace")))
    stored = write_and_read(dedup.select("pl_from", "pl_namespace", "pl_title",
                                         "pl_from_namespace", "wiki", "dump"),
                            lake_path(spark, "page_links_dedup", lake_dir), links)
    return stored.select("wiki", "dump", "pl_from", "pl_namespace", "pl_title",
                                           "pl_from_namespace")


# Plain SQL (DuckDB dialect) for the jobs above with default
# parameters.  The title repair turns each character into its byte and
# decodes the bytes as UTF-8.
_RESOLVED = r"""
WITH pg AS (SELECT DISTINCT p_id, p_namespace, p_title FROM page_history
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
rl AS (SELECT lk.*, idx.target_id FROM lk LEFT JOIN idx ON idx.ns = lk.pl_namespace
                                                      AND idx.key = lk.title),
pe AS (SELECT DISTINCT pl_from AS src, target_id AS dst FROM rl
       WHERE target_id IS NOT NULL AND pl_from IN (SELECT p_id FROM pg))
"""

RESOLVED_LINKS_SQL = _RESOLVED + """
SELECT wiki, dump, pl_from, pl_namespace, pl_title, title, target_id FROM rl
"""

WANTED_PAGES_SQL = _RESOLVED + """,
w AS (SELECT pl_namespace, title,
             count(DISTINCT CASE WHEN pl_from IN (SELECT p_id FROM pg) THEN pl_from END) AS linking
      FROM rl WHERE target_id IS NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY linking DESC, pl_namespace, title) AS INTEGER) AS rank,
       pl_namespace, title, linking
FROM w QUALIFY rank <= 100
"""

ORPHAN_PAGES_SQL = _RESOLVED + """
SELECT DISTINCT p_id, p_title FROM pg WHERE p_namespace = 0
  AND p_id NOT IN (SELECT dst FROM pe WHERE src <> dst)
"""

DEAD_END_PAGES_SQL = """
SELECT DISTINCT p_id, p_title FROM page_history
WHERE wiki = 'qywiki' AND dump = '20260201' AND p_namespace = 0
  AND p_id NOT IN (SELECT pl_from FROM page_links WHERE wiki = 'qywiki' AND dump = '20260201')
"""

RECIPROCAL_LINKS_SQL = _RESOLVED + """
SELECT x.src AS a, x.dst AS b FROM pe x JOIN pe y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
"""

NAMESPACE_LINK_MATRIX_SQL = """
WITH l AS (SELECT DISTINCT pl_from_namespace, pl_namespace, pl_from, pl_title FROM page_links
           WHERE wiki = 'qywiki' AND dump = '20260201')
SELECT pl_from_namespace, pl_namespace, count(*) AS links, count(DISTINCT pl_from) AS sources,
       count(DISTINCT pl_title) AS targets
FROM l GROUP BY 1, 2
"""

TOP_LINKED_PAGES_SQL = _RESOLVED + """,
c AS (SELECT dst AS p_id, count(*) AS in_links FROM pe WHERE src <> dst GROUP BY 1),
s AS (SELECT pg.p_id, min(pg.p_title) AS p_title, coalesce(max(c.in_links), 0) AS in_links
      FROM pg LEFT JOIN c ON c.p_id = pg.p_id GROUP BY pg.p_id)
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, p_id) AS INTEGER) AS rank,
       p_id, p_title, in_links
FROM s QUALIFY rank <= 100
"""

LINK_MATCH_LOSS_SQL = _RESOLVED + """,
f AS (SELECT rl.pl_namespace, rl.pl_title IN (SELECT p_title FROM pg) AS lit,
             rl.target_id IS NOT NULL AS res FROM rl)
SELECT pl_namespace, count(*) AS links, count(*) FILTER (WHERE lit) AS literal,
       count(*) FILTER (WHERE res) AS resolved, count(*) FILTER (WHERE lit AND res) AS both
FROM f GROUP BY 1
"""

LINK_DEGREES_SQL = _RESOLVED + """,
fl AS (SELECT * FROM rl WHERE pl_from IN (SELECT p_id FROM pg)),
o AS (SELECT pl_from AS p_id, count(DISTINCT target_id) AS out_links,
             count(DISTINCT CASE WHEN target_id IS NULL THEN (pl_namespace, title) END) AS red_links
      FROM fl GROUP BY 1),
i AS (SELECT dst AS p_id, count(DISTINCT src) AS in_links FROM pe GROUP BY 1),
ids AS (SELECT DISTINCT p_id FROM pg)
SELECT ids.p_id, coalesce(o.out_links, 0) AS out_links, coalesce(i.in_links, 0) AS in_links,
       coalesce(o.red_links, 0) AS red_links
FROM ids LEFT JOIN o ON o.p_id = ids.p_id LEFT JOIN i ON i.p_id = ids.p_id
"""

LINKS_DEDUP_SQL = """
SELECT wiki, dump, pl_from, pl_namespace, pl_title, min(pl_from_namespace) AS pl_from_namespace
FROM page_links GROUP BY 1, 2, 3, 4, 5
"""
