"""Who contributed most to a topic, and which pages make up the topic.

Defaults follow the usual query: wiki ``qywiki``, dump ``20260201``,
keyword ``jazz``, top 20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.functions.contributors import KEY, contributor_fields, rank_order
from palimpsest.functions.times import month
from palimpsest.operators.revisions import revisions
from palimpsest.operators.sizing import broadcast_if_small, checkpointed
from palimpsest.operators.topic import literal_weights, resolved_sets
from palimpsest.plans.common import active_bots
from palimpsest.sources import tables

WIKI, DUMP, KEYWORD, TOP_K = "qywiki", "20260201", "jazz", 20
KEYWORDS = ("jazz", "gare", "cinéma")


def _literal_counts(history: DataFrame, links: DataFrame, keywords: list[str]) -> DataFrame:
    """(keyword, name, id, ip, count): sum of page weight x revisions.

    The weight table is small for a selective keyword and is broadcast when
    its size is proven small; the history side is then only scanned (its
    contributor field alone) and never shuffled.  Counting after the explode
    is a partial + final hash aggregate, so a contributor holding a large
    share of all revisions is combined map-side.
    """
    weights = literal_weights(history, links, keywords).select("keyword", "p_id", "weight")
    weights = broadcast_if_small(weights)
    contribs = history.select("p_id", F.col("p_revisions.r_contributor").alias("cs"))
    return (contribs.join(weights, "p_id")
            .select("keyword", "weight", F.explode("cs").alias("c"))
            .select("keyword", "weight", *contributor_fields("c"))
            .groupBy("keyword", *KEY)
            .agg(F.sum("weight").alias("count"))
            .where(F.col("count") > 0))


def top_contributors(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                     wiki: str = WIKI, dump: str = DUMP, k: int = TOP_K) -> DataFrame:
    """Rank contributors to a topic, counting each path to a page.

    A page matches when its lower-cased title matches ``%keyword%`` (``%``
    and ``_`` are wildcards).  Revisions count on matching pages, on pages
    their links name, and on pages whose links name a matching title; a
    page reached by several paths (or stored twice) counts each time.
    """
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    counts = _literal_counts(history, links, [keyword])
    return counts.orderBy(*rank_order()).limit(k).select(*KEY, "count")


def topic_neighbourhood(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                        wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Pages of a topic with the number of paths that reach them."""
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    weights = literal_weights(history, links, [keyword])
    return weights.select("p_id", "p_title", (F.col("weight") * F.col("mult")).alias("weight"))


def multi_keyword_rankings(spark: SparkSession, base_dir: str, keywords=KEYWORDS,
                           wiki: str = WIKI, dump: str = DUMP, k: int = TOP_K) -> DataFrame:
    """Top contributors for many keywords in one pass over the tables."""
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    counts = _literal_counts(history, links, list(keywords))
    # row_number() <= k lets Spark keep only k rows per keyword before the
    # shuffle (window group limit).
    w = Window.partitionBy("keyword").orderBy(*rank_order())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("keyword", F.col("rank").cast("int"), *KEY, "count"))


def top_contributors_without_bots(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                                  wiki: str = WIKI, dump: str = DUMP, k: int = TOP_K,
                                  as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    """The topic ranking with accounts flagged as bots left out."""
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    counts = _literal_counts(history, links, [keyword])
    bots = active_bots(tables.user_groups(spark, base_dir), as_of).withColumnRenamed("user_id", "id")
    return (counts.join(bots, "id", "left_anti")
            .orderBy(*rank_order()).limit(k).select(*KEY, "count"))


def _topic_revisions(history: DataFrame, topic_ids: DataFrame, fields: list[str]) -> DataFrame:
    """Revisions of the topic pages, each page once."""
    wanted = broadcast_if_small(topic_ids.withColumnRenamed("p_id", "topic_id"))
    pages = history.join(wanted, F.col("p_id") == F.col("topic_id"), "left_semi")
    return revisions(pages, fields)


def top_contributors_resolved(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                              wiki: str = WIKI, dump: str = DUMP, k: int = TOP_K) -> DataFrame:
    """Rank contributors to a topic in the resolved reading: each topic page
    (seed, page a seed links to, page linking to a seed) counts once."""
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    topic = resolved_sets(history, links, keyword).select("p_id")
    revs = _topic_revisions(history, topic, ["c"])
    return (revs.select(*contributor_fields("c"))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(*rank_order()).limit(k))


def topic_neighbourhood_resolved(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                                 wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Each topic page once, with flags for the sets that hold it."""
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    return resolved_sets(history, links, keyword)


def contributor_overlap_by_topic(spark: SparkSession, base_dir: str, keyword_a: str = KEYWORDS[0],
                                 keyword_b: str = KEYWORDS[2], wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Contributors to both topics, with their revisions and share of each.

    Topics are read as in ``topic_neighbourhood_resolved``.
    """
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)

    def made(keyword: str, a: int, b: int) -> DataFrame:
        revs = _topic_revisions(history, resolved_sets(history, links, keyword).select("p_id"), ["c"])
        return revs.select(*contributor_fields("c"), F.lit(a).alias("a"), F.lit(b).alias("b"))

    counts = checkpointed(made(keyword_a, 1, 0).union(made(keyword_b, 0, 1)).groupBy(*KEY)
                          .agg(F.sum("a").alias("revisions_a"), F.sum("b").alias("revisions_b")))
    total = counts.agg(F.sum("revisions_a").alias("a"), F.sum("revisions_b").alias("b")).first()
    return (counts.where("revisions_a > 0 and revisions_b > 0")
            .select(*KEY, "revisions_a", (F.col("revisions_a") / F.lit(total["a"])).alias("share_a"),
                    "revisions_b", (F.col("revisions_b") / F.lit(total["b"])).alias("share_b")))


def topic_activity_by_month(spark: SparkSession, base_dir: str, keyword: str = KEYWORD,
                            wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Monthly revisions, pages and contributors on the resolved topic."""
    history = tables.history(spark, base_dir, wiki, dump)
    links = tables.links(spark, base_dir, wiki, dump)
    topic = resolved_sets(history, links, keyword).select("p_id")
    revs = _topic_revisions(history, topic, ["r_timestamp", "c"])
    return (revs.select(month("r_timestamp").alias("month"), "p_id",
                        F.struct(*contributor_fields("c")).alias("who"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.countDistinct("p_id").alias("pages"),
                 F.countDistinct("who").alias("contributors")))


# Plain SQL (DuckDB dialect) stating the results of the jobs above for
# their default parameters, straight from the definitions: correlated
# counts per history row instead of the weighted plan.
_LITERAL_WEIGHTS_SQL = """
WITH h AS (SELECT * FROM page_history WHERE wiki = 'qywiki' AND dump = '20260201'),
l AS (SELECT * FROM page_links WHERE wiki = 'qywiki' AND dump = '20260201'),
seed AS (SELECT p_id FROM h WHERE lower(p_title) LIKE '%' || lower('{kw}') || '%'),
w AS (
  SELECT h.p_id, h.p_title, h.p_revisions,
    (CASE WHEN lower(h.p_title) LIKE '%' || lower('{kw}') || '%' THEN 1 ELSE 0 END)
    + (SELECT count(*) FROM seed s JOIN l ON l.pl_from = s.p_id WHERE l.pl_title = h.p_title)
    + (SELECT count(*) FROM l WHERE l.pl_from = h.p_id
         AND lower(l.pl_title) LIKE '%' || lower('{kw}') || '%') AS weight
  FROM h)
"""

_LITERAL_RANKING_SQL = _LITERAL_WEIGHTS_SQL + """,
revs AS (SELECT weight, unnest(p_revisions) AS r FROM w WHERE weight > 0),
counts AS (
  SELECT r.r_contributor.r_username AS name, r.r_contributor.r_contributor_id AS id,
         r.r_contributor.r_contributor_ip AS ip, CAST(sum(weight) AS BIGINT) AS count
  FROM revs GROUP BY ALL)
"""

TOP_CONTRIBUTORS_SQL = (_LITERAL_RANKING_SQL + """
SELECT name, id, ip, count FROM counts WHERE count > 0
ORDER BY count DESC, name ASC NULLS LAST, id ASC NULLS LAST, ip ASC NULLS LAST
LIMIT 20
""").format(kw=KEYWORD)

TOPIC_NEIGHBOURHOOD_SQL = (_LITERAL_WEIGHTS_SQL + """
SELECT p_id, min(p_title) AS p_title, CAST(sum(weight) AS BIGINT) AS weight
FROM w GROUP BY p_id HAVING sum(weight) > 0
""").format(kw=KEYWORD)

MULTI_KEYWORD_RANKINGS_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + (_LITERAL_RANKING_SQL + """
SELECT '{kw}' AS keyword,
       CAST(row_number() OVER (ORDER BY count DESC, name ASC NULLS LAST, id ASC NULLS LAST,
                               ip ASC NULLS LAST) AS INTEGER) AS rank,
       name, id, ip, count
FROM counts WHERE count > 0
QUALIFY rank <= 20
""").format(kw=kw) + ")" for kw in KEYWORDS)

TOP_CONTRIBUTORS_WITHOUT_BOTS_SQL = (_LITERAL_RANKING_SQL + """
SELECT name, id, ip, count FROM counts
WHERE count > 0 AND (id IS NULL OR id NOT IN (
  SELECT ug_user FROM user_groups WHERE ug_group = 'bot'
    AND (ug_expiry IS NULL OR ug_expiry > TIMESTAMP '2026-02-01 00:00:00')))
ORDER BY count DESC, name ASC NULLS LAST, id ASC NULLS LAST, ip ASC NULLS LAST
LIMIT 20
""").format(kw=KEYWORD)

# The resolved reading, with link titles repaired byte by byte as in
# palimpsest.plans.link_stats.
_RESOLVED_TOPIC_SQL = r"""
WITH pg AS (SELECT DISTINCT p_id, p_namespace, p_title FROM page_history
            WHERE wiki = 'qywiki' AND dump = '20260201'),
keyed AS (SELECT p_id, p_namespace AS ns,
                 CASE WHEN p_namespace <> 0 THEN regexp_replace(p_title, '^[^:]*:', '')
                      ELSE p_title END AS key FROM pg),
lk AS (SELECT DISTINCT pl_from, pl_namespace AS ns, replace(regexp_replace(
          decode(from_hex(coalesce(list_aggregate(list_transform(string_split(pl_title, ''),
                 lambda x: printf('%02x', unicode(x))), 'string_agg', ''), ''))),
          '(?s)\\(.)', '\1', 'g'), '_', ' ') AS key
       FROM page_links WHERE wiki = 'qywiki' AND dump = '20260201'),
seeds AS (SELECT DISTINCT p_id FROM pg WHERE contains(lower(p_title), lower('{kw}'))),
outg AS (SELECT DISTINCT keyed.p_id FROM keyed JOIN lk ON lk.ns = keyed.ns AND lk.key = keyed.key
         WHERE lk.pl_from IN (SELECT p_id FROM seeds)),
inc AS (SELECT DISTINCT lk.pl_from AS p_id FROM lk JOIN keyed ON lk.ns = keyed.ns AND lk.key = keyed.key
        WHERE keyed.p_id IN (SELECT p_id FROM seeds) AND lk.pl_from IN (SELECT p_id FROM pg)),
topic AS (SELECT p_id FROM seeds UNION SELECT p_id FROM outg UNION SELECT p_id FROM inc),
tp AS (SELECT DISTINCT ON (p_id) * FROM page_history
       WHERE wiki = 'qywiki' AND dump = '20260201' AND p_id IN (SELECT p_id FROM topic)),
tr AS (SELECT p_id, unnest(p_revisions) AS r FROM tp)
"""

TOP_CONTRIBUTORS_RESOLVED_SQL = (_RESOLVED_TOPIC_SQL + """
SELECT r.r_contributor.r_username AS name, r.r_contributor.r_contributor_id AS id,
       r.r_contributor.r_contributor_ip AS ip, count(*) AS count
FROM tr GROUP BY ALL
ORDER BY count DESC, name ASC NULLS LAST, id ASC NULLS LAST, ip ASC NULLS LAST
LIMIT 20
""").replace("{kw}", KEYWORD)

_TOPIC_COUNTS_SQL = _RESOLVED_TOPIC_SQL + """
SELECT r.r_contributor AS c, count(*) AS n, sum(count(*)) OVER () AS total FROM tr GROUP BY ALL"""
CONTRIBUTOR_OVERLAP_BY_TOPIC_SQL = f"""
SELECT a.c.r_username AS name, a.c.r_contributor_id AS id, a.c.r_contributor_ip AS ip,
       a.n AS revisions_a, a.n / a.total AS share_a, b.n AS revisions_b, b.n / b.total AS share_b
FROM ({_TOPIC_COUNTS_SQL.replace("{kw}", KEYWORDS[0])}) a
JOIN ({_TOPIC_COUNTS_SQL.replace("{kw}", KEYWORDS[2])}) b ON a.c IS NOT DISTINCT FROM b.c"""

TOPIC_NEIGHBOURHOOD_RESOLVED_SQL = (_RESOLVED_TOPIC_SQL + """
SELECT t.p_id, (SELECT min(p_title) FROM pg WHERE pg.p_id = t.p_id) AS p_title,
       t.p_id IN (SELECT p_id FROM seeds) AS is_seed, t.p_id IN (SELECT p_id FROM outg) AS is_outgoing,
       t.p_id IN (SELECT p_id FROM inc) AS is_incoming
FROM topic t
""").replace("{kw}", KEYWORD)

TOPIC_ACTIVITY_BY_MONTH_SQL = (_RESOLVED_TOPIC_SQL + """
SELECT substr(r.r_timestamp, 1, 7) AS month, count(*) AS revisions, count(DISTINCT p_id) AS pages,
       count(DISTINCT (r.r_contributor.r_username, r.r_contributor.r_contributor_id,
                       r.r_contributor.r_contributor_ip)) AS contributors
FROM tr GROUP BY 1
""").replace("{kw}", KEYWORD)
