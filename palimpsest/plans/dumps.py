"""Jobs across dumps of the history and link masters: comparing dumps,
keeping the newest state, flattening, merging the change feed and the
chunked master layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.functions.times import revision_time
from palimpsest.operators.revisions import revisions, unique_pages
from palimpsest.operators.sizing import checkpointed
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path, write_and_read, write_partitioned

WIKI, OLD, NEW = "qywiki", "20260201", "20260301"


def _pages_in_both(history: DataFrame, old: str, new: str) -> DataFrame:
    """p_id present in both dumps."""
    return (history.where(F.col("dump").isin(old, new))
            .groupBy("p_id").agg(F.countDistinct("dump").alias("n"))
            .where(F.col("n") == 2).select("p_id"))


def dump_link_diff(spark: SparkSession, base_dir: str, wiki: str = WIKI, old: str = OLD,
                   new: str = NEW) -> DataFrame:
    """Links added or removed between two dumps, for pages in both."""
    both = _pages_in_both(tables.history(spark, base_dir, wiki), old, new)
    links = (tables.links(spark, base_dir, wiki)
             .where(F.col("dump").isin(old, new))
             .select("dump", "pl_from", "pl_namespace", "pl_title").distinct()
             .join(both.withColumnRenamed("p_id", "pl_from"), "pl_from", "left_semi"))
    key = ["pl_from", "pl_namespace", "pl_title"]
    before = links.where(F.col("dump") == old).select(*key)
    after = links.where(F.col("dump") == new).select(*key)
    added = after.join(before, key, "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(after, key, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def dump_revision_diff(spark: SparkSession, base_dir: str, wiki: str = WIKI, old: str = OLD,
                       new: str = NEW) -> DataFrame:
    """Revisions a newer dump adds to pages already in the older dump."""
    history = tables.history(spark, base_dir, wiki).where(F.col("dump").isin(old, new))
    both = _pages_in_both(history, old, new)
    scoped = history.join(both, "p_id", "left_semi")
    newer = revisions(scoped.where(F.col("dump") == new), ["r_id", "r_timestamp", "c"])
    older = revisions(scoped.where(F.col("dump") == old), ["r_id"])
    return (newer.join(older, ["p_id", "r_id"], "left_anti")
            .select("p_id", "r_id", "r_timestamp",
                    F.col("c.r_username").alias("name"),
                    F.col("c.r_contributor_id").alias("id"),
                    F.col("c.r_contributor_ip").alias("ip")))


def current_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest known state of every page over all dumps of each wiki.

    Sizes are computed per row before the shuffle, so only the narrow
    summary of each page moves; the newest dump wins through a max over a
    struct led by the dump string.
    """
    history = tables.read_table(spark, base_dir, tables.HISTORY)
    rows = history.select(
        "wiki", "p_id",
        F.struct("dump", "p_title", "p_namespace",
                 F.size("p_revisions.r_id").cast("long").alias("revisions"),
                 F.array_max("p_revisions.r_id").alias("last_r_id")).alias("s"))
    newest = rows.groupBy("wiki", "p_id").agg(F.max("s").alias("s"))
    return newest.select("wiki", "p_id", "s.dump", "s.p_title", "s.p_namespace",
                         "s.revisions", "s.last_r_id")


def flatten_revisions(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One row per revision, written as a flat table partitioned by wiki and dump."""
    history = tables.read_table(spark, base_dir, tables.HISTORY)
    flat = revisions(history, ["r_id", "r_parent_id", "r_timestamp", "name", "user_id", "ip",
                               "r_comment", "r_text_bytes", "r_sha1"],
                     page_cols=("wiki", "dump", "p_id", "p_namespace", "p_title"), position=True)
    out = flat.select("p_id", "p_namespace", "p_title", "position", "r_id", "r_parent_id",
                      revision_time("r_timestamp").alias("r_time"), "name", "user_id", "ip",
                      "r_comment", "r_text_bytes", "r_sha1", "wiki", "dump")
    stored = write_and_read(out, lake_path(spark, "flat_revisions", lake_dir), history)
    return stored.select(
        "wiki", "dump", "p_id", "p_namespace", "p_title", "position", "r_id", "r_parent_id",
        "r_time", "name", "user_id", "ip", "r_comment", "r_text_bytes", "r_sha1")


def change_revisions(changes: DataFrame) -> DataFrame:
    """Edits and page creations of the change feed, each rev_id once (its
    first delivery)."""
    rows = changes.where(F.col("rc_type").isin("edit", "new") & F.col("rev_id").isNotNull())
    return (rows.groupBy("rev_id")
            .agg(F.min_by(F.struct(*[c for c in changes.columns if c != "rev_id"]),
                          F.struct("rc_received", "rc_id")).alias("x"))
            .select("rev_id", "x.*"))


def _as_revision(c: DataFrame) -> DataFrame:
    """A change row as a revision struct of the history master."""
    stamp = F.date_format(F.col("rc_timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rev = F.struct(
        F.col("rev_id").alias("r_id"), F.col("parent_id").alias("r_parent_id"),
        stamp.alias("r_timestamp"),
        F.struct(F.col("user_name").alias("r_username"), F.col("user_id").alias("r_contributor_id"),
                 F.col("user_ip").alias("r_contributor_ip")).alias("r_contributor"),
        F.lit(None).cast("string").alias("r_minor"), F.col("comment").alias("r_comment"),
        F.lit(None).cast("string").alias("r_model"), F.lit(None).cast("string").alias("r_format"),
        F.struct(F.lit(None).cast("long").alias("r_text_id"),
                 F.col("new_len").alias("r_text_bytes")).alias("r_text"),
        F.col("sha1").alias("r_sha1"))
    return rev.cast(schemas.REVISION)


def merge_changes_into_history(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                               dump: str = OLD, lake_dir: str | None = None) -> DataFrame:
    """Upsert the change feed into the history master of one dump.

    New revisions (by page and rev_id) are appended to their page, new
    pages are created, and each page takes the namespace and title of its
    latest change.  The merged master is written in the nested schema with
    revisions in r_id order; merging the same feed again adds nothing, and
    a rerun rewrites the same partition.
    """
    stored = unique_pages(tables.history(spark, base_dir, wiki, dump),
                          "p_id", "p_namespace", "p_title", "p_revisions")
    feed = checkpointed(change_revisions(tables.changes(spark, base_dir)))
    stored_ids = stored.select("p_id", F.explode("p_revisions.r_id").alias("rev_id"))
    fresh = feed.join(stored_ids.withColumnRenamed("p_id", "page_id"), ["page_id", "rev_id"], "left_anti")
    added = (fresh.groupBy(F.col("page_id").alias("p_id"))
             .agg(F.collect_list(_as_revision(fresh)).alias("new_revs"),
                  F.count(F.lit(1)).alias("added")))
    latest = (feed.groupBy(F.col("page_id").alias("p_id"))
              .agg(F.max_by(F.struct("page_namespace", "page_title"),
                            F.struct("rc_timestamp", "rev_id")).alias("m")))
    empty = F.array().cast(schemas.HISTORY["p_revisions"].dataType)
    merged = (stored.join(added, "p_id", "full").join(latest, "p_id", "left")
              .select("p_id",
                      F.coalesce("m.page_namespace", "p_namespace").alias("p_namespace"),
                      F.coalesce("m.page_title", "p_title").alias("p_title"),
                      F.array_sort(F.concat(F.coalesce("p_revisions", empty),
                                            F.coalesce("new_revs", empty))).alias("p_revisions"),
                      F.coalesce("added", F.lit(0).cast("long")).alias("added")))
    merged = checkpointed(merged)
    path = lake_path(spark, "merged_history", lake_dir)
    write_partitioned(merged.select("p_title", "p_namespace", "p_id", "p_revisions",
                                    F.lit(wiki).alias("wiki"), F.lit(dump).alias("dump")), path)
    return merged.select("p_id", "p_namespace", "p_title",
                         F.size("p_revisions").cast("long").alias("revisions"),
                         F.array_max("p_revisions.r_id").alias("last_r_id"), "added")


def master_file_layout(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = OLD,
                       rows_per_file: int = 750, lake_dir: str | None = None) -> DataFrame:
    """Write one dump of the history master as files of at most
    ``rows_per_file`` rows and report rows, files and the largest file.

    Dynamic partition overwrite replaces every file of the dump on a rerun.
    The report is computed by Spark from the written files' metadata.
    """
    history = tables.history(spark, base_dir, wiki, dump)
    path = lake_path(spark, "history_master", lake_dir)
    write_partitioned(history, path, max_records=rows_per_file)
    written = spark.read.schema(schemas.HISTORY_MASTER).parquet(path).where(tables.in_dump(wiki, dump))
    per_file = written.groupBy(F.col("_metadata.file_path").alias("f")).agg(F.count(F.lit(1)).alias("n"))
    return per_file.agg(F.sum("n").cast("long").alias("rows"),
                        F.count(F.lit(1)).alias("files"),
                        F.max("n").cast("long").alias("max_rows"))


# Plain SQL (DuckDB dialect) for the jobs above with default parameters.
DUMP_LINK_DIFF_SQL = """
WITH both_ AS (SELECT p_id FROM page_history WHERE wiki = 'qywiki'
               GROUP BY p_id HAVING count(DISTINCT dump) FILTER (WHERE dump IN ('20260201', '20260301')) = 2),
o AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM page_links
      WHERE wiki = 'qywiki' AND dump = '20260201' AND pl_from IN (SELECT p_id FROM both_)),
n AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM page_links
      WHERE wiki = 'qywiki' AND dump = '20260301' AND pl_from IN (SELECT p_id FROM both_))
SELECT *, 'added' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""

DUMP_REVISION_DIFF_SQL = """
WITH both_ AS (SELECT p_id FROM page_history WHERE wiki = 'qywiki'
               GROUP BY p_id HAVING count(DISTINCT dump) FILTER (WHERE dump IN ('20260201', '20260301')) = 2),
n AS (SELECT DISTINCT ON (p_id) p_id, p_revisions FROM page_history
      WHERE wiki = 'qywiki' AND dump = '20260301' AND p_id IN (SELECT p_id FROM both_)),
o AS (SELECT DISTINCT ON (p_id) p_id, p_revisions FROM page_history
      WHERE wiki = 'qywiki' AND dump = '20260201' AND p_id IN (SELECT p_id FROM both_)),
nr AS (SELECT p_id, unnest(p_revisions) AS r FROM n),
orr AS (SELECT p_id, unnest(p_revisions).r_id AS r_id FROM o)
SELECT nr.p_id, r.r_id AS r_id, r.r_timestamp AS r_timestamp, r.r_contributor.r_username AS name,
       r.r_contributor.r_contributor_id AS id, r.r_contributor.r_contributor_ip AS ip
FROM nr WHERE NOT EXISTS (SELECT 1 FROM orr WHERE orr.p_id = nr.p_id AND orr.r_id = nr.r.r_id)
"""

CURRENT_PAGES_SQL = """
SELECT wiki, p_id, dump, p_title, p_namespace, CAST(len(p_revisions) AS BIGINT) AS revisions,
       list_max(list_transform(p_revisions, lambda r: r.r_id)) AS last_r_id
FROM page_history
QUALIFY row_number() OVER (PARTITION BY wiki, p_id ORDER BY dump DESC) = 1
"""

FLATTEN_REVISIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (wiki, dump, p_id) * FROM page_history),
r AS (SELECT wiki, dump, p_id, p_namespace, p_title,
             unnest(range(1, len(p_revisions) + 1)) AS position, unnest(p_revisions) AS r FROM p)
SELECT wiki, dump, p_id, p_namespace, p_title, CAST(position AS INTEGER) AS position,
       r.r_id AS r_id, r.r_parent_id AS r_parent_id,
       CAST(try_strptime(r.r_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS r_time,
       r.r_contributor.r_username AS name, r.r_contributor.r_contributor_id AS user_id,
       r.r_contributor.r_contributor_ip AS ip, r.r_comment AS r_comment,
       r.r_text.r_text_bytes AS r_text_bytes, r.r_sha1 AS r_sha1
FROM r
"""

MERGE_CHANGES_INTO_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (p_id) * FROM page_history WHERE wiki = 'qywiki' AND dump = '20260201'),
c AS (SELECT * FROM revision_changes WHERE rc_type IN ('edit', 'new') AND rev_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY rc_received, rc_id) = 1),
s AS (SELECT p_id, r.r_id AS r_id FROM (SELECT p_id, unnest(p_revisions) AS r FROM p)),
fresh AS (SELECT * FROM c WHERE NOT EXISTS
            (SELECT 1 FROM s WHERE s.p_id = c.page_id AND s.r_id = c.rev_id)),
meta AS (SELECT page_id, page_namespace, page_title FROM c
         QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rc_timestamp DESC, rev_id DESC) = 1),
ids AS (SELECT p_id FROM p UNION SELECT page_id FROM fresh),
allrev AS (SELECT p_id, r_id FROM s UNION ALL SELECT page_id, rev_id FROM fresh),
agg AS (SELECT p_id, count(*) AS revisions, max(r_id) AS last_r_id FROM allrev GROUP BY 1),
ad AS (SELECT page_id AS p_id, count(*) AS added FROM fresh GROUP BY 1)
SELECT ids.p_id, coalesce(meta.page_namespace, p.p_namespace) AS p_namespace,
       coalesce(meta.page_title, p.p_title) AS p_title, coalesce(agg.revisions, 0) AS revisions,
       agg.last_r_id, coalesce(ad.added, 0) AS added
FROM ids LEFT JOIN p ON p.p_id = ids.p_id LEFT JOIN meta ON meta.page_id = ids.p_id
LEFT JOIN agg ON agg.p_id = ids.p_id LEFT JOIN ad ON ad.p_id = ids.p_id
"""
