"""Builders for small hand-made wiki tables written where jobs read them."""

from __future__ import annotations

import os

from palimpsest import schemas

WIKI, DUMP = "qywiki", "20260201"


def revision(r_id, who, parent=None, ts="2020-01-01T00:00:00Z", comment=None, size=100, sha1=None):
    name, uid, ip = who
    return (r_id, parent, ts, (name, uid, ip), None, comment, "wikitext", "text/x-wiki",
            (r_id, size), sha1 if sha1 is not None else f"sha{r_id}")


def write_history(spark, base_dir, pages, wiki=WIKI, dump=DUMP):
    """pages: (p_id, p_namespace, p_title, [revision tuples])."""
    rows = [(title, ns, pid, revs, wiki, dump) for pid, ns, title, revs in pages]
    df = spark.createDataFrame(rows, schemas.HISTORY_MASTER)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base_dir, "page_history.parquet"))


def write_links(spark, base_dir, links, wiki=WIKI, dump=DUMP):
    """links: (pl_from, pl_namespace, pl_title, pl_from_namespace)."""
    rows = [(f, ns, t, fns, wiki, dump) for f, ns, t, fns in links]
    df = spark.createDataFrame(rows, schemas.LINK_MASTER)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base_dir, "page_links.parquet"))


def write_user_groups(spark, base_dir, rows=()):
    df = spark.createDataFrame(list(rows), schemas.USER_GROUP)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base_dir, "user_groups.parquet"))


def write_raw_history(spark, base_dir, fragments):
    """fragments: (file, xml) in file order; chunk ids and positions are added."""
    rows = [(i, f, i, x) for i, (f, x) in enumerate(fragments)]
    df = spark.createDataFrame(rows, schemas.RAW_HISTORY)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base_dir, "history_xml.parquet"))


def write_raw_links(spark, base_dir, lines):
    """lines: (file, bytes) in file order."""
    rows = [(i, f, i + 1, bytearray(b)) for i, (f, b) in enumerate(lines)]
    df = spark.createDataFrame(rows, schemas.RAW_LINKS)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base_dir, "links_sql.parquet"))
