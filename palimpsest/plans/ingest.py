"""Dump ingest: raw page-history and page-links dumps to the lake.

The dumps come as files in a folder (:func:`load_dump_folder`) or as raw
tables with one row per XML fragment or SQL line.  Either way the typed masters
are written partitioned by wiki, dump and subset, with the rejects beside them.
A rerun, or a restart after a failure, replaces only the partitions of the
dumps it ingests, so every page and link ends up stored exactly once.  Neither
ingest shuffles: parsing is row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.functions.contributors import KEY, rank_order
from palimpsest.operators.graph import follow_redirects
from palimpsest.operators.sizing import checkpointed, spread
from palimpsest.sources import history_dump, link_dump, tables
from palimpsest.sources.dump_names import dump_of, wiki_of
from palimpsest.sources.lake import lake_path, write_and_read

HISTORY_ROWS_PER_FILE = 750
LINKS_PER_FILE = 1_000_000
FULL = "full"


def _xml_fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragments of the ``.xml`` files in the raw history table."""
    return spread(tables.read_table(spark, base_dir, tables.RAW_HISTORY).where(F.col("file").endswith(".xml")))


def _sql_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(tables.read_table(spark, base_dir, tables.RAW_LINKS)
                  .where(F.col("file").endswith(".sql")))


def _dumps(files: DataFrame) -> DataFrame:
    """(wiki, dump) of every file name in ``files``."""
    return files.select("file").distinct().select(wiki_of("file").alias("wiki"), dump_of("file").alias("dump"))


def _table_dumps(spark: SparkSession, base_dir: str, table: str, suffix: str) -> DataFrame:
    return _dumps(tables.read_table(spark, base_dir, table).where(F.col("file").endswith(suffix)))


def _store(rows: DataFrame, name: str, dumps: DataFrame, lake_dir: str | None, subset: str,
           **how) -> DataFrame:
    """Replace ``subset`` of every dump in a table of the lake; the stored rows."""
    level = F.lit(subset).alias("subset")
    path = lake_path(rows.sparkSession, name, lake_dir)
    return write_and_read(rows.select("*", level), path, dumps.select("*", level), **how)


def _store_history(fragments: DataFrame, dumps: DataFrame, lake_dir: str | None, subset: str,
                   rows_per_file: int, fmt: str) -> DataFrame:
    """Write the history master and its rejects from one parse of the fragments; the master.

    Only the typed rows are stored in between, not the raw text.
    """
    parsed = checkpointed(history_dump.outcomes(history_dump.classify(fragments, complete=fmt == "avro")))
    master = _store(history_dump.accepted(parsed), f"{tables.HISTORY}_{fmt}", dumps, lake_dir, subset,
                    fmt=fmt, max_records=rows_per_file, avro_schema=schemas.HISTORY_AVRO)
    _store(history_dump.rejected(parsed), "history_rejects", dumps, lake_dir, subset)
    return master


def _store_links(lines: DataFrame, dumps: DataFrame, lake_dir: str | None, subset: str,
                 links_per_file: int, fmt: str) -> DataFrame:
    """Write the link master and its rejects from one parse of the lines; the master."""
    parsed = checkpointed(link_dump.parse(lines))
    master = _store(link_dump.link_rows(None, parsed), f"{tables.LINKS}_{fmt}", dumps, lake_dir, subset,
                    fmt=fmt, max_records=links_per_file, avro_schema=schemas.LINK_AVRO)
    _store(link_dump.link_rejects(None, parsed), "link_rejects", dumps, lake_dir, subset)
    return master


def load_dump_folder(spark: SparkSession, folder: str, lake_dir: str | None = None, subset: str = FULL,
                     fmt: str = "avro") -> DataFrame:
    """Load the dump files in ``folder`` into the lake and say what it now holds of them.

    ``.xml`` files become the history master, ``.sql`` files the link master;
    other files are skipped.  Wiki and dump come from the file names.  Large
    files are read by many tasks, and a page cut off in the middle is rejected
    alone.  ``subset`` names the part of the dump that the folder holds; a rerun
    replaces that wiki, dump and subset wholly.  Every job that takes a folder of
    tables can then run on ``lake_dir``.

    Returns (wiki, dump, subset, master, files, rows, pages, revisions), counted
    in the stored masters; revisions is null for links.
    """
    def files(suffix):
        # Only names are selected, so no file is opened here.
        found = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
        return checkpointed(found.select(F.element_at(F.split("path", "/"), -1).alias("file")))

    level = F.lit(subset).alias("subset")
    xml, sql = files(".xml"), files(".sql")
    history = _store_history(spread(history_dump.read_fragments(spark, folder)), _dumps(xml), lake_dir, subset,
                             HISTORY_ROWS_PER_FILE, fmt)
    links = _store_links(spread(link_dump.read_lines(spark, folder)), _dumps(sql), lake_dir, subset,
                         LINKS_PER_FILE, fmt)

    def summary(names, master, stored, page, revisions):
        dump = [F.nullif(f("file"), F.lit("")).alias(c) for f, c in ((wiki_of, "wiki"), (dump_of, "dump"))]
        loaded = names.groupBy(*dump).agg(F.count("*").alias("files"))
        held = (stored.groupBy(F.col("wiki").alias("_wiki"), F.col("dump").alias("_dump"))
                .agg(F.count("*").alias("rows"), F.count_distinct(page).alias("pages"), revisions.alias("revisions")))
        same = F.col("wiki").eqNullSafe(F.col("_wiki")) & F.col("dump").eqNullSafe(F.col("_dump"))
        none = F.lit(0).cast("long")
        return loaded.join(held, same, "left").select(
            "wiki", "dump", level, F.lit(master).alias("master"), "files",
            F.coalesce("rows", none).alias("rows"), F.coalesce("pages", none).alias("pages"),
            (F.coalesce("revisions", none) if master == "history" else F.col("revisions")).alias("revisions"))

    return (summary(xml, "history", history, "p_id", F.sum(F.size("p_revisions")))
            .unionByName(summary(sql, "links", links, "pl_from", F.lit(None).cast("long"))))


def ingest_history_dump(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                        rows_per_file: int = HISTORY_ROWS_PER_FILE, fmt: str = "parquet") -> DataFrame:
    """Parse the raw history dump into the history master and quarantine
    the fragments that cannot become pages.  Returns the stored master.

    ``fmt`` is "parquet" (default; nested fields can be pruned on read) or
    "avro" (a row format many existing wiki lakes use).
    """
    dumps = _table_dumps(spark, base_dir, tables.RAW_HISTORY, ".xml")
    return _store_history(_xml_fragments(spark, base_dir), dumps, lake_dir, FULL, rows_per_file, fmt).drop("subset")


def history_rejects(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Fragments of ``.xml`` files that are neither the header, the footer
    nor a well-formed page with valid integers, written beside the master."""
    found = history_dump.outcomes(history_dump.classify(_xml_fragments(spark, base_dir)))
    stored = _store(history_dump.rejected(found), "history_rejects",
                    _table_dumps(spark, base_dir, tables.RAW_HISTORY, ".xml"), lake_dir, FULL)
    return stored.select("chunk_id", "file", "seq", "reason")


def _redirects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redirects of accepted pages with the page their target names; a page
    repeated verbatim in any file of the dump counts once."""
    pages = checkpointed(history_dump.titles(history_dump.classify(_xml_fragments(spark, base_dir))))
    redirects = (pages.where(F.col("target").isNotNull())
                 .dropDuplicates(["wiki", "dump", "fragment"]).drop("fragment"))
    targets = (pages.groupBy("wiki", "dump", F.col("p_title").alias("target"))
               .agg(F.min("p_id").alias("target_id")))
    return redirects.join(targets, ["wiki", "dump", "target"], "left")


def xml_redirects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The redirect each page declares, resolved to a page id when the
    target title exists in the same dump."""
    return _redirects(spark, base_dir).select("wiki", "dump", "p_id", "p_title", "target", "target_id")


def redirect_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each redirect followed to its final page; broken chains and loops
    are flagged."""
    edges = _redirects(spark, base_dir).select("wiki", "dump", "p_id", "target_id").distinct()
    return follow_redirects(edges)


def ingest_link_dump(spark: SparkSession, base_dir: str, lake_dir: str | None = None,
                     links_per_file: int = LINKS_PER_FILE, fmt: str = "parquet") -> DataFrame:
    """Parse the raw links dump into the link master (at most
    ``links_per_file`` rows per file, in ``fmt``: "parquet" or "avro") and
    write its rejects beside it."""
    dumps = _table_dumps(spark, base_dir, tables.RAW_LINKS, ".sql")
    stored = _store_links(_sql_lines(spark, base_dir), dumps, lake_dir, FULL, links_per_file, fmt)
    return stored.select("wiki", "dump", "pl_from", "pl_namespace", "pl_title", "pl_from_namespace")


def link_rejects(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Cut-off pagelinks statements and malformed tuples of the links dump."""
    stored = _store(link_dump.link_rejects(_sql_lines(spark, base_dir)), "link_rejects",
                    _table_dumps(spark, base_dir, tables.RAW_LINKS, ".sql"), lake_dir, FULL)
    return stored.select("line_id", "file", "line_no", "tuple", "reason")


def dump_to_ranking(spark: SparkSession, base_dir: str, keyword: str = "jazz",
                    wiki: str = "qxwiki", dump: str = "20260201", k: int = 20,
                    lake_dir: str | None = None) -> DataFrame:
    """The whole workflow in one job: ingest both raw dumps into the lake,
    then rank the top contributors to ``keyword`` over what was stored."""
    from palimpsest.plans.topic import _literal_counts

    history = ingest_history_dump(spark, base_dir, lake_dir).where(tables.in_dump(wiki, dump))
    links = ingest_link_dump(spark, base_dir, lake_dir).where(tables.in_dump(wiki, dump))
    counts = _literal_counts(history, links, [keyword])
    return counts.orderBy(*rank_order()).limit(k).select(*KEY, "count")


# Plain SQL (DuckDB dialect) for the link ingest: bytes decoded one
# character per byte (each byte from 0x80 up rewritten as the UTF-8 form of
# the Latin-1 character it stands for), statements cut into items, items
# matched as tuples.
_LINK_ITEMS = r"""
WITH h AS (SELECT line_id, file, line_no,
                  regexp_replace(hex(line), '(..)', ' \1', 'g') AS hx
           FROM links_sql WHERE file LIKE '%.sql'),
l AS (SELECT line_id, file, line_no,
             decode(unhex(replace(
               regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hx,
                 ' C(.)', ' C38\1', 'g'), ' D(.)', ' C39\1', 'g'), ' E(.)', ' C3A\1', 'g'),
                 ' F(.)', ' C3B\1', 'g'), ' ([89AB].)', ' C2\1', 'g'), ' ', ''))) AS text
      FROM h),
s AS (SELECT *, regexp_extract(file, '^([^-/]+)-(\d{8})-', 1) AS wiki,
             regexp_extract(file, '^([^-/]+)-(\d{8})-', 2) AS dump
      FROM l WHERE starts_with(coalesce(text, ''), 'INSERT INTO `pagelinks` VALUES')),
it AS (SELECT s.*, unnest(regexp_extract_all(
          substr(text, 32, length(text) - 32),
          '(?s)\((?:[^()''\\]|''(?:[^''\\]|\\.)*'')*\)')) AS tuple
       FROM s WHERE ends_with(text, ';')),
tp AS (SELECT *, regexp_extract(tuple, '(?s)^\((-?\d+),(-?\d+),''((?:[^''\\]|\\.)*)'',(-?\d+)\)$',
                                ['f', 'ns', 't', 'fns']) AS g FROM it)
"""

INGEST_LINK_DUMP_SQL = _LINK_ITEMS + """
SELECT wiki, dump, TRY_CAST(g.f AS BIGINT) AS pl_from, TRY_CAST(g.ns AS BIGINT) AS pl_namespace,
       g.t AS pl_title, TRY_CAST(g.fns AS BIGINT) AS pl_from_namespace
FROM tp WHERE g.f <> '' AND TRY_CAST(g.f AS BIGINT) IS NOT NULL
  AND TRY_CAST(g.ns AS BIGINT) IS NOT NULL AND TRY_CAST(g.fns AS BIGINT) IS NOT NULL
"""

LINK_REJECTS_SQL = _LINK_ITEMS + """
SELECT line_id, file, line_no, NULL::VARCHAR AS tuple, 'truncated' AS reason
FROM s WHERE NOT ends_with(text, ';')
UNION ALL
SELECT line_id, file, line_no, tuple, 'bad_tuple' AS reason FROM tp
WHERE g.f = '' OR TRY_CAST(g.f AS BIGINT) IS NULL OR TRY_CAST(g.ns AS BIGINT) IS NULL
   OR TRY_CAST(g.fns AS BIGINT) IS NULL
"""
