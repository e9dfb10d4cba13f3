"""Which dump files were delivered, and for which wiki and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.sources import tables
from palimpsest.sources.dump_names import dump_of, wiki_of


def dump_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file of the raw dump tables with what the ingest makes of it.

    (file, kind, wiki, dump, stem, rows): kind is 'history' for ``.xml``,
    'links' for ``.sql`` and 'other' for anything else (checksums, readmes),
    which the ingest skips; stem is the name without its extension, the name
    the ingest's output is known by; rows counts fragments or lines.
    """
    xml = tables.read_table(spark, base_dir, tables.RAW_HISTORY).select("file")
    sql = tables.read_table(spark, base_dir, tables.RAW_LINKS).select("file")
    files = xml.unionByName(sql).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    kind = (F.when(F.col("file").endswith(".xml"), "history")
            .when(F.col("file").endswith(".sql"), "links").otherwise("other"))
    return files.select("file", kind.alias("kind"),
                        F.nullif(wiki_of("file"), F.lit("")).alias("wiki"),
                        F.nullif(dump_of("file"), F.lit("")).alias("dump"),
                        F.regexp_replace("file", r"\.[^.]*$", "").alias("stem"), "rows")


DUMP_DISCOVERY_SQL = r"""
WITH f AS (SELECT file FROM history_xml UNION ALL SELECT file FROM links_sql)
SELECT file,
       CASE WHEN file LIKE '%.xml' THEN 'history' WHEN file LIKE '%.sql' THEN 'links'
            ELSE 'other' END AS kind,
       nullif(regexp_extract(file, '^([^-/]+)-(\d{8})-', 1), '') AS wiki,
       nullif(regexp_extract(file, '^([^-/]+)-(\d{8})-', 2), '') AS dump,
       regexp_replace(file, '\.[^.]*$', '') AS stem, count(*) AS rows
FROM f GROUP BY file
"""
