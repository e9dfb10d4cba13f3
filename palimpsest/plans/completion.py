"""A newer dump that exports only some pages again, completed from the dump before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.operators.revisions import revision_count, unique_pages
from palimpsest.operators.sizing import broadcast_if_small
from palimpsest.plans.dumps import NEW, OLD, WIKI
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path, write_and_read


def complete_partial_dump(spark: SparkSession, base_dir: str, wiki: str = WIKI, old: str = OLD, new: str = NEW,
                          lake_dir: str | None = None, fmt: str = "avro") -> DataFrame:
    """Write whole masters for dump ``new`` and say where each page comes from.

    A page that ``new`` lacks is unchanged: it keeps its history and links of ``old``.
    A page that ``new`` has, even if only as the source of a link, has the links of
    ``new`` alone.  Repeated rows are written once.  The masters go to a lake of their
    own, ``lake_dir``, on which every job over a folder of tables can run; ``base_dir``
    stays as it is.

    Returns (p_id, source, revisions, links), counted in the stored masters.
    """
    target = lake_dir or lake_path(spark, "completed")
    if target.rstrip("/") == base_dir.rstrip("/"):
        raise ValueError("the completed masters need a folder of their own")
    history, links = tables.history(spark, base_dir, wiki), tables.links(spark, base_dir, wiki)
    level = {"wiki": F.lit(wiki), "dump": F.lit(new), "subset": F.lit("full")}
    place = spark.range(1).select(*[v.alias(k) for k, v in level.items()])

    def store(rows: DataFrame, name: str, schema: str) -> DataFrame:
        return write_and_read(rows.withColumns(level), lake_path(spark, f"{name}_{fmt}", target), place,
                              fmt=fmt, avro_schema=schema)

    def of(rows: DataFrame, dump: str) -> DataFrame:
        return rows.where(F.col("dump") == dump)

    # Ids alone are compared; revision arrays move only if the ids are too many to broadcast.
    exported = of(history, new).select("p_id").distinct()
    renewed = broadcast_if_small(exported)
    pages = [unique_pages(of(history, dump), *schemas.HISTORY.fieldNames()) for dump in (new, old)]
    whole = store(pages[0].union(pages[1].join(renewed, "p_id", "left_anti").select(*pages[0].columns)),
                  tables.HISTORY, schemas.HISTORY_AVRO)
    known = broadcast_if_small(exported.toDF("pl_from").union(of(links, new).select("pl_from")).distinct())
    rows = [of(links, dump).select(*schemas.LINK.fieldNames()) for dump in (new, old)]
    whole_links = store(rows[0].union(rows[1].join(known, "pl_from", "left_anti").select(*rows[0].columns)).distinct(),
                        tables.LINKS, schemas.LINK_AVRO)

    counts = whole_links.groupBy(F.col("pl_from").alias("p_id")).agg(F.count("*").alias("links"))
    return (whole.select("p_id", revision_count().alias("revisions"))
            .join(renewed.withColumn("source", F.lit(new)), "p_id", "left").join(counts, "p_id", "left")
            .select("p_id", F.coalesce("source", F.lit(old)).alias("source"), "revisions",
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


# Plain SQL (DuckDB dialect) for the same result.
COMPLETE_PARTIAL_DUMP_SQL = """
WITH h AS (SELECT * FROM page_history WHERE wiki = 'qywiki' AND dump IN ('20260201', '20260301')
           QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY dump DESC) = 1),
l AS (SELECT DISTINCT pl_from, pl_namespace, pl_title, pl_from_namespace, dump FROM page_links
      WHERE wiki = 'qywiki' AND dump IN ('20260201', '20260301')),
known AS (SELECT p_id FROM h WHERE dump = '20260301' UNION SELECT pl_from FROM l WHERE dump = '20260301'),
c AS (SELECT pl_from, count(*) AS n FROM l
      WHERE dump = '20260301' OR pl_from NOT IN (SELECT p_id FROM known) GROUP BY 1)
SELECT p_id, dump AS source, CAST(len(p_revisions) AS BIGINT) AS revisions, coalesce(n, 0) AS links
FROM h LEFT JOIN c ON c.pl_from = p_id
"""
