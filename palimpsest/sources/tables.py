"""Readers for the tables a wiki deployment provides.

Each table is a Parquet data set ``<base_dir>/<name>.parquet`` (a file or a
folder of part files), or a master of the lake as the ingest writes it:
``<name>_parquet`` or ``<name>_avro``, partitioned by wiki, dump and subset.
So ``base_dir`` can be a lake.  Jobs see one subset of it, ``full`` unless the
session setting ``palimpsest.subset`` names another.  Readers apply the declared schema, so a missing or
retyped column fails at once instead of deep inside a job, and filter on
wiki and dump so that Parquet pushes the predicate into the scan (or prunes
partitions when the table is partitioned by them).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.sources.lake import FORMATS

HISTORY = "page_history"
LINKS = "page_links"
CHANGES = "revision_changes"
USER_GROUPS = "user_groups"
RAW_HISTORY = "history_xml"
RAW_LINKS = "links_sql"
SUBSET = "palimpsest.subset"

_SCHEMAS = {
    HISTORY: schemas.HISTORY_MASTER,
    LINKS: schemas.LINK_MASTER,
    CHANGES: schemas.CHANGE,
    USER_GROUPS: schemas.USER_GROUP,
    RAW_HISTORY: schemas.RAW_HISTORY,
    RAW_LINKS: schemas.RAW_LINKS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` for a file stream source.

    Written as a one-alternative glob so that the source accepts the table
    whether it is a single file or a folder of part files.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def _load(spark: SparkSession, path: str, name: str, source: str) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing."""
    reader = spark.read.format(source)
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema.

    Masters of the lake also have the column subset.
    """
    table = _load(spark, table_path(base_dir, name), name, "parquet")
    if table is not None:
        return table
    masters = [_load(spark, f"{base_dir.rstrip('/')}/{name}_{fmt}", name, source)
               for fmt, source in FORMATS.items()]
    found = [m for m in masters if m is not None]
    if len(found) != 1:
        raise FileNotFoundError(f"{base_dir} holds {'two masters' if found else 'no table'} {name}")
    subset = spark.conf.get(SUBSET, "full")
    return found[0].where(F.col("subset") == subset) if "subset" in found[0].columns else found[0]


def in_dump(wiki: str | None, dump: str | None) -> Column:
    cond = F.lit(True)
    if wiki is not None:
        cond = cond & (F.col("wiki") == F.lit(wiki))
    if dump is not None:
        cond = cond & (F.col("dump") == F.lit(dump))
    return cond


def history(spark: SparkSession, base_dir: str, wiki: str | None = None,
            dump: str | None = None) -> DataFrame:
    """History master rows of one wiki and dump (all when None)."""
    return read_table(spark, base_dir, HISTORY).where(in_dump(wiki, dump))


def links(spark: SparkSession, base_dir: str, wiki: str | None = None,
          dump: str | None = None) -> DataFrame:
    """Link master rows of one wiki and dump (all when None)."""
    return read_table(spark, base_dir, LINKS).where(in_dump(wiki, dump))


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CHANGES)


def user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, USER_GROUPS)
