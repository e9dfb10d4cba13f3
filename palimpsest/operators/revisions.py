"""Page deduplication and revision flattening over the history master.

A history row holds a whole page with its revisions in an array.  Repeated
rows of one (wiki, dump, p_id) are exact copies, so most analyses first
drop them.  Copies are found on the page keys and the places of the rows in
their files; the revision arrays stay where they were read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.sizing import broadcast_if_small

PAGE_KEY = ("wiki", "dump", "p_id")
# A repeated page takes about 250 bytes with the path of its file.
MAX_BROADCAST_REPEATS = 200_000

# Short names for revision fields, as paths inside p_revisions.
FIELDS = {
    "r_id": "r_id",
    "r_parent_id": "r_parent_id",
    "r_timestamp": "r_timestamp",
    "c": "r_contributor",
    "name": "r_contributor.r_username",
    "user_id": "r_contributor.r_contributor_id",
    "ip": "r_contributor.r_contributor_ip",
    "r_minor": "r_minor",
    "r_comment": "r_comment",
    "r_model": "r_model",
    "r_format": "r_format",
    "r_text_id": "r_text.r_text_id",
    "r_text_bytes": "r_text.r_text_bytes",
    "r_sha1": "r_sha1",
}


def unique_pages(history: DataFrame, *cols) -> DataFrame:
    """``cols`` of every page, copies of a page left out.

    The first row of each repeated page stays, by file and position in it.
    Repeated pages are few, so they are broadcast after a check of their
    number; beyond it the join shuffles.  Files without row positions (Avro)
    have their copies removed by comparing the rows.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = history.select(*PAGE_KEY, place.alias("place"))
    except AnalysisException:
        return history.select(*cols).distinct()
    repeats = (placed.groupBy(*PAGE_KEY)
               .agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1")
               .select(*[F.col(k).alias(f"_{k}") for k in PAGE_KEY], "_first"))
    repeats = broadcast_if_small(repeats, MAX_BROADCAST_REPEATS)
    rows = history.select(F.struct(*cols).alias("_page"), place.alias("_place"),
                          *[F.col(k).alias(f"_row_{k}") for k in PAGE_KEY])
    same = [F.col(f"_row_{k}").eqNullSafe(F.col(f"_{k}")) for k in PAGE_KEY]
    later = same + [F.col("_place") > F.col("_first")]
    return rows.join(repeats, later, "left_anti").select("_page.*")


def zipped_revisions(fields: list[str], sort_by_r_id: bool = False) -> Column:
    """An array of structs holding only ``fields`` of each revision.

    Built with ``arrays_zip`` over ``p_revisions.<field>`` so that nested
    schema pruning reads nothing else from Parquet.  With ``sort_by_r_id``
    the array is ordered by r_id (``r_id`` is put first and the structs are
    sorted).
    """
    names = list(fields)
    if sort_by_r_id:
        names = ["r_id"] + [n for n in names if n != "r_id"]
    arrays = [F.col(f"p_revisions.{FIELDS.get(n, n)}").alias(n) for n in names]
    zipped = F.arrays_zip(*arrays)
    return F.array_sort(zipped) if sort_by_r_id else zipped


def revisions(history: DataFrame, fields: list[str], page_cols=("p_id",),
              position: bool = False, sort_by_r_id: bool = False,
              dedup: bool = True) -> DataFrame:
    """Flatten pages into one row per revision.

    ``page_cols`` are carried from the page; ``fields`` are names from
    ``FIELDS``.  Copies of a page are left out unless ``dedup`` is
    False (the literal topic ranking counts every copy).  With ``position``
    a 1-based ``position`` column gives the place in the (optionally
    r_id-sorted) array.  Flattening is a narrow ``Generate``: no shuffle.
    """
    page_cols = list(page_cols)
    cols = [*page_cols, zipped_revisions(fields, sort_by_r_id).alias("_revs")]
    pages = unique_pages(history, *cols) if dedup else history.select(*cols)
    if position:
        flat = pages.select(*page_cols, F.posexplode("_revs").alias("_pos", "_r"))
        return flat.select(*page_cols, (F.col("_pos") + 1).cast("int").alias("position"), "_r.*")
    return pages.select(*page_cols, F.inline("_revs"))


def revision_count() -> Column:
    """Number of revisions of a page (0 for an empty array)."""
    return F.size(F.col("p_revisions.r_id")).cast("long")
