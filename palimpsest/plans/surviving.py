"""What contributors wrote that no later revert undid."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.contributors import KEY, contributor_fields
from palimpsest.operators.revisions import unique_pages, zipped_revisions
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"
SENTINEL = -911


def restored(hashes: list[str | None]) -> list[int | None]:
    """For each revision the earlier one whose text it restores, if it is a revert."""
    last, found = {}, []
    for i, text in enumerate(hashes):
        # The text of the revision before is only in ``last`` from here on.
        revert = text is not None and i > 0 and hashes[i - 1] != text
        found.append(last.get(text) if revert else None)
        if text is not None:
            last[text] = i
    return found


def survivors(hashes: list[str | None]) -> list[bool]:
    """Whether each revision still stands: the way back from the last one jumps over what reverts undid."""
    back, standing = restored(hashes), [False] * len(hashes)
    i = len(hashes) - 1
    while i >= 0:
        if back[i] is None:
            standing[i] = True
            i -= 1
        else:
            i = back[i]
    return standing


def changes(sizes: list[int | None]) -> list[int]:
    """Growth of the page by each revision; an unknown size is the known one before."""
    known, found = 0, []
    for size in sizes:
        size = known if size is None or size == SENTINEL else size
        found.append(size - known)
        known = size
    return found


def _fates(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
    pages = [[{"stands": s, "change": c} for s, c in zip(survivors(h), changes(n))]
             for h, n in zip(hashes.to_pylist(), sizes.to_pylist())]
    return pa.array(pages, pa.list_(pa.struct([("stands", pa.bool_()), ("change", pa.int64())])))


def surviving_contributions(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Revisions of every contributor, how many of them survive, and the bytes these added and removed.

    A revert restores the latest earlier revision with the same text, unless that
    is the one right before it; what lies between doesn't survive, nor does the
    revert itself.  A page's history is one array, so no revision is shuffled before
    contributors are counted.
    """
    revisions = zipped_revisions(["r_text_bytes", "r_sha1", "c"], sort_by_r_id=True)
    pages = unique_pages(tables.history(spark, base_dir, wiki, dump), revisions.alias("revs"))
    fates = F.arrow_udf(_fates, "array<struct<stands: boolean, change: long>>")
    rows = (pages.select("revs.c", fates("revs.r_sha1", "revs.r_text_bytes").alias("fate"))
            .select(F.explode(F.arrays_zip("c", "fate")).alias("r")).select("r.c", "r.fate"))
    grown = F.when(F.col("fate.stands"), F.col("fate.change")).otherwise(0)
    return (rows.select(*contributor_fields("c"), F.col("fate.stands").alias("stands"), grown.alias("grown"))
            .groupBy(*KEY).agg(F.count("*").alias("revisions"), F.count_if("stands").alias("surviving"),
                               F.sum(F.greatest("grown", F.lit(0))).alias("bytes_added"),
                               F.sum(F.greatest(-F.col("grown"), F.lit(0))).alias("bytes_removed")))
