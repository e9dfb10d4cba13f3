"""Personal data of named people taken out of the history master."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path, write_and_read

USERS, ADDRESSES = (1, 8), ("192.0.2.1",)


def mention(words: list[str]) -> str:
    """Pattern of any of ``words`` as written, without a letter or digit beside it."""
    quoted = "|".join(re.sub(r"([^\w\s])", r"\\\1", w) for w in sorted(words))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{quoted})(?![\p{{L}}\p{{N}}])"


def erase_contributors(spark: SparkSession, base_dir: str, user_ids=USERS, addresses=ADDRESSES,
                       lake_dir: str | None = None) -> DataFrame:
    """Rewrite the history master without the given users and addresses.

    Their revisions stay, with an empty contributor as for a deleted one.  Comments
    that mention an address, or a name that one of the users had, go from all
    revisions.  The result is the table ``history_erased`` of the lake; a rerun
    replaces each wiki and dump wholly, so no earlier copy stays in it.  Only the
    users' names come to the driver.

    Returns (wiki, dump, p_id, contributors, comments): how many revisions of each
    changed page lost their contributor or their comment.  Erasing again from the
    rewritten table changes nothing.
    """
    history = tables.read_table(spark, base_dir, tables.HISTORY)
    people = history.select(F.explode("p_revisions.r_contributor").alias("c")).select("c.*")
    names = people.where(F.col("r_contributor_id").isin(*user_ids) & (F.col("r_username") != ""))
    words = [r[0] for r in names.select("r_username").distinct().collect()] + list(addresses)

    def named(c: Column) -> Column:
        return F.coalesce(c["r_contributor_id"].isin(*user_ids), F.lit(False)) | F.coalesce(
            c["r_contributor_ip"].isin(*addresses), F.lit(False))

    def mentioned(comment: Column) -> Column:
        return F.coalesce(F.rlike(comment, F.lit(mention(words))), F.lit(False)) if words else F.lit(False)

    nobody = F.lit(None).cast(schemas.CONTRIBUTOR)
    empty = F.struct(*[nobody[f.name].alias(f.name) for f in schemas.CONTRIBUTOR])
    clean = F.transform("p_revisions", lambda r: r.withField(
        "r_contributor", F.when(named(r["r_contributor"]), empty).otherwise(r["r_contributor"])).withField(
        "r_comment", F.when(~mentioned(r["r_comment"]), r["r_comment"])))
    write_and_read(history.withColumn("p_revisions", clean), lake_path(spark, "history_erased", lake_dir), history)

    count = lambda field, test: F.size(F.filter(f"p_revisions.{field}", test)).cast("long")
    return (history.select("wiki", "dump", "p_id", count("r_contributor", named).alias("contributors"),
                           count("r_comment", mentioned).alias("comments"))
            .where("contributors + comments > 0")
            .groupBy("wiki", "dump", "p_id")
            .agg(F.max("contributors").alias("contributors"), F.max("comments").alias("comments")))
