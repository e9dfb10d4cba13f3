"""Page-links SQL dumps: lines to typed link rows.

A dump is MySQL text; links come from multi-row statements
``INSERT INTO `pagelinks` VALUES (...),(...),...;``.  Each line is one row
(lines are independent, so the work splits by rows), its bytes are read as
Latin-1 (one character per byte), and a statement is cut into items with a
quote-aware pattern, so commas and ``),(`` inside titles stay in them.
Titles keep their SQL backslash escapes as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.sources.dump_names import dump_of, wiki_of

# A line cut right behind it is still a statement.
PREFIX = "INSERT INTO `pagelinks` VALUES"

# One parenthesised item of a VALUES list: unquoted text without
# parentheses, or a quoted string with backslash escapes.
ITEM = r"(?s)\((?:[^()'\\]++|'(?:[^'\\]++|\\.)*+')*+\)"
# A well-formed link tuple: (pl_from, pl_namespace, 'pl_title', pl_from_namespace).
TUPLE = r"(?s)^\((-?\d++),(-?\d++),'((?:[^'\\]++|\\.)*+)',(-?\d++)\)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, file, line_no, line) of the ``.sql`` dump files under
    ``path``, bytes kept.

    The text source keeps each line's bytes as they are; casting to binary
    gives them back for Latin-1 decoding.  Lines read this way carry no
    position (a global line number would need a pass over the whole file),
    so line_id and line_no are null.
    """
    return (spark.read.option("pathGlobFilter", "*.sql").text(path)
            .select(F.lit(None).cast("long").alias("line_id"),
                    F.col("_metadata.file_name").alias("file"),
                    F.lit(None).cast("long").alias("line_no"),
                    F.col("value").cast("binary").alias("line")))


def statements(lines: DataFrame) -> DataFrame:
    """pagelinks statements of ``.sql`` files: adds ``text`` (Latin-1) and
    ``complete`` (ends with a semicolon)."""
    text = F.decode(F.col("line"), "ISO-8859-1")
    return (lines.where(F.col("file").endswith(".sql"))
            .withColumn("text", text)
            .where(F.col("text").startswith(PREFIX))
            .withColumn("complete", F.col("text").endswith(";")))


def parse(lines: DataFrame) -> DataFrame:
    """Every outcome of the pagelinks statements in one pass over the lines.

    A complete statement gives one row per item, with ``ok`` true for a
    well-formed link tuple and the typed link columns; a cut-off statement
    gives one row with ``truncated`` true and a null ``tuple``.
    """
    stmts = statements(lines)
    payload = F.expr(f"substring(text, {len(PREFIX) + 1}, length(text) - {len(PREFIX) + 1})")
    tuples = (F.when(F.col("complete"), F.regexp_extract_all(payload, F.lit(ITEM), 0))
              .otherwise(F.array(F.lit(None).cast("string"))))
    exploded = stmts.select("line_id", "file", "line_no", "complete",
                            F.explode(tuples).alias("tuple"))

    def group(i):
        return F.regexp_extract("tuple", TUPLE, i)

    typed = exploded.select(
        "line_id", "file", "line_no", "tuple",
        group(1).try_cast("long").alias("pl_from"),
        group(2).try_cast("long").alias("pl_namespace"),
        group(3).alias("pl_title"),
        group(4).try_cast("long").alias("pl_from_namespace"),
        (~F.col("complete")).alias("truncated"))
    # A tuple that does not match gives empty groups, hence null numbers.
    ok = (F.col("pl_from").isNotNull() & F.col("pl_namespace").isNotNull()
          & F.col("pl_from_namespace").isNotNull() & ~F.col("truncated"))
    return typed.withColumn("ok", ok)


def link_rows(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Link master rows (repeats kept) with wiki and dump from the file name."""
    parsed = parse(lines) if parsed is None else parsed
    return (parsed.where(F.col("ok"))
            .select("pl_from", "pl_namespace", "pl_title", "pl_from_namespace",
                    wiki_of("file").alias("wiki"), dump_of("file").alias("dump")))


def link_rejects(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Cut-off statements ('truncated') and malformed tuples ('bad_tuple')."""
    parsed = parse(lines) if parsed is None else parsed
    return (parsed.where(~F.col("ok"))
            .select("line_id", "file", "line_no", "tuple",
                    F.when(F.col("truncated"), "truncated").otherwise("bad_tuple").alias("reason"),
                    wiki_of("file").alias("wiki"), dump_of("file").alias("dump")))
