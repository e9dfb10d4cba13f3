"""Page-history XML dumps: fragments to typed history rows.

A dump is one ``<mediawiki>`` document holding a header (``<siteinfo>``)
and one ``<page>`` element per page.  It is processed as a table of
fragments -- the header, one page element per row, and the footer -- so the
work splits across tasks by rows instead of one task parsing a whole file.
:func:`read_fragments` builds that table from raw files with a text scan
split on ``<page>``.

Each page fragment is parsed with Spark's ``from_xml`` against a declared
schema in which integers are read as strings; they are checked and cast
afterwards, so a bad integer is reported as such instead of failing the
job.  Text is not trimmed, entities are decoded, and empty elements become
null.  Sentinels follow the master's conventions: an empty ``parentid``
and a missing ``text`` attribute are -911.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest import schemas
from palimpsest.sources.dump_names import dump_of, wiki_of

SENTINEL = -911

_S = T.StringType()
_CONTRIBUTOR = T.StructType([
    T.StructField("_deleted", _S), T.StructField("username", _S),
    T.StructField("id", _S), T.StructField("ip", _S)])
_TEXT = T.StructType([
    T.StructField("_bytes", _S), T.StructField("_id", _S), T.StructField("_deleted", _S)])
_REVISION = T.StructType([T.StructField(n, t) for n, t in [
    ("id", _S), ("parentid", _S), ("timestamp", _S), ("contributor", _CONTRIBUTOR),
    ("minor", _S), ("comment", _S), ("model", _S), ("format", _S), ("text", _TEXT),
    ("sha1", _S)]])
# The page element as read: every leaf a string, the corrupt-record column
# set when the fragment is not well-formed XML.
PAGE_XML = T.StructType([
    T.StructField("title", _S), T.StructField("ns", _S), T.StructField("id", _S),
    T.StructField("redirect", T.StructType([T.StructField("_title", _S)])),
    T.StructField("revision", T.ArrayType(_REVISION)),
    T.StructField("_corrupt", _S)])

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreSurroundingSpaces": "false",
}


def read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Fragments (chunk_id, file, seq, xml) of the ``.xml`` dump files
    under ``path``; files read this way carry no fragment positions, so
    chunk_id and seq are null.

    The text source splits records on ``<page>``, so a large file is read
    by many tasks.  Each record holds one page body with its own end tag;
    the start tag is restored and anything after the end tag (the
    ``</mediawiki>`` footer) is cut.  A page cut off before its end tag --
    a truncated file -- keeps no end tag and is rejected as malformed
    instead of passing as a shorter page.  Page elements must not carry
    attributes; escaped text is safe.
    """
    raw = (spark.read.option("pathGlobFilter", "*.xml").option("lineSep", "<page>")
           .text(path)
           .select(F.col("_metadata.file_name").alias("file"), "value"))
    body = F.col("value")
    ends = F.instr(body, "</page>")
    page = F.concat(F.lit("<page>"),
                    F.when(ends > 0, F.substring(body, 1, ends + len("</page>") - 1)).otherwise(body))
    # What precedes the first page: the header, or nothing but white space.
    before = body.rlike(r"^\s*(<\?xml[^>]*>\s*)?<mediawiki[\s>]") | body.rlike(r"^\s*$")
    return (raw.where(~before)
            .select(F.lit(None).cast("long").alias("chunk_id"), "file",
                    F.lit(None).cast("long").alias("seq"), page.alias("xml")))


def _is_int(c: Column) -> Column:
    return c.isNull() | c.try_cast("long").isNotNull()


def classify(fragments: DataFrame, complete: bool = False) -> DataFrame:
    """Add ``kind`` (header, footer, page), ``p`` (the parsed page) and
    ``reason`` (null, 'malformed' or 'bad_integer') to raw fragments.

    With ``complete``, pages without a title and pages with a revision without
    a timestamp are refused too ('missing_text'), as the Avro master
    requires both.
    """
    xml = F.col("xml")
    header = xml.rlike(r"^\s*<mediawiki[\s>]")
    footer = xml.rlike(r"^\s*</mediawiki>\s*$")
    # One page element; text can't hold its tags, as < is escaped there.
    shaped = xml.rlike(r"^\s*<page>") & xml.rlike(r"</page>\s*$") & (F.regexp_count(xml, F.lit("<page>")) == 1)
    parsed = fragments.withColumn(
        "kind", F.when(header, "header").when(footer, "footer").otherwise("page"))
    parsed = parsed.withColumn(
        "p", F.when(F.col("kind") == "page", F.from_xml("xml", PAGE_XML, XML_OPTIONS)))
    p = F.col("p")

    def revision_ok(r):
        parent = r["parentid"]
        return (r["id"].try_cast("long").isNotNull()
                & (parent.isNull() | (parent == "") | parent.try_cast("long").isNotNull())
                & _is_int(r["contributor"]["id"])
                & _is_int(r["text"]["_bytes"]) & _is_int(r["text"]["_id"]))

    integers_ok = (p["ns"].try_cast("long").isNotNull() & p["id"].try_cast("long").isNotNull()
                   & F.coalesce(F.forall(p["revision"], revision_ok), F.lit(True)))
    malformed = ~shaped | p.isNull() | p["_corrupt"].isNotNull()
    reason = (F.when(F.col("kind") != "page", F.lit(None).cast("string"))
              .when(malformed, "malformed")
              .when(~integers_ok, "bad_integer"))
    if complete:
        untimed = F.exists(p["revision"], lambda r: _text(r["timestamp"]).isNull())
        reason = reason.when(p["title"].isNull() | F.coalesce(untimed, F.lit(False)), "missing_text")
    return parsed.withColumn("reason", reason)


def _text(c: Column) -> Column:
    """Element text with empty elements as null."""
    return F.nullif(c, F.lit(""))


def _revision(r) -> Column:
    c, t = r["contributor"], r["text"]
    parent = r["parentid"]
    contributor = F.struct(
        _text(c["username"]).alias("r_username"),
        c["id"].try_cast("long").alias("r_contributor_id"),
        _text(c["ip"]).alias("r_contributor_ip"))
    # Without a text element both fields are null; with one, a missing
    # attribute is the sentinel.
    sentinel = F.lit(SENTINEL).cast("long")
    text = F.struct(
        F.when(t.isNotNull(), F.coalesce(t["_id"].try_cast("long"), sentinel)).alias("r_text_id"),
        F.when(t.isNotNull(), F.coalesce(t["_bytes"].try_cast("long"), sentinel)).alias("r_text_bytes"))
    return F.struct(
        r["id"].try_cast("long").alias("r_id"),
        F.when(parent == "", F.lit(SENTINEL).cast("long"))
         .otherwise(parent.try_cast("long")).alias("r_parent_id"),
        _text(r["timestamp"]).alias("r_timestamp"),
        contributor.alias("r_contributor"),
        _text(r["minor"]).alias("r_minor"),
        _text(r["comment"]).alias("r_comment"),
        _text(r["model"]).alias("r_model"),
        _text(r["format"]).alias("r_format"),
        text.alias("r_text"),
        _text(r["sha1"]).alias("r_sha1"))


def outcomes(classified: DataFrame) -> DataFrame:
    """Every page fragment as its history row in ``page``, or with the reason why it has none.

    The raw text isn't kept, so this is what a job stores that needs both.
    """
    p = F.col("p")
    empty = F.array().cast(T.ArrayType(schemas.REVISION))
    revisions = F.coalesce(F.transform(p["revision"], _revision).cast(T.ArrayType(schemas.REVISION)), empty)
    page = F.struct(p["title"].alias("p_title"),
                    p["ns"].try_cast("long").alias("p_namespace"),
                    p["id"].try_cast("long").alias("p_id"),
                    revisions.alias("p_revisions"))
    return (classified.where(F.col("kind") == "page")
            .select("chunk_id", "file", "seq", "reason", F.when(F.col("reason").isNull(), page).alias("page"),
                    wiki_of("file").alias("wiki"), dump_of("file").alias("dump")))


def accepted(outcomes: DataFrame) -> DataFrame:
    """History master rows of the pages without fault (copies kept)."""
    return outcomes.where(F.col("reason").isNull()).select("page.*", "wiki", "dump")


def rejected(outcomes: DataFrame) -> DataFrame:
    """(chunk_id, file, seq, reason, wiki, dump) of fragments that cannot
    become pages."""
    return (outcomes.where(F.col("reason").isNotNull())
            .select("chunk_id", "file", "seq", "reason", "wiki", "dump"))


def page_rows(classified: DataFrame) -> DataFrame:
    """History master rows from accepted page fragments (copies kept)."""
    return accepted(outcomes(classified))


def titles(classified: DataFrame) -> DataFrame:
    """(wiki, dump, p_id, p_title, target, fragment) of accepted pages.

    ``target`` is the title that the page redirects to, if any; ``fragment`` is
    a digest of the page's raw text, equal for pages repeated verbatim.
    """
    p = F.col("p")
    return (classified.where((F.col("kind") == "page") & F.col("reason").isNull())
            .select(wiki_of("file").alias("wiki"), dump_of("file").alias("dump"),
                    p["id"].try_cast("long").alias("p_id"), p["title"].alias("p_title"),
                    p["redirect"]["_title"].alias("target"), F.sha2("xml", 256).alias("fragment")))
