"""Exact round trips and stated laws for jobs that have no SQL statement."""

from __future__ import annotations

import math
import os
import shutil
from xml.sax.saxutils import escape, quoteattr

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.plans import dumps, ingest, link_stats
from palimpsest.sources import tables
from tests.conftest import data_dir
from tests.wiki_builders import write_raw_history, write_raw_links

BASE = "sf0.001"


def _render_page(p) -> str:
    """A stored page written back as a dump <page> element."""
    out = [f"  <page>\n    <title>{escape(p.p_title)}</title>\n    <ns>{p.p_namespace}</ns>\n"
           f"    <id>{p.p_id}</id>\n"]
    for r in p.p_revisions:
        out.append(f"    <revision>\n      <id>{r.r_id}</id>\n")
        if r.r_parent_id == -911:
            out.append("      <parentid />\n")
        elif r.r_parent_id is not None:
            out.append(f"      <parentid>{r.r_parent_id}</parentid>\n")
        out.append(f"      <timestamp>{r.r_timestamp}</timestamp>\n")
        c = r.r_contributor
        if c.r_username is not None:
            out.append(f"      <contributor><username>{escape(c.r_username)}</username>"
                       f"<id>{c.r_contributor_id}</id></contributor>\n")
        elif c.r_contributor_ip is not None:
            out.append(f"      <contributor><ip>{escape(c.r_contributor_ip)}</ip></contributor>\n")
        else:
            out.append('      <contributor deleted="deleted" />\n')
        if r.r_comment is not None:
            out.append(f"      <comment>{escape(r.r_comment)}</comment>\n")
        for tag in ("model", "format"):
            v = getattr(r, f"r_{tag}")
            if v is not None:
                out.append(f"      <{tag}>{escape(v)}</{tag}>\n")
        t = r.r_text
        attrs = "".join(f" {name}={quoteattr(str(v))}" for name, v in
                        (("bytes", t.r_text_bytes), ("id", t.r_text_id)) if v != -911)
        out.append(f"      <text{attrs} />\n" if attrs else '      <text deleted="deleted" />\n')
        out.append(f"      <sha1>{r.r_sha1}</sha1>\n" if r.r_sha1 is not None else "      <sha1 />\n")
        out.append("    </revision>\n")
    out.append("  </page>")
    return "".join(out)


def test_history_ingest_round_trip(spark, scratch_dir):
    stored = (tables.history(spark, data_dir(BASE), "qywiki", "20260201")
              .dropDuplicates(["p_id"]).collect())
    name = "qywiki-20260201-stub-meta-history1.xml"
    fragments = ([(name, '<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.11/">'
                         "\n  <siteinfo><sitename>Q</sitename></siteinfo>")]
                 + [(name, _render_page(p)) for p in stored] + [(name, "</mediawiki>")])
    write_raw_history(spark, scratch_dir, fragments)
    back = ingest.ingest_history_dump(spark, scratch_dir, lake_dir=os.path.join(scratch_dir, "lake"))
    cols = ["p_title", "p_namespace", "p_id", "p_revisions"]
    got = sorted(tuple(r) for r in back.select(*cols).collect())
    # An empty element is read as null, so an empty stored string comes back null.
    expected = spark.createDataFrame(stored, schemas.HISTORY_MASTER).select(
        "p_title", "p_namespace", "p_id",
        F.transform("p_revisions", lambda r: r.withField("r_comment", F.nullif(r["r_comment"], F.lit("")))
                    .withField("r_sha1", F.nullif(r["r_sha1"], F.lit("")))).alias("p_revisions"))
    want = sorted(tuple(r) for r in expected.collect())
    assert got == want


def test_link_ingest_round_trip(spark, scratch_dir):
    stored = tables.links(spark, data_dir(BASE), "qywiki", "20260201").collect()
    name = "qywiki-20260201-pagelinks1.sql"
    lines, chunk = [b"-- links"], 50
    for i in range(0, len(stored), chunk):
        # Stored titles are the dump bytes read one per character; escapes are kept.
        tuples = b",".join(b"(%d,%d,'%s',%d)" % (r.pl_from, r.pl_namespace, r.pl_title.encode("latin-1"),
                                                 r.pl_from_namespace) for r in stored[i:i + chunk])
        lines.append(b"INSERT INTO `pagelinks` VALUES " + tuples + b";")
    write_raw_links(spark, scratch_dir, [(name, line) for line in lines])
    back = ingest.ingest_link_dump(spark, scratch_dir, lake_dir=os.path.join(scratch_dir, "lake"))
    key = ["pl_from", "pl_namespace", "pl_title", "pl_from_namespace", "wiki", "dump"]
    assert sorted(tuple(r) for r in back.select(*key).collect()) == \
        sorted(tuple(r[k] for k in key) for r in stored)


def test_master_file_layout_laws(spark, scratch_dir):
    base = data_dir("sf0.01")
    lake = os.path.join(scratch_dir, "lake")
    for n in (750, 100):
        (row,) = dumps.master_file_layout(spark, base, rows_per_file=n, lake_dir=lake).collect()
        expected = tables.history(spark, base, "qywiki", "20260201").count()
        assert row.rows == expected and row.max_rows <= n and row.files >= math.ceil(row.rows / n)
    # The rewrite replaced every file of the dump: the stored rows are the input rows.
    written = spark.read.schema(schemas.HISTORY_MASTER).parquet(os.path.join(lake, "history_master"))
    original = tables.history(spark, base, "qywiki", "20260201")
    assert written.exceptAll(original).count() == 0 and original.exceptAll(written).count() == 0


def test_merge_is_idempotent(spark, scratch_dir):
    base = data_dir("sf0.01")
    lake = os.path.join(scratch_dir, "lake")
    first = {r.p_id: r for r in dumps.merge_changes_into_history(spark, base, lake_dir=lake).collect()}
    # Merge the same feed into the merged master once more.
    again_base = os.path.join(scratch_dir, "again")
    os.makedirs(again_base)
    merged = spark.read.schema(schemas.HISTORY_MASTER).parquet(os.path.join(lake, "merged_history"))
    merged.write.parquet(os.path.join(again_base, "page_history.parquet"))
    shutil.copy(os.path.join(base, "revision_changes.parquet"), again_base)
    second = {r.p_id: r for r in dumps.merge_changes_into_history(
        spark, again_base, lake_dir=os.path.join(scratch_dir, "lake2")).collect()}
    assert set(first) == set(second)
    assert all(second[p].added == 0 and second[p].revisions == first[p].revisions
               and second[p].last_r_id == first[p].last_r_id for p in first)
    revs = merged.select(F.col("p_revisions.r_id").alias("ids")).collect()
    assert all(r.ids == sorted(r.ids) for r in revs)


def test_resolved_titles_law_and_partitioned_output(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    rows = link_stats.resolved_links(spark, data_dir(BASE), lake_dir=lake).collect()
    for r in rows:
        if r.pl_title.isascii() and "\\" not in r.pl_title:
            assert r.title == r.pl_title.replace("_", " ")
    assert os.path.isdir(os.path.join(lake, "resolved_links", "wiki=qywiki", "dump=20260201"))
    dedup = link_stats.links_dedup(spark, data_dir("odd"), lake_dir=lake)
    distinct = pq.read_table(os.path.join(data_dir("odd"), "page_links.parquet")).to_pandas()
    key = ["wiki", "dump", "pl_from", "pl_namespace", "pl_title"]
    assert dedup.count() == len(distinct.drop_duplicates(subset=key))


def test_avro_masters_hold_the_same_rows(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    base = data_dir(BASE)
    for job in (ingest.ingest_history_dump, ingest.ingest_link_dump):
        as_parquet = job(spark, base, lake_dir=lake)
        as_avro = job(spark, base, lake_dir=lake, fmt="avro")
        assert as_avro.exceptAll(as_parquet).count() == 0
        assert as_parquet.exceptAll(as_avro).count() == 0
    assert any(f.endswith(".avro") for _, _, files in os.walk(os.path.join(lake, "page_history_avro"))
               for f in files)
