"""What the lake holds after reruns, and fragments and lines that must be refused.

The dumps are made up for the tests.
"""

from __future__ import annotations

from palimpsest.plans import history_stats, ingest, link_stats
from palimpsest.schemas import HISTORY_MASTER, LINK_MASTER

FILE = "abwiki-20260101-stub-meta-history1.xml"
REVISION = "<revision><id>{}</id><timestamp>2020-01-01T00:00:00Z</timestamp></revision>"


def page(title, revision=REVISION.format(5), extra=""):
    return f"<page><title>{title}</title><ns>0</ns><id>{len(title)}</id>{extra}{revision}</page>"


def history(spark, folder, fragments, files=None):
    rows = [(i, (files or {}).get(i, FILE), i, x) for i, x in enumerate(fragments)]
    spark.createDataFrame(rows, "chunk_id long, file string, seq long, xml string").write.mode("overwrite").parquet(
        f"{folder}/history_xml.parquet")


def reasons(spark, folder, lake):
    return {r.chunk_id: r.reason for r in ingest.history_rejects(spark, folder, lake).collect()}


def test_fragments_that_cannot_become_pages(spark, scratch_dir):
    history(spark, scratch_dir, [
        "<mediawiki xml:lang='ab'>\n<siteinfo/>", page("Good"), page("Two") + page("Pages"),
        page("NoId", "<revision><timestamp>2020-01-01T00:00:00Z</timestamp></revision>"), "</mediawiki>\n"])
    lake = scratch_dir + "/lake"
    assert reasons(spark, scratch_dir, lake) == {2: "malformed", 3: "bad_integer"}
    assert [r.p_title for r in ingest.ingest_history_dump(spark, scratch_dir, lake).collect()] == ["Good"]


def test_clean_rerun_leaves_no_old_rejects(spark, scratch_dir):
    lake, other = scratch_dir + "/lake", scratch_dir + "/other"
    history(spark, scratch_dir, [page("Good"), "<page>cut"])
    history(spark, other, ["<page>cut"], {0: "cdwiki-20260101-stub-meta-history1.xml"})
    assert reasons(spark, scratch_dir, lake) == {1: "malformed"}
    assert reasons(spark, other, lake) == {0: "malformed"}
    history(spark, scratch_dir, [page("Good"), page("Mended")])
    assert reasons(spark, scratch_dir, lake) == {}
    stored = spark.read.parquet(lake + "/history_rejects").select("wiki").collect()
    assert [r.wiki for r in stored] == ["cdwiki"]


def test_copies_of_a_redirect_in_two_files_count_once(spark, scratch_dir):
    fragment = page("Here", extra='<redirect title="There" />')
    history(spark, scratch_dir, [fragment, fragment, page("There")], {1: FILE.replace("history1", "history2")})
    assert [(r.p_title, r.target_id) for r in ingest.xml_redirects(spark, scratch_dir).collect()] == [("Here", 5)]


def test_statement_cut_behind_values_is_rejected(spark, scratch_dir):
    lines = [b"INSERT INTO `pagelinks` VALUES (1,0,'A',0);", b"INSERT INTO `pagelinks` VALUES"]
    rows = [(i, "abwiki-20260101-pagelinks1.sql", i, bytearray(x)) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file string, line_no long, line binary").write.parquet(
        f"{scratch_dir}/links_sql.parquet")
    found = ingest.link_rejects(spark, scratch_dir, scratch_dir + "/lake").collect()
    assert [(r.line_id, r.tuple, r.reason) for r in found] == [(1, None, "truncated")]
    assert ingest.ingest_link_dump(spark, scratch_dir, scratch_dir + "/lake").count() == 1


def test_other_wikis_in_the_lake_are_not_returned(spark, scratch_dir):
    for wiki in ("ab", "cd"):
        spark.createDataFrame([(1, 0, wiki, 0, wiki, "20260101")] * 2, LINK_MASTER).write.parquet(
            f"{scratch_dir}/{wiki}/page_links.parquet")
        found = link_stats.links_dedup(spark, f"{scratch_dir}/{wiki}", scratch_dir + "/lake").collect()
        assert [(r.wiki, r.pl_title) for r in found] == [(wiki, wiki)]


def test_retention_passes_over_timestamps_without_a_month(spark, scratch_dir):
    def revision(i, stamp):
        return (i, None, stamp, ("Ann", 7, None), None, None, None, None, (1, 1), None)
    row = ("T", 0, 1, [revision(1, "2020-01-05T00:00:00Z"), revision(2, "no time"), revision(3, None)], "qywiki", "20260201")
    spark.createDataFrame([row], HISTORY_MASTER).write.parquet(f"{scratch_dir}/page_history.parquet")
    found = history_stats.contributor_retention(spark, scratch_dir).where("active > 0").collect()
    assert [tuple(r) for r in found] == [("2020-01", 0, 1, 1)]
