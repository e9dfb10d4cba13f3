"""Raw dump ingest on small hand-written dumps."""

from __future__ import annotations

import os

import pytest

from palimpsest.functions.titles import repaired_link_title
from palimpsest.plans import ingest
from palimpsest.sources import history_dump, link_dump
from tests.conftest import data_dir
from tests.wiki_builders import write_raw_history, write_raw_links

# The dumps below, deliberately cut-off and malformed parts included, are
# made up for the test.
XML_FILE = "testwiki-20200101-stub-meta-history1.xml"
HEADER = ('<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">\n'
          '  <siteinfo><sitename>Test</sitename></siteinfo>')
PAGE_1 = """  <page>
    <title>Rock &amp; mélodie</title><ns>0</ns><id>1</id><redirect title="Rock"/>
    <revision>
      <id>10</id><timestamp>2020-01-01T00:00:00Z</timestamp>
      <contributor><username>007</username><id>7</id></contributor>
      <minor/><comment> see &lt;/page&gt; </comment>
      <model>wikitext</model><format>text/x-wiki</format>
      <text bytes="12" id="100"/><sha1>abc</sha1>
    </revision>
    <revision>
      <id>11</id><parentid>10</parentid><timestamp>2020-01-02T00:00:00Z</timestamp>
      <contributor><ip>192.0.2.1</ip></contributor><text bytes="0"/><sha1/>
    </revision>
    <revision>
      <id>12</id><parentid/><timestamp>2020-01-03T00:00:00Z</timestamp>
      <contributor deleted="deleted"/><comment deleted="deleted"/><text deleted="deleted"/>
    </revision>
  </page>"""
PAGE_2 = "  <page><title>Vide</title><ns>0</ns><id>2</id></page>"
PAGE_3 = ("  <page><title>Rock</title><ns>0</ns><id>3</id>"
          "<revision><id>20</id><timestamp>2020-01-04T00:00:00Z</timestamp><sha1>x</sha1></revision>"
          "</page>")
FOOTER = "</mediawiki>"
TRUNCATED = "  <page><title>Cut</title><ns>0</ns><id>4</id><revision><id>30</id>"
BAD_ID = "  <page><title>Bad</title><ns>0</ns><id>x5</id></page>"

SQL_FILE = "testwiki-20200101-pagelinks.sql"
SQL_LINES = [
    "-- header comment",
    "INSERT INTO `other` VALUES (9,0,'Ignored',0);",
    "INSERT INTO `pagelinks` VALUES (1,0,'Guitare',0),(1,0,'L\\'Archet',0),(2,4,'Un,_deux',1);",
    "INSERT INTO `pagelinks` VALUES (3,0,'Mélodie',0),(3,0,'Åre',0),(4,0,'a),(b',0),(5,0,NULL,0);",
    "INSERT INTO `pagelinks` VALUES (6,0,'Ok',0),(12x,0,'Bad',0);",
    "INSERT INTO `pagelinks` VALUES (7,0,'Cut',0),(7,0,'Of",
]


def _raw_history(spark, base):
    fragments = [(XML_FILE, x) for x in (HEADER, PAGE_1, PAGE_2, PAGE_3, TRUNCATED, BAD_ID, FOOTER)]
    fragments.append(("testwiki-20200101-md5sums.txt", "d41d8cd98f00b204e9800998ecf8427e  x.xml"))
    write_raw_history(spark, base, fragments)


def test_history_pages_and_revisions(spark, scratch_dir):
    _raw_history(spark, scratch_dir)
    pages = {r.p_id: r for r in ingest.ingest_history_dump(
        spark, scratch_dir, lake_dir=os.path.join(scratch_dir, "lake")).collect()}
    assert set(pages) == {1, 2, 3}
    assert pages[1].p_title == "Rock & mélodie" and (pages[1].wiki, pages[1].dump) == ("testwiki", "20200101")
    assert pages[2].p_revisions == []
    r10, r11, r12 = pages[1].p_revisions
    assert (r10.r_id, r10.r_parent_id, tuple(r10.r_contributor)) == (10, None, ("007", 7, None))
    assert (r10.r_minor, r10.r_comment, tuple(r10.r_text), r10.r_sha1) == (None, " see </page> ", (100, 12), "abc")
    assert (r11.r_parent_id, tuple(r11.r_contributor), r11.r_comment) == (10, (None, None, "192.0.2.1"), None)
    assert (tuple(r11.r_text), r11.r_sha1) == ((-911, 0), None)
    assert (r12.r_parent_id, tuple(r12.r_contributor), tuple(r12.r_text)) == (-911, (None, None, None), (-911, -911))
    # A revision without contributor or text gets structs of nulls.
    (r20,) = pages[3].p_revisions
    assert tuple(r20.r_contributor) == (None, None, None) and tuple(r20.r_text) == (None, None)


def test_history_rejects(spark, scratch_dir):
    _raw_history(spark, scratch_dir)
    rejects = {(r.seq, r.reason) for r in ingest.history_rejects(
        spark, scratch_dir, lake_dir=os.path.join(scratch_dir, "lake")).collect()}
    assert rejects == {(4, "malformed"), (5, "bad_integer")}


def test_xml_redirects(spark, scratch_dir):
    _raw_history(spark, scratch_dir)
    rows = [tuple(r) for r in ingest.xml_redirects(spark, scratch_dir).collect()]
    assert rows == [("testwiki", "20200101", 1, "Rock & mélodie", "Rock", 3)]


def test_redirect_chains(spark, scratch_dir):
    def page(pid, title, target=None):
        redirect = f'<redirect title="{target}"/>' if target is not None else ""
        return (XML_FILE, f"<page><title>{title}</title><ns>0</ns><id>{pid}</id>{redirect}</page>")

    write_raw_history(spark, scratch_dir, [
        page(1, "A", "B"), page(2, "B", "C"), page(3, "C"),          # A -> B -> C
        page(4, "D", "Nowhere"),                                       # broken
        page(5, "E", "F"), page(6, "F", "E"),                          # loop
        page(7, "G", "G"),                                             # self loop
        page(8, "H", "A"),                                             # into a chain
        page(9, "I", "E"),                                             # into a loop
    ])
    got = {r.p_id: (r.final_id, r.hops, r.status) for r in ingest.redirect_chains(spark, scratch_dir).collect()}
    assert got == {1: (3, 2, "ok"), 2: (3, 1, "ok"), 4: (None, None, "broken"),
                   5: (None, None, "loop"), 6: (None, None, "loop"), 7: (None, None, "loop"),
                   8: (3, 3, "ok"), 9: (None, None, "loop")}


def _raw_links(spark, base):
    write_raw_links(spark, base, [(SQL_FILE, line.encode("utf-8")) for line in SQL_LINES]
                    + [("testwiki-20200101-readme.txt", b"INSERT INTO `pagelinks` VALUES (8,0,'No',0);")])


def test_link_rows(spark, scratch_dir):
    _raw_links(spark, scratch_dir)
    rows = ingest.ingest_link_dump(spark, scratch_dir, lake_dir=os.path.join(scratch_dir, "lake"))
    got = sorted((r.pl_from, r.pl_namespace, r.pl_title, r.pl_from_namespace) for r in rows.collect())
    assert got == sorted([
        (1, 0, "Guitare", 0), (1, 0, "L\\'Archet", 0), (2, 4, "Un,_deux", 1),
        (3, 0, "MÃ©lodie", 0), (3, 0, "Ã\x85re", 0), (4, 0, "a),(b", 0), (6, 0, "Ok", 0)])
    assert {(r.wiki, r.dump) for r in rows.collect()} == {("testwiki", "20200101")}


def test_link_rejects(spark, scratch_dir):
    _raw_links(spark, scratch_dir)
    got = sorted((r.line_no, r.tuple, r.reason) for r in ingest.link_rejects(
        spark, scratch_dir, lake_dir=os.path.join(scratch_dir, "lake")).collect())
    assert got == [(4, "(5,0,NULL,0)", "bad_tuple"), (5, "(12x,0,'Bad',0)", "bad_tuple"),
                   (6, None, "truncated")]


def test_repaired_titles(spark):
    stored = ["Guitare", "L\\'Archet", "Un,_deux", "MÃ©lodie", "Ã\x85re", "a),(b", "back\\\\slash"]
    df = spark.createDataFrame([(t,) for t in stored], "t string")
    got = [r[0] for r in df.select(repaired_link_title("t")).collect()]
    assert got == ["Guitare", "L'Archet", "Un, deux", "Mélodie", "Åre", "a),(b", "back\\slash"]


def test_raw_file_readers_split_large_files(spark, scratch_dir):
    xml_dir = os.path.join(scratch_dir, "xml")
    os.makedirs(xml_dir)
    pages = "\n".join(PAGE_2.replace("<id>2</id>", f"<id>{i}</id>").replace("Vide", f"Vide {i}")
                      for i in range(1, 3001))
    with open(os.path.join(xml_dir, XML_FILE), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + pages + "\n" + FOOTER + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        fragments = history_dump.read_fragments(spark, xml_dir)
        assert fragments.rdd.getNumPartitions() > 1
        classified = history_dump.classify(fragments)
        ids = sorted(r.p_id for r in history_dump.page_rows(classified).collect())
        assert ids == list(range(1, 3001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)

    # A file cut off after a complete revision, inside its last page: that
    # page is rejected, the pages before it are kept.
    cut_dir = os.path.join(scratch_dir, "cut")
    os.makedirs(cut_dir)
    cut_at = PAGE_1.index("</revision>") + len("</revision>")
    with open(os.path.join(cut_dir, XML_FILE), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + PAGE_2 + "\n" + PAGE_1[:cut_at])
    classified = history_dump.classify(history_dump.read_fragments(spark, cut_dir))
    assert [r.p_id for r in history_dump.page_rows(classified).collect()] == [2]
    assert [r.reason for r in classified.where("reason IS NOT NULL").collect()] == ["malformed"]

    sql_dir = os.path.join(scratch_dir, "sql")
    os.makedirs(sql_dir)
    with open(os.path.join(sql_dir, SQL_FILE), "wb") as f:
        f.write("\n".join(SQL_LINES).encode("utf-8") + b"\n")
    links = link_dump.link_rows(link_dump.read_lines(spark, sql_dir))
    assert links.count() == 7


def _follow(redirects):
    """Brute-force chain following over {(wiki, dump, p_id): target_id}."""
    out = {}
    for key, target in redirects.items():
        wiki, dump, pid = key
        seen, hops, cur = {pid}, 0, target
        while True:
            hops += 1
            if cur is None:
                out[key] = (None, None, "broken")
                break
            if (wiki, dump, cur) not in redirects:
                out[key] = (cur, hops, "ok")
                break
            if cur in seen:
                out[key] = (None, None, "loop")
                break
            seen.add(cur)
            cur = redirects[(wiki, dump, cur)]
    return out


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_redirect_chains_match_brute_force(spark, tables_name):
    base = data_dir(tables_name)
    redirects = {(r.wiki, r.dump, r.p_id): r.target_id for r in ingest.xml_redirects(spark, base).collect()}
    got = {(r.wiki, r.dump, r.p_id): (r.final_id, r.hops, r.status)
           for r in ingest.redirect_chains(spark, base).collect()}
    assert got == _follow(redirects)
