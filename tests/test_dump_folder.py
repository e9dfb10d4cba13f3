"""A folder of dump files loaded into the lake, and jobs on that lake.

The files are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.plans import ingest, topic
from palimpsest.sources import tables
from palimpsest.sources.lake import write_and_read, write_partitioned

REVISION = ("<revision><id>{}</id><timestamp>2020-01-01T00:00:00Z</timestamp>"
            "<contributor><username>{}</username><id>7</id></contributor></revision>")


def page(p_id, title, *names):
    revisions = "".join(REVISION.format(10 * p_id + i, name) for i, name in enumerate(names))
    return f"<page>\n<title>{title}</title><ns>0</ns><id>{p_id}</id>{revisions}\n</page>\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(text.encode())


def dump_folder(folder, extra=""):
    head, foot = "<mediawiki xml:lang='ab'>\n<siteinfo/>\n", "</mediawiki>\n"
    write(folder, "abwiki-20260101-history1.xml",
          head + page(1, "Jazz", "Ann", "Bob") + "<page>\n<title>Cut</title><ns>0\n" + page(2, "Horn", "Ann") + extra + foot)
    write(folder, "abwiki-20260101-history2.xml", head + page(3, "Other", "Cy") + "<page><title>End</title>")
    write(folder, "abwiki-20260101-pagelinks.sql", "-- links\nINSERT INTO `pagelinks` VALUES (1,0,'Horn',0),(3,0,'Jazz',0);\n")
    write(folder, "cdwiki-20260101-pagelinks.sql", "-- nothing yet\n")
    write(folder, "readme.txt", "<page>\n")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_folder_becomes_masters_that_jobs_read(spark, scratch_dir):
    folder, lake = scratch_dir + "/dumps", scratch_dir + "/lake"
    dump_folder(folder)
    loaded = ingest.load_dump_folder(spark, folder, lake)
    assert rows(loaded) == [
        ("abwiki", "20260101", "full", "history", 2, 3, 3, 4),
        ("abwiki", "20260101", "full", "links", 1, 2, 2, None),
        ("cdwiki", "20260101", "full", "links", 1, 0, 0, None)]
    rejects = spark.read.parquet(lake + "/history_rejects")
    assert rows(rejects.select("file", "reason")) == [
        ("abwiki-20260101-history1.xml", "malformed"), ("abwiki-20260101-history2.xml", "malformed")]
    ranking = topic.top_contributors(spark, lake, wiki="abwiki", dump="20260101")
    assert [tuple(r) for r in ranking.collect()] == [("Ann", 7, None, 2), ("Bob", 7, None, 1), ("Cy", 7, None, 1)]


def test_rerun_replaces_its_own_subset(spark, scratch_dir):
    folder, small, lake = scratch_dir + "/dumps", scratch_dir + "/small", scratch_dir + "/lake"
    dump_folder(folder)
    write(small, "abwiki-20260101-history1.xml", page(1, "Jazz", "Dee"))
    ingest.load_dump_folder(spark, folder, lake)
    ingest.load_dump_folder(spark, small, lake, subset="test")
    held = lambda: rows(tables.history(spark, lake).select("p_id"))
    assert held() == [(1,), (2,), (3,)]
    spark.conf.set(tables.SUBSET, "test")
    try:
        assert held() == [(1,)]
    finally:
        spark.conf.unset(tables.SUBSET)
    ingest.load_dump_folder(spark, small, lake)
    assert held() == [(1,)]


def test_failed_rerun_changes_nothing(spark, scratch_dir):
    row = lambda n: spark.createDataFrame([(i, 0, "T", 0, "ab", "20260101") for i in range(n)], schemas.LINK_MASTER)
    path = scratch_dir + "/links"
    assert write_and_read(row(2), path, row(2)).count() == 2
    broken = row(9).repartition(9).withColumn("pl_title", F.when(F.col("pl_from") < 8, "T").otherwise(F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        write_and_read(broken, path, row(2))
    assert spark.read.parquet(path).count() == 2
    assert write_and_read(row(0), path, row(2)).count() == 0


def test_avro_master_has_the_declared_schema(spark, scratch_dir):
    links = spark.createDataFrame([(1, 0, "T", 0, "ab", "20260101")], schemas.LINK_MASTER)
    path = scratch_dir + "/links"
    write_partitioned(links, path, "avro", avro_schema=schemas.LINK_AVRO)
    (file,) = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".avro")]
    head = open(file, "rb").read()
    assert json.dumps(json.loads(schemas.LINK_AVRO)["fields"], separators=(",", ":")).encode() in head
    with pytest.raises(Exception, match="AVRO_CANNOT_WRITE_NULL_FIELD"):
        write_partitioned(links.withColumn("pl_title", F.lit(None).cast("string")), path, "avro",
                          avro_schema=schemas.LINK_AVRO)
    assert spark.read.schema(schemas.LINK_MASTER).format("org.apache.spark.sql.avro.AvroFileFormat").load(path).count() == 1


def test_page_that_the_avro_master_cannot_hold_is_rejected_alone(spark, scratch_dir):
    folder, lake = scratch_dir + "/dumps", scratch_dir + "/lake"
    dump_folder(folder, extra="<page><ns>0</ns><id>9</id></page>")
    ingest.load_dump_folder(spark, folder, lake)
    assert tables.history(spark, lake).count() == 3
    assert spark.read.parquet(lake + "/history_rejects").where("reason = 'missing_text'").count() == 1
