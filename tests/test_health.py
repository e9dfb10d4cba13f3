"""The report on a new dump, where every rule is broken and on an empty dump."""

from __future__ import annotations

from palimpsest.plans import health
from palimpsest.sources.lake import lake_path
from tests.wiki_builders import revision, write_history, write_links

ANN = ("Ann", 1, None)


def test_every_broken_rule_is_counted_and_listed(spark, scratch_dir):
    first, second = revision(10, ANN), revision(11, ANN, parent=10, ts="2019-01-01T00:00:00Z", size=-911)
    page = (1, 0, "Jazz", [first, second])
    write_history(spark, scratch_dir, [
        page, page, (2, 0, "Jazz", [revision(10, ANN, parent=99), revision(12, ANN, parent=99), revision(13, ANN, parent=-911)]),
        (3, 1, "Discussion:Gare", [])])
    write_links(spark, scratch_dir, [(1, 0, "Gare", 0), (1, 0, "Gare", 0), (3, 0, "Jazz", 0), (9, 0, "Jazz", 0)])
    report = {r.check_name: (r.tested, r.violations) for r in
              health.dump_health_report(spark, scratch_dir, lake_dir=scratch_dir).collect()}
    assert report == {
        "repeated_page": (3, 1), "shared_title": (2, 1), "shared_revision": (4, 1), "time_backwards": (5, 1),
        "lost_parent": (5, 3), "unknown_size": (5, 1), "repeated_link": (3, 1), "unknown_source": (3, 1),
        "wrong_namespace": (2, 1)}
    stored = spark.read.parquet(lake_path(spark, "dump_health", scratch_dir)).where("violating IS NOT NULL")
    listed = {(r.check_name, r.violating, r.tested) for r in stored.collect()}
    assert len(listed) == 10
    assert {("lost_parent", '{"p_id":2,"parent":99}', 2), ("time_backwards", '{"p_id":1,"r_id":11}', 1)} <= listed


def test_empty_dump_has_all_checks(spark, scratch_dir):
    write_history(spark, scratch_dir, [])
    write_links(spark, scratch_dir, [])
    report = health.dump_health_report(spark, scratch_dir, lake_dir=scratch_dir).collect()
    assert sorted(map(tuple, report)) == sorted((name, 0, 0) for name in health.CHECKS)
