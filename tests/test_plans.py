"""Physical plans: filters reach the scan, only the needed nested fields
are read, and the hot paths stay inside the JVM."""

from __future__ import annotations

import re

from palimpsest.plans import history_stats, topic
from tests.conftest import data_dir


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _history_read_schemas(text: str) -> list[str]:
    schemas = []
    for block in text.split("\n\n"):
        if "Scan parquet" in block and "page_history" in block:
            m = re.search(r"ReadSchema: (.*)", block)
            schemas.append(m.group(1))
    return schemas


def test_topic_ranking_prunes_and_pushes_down(spark):
    text = plan(topic.top_contributors(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "EqualTo(wiki,qywiki)" in text and "EqualTo(dump,20260201)" in text
    schemas = _history_read_schemas(text)
    assert schemas
    for s in schemas:
        assert "r_comment" not in s and "r_sha1" not in s and "r_text" not in s


def test_revision_jobs_read_only_their_fields(spark):
    text = plan(history_stats.contributor_totals(spark, data_dir("sf0.001")))
    (schema,) = _history_read_schemas(text)
    assert "r_contributor" in schema and "r_timestamp" in schema
    assert "r_comment" not in schema and "p_title" not in schema


def test_per_page_sequences_need_no_window_over_pages(spark):
    for df in [history_stats.largest_edits(spark, data_dir("sf0.001")),
               history_stats.revision_gaps(spark, data_dir("sf0.001")),
               history_stats.parent_chain_check(spark, data_dir("sf0.001"))]:
        text = plan(df)
        # Sequences come from each page's own array, never from a window
        # partitioned by page (one heavily edited page would be one task).
        assert "windowspecdefinition(p_id" not in text
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_copies_of_pages_go_without_moving_revisions(spark):
    for job in (history_stats.contributor_totals, history_stats.parent_chain_check,
                topic.top_contributors_resolved):
        blocks = plan(job(spark, data_dir("sf0.001"))).split("\n\n")
        moved = [b for b in blocks if re.match(r"\(\d+\) Exchange", b.strip())]
        assert not [b for b in moved if "revs" in b or "p_revisions" in b]
