"""Labels of undone revisions, and scores that beat a constant guess."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from palimpsest.plans import revert_risk
from palimpsest.plans.surviving import restored
from palimpsest.sources import tables
from tests.conftest import data_dir


def test_undone_revisions():
    """Made-up histories, one letter for each text."""
    marks = lambda texts: "".join(map(str, revert_risk.undone(restored(list(texts)))))
    assert [marks(t) for t in ("", "abc", "aba", "abcbad", "abab", "aab")] == ["", "000", "010", "011100", "0110", "000"]


def test_scores_beat_the_share_of_reverted_revisions(spark, scratch_dir):
    base = data_dir("sf0.1")
    rows = revert_risk.revert_risk_model(spark, base, lake_dir=scratch_dir).collect()
    known = revert_risk.revision_features(tables.history(spark, base, "qywiki", "20260201"))
    share = known.where("p_id % 5 != 0").selectExpr("avg(label)").first()[0]
    loss = lambda p, label: -math.log(max(p if label else 1 - p, 1e-15))
    assert len(rows) > 1000 and all(r.p_id % 5 == 0 for r in rows)
    assert sum(loss(r.score, r.label) for r in rows) < sum(loss(share, r.label) for r in rows)
    assert PipelineModel.load(scratch_dir + "/models/revert_risk").transform(known.limit(5)).count() == 5


def test_no_revisions(spark, scratch_dir):
    assert revert_risk.revert_risk_model(spark, data_dir("sf0.001"), wiki="none", lake_dir=scratch_dir).count() == 0


def test_scores_in_a_session_that_observed_metrics(spark, scratch_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert revert_risk.revert_risk_model(spark, data_dir("sf0.001"), lake_dir=scratch_dir).count() > 0
    assert all(0 <= r.score <= 1 for r in revert_risk.revert_risk_model(
        spark, data_dir("sf0.001"), lake_dir=scratch_dir).collect())
