"""How likely a revision is to be reverted, from what is known when it is made."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.times import revision_time
from palimpsest.operators.revisions import unique_pages, zipped_revisions
from palimpsest.operators.sizing import checkpointed
from palimpsest.plans.common import saved_model
from palimpsest.plans.surviving import changes, restored
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path

WIKI, DUMP = "qywiki", "20260201"
FEATURES = ["anonymous", "nameless", "first", "log_position", "no_comment", "log_comment", "grown", "shrunk",
            "log_change", "is_revert", "earlier_reverts", "same_editor", "log_pause"]


def undone(back: list[int | None]) -> list[int]:
    """1 for each revision that a later revert undid; ``back`` names what reverts restore."""
    steps = [0] * (len(back) + 1)
    for i, j in enumerate(back):
        if j is not None:
            steps[j + 1] += 1
            steps[i] -= 1
    return [int(n > 0) for n in accumulate(steps[:-1])]


def _marked(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
    pages = []
    for texts, lengths in zip(hashes.to_pylist(), sizes.to_pylist()):
        back = restored(texts)
        reverts = [int(j is not None) for j in back]
        pages.append([{"label": label, "is_revert": now, "earlier_reverts": sofar - now, "change": change}
                      for label, now, sofar, change in zip(undone(back), reverts, accumulate(reverts), changes(lengths))])
    return pa.array(pages, pa.list_(pa.struct([("label", pa.int32()), ("is_revert", pa.int32()),
                                               ("earlier_reverts", pa.int32()), ("change", pa.int64())])))


def revision_features(history: DataFrame) -> DataFrame:
    """(p_id, r_id, label, features...) of every revision.

    Only the label looks ahead; features use the revision and earlier ones of its
    page.  Each page is one array, so nothing is shuffled.
    """
    fields = zipped_revisions(["r_timestamp", "c", "r_comment", "r_text_bytes", "r_sha1"], sort_by_r_id=True)
    pages = unique_pages(history, "p_id", fields.alias("revs"))
    marked = F.arrow_udf(_marked, "array<struct<label: int, is_revert: int, earlier_reverts: int, change: long>>")
    rows = (pages.withColumn("mark", marked("revs.r_sha1", "revs.r_text_bytes"))
            .withColumn("before", F.transform("revs", lambda r, i: F.when(i > 0, F.get("revs", i - 1))))
            .select("p_id", F.posexplode(F.arrays_zip("revs", "mark", "before")).alias("place", "x"))
            .select("p_id", "place", F.col("x.revs").alias("r"), F.col("x.mark").alias("m"), F.col("x.before").alias("b")))
    pause = F.unix_timestamp(revision_time("r.r_timestamp")) - F.unix_timestamp(revision_time("b.r_timestamp"))
    known = lambda flag: F.coalesce(flag.cast("double"), F.lit(0.0))
    return rows.select(
        "p_id", "r.r_id", "m.label",
        known(F.col("r.c.r_contributor_ip").isNotNull()).alias("anonymous"),
        known(F.col("r.c.r_contributor_ip").isNull() & F.col("r.c.r_contributor_id").isNull()).alias("nameless"),
        known(F.col("place") == 0).alias("first"), F.log1p("place").alias("log_position"),
        known(F.col("r.r_comment").isNull()).alias("no_comment"),
        F.log1p(known(F.length("r.r_comment"))).alias("log_comment"),
        known(F.col("m.change") > 0).alias("grown"), known(F.col("m.change") < 0).alias("shrunk"),
        F.log1p(F.abs("m.change")).alias("log_change"), known(F.col("m.is_revert")).alias("is_revert"),
        F.log1p("m.earlier_reverts").alias("earlier_reverts"),
        known(F.col("r.c").eqNullSafe(F.col("b.c"))).alias("same_editor"),
        F.log1p(F.greatest(known(pause), F.lit(0.0))).alias("log_pause"))


def revert_risk_model(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                      lake_dir: str | None = None) -> DataFrame:
    """Probability that each revision of every fifth page is reverted: (p_id, r_id, label, score).

    The model learns from the other pages and is saved in the lake under
    ``models/revert_risk`` to score new revisions; label tells what happened.
    Without revisions to learn from there is no model, and every score is 0.
    """
    rows = checkpointed(revision_features(tables.history(spark, base_dir, wiki, dump)))
    train, rest = rows.where(F.col("p_id") % 5 != 0), rows.where(F.col("p_id") % 5 == 0)
    if train.isEmpty():
        return rest.select("p_id", "r_id", "label", F.lit(0.0).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)]).fit(train)
    model = saved_model(model, lake_path(spark, "models/revert_risk", lake_dir))
    return model.transform(rest).select("p_id", "r_id", "label", vector_to_array("probability")[1].alias("score"))
