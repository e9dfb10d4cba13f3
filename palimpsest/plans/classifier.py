"""Recognising bot accounts from how they edit.

Each registered account is described by features computed from the history
alone: its name, volume and spread of editing, namespaces, edit summaries
and activity rhythm.  Labels come from the bot group memberships.  A
logistic regression (Spark ML) is trained on accounts whose id is not a
multiple of 5, saved to the lake for scoring new accounts, and applied to
the held-out accounts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.times import day, revision_time
from palimpsest.operators.revisions import revisions
from palimpsest.plans.common import active_bots, saved_model
from palimpsest.sources import tables
from palimpsest.sources.lake import lake_path

WIKI, DUMP, AS_OF = "qywiki", "20260201", "2026-02-01 00:00:00"

FEATURES = ["name_bot", "name_has_bot", "log_revisions", "log_pages", "pages_per_revision",
            "no_comment", "comment_len", "distinct_comments", "ns_article", "ns_other",
            "per_day", "night_share", "log_bytes"]


def account_features(history: DataFrame) -> DataFrame:
    """(user_id, features...) for every registered account of the history."""
    revs = revisions(history, ["user_id", "name", "r_timestamp", "r_comment", "r_text_bytes"],
                     page_cols=("p_id", "p_namespace"))
    revs = revs.where(F.col("user_id").isNotNull())
    hour = F.hour(revision_time("r_timestamp"))
    agg = (revs.groupBy("user_id")
           .agg(F.max("name").alias("name"),
                F.count(F.lit(1)).alias("n"),
                F.countDistinct("p_id").alias("pages"),
                F.avg(F.col("r_comment").isNull().cast("double")).alias("no_comment"),
                F.avg(F.coalesce(F.length("r_comment"), F.lit(0))).alias("comment_len"),
                F.countDistinct("r_comment").alias("comments"),
                F.avg((F.col("p_namespace") == 0).cast("double")).alias("ns_article"),
                F.avg((~F.col("p_namespace").isin(0, 1)).cast("double")).alias("ns_other"),
                F.countDistinct(day("r_timestamp")).alias("days"),
                F.avg(hour.between(0, 5).cast("double")).alias("night_share"),
                F.avg(F.when(F.col("r_text_bytes") >= 0, F.col("r_text_bytes"))).alias("bytes")))
    name = F.lower(F.coalesce("name", F.lit("")))
    return agg.select(
        "user_id",
        name.endswith("bot").cast("double").alias("name_bot"),
        name.contains("bot").cast("double").alias("name_has_bot"),
        F.log1p("n").alias("log_revisions"),
        F.log1p("pages").alias("log_pages"),
        (F.col("pages") / F.col("n")).alias("pages_per_revision"),
        "no_comment", "comment_len",
        (F.col("comments") / F.col("n")).alias("distinct_comments"),
        "ns_article", "ns_other",
        F.log1p(F.col("n") / F.greatest(F.col("days"), F.lit(1))).alias("per_day"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.log1p(F.coalesce("bytes", F.lit(0.0))).alias("log_bytes"))


def bot_account_classifier(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                           dump: str = DUMP, as_of: str = AS_OF,
                           lake_dir: str | None = None) -> DataFrame:
    """Train on accounts with id % 5 != 0, save the model, and score the
    held-out accounts: (user_id, label, score)."""
    history = tables.history(spark, base_dir, wiki, dump)
    bots = active_bots(tables.user_groups(spark, base_dir), as_of).withColumn("label", F.lit(1))
    data = (account_features(history).join(bots, "user_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0)).cast("int")))
    train = data.where(F.col("user_id") % 5 != 0)
    held_out = data.where(F.col("user_id") % 5 == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    model = saved_model(model, lake_path(spark, "models/bot_account_classifier", lake_dir))
    return score_accounts(model, held_out)


def score_accounts(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """(user_id, label, score) with score the predicted bot probability."""
    scored = model.transform(accounts)
    return scored.select("user_id", "label",
                         vector_to_array("probability")[1].cast("double").alias("score"))
