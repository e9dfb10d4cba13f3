"""From raw documents to training shards.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as a Parquet table in the shared folder, so a stage that
fails can be repeated alone.

1. quality: documents that the quality rules reject go.
2. near_duplicates: one document of each group of near copies stays.
3. decontamination: documents with a benchmark passage go.
4. mixing: sources are repeated or thinned out to their target weights.
5. tokens: the documents are written as token ids; the result lists them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from palimpsest.llm import decontaminate, quality_rules, simhash_dedup, source_mix, token_shards
from palimpsest.llm.queries import END_ID, TOKENIZER
from palimpsest.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_rules.judge(docs, labels).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, max_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_shards.read_documents(token_shards.write_shards(docs, path, END_ID))


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
