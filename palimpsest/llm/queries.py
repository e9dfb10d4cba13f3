"""Corpus jobs over a folder of tables, each ``job(spark, base_dir)``.

Every job applies one operator of this package to a whole table with its
production parameters and returns one row for each document or page, or for
each match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm import (decontaminate, host_trust, license_scan, personal_data, quality_rules,
                            shard_table, simhash_dedup, source_mix, token_counts, token_shards, warc_archive)
from palimpsest.llm.license_templates import TEMPLATES

# Longest fitting rule wins; a rule holds for its host and all subdomains.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
TOKENIZER = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names
END_ID = 2
CONTEXT = 2048  # tokens that a model reads at once
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept",
                         *[F.round(c, 6).alias(c) for c in quality_rules.CUTOFFS])


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of near copies of every document."""
    found = simhash_dedup.components(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = source_mix.mix(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by url rules and its host's trust."""
    return host_trust.judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    archives = warc_archive.write_archives(_table(spark, base_dir, "pages"))
    return warc_archive.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document to its shard; slot and shard of each as the shards hold them."""
    held = shard_table.write_shards(_table(spark, base_dir, "documents"), "doc_id", SHARDS)
    return held.select("doc_id", "source", "n_chars", "slot", "shard")


def token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to shards and list what the shards hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    shards = token_shards.write_shards(_table(spark, base_dir, "documents"), path, END_ID)
    return token_shards.read_documents(shards)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a model's context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text", path).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def license_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts in the documents, with coverage and place."""
    return license_scan.scan(_table(spark, base_dir, "documents"), TEMPLATES)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of strict finds, and all spans."""
    found = personal_data.find(_table(spark, base_dir, "documents"))
    count = lambda k: F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.written("strict"), 256).alias("base_sha256"),
        personal_data.written("spans").alias("spans"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the documents, exact or slightly changed."""
    return decontaminate.matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
