"""The running ranking of contributors to a topic, from the live change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.functions.contributors import KEY, rank_order
from palimpsest.operators.sizing import broadcast_if_small
from palimpsest.plans.topic import (DUMP, KEYWORD, TOP_K, TOPIC_NEIGHBOURHOOD_RESOLVED_SQL, WIKI,
                                    topic_neighbourhood_resolved)
from palimpsest.streaming.change_feed import FIRST_DELIVERIES_SQL, KEY_BUCKETS, events_stream, is_change_revision
from palimpsest.streaming.state import UpsertTable, job_dir, run_to_end

# Raise it when a change makes stored state unreadable: the job then starts anew.
_STATE_VERSION = "v1"
_COUNTS = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType()),
                        T.StructField("ip", T.StringType()), T.StructField("count", T.LongType())])


def stream_topic_contributors(spark: SparkSession, base_dir: str, keyword: str = KEYWORD, wiki: str = WIKI,
                              dump: str = DUMP, k: int = TOP_K) -> DataFrame:
    """The ``k`` contributors with most revisions in the feed on pages of a topic, best first.

    The topic's pages are those of ``topic_neighbourhood_resolved`` in ``dump``, and
    any page whose title contains ``keyword``, so that pages created since count too.
    Revisions of the dump itself don't count.
    """
    folder = job_dir(spark, "topic_contributors", "\n".join([base_dir, keyword, wiki, dump]), _STATE_VERSION)
    table = UpsertTable(folder + "/table", _COUNTS, KEY, buckets=KEY_BUCKETS)
    pages = broadcast_if_small(topic_neighbourhood_resolved(spark, base_dir, keyword, wiki, dump)
                               .select(F.col("p_id").alias("page_id"), F.lit(True).alias("listed")))
    on_topic = F.col("listed").isNotNull() | F.contains(F.lower("page_title"), F.lower(F.lit(keyword)))
    counts = (events_stream(spark, base_dir).where(is_change_revision())
              .join(pages, "page_id", "left").where(on_topic)
              .groupBy(F.col("user_name").alias("name"), F.col("user_id").alias("id"), F.col("user_ip").alias("ip"))
              .count())
    run_to_end(spark, counts.writeStream.outputMode("update").foreachBatch(table.upsert), folder + "/checkpoint")
    return table.read(spark).orderBy(*rank_order()).limit(k)


# Plain SQL (DuckDB dialect) for the same ranking.
STREAM_TOPIC_CONTRIBUTORS_SQL = FIRST_DELIVERIES_SQL + f"""
SELECT user_name AS name, user_id AS id, user_ip AS ip, count(*) AS count FROM c
WHERE contains(lower(page_title), lower('{KEYWORD}'))
   OR page_id IN (SELECT p_id FROM ({TOPIC_NEIGHBOURHOOD_RESOLVED_SQL}))
GROUP BY ALL ORDER BY count DESC, name NULLS LAST, id NULLS LAST, ip NULLS LAST LIMIT {TOP_K}
"""
