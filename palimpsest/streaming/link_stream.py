"""Continuous ingest of a page-links dump as its lines arrive.

Lines are parsed exactly as by the batch ingest (same functions), and two
streaming queries append the link rows and the rejects with Spark's file
sink, whose commit log makes every micro-batch land exactly once, also
across restarts.  Readers of the sink folders see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest import schemas
from palimpsest.sources import link_dump, tables
from palimpsest.streaming.state import job_dir, read_or_empty, run_to_end

# Raise it when a change makes stored state or offsets unreadable: the jobs
# then start anew.  Other edits go on from the last checkpoint.
_STATE_VERSION = "v1"


def stream_link_ingest(spark: SparkSession, base_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Append the links of a streamed dump to a link master partitioned by
    wiki and dump, and its rejects beside it; returns the link rows."""
    folder = job_dir(spark, "link_ingest", base_dir, _STATE_VERSION)
    lines = (spark.readStream.schema(schemas.RAW_LINKS)
             .option("maxFilesPerTrigger", files_per_trigger)
             .parquet(tables.stream_path(base_dir, tables.RAW_LINKS))
             .where(F.col("file").endswith(".sql")))
    links_out, rejects_out = folder + "/page_links", folder + "/link_rejects"
    run_to_end(spark, link_dump.link_rows(lines).writeStream.format("parquet")
               .option("path", links_out).partitionBy("wiki", "dump"),
               folder + "/checkpoint_links")
    run_to_end(spark, link_dump.link_rejects(lines).writeStream.format("parquet")
               .option("path", rejects_out).partitionBy("wiki", "dump"),
               folder + "/checkpoint_rejects")
    stored = read_or_empty(spark, links_out, schemas.LINK_MASTER)
    return stored.select("wiki", "dump", "pl_from", "pl_namespace", "pl_title", "pl_from_namespace")
