"""Size-checked broadcast.

A side is broadcast only after it has been materialised and counted below a
row bound; beyond the bound the join stays a shuffle join (which adaptive
execution may still turn into a broadcast from run-time sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.session import fresh_dir, shared_root

# About 40 bytes per row for the narrow key/weight tables this is used on.
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``df`` is first checkpointed to the shared folder (so it is computed
    once, survives a lost executor and holds no executor memory) and its
    rows are counted; the join then reads the stored rows.
    """
    stored = checkpointed(df)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    Used where a result feeds several later stages or an iteration: the
    stages read the stored rows, and a lost executor does not force the
    whole lineage to be recomputed.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    For loops whose rounds join what the round before left: a checkpoint hands
    on what Spark knows of its order, which doubles in length with every round.
    """
    path = fresh_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    Raw dump tables can arrive as a few large files, which Spark reads
    with one task each; CPU-heavy parsing then runs on a handful of cores.
    When the scan has fewer partitions than the cluster has task slots the
    rows are dealt out round-robin; a scan that is already split (the usual
    case for a large dump) is left as it is, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
