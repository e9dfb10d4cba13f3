"""Places of rows in their groups, where one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.operators.sizing import broadcast_if_small, checkpointed


def group_key(column: str) -> Column:
    """``column`` as text that is never null: null comes first, the rest as their UTF-8 bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def group_value(key: str, kind: T.DataType) -> Column:
    """The value of type ``kind`` that :func:`group_key` made ``key`` of."""
    return F.when(F.col(key) != "", F.expr(f"substring({key}, 2)").cast(kind))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``: how many rows of the same ``group`` come before by ``order``.

    The rows are range-partitioned, so a large group is spread over many tasks,
    and its parts are counted before each part is numbered.  Nulls come first;
    rows equal in ``order`` follow each other as they were read.
    """
    by = [group, *order, "_read"]
    parts = checkpointed(rows.withColumn("_read", F.monotonically_increasing_id())
                         .repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()).drop("_read"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("_part")) - F.col("n")
    starts = (parts.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("n"))
              .select(group, "_part", (before - F.col("_first")).alias("_shift")))
    return (parts.join(broadcast_if_small(starts), [group, "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift"))
