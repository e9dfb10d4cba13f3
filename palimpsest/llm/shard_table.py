"""Even placement of rows on shards by a table that shards fill in turns.

Each shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming the first free slot in
its order, until the table is full.  So all shards own the same number of
slots, give or take one, and when a shard is added or removed few other slots
change hands.  A row's key hashes to a slot, and the broadcast table names
the shard.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.session import fresh_dir

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that owns each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be prime")
    spot = [xxhash.xxh64_intdigest(s, 0) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 1) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            while owner[spot[i]] >= 0:
                spot[i] = (spot[i] + step[i]) % slots
            owner[spot[i]] = i
            free -= 1
            if not free:
                return np.array(owner)


def place(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns slot and shard.

    Rows of equal keys share a shard; rows without a key are spread by their
    other values.  Columns of ``df`` with these names are replaced.
    """
    df = df.drop("slot", "shard")
    table = df.sparkSession.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots).tolist())], "slot int, shard string")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*df.columns))
    return (df.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "slot").select(*df.columns, "slot", "shard"))


def write_shards(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Write whole rows to a folder for each shard, and the rows as the shards hold them.

    Spark divides large shards among several tasks, each with a file of its own,
    and gives small ones to one task.
    """
    placed = place(df, key, shards, slots)
    path = fresh_dir(df.sparkSession, "llm", "shards")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)
