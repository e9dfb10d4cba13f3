"""Mixing sources to target weights by fitting each source's word budget.

Sources share the total size by weight, and no source gets more than a number
of repeats of its own size; what it can't take goes to the others by weight.
A source takes whole rounds of all its documents, and for the rest of its
budget a subset of them.  That subset is found on the counts of documents by
exact length: every length gives its part, seeded extra documents bring the
rest down, and a bounded knapsack over the remaining counts fits it exactly
where lengths allow.  Of the documents of one length those with the smallest
seeded hashes are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.operators.sizing import broadcast_if_small, checkpointed

WORD = r"[^\x20\x09-\x0D]+"
_SPAN = 1 << 52


def targets(sizes: DataFrame, weights=(1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from rows of (source, source_size).

    Weights go to the sources in code point order, the null source last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    rows = checkpointed(sizes.withColumn("weight", weight.cast("double"))
                        .withColumn("most", F.col("source_size").cast("double") * max_repeats))
    level, full = 0.0, -1
    while True:  # the level at which every source's target is min(most, level * weight)
        at_most = F.col("most") <= F.col("weight") * level
        r = rows.agg(F.sum("source_size").alias("all"), F.count_if(at_most).alias("n"),
                     F.sum(F.when(at_most, F.col("most")).otherwise(0.0)).alias("taken"),
                     F.sum(F.when(at_most, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if r["n"] == full or not r["open"]:
            break
        full, level = r["n"], (r["all"] - r["taken"]) / r["open"]
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0,
               table: int = 1 << 17) -> np.ndarray:
    """How many documents of each size to take, their sizes near ``budget``.

    The sum never exceeds the budget.  ``table`` is the part of the budget
    that the dynamic programme settles.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts], np.int64)
    rest = budget - int((sizes * take).sum())
    order = [i for i in np.random.default_rng(seed).permutation(len(sizes)).tolist() if sizes[i] and counts[i] > take[i]]
    for i in order:
        more = min(int(counts[i] - take[i]), max(0, rest - table) // int(sizes[i]))
        take[i] += more
        rest -= more * int(sizes[i])
    # by[s]: the piece that first reached the sum s; -1 for none yet.
    by = np.full(rest + 1, -1)
    by[0] = len(sizes)
    pieces: list[tuple[int, int]] = []
    for i in order:
        left, n = min(int(counts[i] - take[i]), rest // int(sizes[i])), 1
        while left and by[rest] < 0:  # copies in pieces of 1, 2, 4 ...
            n = min(n, left)
            step = n * int(sizes[i])
            new = np.flatnonzero((by[:max(0, rest + 1 - step)] >= 0) & (by[step:] < 0)) + step
            by[new] = len(sizes) + 1 + len(pieces)
            pieces.append((i, n))
            left, n = left - n, n * 2
        if by[rest] >= 0:
            break
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, n = pieces[by[at] - len(sizes) - 1]
        take[i] += n
        at -= n * int(sizes[i])
    return take


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    rounds = int(target // size) if size else 1
    counts = rows["n"].to_numpy(np.int64)
    extra = fit_budget(rows["size"].to_numpy(np.int64), counts, round(target - rounds * size)) if size else counts * 0
    extra = np.where(rows["size"] == 0, counts if not rounds else 0, extra)  # no words: taken once
    return rows[["source", "size", "n"]].assign(rounds=rounds, extra=extra)


def mix(docs: DataFrame, text: str = "text", source: str = "source", weights=(1, 2, 3),
        max_repeats: int = 3, seed: int = 7, group: int = 4096) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often to take it).

    Sizes are words between ASCII white space; a null text has none.  Equal
    rows get equal copies.  Columns of ``docs`` with the added names are
    replaced.  ``group`` is the number of documents of one length that a
    task ranks together.
    """
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*[c for c in added if c not in (text, source)])
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(text)).bitwiseAND(F.lit(_SPAN - 1))
    sized = docs.withColumns({"size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
                              "_draw": draw})
    narrow = checkpointed(sized.select(F.col(source).alias("source"), "size", "_draw"))
    lengths = narrow.groupBy("source", "size").agg(F.count("*").alias("n"))
    goals = checkpointed(targets(lengths.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).cast("long").alias("source_size")), weights, max_repeats))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    goal = goals.withColumnRenamed("source", "_source")
    plan = checkpointed(
        lengths.join(broadcast_if_small(goal), same("source", "_source")).drop("_source")
        .groupBy("source").applyInPandas(_plan, "source string, size long, n long, rounds long, extra long"))

    # The largest hash taken of each source and length: the one of rank
    # ``extra``.  Counts of hash ranges find its range, in which it is ranked.
    part = plan.where("extra > 0 and extra < n").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "extra")
    piece = F.floor(F.col("_draw") / _SPAN * F.ceil(F.col("n") / group)).alias("piece")
    ranged = (narrow.join(part, same("source", "_source") & (F.col("size") == F.col("_size")))
              .select("source", "size", "extra", piece, "_draw"))
    key = ["source", "size"]
    before = F.sum("here").over(Window.partitionBy(*key).orderBy("piece")) - F.col("here")
    edge = (ranged.groupBy(*key, "extra", "piece").agg(F.count("*").alias("here"))
            .withColumn("rank", F.col("extra") - before).where("rank > 0 and rank <= here")
            .select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("piece").alias("_piece"), "rank"))
    cut = (ranged.join(edge, same("source", "_source") & (F.col("size") == F.col("_size"))
                       & (F.col("piece") == F.col("_piece")))
           .withColumn("at", F.row_number().over(Window.partitionBy(*key).orderBy("_draw")))
           .where("at = rank").select(*key, F.col("_draw").alias("cut")))
    cut = cut.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "cut")
    chosen = (plan.join(cut, same("source", "_source") & (F.col("size") == F.col("_size")), "left")
              .select("source", "size", "rounds", F.when(F.col("extra") == 0, -1).when(F.col("extra") == F.col("n"), _SPAN)
                      .otherwise(F.col("cut")).alias("cut")))
    chosen = (chosen.join(broadcast_if_small(goal), same("source", "_source"))
              .select("_source", F.col("size").alias("_size"), "rounds", "cut", "source_size", "target"))
    return (sized.join(broadcast_if_small(chosen), F.col(source).eqNullSafe(F.col("_source"))
                       & (F.col("size") == F.col("_size")))
            .select(*docs.columns, "size", "source_size", "target",
                    (F.col("rounds") + (F.col("_draw") <= F.col("cut")).cast("long")).alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix(docs, **settings)
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    return (copies.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*kept))
