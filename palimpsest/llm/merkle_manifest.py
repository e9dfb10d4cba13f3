"""Merkle trees over a data set: one digest for all of it, and a proof for each row.

Every row is a leaf.  In a group (a source, say) each run of 16 leaves in order
gets a parent, and so on up to one node; the groups' top nodes form one more
tree with the root of the data set.  A digest is the hex SHA-256 of its children's
digests one after another.

The trees are worked through in the order of their nodes: each node sends its
digest forward to its parent, and a priority queue hands a parent its children's
digests when its turn comes.  The way back goes through the same nodes in reverse
and hands every node the siblings on its way to the root.  A task does this for
four levels of one block of 16^4 leaves; between blocks, Spark's sorted shuffle
is the queue.  So no task holds more than a block, whatever the size of a group.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.ordering import group_key, numbered
from palimpsest.operators.sizing import broadcast_if_small, checkpointed

RUN = 16
LEVELS = 4  # that a task works through at once
_PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_PATH_ROWS = f"tree string, place long, path {_PATH.simpleString()}"
_PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*columns: str) -> Column:
    """Digest of a row: each value's length in bytes, ``:`` and the value; ``-`` for null."""
    def field(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    return F.aggregate(as_column(path), as_column(digest),
                       lambda d, run: F.sha2(F.concat(run["before"], d, run["after"]), 256))


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def rise(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """Children's digests of each node (level, number) above the nodes ``digests``, in order."""
    queue = [(1, i // RUN, i, d) for i, d in enumerate(digests)] if levels else []
    runs = {}
    while queue:
        node, run = queue[0][:2], []
        while queue and queue[0][:2] == node:
            run.append(heapq.heappop(queue)[3])
        runs[node] = run
        if node[0] < levels:
            heapq.heappush(queue, (node[0] + 1, node[1] // RUN, node[1], _digest(run)))
    return runs


def descend(runs: dict[tuple[int, int], list[str]], above: list[tuple[str, str]]):
    """The way to the root of each node below ``runs``, in order: (before, after) for each level.

    ``above`` is the way of the top node.
    """
    if not runs:
        yield above
        return
    ways = {max(runs): above}
    for node in sorted(runs, key=lambda n: (-n[0], n[1])):
        way, run = ways.pop(node), runs[node]
        for i in range(len(run)):
            child = [("".join(run[:i]), "".join(run[i + 1:])), *way]
            if node[0] == 1:
                yield child
            else:
                ways[node[0] - 1, node[1] * RUN + i] = child


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN ** levels))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes`` (tree, place, height, digest); height counts the levels still above."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        first = table.slice(0, 1).to_pylist()[0]
        digests, up = table["digest"].to_pylist(), min(first["height"], levels)
        if up:
            runs = rise(digests, up)
            digests = [_digest(runs[max(runs)])]
        return pa.table({"tree": [first["tree"]], "place": pa.array([first["block"]], pa.int64()),
                         "height": pa.array([first["height"] - up], pa.int32()), "digest": digests})

    return (_blocks(nodes.select("tree", "place", "height", "digest"), levels).groupBy("tree", "block")
            .applyInArrow(top, "tree string, place long, height int, digest string"))


def _ways(nodes: DataFrame, above: DataFrame, levels: int, answer, schema: str) -> DataFrame:
    """``answer(rows, ways)`` for each block of ``nodes``; ``above`` has the way of each block's top."""
    def down(table: pa.Table, tops: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        height = table["height"][0].as_py()
        way = [(s["before"], s["after"]) for s in tops["path"][0].as_py()]
        return answer(table, descend(rise(table["digest"].to_pylist(), min(height, levels)), way))

    tops = above.select("tree", F.col("place").alias("block"), "path")
    return (_blocks(nodes, levels).groupBy("tree", "block")
            .cogroup(tops.groupBy("tree", "block")).applyInArrow(down, schema))


def _steps(way) -> list[dict[str, str]]:
    return [{"before": before, "after": after} for before, after in way]


def _path_rows(table: pa.Table, ways) -> pa.Table:
    return pa.table({"tree": table["tree"], "place": table["place"],
                     "path": pa.array(map(_steps, ways), _PATH_TYPE)})


def _with_height(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the levels above them: 16 nodes have one, 17 have two."""
    last, height = F.max("place"), F.lit(0)
    for level in range(15):
        height = height + F.when(last >= RUN ** level, 1).otherwise(0)
    sizes = nodes.groupBy("tree").agg(height.cast("int").alias("height"))
    return checkpointed(nodes.join(broadcast_if_small(sizes), "tree"))


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes of every further round of blocks, up to one node for each tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("height")).first()[0] or 0) > 0:
        rounds.append(checkpointed(_tops(rounds[-1], levels)))
    return rounds


def _back(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Ways of the nodes of the second round, from those of the trees' tops."""
    for nodes in rounds[-2:0:-1]:
        above = checkpointed(_ways(nodes, above, levels, _path_rows, _PATH_ROWS))
    return above


def manifest(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id",
             claimed: str | None = None, paths: bool = False, levels: int = LEVELS) -> DataFrame:
    """``order``, ``group`` and digest of every row, its group's top node, the root, and its proof.

    * ``subroot``, ``root``: top nodes of the row's group and of all;
    * ``proof_sha256``: digest of all siblings on the way to the root;
    * ``folded_root``: the root that follows from the digest in column ``claimed``
      (that of the copy to be checked; the row's own if None) and the siblings;
      it equals the root only if the copy is unchanged;
    * ``proof``, with ``paths``: the siblings, for :func:`folded`.

    Nulls in ``group`` are a group of their own, the first one; nulls in
    ``order`` come first, and rows equal in it are ordered by their digest, so
    the root doesn't depend on how the rows are stored.  Repeated rows are leaves
    each.  An empty table has no rows and no root.  Other columns aren't kept.
    """
    leaves = rows.select(group_key(group).alias("tree"), F.col(group).alias("_group"), F.col(order).alias("_order"),
                         F.col(digest).alias("digest"), F.col(claimed or digest).alias("claimed"))
    leaves = _with_height(numbered(leaves, "tree", ["_order", "digest"]))
    rounds = _climb(leaves, levels)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))

    groups = _with_height(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                   F.col("subroot").alias("digest")), "tree", ["name"]))
    over = _climb(groups, levels)
    root = over[-1].first()
    top = over[-1].select("tree", "place", F.array().cast(_PATH).alias("path"))
    ways = _ways(groups, _back(over, top, levels), levels, _path_rows, _PATH_ROWS)
    above = checkpointed(groups.join(ways, ["tree", "place"])
                         .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path"))

    def answer(table, ways):
        proofs, roots, kept = [], [], []
        for digest, way in zip(table["claimed"].to_pylist(), ways):
            proofs.append(_digest([part for run in way for part in run]))
            for before, after in way:
                digest = _digest([before, digest, after])
            roots.append(digest)
            if paths:
                kept.append(_steps(way))
        found = table.drop_columns(["block"]).append_column("proof_sha256", pa.array(proofs, pa.string()))
        found = found.append_column("folded_root", pa.array(roots, pa.string()))
        return found.append_column("proof", pa.array(kept, _PATH_TYPE)) if paths else found

    schema = T.StructType([*leaves.schema, T.StructField("proof_sha256", T.StringType()),
                           T.StructField("folded_root", T.StringType())])
    if paths:
        schema = schema.add("proof", _PATH)
    proofs = _ways(leaves, _back(rounds, above, levels), levels, answer, schema)
    return (proofs.join(broadcast_if_small(subroots), "tree")
            .select(F.col("_order").alias(order), F.col("_group").alias(group), F.col("digest").alias("leaf"),
                    "subroot", F.lit(root and root["digest"]).alias("root"), "proof_sha256", "folded_root",
                    *(["proof"] if paths else [])))
