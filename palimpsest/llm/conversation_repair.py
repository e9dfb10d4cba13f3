"""Repair of conversations: faulty turns found, and the order of roles mended.

Turns are numbered and judged over all tasks, then each conversation becomes
pieces of up to 1,024 symbols.  :mod:`role_grammar` solves the pieces, equal ones
once, and one pass in order joins the pieces of a conversation.  So a very long
conversation is a few rows of symbols to the task that joins it; its texts stay
spread.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm import role_grammar
from palimpsest.llm.ordering import group_key, group_value, numbered
from palimpsest.operators.sizing import checkpointed

PIECE = 1024
_SPACE = " \t\n\x0b\x0c\r"
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_EDITS = pa.list_(pa.struct([("number", pa.int64()), ("place", pa.int64()), ("new_role", pa.string())]))
_PLAN = ("key string, piece long, edits array<struct<number: long, place: long, new_role: string>>, "
         "illegal long, cost long, audit string")


def _judged(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault and symbol."""
    rows = numbered(turns.select(group_key("conv_id").alias("key"), F.col("turn").cast("long").alias("turn"),
                                 "role", "text"), "key", ["turn", "role", "text"])
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    rows = rows.withColumn("last", F.right(trimmed, F.lit(1)))
    first = (rows.groupBy("key", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
             .select("key", "place", F.lit(True).alias("first")))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    initial = F.coalesce(F.nullif(F.left("role", F.lit(1)), F.lit("")), F.lit("?"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(role_grammar.OTHER)
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), role_grammar.DROPPED)
              .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    return checkpointed(rows.join(first, ["key", "place"], "left").withColumn("fault", fault)
                        .select("key", "place", "turn", "role", "text", "fault", symbol.alias("symbol"),
                                initial.alias("initial")))


def _solved(symbols: pa.Array) -> pa.Array:
    """The matrix of each piece, row by row."""
    unique = symbols.unique().to_pylist()
    found = {s: [e and {"cost": e[0], "edits": role_grammar.audit(e[1])} for row in m for e in row]
             for s, m in zip(unique, role_grammar.matrices(unique))} if unique else {}
    return pa.array([found[s] for s in symbols.to_pylist()],
                    pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())])))


def _edited(key: str, pieces: list[dict]) -> pa.RecordBatch:
    """What to do with every piece of a conversation; cost and audit stand in its last row."""
    n = len(role_grammar.STATES)
    best = {role_grammar.START: (0, "")}
    for piece in pieces:
        matrix = [e and (e["cost"], e["edits"]) for e in piece["matrix"]]
        best = {j: found for j in role_grammar.STATES
                if (found := reduce(role_grammar.better, [role_grammar.joined(b, matrix[n * i + j]) for i, b in best.items()]))}
    ends = [role_grammar.joined(b, role_grammar.INSERTS[i][j]) for i, b in best.items() for j in role_grammar.ENDS]
    cost, rope = reduce(role_grammar.better, ends)
    audit, state, at, number, edits = role_grammar.audit(rope), role_grammar.START, 0, 0, []
    for piece in pieces:
        start, left = at, len(piece["symbols"])
        while left or piece is pieces[-1] and at < len(audit):  # inserts stand before their turn or at the end
            left -= audit[at] != "I"
            at += 1
        kept, state = role_grammar.roles(piece["symbols"], audit[start:at], state)
        edits.append([{"number": number + i, "place": None if turn is None else piece["first"] + turn, "new_role": role}
                      for i, (turn, role) in enumerate(kept)])
        number += len(kept)
    initials = "".join(p["initials"] for p in pieces)
    illegal = sum(pair not in _LEGAL for pair in pairwise(initials))
    last = lambda value: [None] * (len(pieces) - 1) + [value]
    return pa.RecordBatch.from_pydict({
        "key": [key] * len(pieces), "piece": pa.array([p["piece"] for p in pieces], pa.int64()),
        "edits": pa.array(edits, _EDITS), "illegal": pa.array(last(illegal), pa.int64()),
        "cost": pa.array(last(cost), pa.int64()), "audit": pa.array(last(audit), pa.string())})


def _plan(batches):
    """Edits of all conversations; the rows come sorted by conversation and piece."""
    key, pieces = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if pieces and row["key"] != key:
                yield _edited(key, pieces)
                pieces = []
            key = row["key"]
            pieces.append(row)
    if pieces:
        yield _edited(key, pieces)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with their faults and edits, and the repaired turns.

    ``turns`` has conv_id, turn, role and text.  Turns count in order of
    turn (nulls first), role and text.  A turn is blank, a duplicate (role and text stood
    earlier in the conversation) or truncated (it doesn't end in ``.``, ``!`` or
    ``?``); the first that fits counts.  The cheapest edits are chosen that
    leave an optional system turn and then pairs of user and assistant, or nothing:
    Keep (free), Rerole (1), Delete (2), Insert (5), and 5 for each truncated turn
    that stays.  Blank turns and duplicates must go.  Of equally cheap edits those whose
    initials come first by letter are taken.

    The first result has one row for each conv_id: gaps (numbers missing between
    the first and last turn), blank, duplicate, truncated, illegal (neighbours
    whose roles can't follow each other), cost, and audit, the edits' initials
    in order.  The second has conv_id, number (from 0), role and text of every
    turn that remains; inserted ones have an empty text.  A null text is blank, a
    null role no valid one, and a null conv_id a conversation of its own.
    """
    kind = turns.schema["conv_id"].dataType
    rows = _judged(turns)
    part = F.array_sort(F.collect_list(F.struct("place", "symbol", "initial")))
    pieces = (rows.groupBy("key", F.floor(F.col("place") / PIECE).alias("piece"))
              .agg(part.alias("part"), F.min("place").alias("first"))
              .select("key", "piece", "first", F.array_join("part.symbol", "").alias("symbols"),
                      F.array_join("part.initial", "").alias("initials")))
    solved = F.arrow_udf(_solved, "array<struct<cost: long, edits: string>>")
    plan = checkpointed(pieces.withColumn("matrix", solved("symbols"))
                        .repartition("key").sortWithinPartitions("key", "piece").mapInArrow(_plan, _PLAN))

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = rows.groupBy("key").agg(F.coalesce(numbers, F.lit(0)).alias("gaps"),
                                     *[count(f) for f in ("blank", "duplicate", "truncated")])
    conversations = (faults.join(plan.where("audit IS NOT NULL").drop("edits", "piece"), "key")
                     .select(group_value("key", kind).alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
                             "illegal", "cost", "audit"))

    edits = plan.select("key", F.inline("edits"))
    repaired = (edits.join(rows.select("key", "place", "role", "text"), ["key", "place"], "left")
                .select(group_value("key", kind).alias("conv_id"), "number",
                        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return conversations, repaired


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation written as ``role:text`` lines.

    ``turns`` is the second result of :func:`repair`.  A digest can't be put
    together from parts, so the lines of a conversation pass through one task, but
    in pieces that other tasks have joined, and none is kept.
    """
    def hashed(batches):
        key, digest = None, None
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == key and digest:
                    digest.update(b"\n")
                else:
                    if digest:
                        yield pa.RecordBatch.from_pydict({"key": [key], "sha256": [digest.hexdigest()]})
                    key, digest = name, sha256()
                digest.update(text.encode("utf-8", "replace"))
        if digest:
            yield pa.RecordBatch.from_pydict({"key": [key], "sha256": [digest.hexdigest()]})

    line = F.struct("number", F.concat("role", F.lit(":"), "text").alias("line"))
    pieces = (turns.groupBy(group_key("conv_id").alias("key"), F.floor(F.col("number") / PIECE).alias("piece"))
              .agg(F.array_sort(F.collect_list(line)).alias("lines"))
              .select("key", "piece", F.array_join("lines.line", "\n").alias("text"))
              .repartition("key").sortWithinPartitions("key", "piece").select("key", "text"))
    kind = turns.schema["conv_id"].dataType
    return (pieces.mapInArrow(hashed, "key string, sha256 string")
            .select(group_value("key", kind).alias("conv_id"), "sha256"))
