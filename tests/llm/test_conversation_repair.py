"""Repaired conversations against all possible edits of short ones; the turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from palimpsest.llm import conversation_repair, role_grammar

REGULAR = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id int, turn int, role string, text string"


def cheapest(turns):
    """(cost, audit, roles and texts) by trying every edit; turns of (role, text, fault)."""
    found = []

    def go(at, cost, audit, kept):
        if found and cost > min(found)[0]:
            return
        if at == len(turns) and REGULAR.fullmatch("".join(r[0] for r, _ in kept)):
            found.append((cost, audit, kept))
        if audit[-2:] != "II":
            for role in ("user", "assistant"):
                go(at, cost + 5, audit + "I", [*kept, (role, "")])
        if at == len(turns):
            return
        role, text, fault = turns[at]
        go(at + 1, cost + 2, audit + "D", kept)
        if fault in (None, "truncated"):
            extra = 5 if fault else 0
            if role[:1] in ("s", "u", "a"):
                go(at + 1, cost + extra, audit + "K", [*kept, (role, text)])
            for new in ("user", "assistant"):
                go(at + 1, cost + extra + 1, audit + "R", [*kept, (new, text)])

    go(0, 0, "", [])
    return min(found)


def judged(turns):
    seen, result = set(), []
    for role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not stripped else "duplicate" if (role, text) in seen
                 else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
        result.append((role or "", text, fault))
    return result


def test_short_conversations_against_all_edits(spark):
    pick = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["One.", "Two!", "Cut", " \n", None, "Three? ", "Four."]
    talks = {c: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 4))] for c in range(60)}
    rows = [(c, t if t else None, r, x) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    conversations, repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r.conv_id: r for r in conversations.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_repair.digests(repaired).collect()}
    assert set(found) == set(talks)
    for c, turns in talks.items():
        turns = judged(turns)
        cost, audit, kept = cheapest(turns)
        row = found[c]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert digests.get(c, sha256(b"").hexdigest()) == sha256(text.encode()).hexdigest()


def test_pieces_of_a_long_conversation_join(spark, monkeypatch):
    pick = random.Random(7)
    turns = [(1, t, pick.choice(["user", "assistant"]), f"{t}" + pick.choice([".", ".", ""])) for t in range(300)]
    df = spark.createDataFrame(turns, SCHEMA)
    whole = [sorted(map(tuple, part.collect())) for part in conversation_repair.repair(df)]
    monkeypatch.setattr(conversation_repair, "PIECE", 7)
    first, second = conversation_repair.repair(df)
    assert [sorted(map(tuple, part.collect())) for part in (first, second)] == whole
    text = "\n".join(f"{r.role}:{r.text}" for r in second.orderBy("number").collect())
    assert conversation_repair.digests(second).collect()[0].sha256 == sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [1, 2, 9])
def test_pairs_as_symbols_change_no_matrix(n):
    def plain(turns):
        matrix = role_grammar._MATRICES[turns[0]]
        for symbol in turns[1:]:
            matrix = role_grammar.product(matrix, role_grammar._MATRICES[symbol])
        return matrix

    def written(matrix):
        return [[e and (e[0], role_grammar.audit(e[1])) for e in row] for row in matrix]

    turns = ["".join(t) for t in product("suaAx", repeat=2)] + ["ua" * 40, "uua" * 9, "x"] * n
    assert list(map(written, role_grammar.matrices(turns))) == [written(plain(t)) for t in turns]


def test_gaps_nulls_and_no_turns(spark):
    rows = [(1, 3, "user", "a."), (1, 7, "assistant", "b."), (1, 7, "assistant", "b."), (2, None, "user", "x."), (None, 1, "user", "x.")]
    df = spark.createDataFrame(rows, SCHEMA)
    conversations, _ = conversation_repair.repair(df.selectExpr("*", "1 AS key", "2 AS place"))
    got = {r.conv_id: (r.gaps, r.duplicate, r.cost, r.audit) for r in conversations.collect()}
    assert got == {1: (3, 1, 2, "KKD"), 2: (0, 0, 2, "D"), None: (0, 0, 2, "D")}
    assert [part.count() for part in conversation_repair.repair(df.limit(0))] == [0, 0]
