"""Cheapest edits that give a conversation a regular order of roles.

A conversation is regular when its roles are an optional system turn and then
pairs of user and assistant, or nothing.  Each turn is a symbol.  Symbols that
often stand side by side in a batch of conversations become one new symbol each
(Re-Pair), and so on, so that what conversations share is worked out once: for
every symbol a matrix says what its turns cost at least between each two states
of the order, and by which edits.  The matrix of a pair is the min-plus product
of its two.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, zip_longest

# Symbols of turns: the role's initial, in capitals if the turn is cut off.
OTHER, DROPPED = "o", "x"  # a role of no use here; a turn that must go
TURNS = "suaoSUAOx"
STATES = range(4)
START, SYSTEM, USER, ASSISTANT = STATES
ENDS = (START, ASSISTANT)
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
_FIRST_RULE = 0xF0000  # private characters stand for pairs
# A pair becomes a symbol if that saves more products than finding it costs.
_WORTH = 400


def _letters(rope):
    """Letters of a rope: a string, or a pair of ropes."""
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += part[1], part[0]


def audit(rope) -> str:
    return "".join(_letters(rope))


def better(a: tuple | None, b: tuple | None) -> tuple | None:
    """The cheaper of two (cost, rope); of equal ones that whose edits come first by letter."""
    if a is None or b is None or a[0] != b[0]:
        return min((x for x in (a, b) if x), key=lambda x: x[0], default=None)
    for x, y in zip_longest(*(chain.from_iterable(_letters(r)) for _, r in (a, b)), fillvalue=""):
        if x != y:
            return a if x < y else b
    return a


def joined(a: tuple | None, b: tuple | None) -> tuple | None:
    return a and b and (a[0] + b[0], (a[1], b[1]))


def product(left, right):
    """Cheapest edits from state i to j by way of any state between."""
    result = []
    for i in STATES:
        row = []
        for j in STATES:
            best = None
            for k in STATES:
                if left[i][k] and right[k][j]:
                    best = better(best, joined(left[i][k], right[k][j]))
            row.append(best)
        result.append(row)
    return result


def _inserts():
    """Turns put in between two others, or none."""
    one = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for role in "ua":
        for i, j in _NEXT[role].items():
            one[i][j] = better(one[i][j], (INSERT, "I"))
    return product(product(one, one), one)  # three reach every state


INSERTS = _inserts()


def _turn(symbol: str):
    """Inserts before a turn, then the turn kept, given another role or deleted."""
    edits = [[(DELETE, "D") if i == j else None for j in STATES] for i in STATES]
    if symbol != DROPPED:
        extra = CUT_OFF if symbol.isupper() else 0
        for letter, cost, roles in (("K", 0, symbol.lower()), ("R", REROLE, "ua")):
            for role in roles:
                for i, j in _NEXT.get(role, {}).items():
                    edits[i][j] = better(edits[i][j], (cost + extra, letter))
    return product(INSERTS, edits)


_MATRICES = {symbol: _turn(symbol) for symbol in TURNS}


def matrices(sequences: list[str]) -> list[list[list[tuple | None]]]:
    """The matrix of each sequence of turns; ``sequences`` aren't empty."""
    known, text = dict(_MATRICES), "\n".join(sequences)
    while True:
        pairs = Counter(zip(text, text[1:]))
        frequent = [(n, pair) for pair, n in pairs.items() if "\n" not in pair]
        pair = "".join(max(frequent, default=(0, ""))[1])
        if not pair or text.count(pair) * _WORTH < len(text) or text.count(pair) < 2:
            break
        rule = chr(_FIRST_RULE + len(known))
        known[rule] = product(known[pair[0]], known[pair[1]])
        text = text.replace(pair, rule)
    solved = {}
    for short in set(text.split("\n")):
        matrix = known[short[0]]
        for symbol in short[1:]:
            matrix = product(matrix, known[symbol])
        solved[short] = matrix
    return [solved[short] for short in text.split("\n")]


def roles(symbols: str, edits: str, state: int) -> tuple[list[tuple[int | None, str | None]], int]:
    """(turn, new role) of the turns that remain after ``edits``, and the state then.

    The turn is its place in ``symbols``, None for an inserted one; the role is
    None where it stays.
    """
    result, at = [], 0
    for letter in edits:
        if letter != "D":
            role = symbols[at].lower() if letter == "K" else "a" if state == USER else "u"
            state = _NEXT[role][state]
            result.append((None if letter == "I" else at,
                           None if letter == "K" else {"u": "user", "a": "assistant"}[role]))
        at += letter != "I"
    return result, state
