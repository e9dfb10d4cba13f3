"""Token counts without token ids.

A byte-pair tokenizer starts a word as one symbol for each byte and merges
neighbours until no pair is known, so a word has as many tokens as it has bytes
less the merges.  The library of the tokenizer splits texts into words; the
merges are counted here with a heap of pairs by rank over a linked list of
symbols.  Words repeat, so each process counts a word once.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_KEPT_WORDS = 1_000_000  # remembered in a process
_LONG = 64  # bytes; longer words seldom repeat and aren't remembered
_TEXTS = 500  # split into words at a time


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """The counter of this process; later tasks in it go on with its words."""
    return TokenCounter(path)


class TokenCounter:
    """Token counts of texts for a ``tokenizers`` file with byte-level pairs.

    The file's pattern must leave out white space, so that words can be taken
    apart first.  Its special strings count as one token each, wherever they
    stand.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError(f"{path} has no plain byte-pair model")
        self.library = Tokenizer.from_file(path)
        if self.library.pre_tokenizer.pre_tokenize_str(" "):
            raise ValueError(f"{path} keeps white space")
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        special = [re.escape(t["content"].encode()) for t in parts["added_tokens"]]
        self.special = re.compile(b"|".join(special)) if special else None
        self.known: dict[bytes, int] = {}

    def merges(self, symbols: list[str]) -> int:
        """How many pairs merge: the pair of the lowest rank first, from the left."""
        ranks, end = self.ranks, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue  # one of the two has merged with another symbol since
            merged += 1
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                pair = symbols[i], symbols[k]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], i, *pair))
            if i and before[i] >= 0:
                pair = symbols[before[i]], symbols[i]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], before[i], *pair))
        return merged

    def _pieces(self, text: str) -> int:
        """Tokens of a text without special strings."""
        total = 0
        for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text)):
            symbols = list(piece)
            symbols[-1] += self.end
            total += len(symbols) - self.merges(symbols)
        return total

    def word(self, word: bytes) -> int:
        """Tokens of a word, special strings in it included."""
        if b"<" not in word or not self.special:
            return self._pieces(word.decode("utf-8", "replace"))
        parts = self.special.split(word)
        return len(parts) - 1 + sum(self._pieces(p.decode("utf-8", "replace")) for p in parts if p)

    def __call__(self, texts: list[bytes | None]) -> list[int]:
        split = [(t or b"").split() for t in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > _KEPT_WORDS:
            self.known.clear()
            new = set().union(*split)
        self.known.update((w, self.word(w)) for w in new)
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > _LONG:
                del self.known[w]
        return counts


def token_count(text: str, tokenizer: str) -> Column:
    """Number of tokens of the column ``text`` for the tokenizer file at ``tokenizer``.

    Whole texts count, without tokens for their begin or end.  A null text has
    none.
    """
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count, found = _counter(tokenizer), []
        for at in range(0, len(texts), _TEXTS):
            found += count(texts.slice(at, _TEXTS).to_pylist())
        return pa.array(found, pa.int64())

    return counted(F.col(text).cast("binary"))
