"""Benchmark passages in documents, exact or with a few words changed.

A passage matches an item of n words where their edit distance in words is at
most a fifth of n.  Edit distance is searched by way of Hamming distance:

* A random walk reads a window of words: at each step it writes out the word it
  stands on and, by a random function of step and word, stays or moves on.  Two
  windows that differ by few edits give sequences that differ in few places
  (the embedding of Chakraborty, Goldenberg and Koucky).
* Each of many repetitions samples a few steps.  A window and an item are a
  candidate where they agree on all sampled steps of some repetition.  The
  number of repetitions is raised until edited copies of the items themselves
  are found at the target recall, for short and long items alike.  Walks drift
  apart as items grow; items of lengths that need too many repetitions
  are compared with every window instead.
* The exact edit distance decides on every candidate.

Windows are as long as the items.  An item with at most d edits keeps a run
of (n - d) / (d + 1) words in a row, so windows are only cut where the
text has such a run of an item's words; no match is lost by that.  Items of fewer
than five words can't have an edit, so they are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from palimpsest.llm.words import plain_words

MIN_WORDS = 5
REPETITIONS = 100  # beyond them comparing all windows costs less
_SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
ITEM_BLOCK = 10_000


def edit_distance_within(item: list[int], text: list[int]) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` nearest to ``item``.

    Myers' bit-vector algorithm: one machine word, here an integer of any
    length, holds a whole column of the edit distance table.
    """
    n, full = len(item), (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    up, down, score, best = full, 0, n, (n, 0)
    for end, w in enumerate(text, 1):
        eq = places.get(w, 0)
        across = ((eq & up) + up ^ up) | eq | down
        more, less = (down | ~(across | up)) & full, up & across
        score += (more >> n - 1 & 1) - (less >> n - 1 & 1)
        more, less = more << 1 & full, less << 1 & full
        vertical = eq | down
        up, down = (less | ~(vertical | more)) & full, more & vertical
        if score < best[0]:
            best = (score, end)
    return best


class Finder:
    """Finds passages of a block of benchmark items in texts."""

    def __init__(self, items: list[tuple], similarity: float = 0.8, recall: float = 0.99,
                 sampled: int = 4, seed: int = 1):
        texts = [(name, plain_words(text)) for name, text in items]
        self.short: dict[tuple, list] = {}
        for name, words in texts:
            if 0 < len(words) < MIN_WORDS:
                self.short.setdefault(tuple(words), []).append(name)
        texts = [(name, t) for name, t in texts if len(t) >= MIN_WORDS]
        self.names = [name for name, _ in texts]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, t in texts for w in t}), 1)}
        self.items = [np.array([self.vocabulary[w] for w in t]) for _, t in texts]
        self.edits = [int(len(t) * (1 - similarity) + 1e-9) for t in self.items]
        if not self.items:
            return
        self.run = min(-(-(len(t) - d) // (d + 1)) for t, d in zip(self.items, self.edits))
        rng = np.random.default_rng(seed)
        self.mix = rng.integers(1, 2**63, self.run, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        grams = [(self._grams(t), t) for t in self.items]
        self.keys = np.concatenate([g for g, _ in grams])
        self.key_item = np.repeat(np.arange(len(grams)), [len(g) for g, _ in grams])
        self.key_place = np.concatenate([np.arange(len(g)) for g, _ in grams])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.key_item, self.key_place = (x[order] for x in (self.keys, self.key_item, self.key_place))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> np.uint64(42)] = True
        self.sampled, self.draws, self.tables = sampled, np.zeros((0, sampled)), []
        self._repeat_until(recall, rng)

    def _grams(self, ids: np.ndarray) -> np.ndarray:
        n = max(0, len(ids) - self.run + 1)
        key = np.zeros(n, np.uint64)
        for i in range(self.run):
            key = (key ^ ids[i:i + n].astype(np.uint64)) * self.mix[i]
            key ^= key >> np.uint64(29)
        return key

    def _codes(self, repeat: int, ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Hash of the sampled steps of the walk over every window."""
        want = (self.draws[repeat][:, None] * 2 * size).astype(np.int64)
        code, at, end = size.astype(np.uint64), start.copy(), start + size
        spread = ids.astype(np.uint64) * _SPREAD[0]
        for step in range(int(want.max()) + 1 if len(start) else 0):
            word = np.where(at < end, spread[np.minimum(at, len(ids) - 1)], np.uint64(0))
            for hit in want == step:
                if hit.any():
                    code[hit] = (code[hit] ^ word[hit] + np.uint64(1)) * _SPREAD[0]
                    code[hit] ^= code[hit] >> np.uint64(31)
            # Whether to move on is one bit of a hash of repetition, step and word.
            turn = np.uint64((repeat << 32 | step + 1) * 0xC2B2AE3D27D4EB4F & (1 << 64) - 1)
            word ^= turn
            word ^= word >> np.uint64(32)
            at += (word * _SPREAD[1] >> np.uint64(63)).astype(np.int64)
        return code

    def _repeat_until(self, recall: float, rng) -> None:
        """Add repetitions until they find ``recall`` of edited item copies of every length.

        Lengths count together up to each power of two.  Items of a length that
        REPETITIONS don't suffice for are marked in ``every``.
        """
        flat = np.concatenate(self.items)
        sizes = np.array([len(t) for t in self.items])
        starts = np.cumsum(sizes) - sizes
        octave = np.log2(sizes).astype(int)
        trial = np.concatenate([rng.choice(np.flatnonzero(octave == o), 300) for o in np.unique(octave)])
        copies = []
        for i in trial:
            copy = self.items[i].tolist()
            for _ in range(self.edits[i]):
                at, kind = int(rng.integers(len(copy))), rng.integers(3)
                copy[at:at + (kind != 1)] = [] if kind == 0 else [int(rng.integers(len(self.vocabulary) + 1))]
            copies.append(np.array(copy + [0] * self.run))
        text = np.concatenate(copies)
        ends = np.cumsum([len(c) for c in copies])
        found = np.zeros(len(trial), bool)
        start, item = self._windows(text)
        copy_of = np.searchsorted(ends, np.maximum(start, 0) + sizes[item] // 2, side="right").clip(max=len(trial) - 1)
        own = trial[copy_of] == item
        start, item, copy_of = start[own], item[own], copy_of[own]
        short = lambda: [o for o in np.unique(octave) if found[octave[trial] == o].mean() < recall]
        while short() and len(self.tables) < REPETITIONS:
            self.draws = np.concatenate([self.draws, rng.random((1, self.sampled))])
            r = len(self.tables)
            codes = self._codes(r, flat, starts, sizes)
            order = np.argsort(codes)
            self.tables.append((codes[order], order))
            same = self._codes(r, text, start, sizes[item]) == codes[item]
            found[copy_of[same]] = True
        self.every = np.isin(octave, short())

    def _windows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, item of that size) of windows around runs of an item's words."""
        key = self._grams(ids)
        inside = np.ones(len(key), bool)
        for i in range(self.run):
            inside &= ids[i:i + len(key)] > 0
        at = np.flatnonzero(inside)
        at = at[self.seen[key[at] >> np.uint64(42)]]
        lo, hi = np.searchsorted(self.keys, key[at]), np.searchsorted(self.keys, key[at], side="right")
        times = hi - lo
        which = np.repeat(lo, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pairs = np.unique(np.stack([np.repeat(at, times) - self.key_place[which], self.key_item[which]]), axis=1)
        return pairs[0], pairs[1]

    def __call__(self, texts: list[str | None]) -> list[tuple]:
        """(index of the text, item name, distance, first word) of all matches,
        the nearest passage for each text and item."""
        return sorted(self._copies(texts) + self.near(texts), key=lambda m: m[0])

    def _copies(self, texts: list[str | None]) -> list[tuple]:
        """First places of the short items."""
        found = {}
        for n in {len(words) for words in self.short}:
            for row, text in enumerate(texts):
                words = plain_words(text)
                for at, part in enumerate(zip(*(words[i:] for i in range(n)))):
                    if part in self.short:
                        found.setdefault((row, part), at)
        return [(row, name, 0, at) for (row, part), at in found.items() for name in self.short[part]]

    def near(self, texts: list[str | None]) -> list[tuple]:
        if not self.items:
            return []
        get, parts, gap = self.vocabulary.get, [], [0] * self.run
        bounds = [0]
        for t in texts:
            part = [get(w, 0) for w in plain_words(t)]
            parts += [np.array(part + gap, np.int64)]
            bounds.append(bounds[-1] + len(parts[-1]))
        ids, bounds = np.concatenate(parts), np.array(bounds)
        start, item = self._windows(ids)
        sizes = np.array([len(t) for t in self.items])
        # A window may begin before the text where its first words are missing.
        place = np.unique(np.stack([np.maximum(start, 0), sizes[item]]), axis=1)
        whole = self.every[item]
        pairs = set(zip(np.maximum(start[whole], 0).tolist(), item[whole].tolist()))
        for r, (codes, order) in enumerate(self.tables):
            code = self._codes(r, ids, *place)
            lo, hi = np.searchsorted(codes, code), np.searchsorted(codes, code, side="right")
            for w in np.flatnonzero(hi > lo):
                pairs.update((int(place[0, w]), int(i)) for i in order[lo[w]:hi[w]])
        best: dict[tuple, tuple] = {}
        for at, i in sorted(pairs):
            d, n = self.edits[i], len(self.items[i])
            row = int(np.searchsorted(bounds, at + n // 2, side="right")) - 1
            row = min(row, len(texts) - 1)
            lo, hi = max(int(bounds[row]), at - 2 * d), min(int(bounds[row + 1]) - self.run, at + n + 2 * d)
            distance, end = edit_distance_within(self.items[i].tolist(), ids[lo:hi].tolist())
            if distance <= d and ((row, i) not in best or distance < best[row, i][0]):
                best[row, i] = (distance, max(0, lo + end - n - int(bounds[row])))
        return [(row, self.names[i], *m) for (row, i), m in sorted(best.items())]


def _finders(spark, benchmark: DataFrame, **settings) -> Iterator:
    """A finder for each block of items, so the driver holds one block at a time."""
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    for block in batched(rows, ITEM_BLOCK):
        yield spark.sparkContext.broadcast(Finder([tuple(r) for r in block], **settings))


def matches(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """(doc_id, item_id, n_edits, first_word) of every passage found.

    Null texts and items have no words and match nothing.  Items of fewer than five
    words are found where they stand unchanged.  Repeated rows are reported each
    time.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    types = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {types[0]}, item_id {types[1]}, n_edits long, first_word long"

    def search(finder):
        def run(batches):
            for batch in batches:
                for at in range(0, len(batch), 5000):
                    ids, texts = batch.slice(at, 5000).columns
                    found = finder.value(texts.to_pylist())
                    ids = ids.to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("doc_id", "item_id", "n_edits", "first_word"), (ids[m[0]], *m[1:]))) for m in found],
                        wanted)
        return docs.mapInArrow(run, schema)

    empty = spark.createDataFrame([], schema)
    wanted = to_arrow_schema(empty.schema)
    out = None
    for finder in _finders(spark, benchmark, **settings):
        out = search(finder) if out is None else out.union(search(finder))
    return empty if out is None else out


def without_matches(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` in which no passage is found, with all their columns.

    Items of fewer than five words can't be told from ordinary prose, so a
    document isn't dropped for them.
    """
    place = docs.columns.index("text")

    def keep(finder):
        def run(batches):
            for batch in batches:
                for at in range(0, len(batch), 5000):
                    part = batch.slice(at, 5000)
                    clean = np.ones(len(part), bool)
                    clean[[m[0] for m in finder.value.near(part.column(place).to_pylist())]] = False
                    yield part.filter(pa.array(clean))
        return run

    for finder in _finders(docs.sparkSession, benchmark, **settings):
        docs = docs.mapInArrow(keep(finder), docs.schema)
    return docs
