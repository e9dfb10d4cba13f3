"""Licence texts in documents, found by patience alignment.

A stretch of text is aligned with a template on the words that both have
exactly once: the longest increasing subsequence of their places gives the
anchors, and the gaps between anchors are aligned in the same way.  Coverage
is the share of the template's words that are aligned.  Licences differ from
their relatives in a word or two, so a stretch that several templates fit
counts for the one with the most aligned words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.words import plain_words as words


def _increasing(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops, at, before = [], [], []
    for i, p in enumerate(places):
        k = bisect_left(tops, p)
        before.append(at[k - 1] if k else -1)
        tops[k:k + 1], at[k:k + 1] = [p], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """(place in text, place in template) of the aligned words, in order."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        once = {w for w, n in there.items() if n == 1 and here[w] == 1}
        if not once:
            continue
        spot = {w: a + i for i, w in enumerate(text[a:b]) if w in once}
        shared = [(spot[w], c + i) for i, w in enumerate(template[c:d]) if w in once]
        for x, y in [*(shared[i] for i in _increasing([s[0] for s in shared])), (b, d)]:
            gaps.append((a, x, c, y))
            if x < b:
                found.append((x, y))
            a, c = x + 1, y + 1
    return sorted(found)


# Templates of fewer words are sentences and names, whose words must stand together.
SHORT = 16


class Scanner:
    """Finds copies of the templates in one text after another."""

    def __init__(self, templates: dict[str, str], min_coverage: float):
        self.min_coverage = min_coverage
        self.templates = []
        for name, text in templates.items():
            t = words(text)
            places: dict[bytes, list[int]] = {}
            for i, w in enumerate(t):
                places.setdefault(w, []).append(i)
            # Words of the name, such as the version; "version 2" also means 2.0.
            named = set(words(name)).intersection(t) - {b"0"}
            self.templates.append((name, t, places, named))
        self.vocabulary = {w for _, t, _, _ in self.templates for w in t}

    def __call__(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(name, coverage, first word, words) of each copy that covers enough.

        Of the template's rarest words in the text, as many as may be missing
        and one more are looked up; one of them lies in any copy that covers
        enough, and a stretch around each of its places is aligned.  Words that
        the template shares with its name may not be missing.  A short template
        has at most one word in eight put in between its own.
        """
        text_words = words(text)
        have = self.vocabulary.intersection(text_words)
        found: list[tuple[int, float, int, int, str]] = []
        for name, t, places, named in self.templates:
            shared = [w for w in places if w in have]
            if sum(len(places[w]) for w in shared) < self.min_coverage * len(t):
                continue
            at: dict[bytes, list[int]] = {w: [] for w in shared}
            for i, w in enumerate(text_words):
                if w in at:
                    at[w].append(i)
            spare, slack, starts = len(t) - int(-(-self.min_coverage * len(t) // 1)), len(t) // 4 + 2, set()
            looked = sum(len(p) for w, p in places.items() if w not in at)
            for w in sorted(shared, key=lambda w: len(at[w]) * len(places[w])):
                starts.update(i - p for i in at[w] for p in places[w])
                looked += len(places[w])
                if looked > spare:
                    break
            short, done = len(t) < SHORT, None
            longest = len(t) + (len(t) // 8 if short else 2 * slack)
            for s in sorted(starts):
                if done is not None and s - done <= slack // 2 and not short:
                    continue
                done = s
                # Stray words nearby can draw a short alignment apart, so the exact stretch comes first.
                for around in (0, slack) if short else (slack,):
                    lo = max(0, s - around)
                    pairs = align(text_words[lo:max(0, s + len(t) + around)], t)
                    if len(pairs) < self.min_coverage * len(t) or not named <= {t[j] for _, j in pairs}:
                        continue
                    first, last = lo + pairs[0][0], lo + pairs[-1][0]
                    if last - first < longest:
                        found.append((len(pairs), len(pairs) / len(t), first, last - first + 1, name))
                        break
        out, taken = [], bytearray(len(text_words))
        for _, coverage, first, size, name in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[4])):
            if 2 * sum(taken[first:first + size]) <= size:
                taken[first:first + size] = b"\1" * size
                out.append((name, coverage, first, size))
        return sorted(out, key=lambda m: (m[2], m[0]))


def scan(docs: DataFrame, templates: dict[str, str], text: str = "text",
         min_coverage: float = 0.8) -> DataFrame:
    """(doc_id, license, coverage, first_word, n_words) of every licence text found.

    A null or empty text has none; repeated rows are reported each time.
    """
    def run(batches):
        scanner = Scanner(templates, min_coverage)
        for batch in batches:
            ids, texts = batch.columns
            found = [(i, *m) for i, t in enumerate(texts.to_pylist()) for m in scanner(t)]
            rows, names, coverage, first, size = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(coverage, pa.float64()), pa.array(first, pa.int64()), pa.array(size, pa.int64())],
                ["doc_id", "license", "coverage", "first_word", "n_words"])

    docs = docs.select("doc_id", F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, license string, coverage double, first_word long, n_words long")
