"""Near-duplicate documents by SimHash and a self-join of binary tries.

A document's fingerprint has one bit for each bit position of its shingles'
hashes, set where more than half of the hashes have it set.  Documents whose
fingerprints differ in few bits are linked, and linked documents form a
component.

The self-join puts the distinct fingerprints into binary tries and walks pairs
of nodes downwards together.  It adds up the bits in which the two paths
differ and gives a pair up as soon as they exceed the budget.  For k bits the
64 are cut into k // 2 + 1 bands; two fingerprints within k bits differ in at
most one bit in some band, so each trie starts with one band and allows one
difference there.  Tries are spread over tasks by their first bits; a
fingerprint also visits the subtries whose prefix differs from its own in one bit.
Two nodes that are already connected as a whole are given up as well, so a
dense group of near copies costs about its size, not its square, and a task
returns at most one link for each fingerprint it holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.graph import connected_components
from palimpsest.operators.sizing import broadcast_if_small, checkpointed

_LANES = np.arange(8, dtype=np.uint64)
_ONES = np.uint64(0x0101010101010101)
_FULL = (1 << 64) - 1


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed)
                       for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], np.uint64)
    # Eight bit positions are counted at once, one in each byte of a lane.
    lanes = (hashes[:, None] >> _LANES) & _ONES
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(lanes), 255):
        counts += lanes[at:at + 255].sum(axis=0, dtype=np.uint64).astype("<u8").view(np.uint8).reshape(8, 8)
    bits = counts * 2 > len(hashes)  # bits[lane, byte] is position 8 * byte + lane
    return int.from_bytes(np.packbits(bits.T.reshape(-1), bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint as long) of every row."""
    def run(batches):
        for batch in batches:
            marks = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            marks = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["doc_id", "fingerprint"])
    docs = docs.select("doc_id", F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def bands(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the bands, from the highest bit."""
    n = max_bits // 2 + 1
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after the links a-b; the smallest member is a set's root."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def linked(values: np.ndarray, prefix: int, width: int, max_bits: int, home: int,
           chunk: int = 1 << 15) -> np.ndarray:
    """Root of every fingerprint in ``values`` (sorted, distinct, uint64).

    ``prefix`` bits were used to part the tries; the subtrie of prefix
    ``home`` is joined with itself and with each visiting subtrie.
    """
    n = len(values)
    root = np.arange(n)
    top = (values >> np.uint64(64 - prefix)).astype(np.int64) if prefix else np.zeros(n, np.int64)
    heads = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    tails = np.r_[heads[1:], n]
    own = np.flatnonzero(top[heads] == home)
    if not len(own):
        return root
    lo, hi = heads[own[0]], tails[own[0]]
    ones: dict[int, np.ndarray] = {}
    first = np.stack([np.full(len(heads), lo), np.full(len(heads), hi), heads, tails,
                      (top[heads] != home).astype(np.int64)])
    stack, change = [(prefix, first)], np.arange(n)
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > chunk:
            stack += [(depth, pairs[:, chunk:]), (depth, pairs[:, :chunk])]
            continue
        a, b, c, d, diff = pairs
        # Given up: nodes of which all members are connected already.
        whole = (change[a] == change[b - 1]) & (change[c] == change[d - 1]) & (root[a] == root[c])
        a, b, c, d, diff = pairs[:, ~whole]
        small = ((b - a) * (d - c) <= 32) | (depth == 64)
        if small.any():
            times = ((b - a) * (d - c))[small]
            at = np.repeat(np.flatnonzero(small), times)
            k = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            x, y = a[at] + k // (d - c)[at], c[at] + k % (d - c)[at]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            if near.any():
                root = _merge(root, x[near], y[near])
                change = np.cumsum(np.r_[0, root[1:] != root[:-1]])
            a, b, c, d, diff = (v[~small] for v in (a, b, c, d, diff))
        if not len(a):
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
        up = ones[depth]
        m, o = b - (up[b] - up[a]), d - (up[d] - up[c])
        same = a == c
        kids = np.concatenate([np.stack([a, m, c, o, diff]), np.stack([m, b, o, d, diff]),
                               np.stack([a, m, o, d, diff + 1]),
                               np.stack([m, b, c, o, diff + 1])[:, ~same]], axis=1)
        budget = min(1, max_bits) if depth < width else max_bits
        kids = kids[:, (kids[0] < kids[1]) & (kids[2] < kids[3]) & (kids[4] <= budget)]
        if kids.shape[1]:
            stack.append((depth + 1, kids[:, np.argsort(kids[4], kind="stable")]))
    return root


def links(marks: DataFrame, max_bits: int = 4, group: int = 4000) -> DataFrame:
    """(src, dst): links that connect all ``fingerprint`` values of ``marks``
    (distinct, not null) within ``max_bits``, at most one for each value and trie.

    ``group`` is the number of fingerprints that a subtrie should hold.
    """
    count = marks.count()
    parts = bands(max_bits)
    prefix = min(min(w for _, w in parts), max(0, math.ceil(math.log2(max(count, 1) / group))))

    def spread(batches):
        for batch in batches:
            mark = batch.column(0).to_numpy().view(np.uint64)
            for band, (start, _) in enumerate(parts):
                turned = mark if not start else (mark << np.uint64(start)) | (mark >> np.uint64(64 - start))
                top = (turned >> np.uint64(64 - prefix)).astype(np.int64) if prefix else np.zeros(len(mark), np.int64)
                for bit in range(-1, prefix):
                    go = np.full(len(top), True) if bit < 0 else (top >> bit) & 1 == 1
                    trie = top[go] if bit < 0 else top[go] ^ (1 << bit)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((band << 32) | trie), pa.array(turned[go].view(np.int64))], ["trie", "mark"])

    def join(key, rows):
        band, home = int(key[0]) >> 32, int(key[0]) & 0xFFFFFFFF
        start, width = parts[band]
        values = np.sort(rows["mark"].to_numpy().view(np.uint64))
        root = linked(values, prefix, width, max_bits, home)
        found = np.flatnonzero(root != np.arange(len(root)))
        back = values if not start else (values >> np.uint64(start)) | (values << np.uint64(64 - start))
        back = back.view(np.int64)
        return pd.DataFrame({"src": back[found], "dst": back[root[found]]})

    return (marks.select("fingerprint").mapInArrow(spread, "trie long, mark long")
            .groupBy("trie").applyInPandas(join, "src long, dst long"))


def components(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint as long, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  Texts that are null or empty share fingerprint 0.  A row
    without doc_id takes part in links but never names a component; a
    component without any doc_id has a null component_id.
    """
    marks = checkpointed(with_fingerprint(docs, shingle=shingle))
    distinct = checkpointed(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    edges = checkpointed(links(distinct.select("fingerprint"), max_bits).distinct())
    ends = edges.select(F.explode(F.array("src", "dst")).alias("p_id")).distinct()
    groups = checkpointed(connected_components(ends, edges)
                          .join(distinct.withColumnRenamed("fingerprint", "p_id"), "p_id"))
    named = (groups.select("p_id", "component")
             .join(groups.groupBy("component").agg(F.min("first_id").alias("linked_id")), "component")
             .select(F.col("p_id").alias("fingerprint"), "linked_id"))
    names = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return marks.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest doc_id.

    Rows that repeat a doc_id with the same fingerprint count as one.  Where
    different texts share a doc_id, each is judged by itself, so none is lost for a
    copy of another.  Rows without doc_id stay only where no row of their component
    has one, one for each fingerprint.
    """
    found = components(docs, shingle, max_bits)
    stay = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id", "fingerprint").distinct()
    shared = checkpointed(found.where("doc_id is not null").groupBy("doc_id")
                          .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
                          .where("a != b").select("doc_id"))
    plain = stay.join(broadcast_if_small(shared), "doc_id", "left_anti") if not shared.isEmpty() else stay
    kept = docs.join(plain, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    signed = F.udf(lambda t: fingerprint(t, shingle) - ((fingerprint(t, shingle) >> 63) << 64), "long")

    def matching(rows, marks, keys):
        return (rows.withColumn("_mark", signed("text")).dropDuplicates(keys)
                .join(marks.withColumnRenamed("fingerprint", "_mark"), keys, "left_semi").select(docs.columns))

    if not shared.isEmpty():
        kept = kept.unionByName(matching(docs.join(shared, "doc_id", "left_semi"), stay, ["doc_id", "_mark"]))
    nameless = docs.where(F.col("doc_id").isNull())
    if not nameless.isEmpty():
        lone = found.where("doc_id is null and component_id is null").select("fingerprint").distinct()
        kept = kept.unionByName(matching(nameless, lone, ["_mark"]))
    return kept
