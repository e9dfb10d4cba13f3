"""Wavelet matrix of token ids in one compressed file.

Token ids are replaced by their frequency rank in the shard, so the upper
bit-planes are nearly empty and compress well.  Each plane is stored in
blocks, with the count of ones before every block.  One token, the number of
times that an id occurs before a position, and the place of its k-th occurrence
are answered from one or two blocks of each plane; the whole sequence is
decoded plane by plane.
"""

from __future__ import annotations

import json

import numpy as np
import zstandard

_MAGIC = b"WVLT0001"
_BLOCK = 1 << 18  # bits of a block


def _zip(data) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(data).tobytes())


def encode(ids: np.ndarray, lengths: np.ndarray, names: list[int | None]) -> list[bytes]:
    """The file's parts for the documents ``names`` with ``lengths`` ids each."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    symbols = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[symbols] = np.arange(len(symbols))
    width = max(1, (len(symbols) - 1).bit_length()) if len(symbols) else 0
    level = rank[ids].astype(np.uint16 if width <= 16 else np.uint32)
    parts, planes = [], []
    for bit in range(width - 1, -1, -1):
        below, up, blocks, ones = np.empty_like(level), [], [], [0]
        at = 0
        for start in range(0, len(level), _BLOCK):  # a block fits the processor's cache
            here = level[start:start + _BLOCK]
            one = (here & level.dtype.type(1 << bit)).astype(bool)
            up.append(here.take(np.flatnonzero(one)))  # faster than here[one]
            below[at:at + len(here) - len(up[-1])] = here.take(np.flatnonzero(~one))
            at += len(here) - len(up[-1])
            blocks.append(_zip(np.packbits(one)))
            ones.append(ones[-1] + len(up[-1]))
        below[at:] = np.concatenate(up)
        planes.append({"ones": ones, "bytes": [len(b) for b in blocks]})
        parts += blocks
        level = below
    known = np.array([n is not None for n in names], np.uint8)
    tables = [_zip(symbols.astype("<u4")), _zip(np.asarray(lengths, "<i8")),
              _zip(np.array([n or 0 for n in names], "<i8")), _zip(known)]
    head = json.dumps({"n": len(ids), "documents": len(names), "planes": planes,
                       "tables": [len(t) for t in tables]}).encode()
    return [_MAGIC, len(head).to_bytes(8, "little"), head, *tables, *parts]


class WaveletMatrix:
    """A file written by ``encode``, read block by block."""

    def __init__(self, file):
        self.file = file
        if file.read(8) != _MAGIC:
            raise ValueError("not a token shard")
        size = int.from_bytes(file.read(8), "little")
        head = json.loads(file.read(size))
        self.n, self.planes = head["n"], head["planes"]
        kinds = ("<u4", "<i8", "<i8", "u1")
        self.symbols, self.lengths, names, known = (
            np.frombuffer(zstandard.decompress(file.read(b)), k) for b, k in zip(head["tables"], kinds))
        self.names = [n if k else None for n, k in zip(names.tolist(), known.tolist())]
        at = 16 + size + sum(head["tables"])
        for p in self.planes:
            p["at"] = (at + np.cumsum([0, *p["bytes"]])).tolist()
            at = p["at"][-1]
            p["zeros"] = self.n - p["ones"][-1]
        self._cached: dict[tuple[int, int], np.ndarray] = {}

    def _block(self, plane: int, block: int) -> np.ndarray:
        if (plane, block) not in self._cached:
            p = self.planes[plane]
            self.file.seek(p["at"][block])
            packed = np.frombuffer(zstandard.decompress(self.file.read(p["bytes"][block])), np.uint8)
            if len(self._cached) >= 64:
                self._cached.clear()
            self._cached[plane, block] = np.unpackbits(packed, count=min(_BLOCK, self.n - block * _BLOCK))
        return self._cached[plane, block]

    def _ones_before(self, plane: int, i: int) -> int:
        block, rest = divmod(i, _BLOCK)
        return self.planes[plane]["ones"][block] + (int(self._block(plane, block)[:rest].sum()) if rest else 0)

    def _find(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) ``bit`` of a plane."""
        ones = np.array(self.planes[plane]["ones"])
        before = ones if bit else np.minimum(np.arange(len(ones)) * _BLOCK, self.n) - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * _BLOCK + int(np.flatnonzero(self._block(plane, block) == bit)[k - before[block]])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        code = 0
        for plane, p in enumerate(self.planes):
            bit = int(self._block(plane, i // _BLOCK)[i % _BLOCK])
            ones = self._ones_before(plane, i)
            i = p["zeros"] + ones if bit else i - ones
            code = code * 2 + bit
        return int(self.symbols[code])

    def _range(self, token: int, end: int) -> tuple[int, int, int] | None:
        found = np.flatnonzero(self.symbols == token)
        if not len(found):
            return None
        code, lo = int(found[0]), 0
        for plane, p in enumerate(self.planes):
            bit = code >> (len(self.planes) - 1 - plane) & 1
            a, b = self._ones_before(plane, lo), self._ones_before(plane, end)
            lo, end = (p["zeros"] + a, p["zeros"] + b) if bit else (lo - a, end - b)
        return code, lo, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (the whole shard when None)."""
        found = self._range(token, self.n if end is None else end)
        return found[2] - found[1] if found else 0

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of ``token``."""
        found = self._range(token, self.n)
        if not found or not 0 <= k < found[2] - found[1]:
            raise IndexError(k)
        code, at = found[0], found[1] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = code >> (len(self.planes) - 1 - plane) & 1
            at = self._find(plane, bit, at - self.planes[plane]["zeros"] if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """All token ids in order."""
        codes = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, p in enumerate(reversed(self.planes)):
            self.file.seek(p["at"][0])
            above, start = np.empty_like(codes), 0
            for size, before, after in zip(p["bytes"], p["ones"], p["ones"][1:]):
                here = above[start:start + _BLOCK]
                one = np.unpackbits(np.frombuffer(zstandard.decompress(self.file.read(size)), np.uint8),
                                    count=len(here)).view(bool)
                low = start - before
                here[np.flatnonzero(~one)] = codes[low:low + len(here) - (after - before)]
                here[np.flatnonzero(one)] = codes[p["zeros"] + before:p["zeros"] + after] | codes.dtype.type(1 << bit)
                start += _BLOCK
            codes = above
        return self.symbols[codes] if self.n else np.zeros(0, "<u4")
