"""Documents as token ids in wavelet matrix files, in order of doc_id."""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.llm.storage import new_folder, open_file, write_new
from palimpsest.llm.wavelet import WaveletMatrix, encode
from palimpsest.operators.sizing import checkpointed

SHARD_TOKENS = 1 << 22
_CACHED_WORDS = 1_000_000
_BEFORE_MARKS = f"^[^{re.escape(string.punctuation)}]+"
_TEXT_BYTES = 1 << 24  # encoded at a time


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this process; later tasks in it go on with its words."""
    return WordEncoder(path)


class WordEncoder:
    """Token ids of whole texts from a tokenizer that never joins words.

    For a tokenizer that drops white space before it splits (as the files
    with word ends do), the ids of a text are those of its words in turn.  Words
    repeat far more than texts do, so Arrow finds the distinct ones of many texts
    at once and puts their ids in place of the words.  The tokenizer also parts
    letters from the marks behind them and lower-cases them, so words that differ
    only in these are encoded once and kept.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode words.

        The tokenizer's model takes lower-case ASCII letters as they are.  Other
        words of letters are encoded as one text, which is cut behind the tokens
        that end a word.
        """
        known, rest, split = self.known, [], self.tokenizer.model.tokenize
        for word in words:
            if not word.isalpha():
                known[word] = self._whole(word).tobytes()
            elif word.isascii():
                known[word] = array("I", [t.id for t in split(word)]).tobytes()
            else:
                rest.append(word)
        for at in range(0, len(rest), 500):
            part = rest[at:at + 500]
            ids = self._whole(" ".join(part))
            cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(cuts) == len(part):
                data = ids.tobytes()
                known.update((word, data[a:b]) for word, a, b in zip(part, [0, *cuts], cuts))
            else:  # some word isn't one run of letters to the tokenizer
                known.update((word, self._whole(word).tobytes()) for word in part)

    def _ids(self, words: pa.Array) -> pa.Array:
        """Ids of each word, looked up once for equal words."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > _CACHED_WORDS:
            self.known.clear()
            new = distinct
        self._learn(new)
        return pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        letters = pc.ascii_rtrim(words, string.punctuation)
        # Words of letters only, but for marks at the end.  A letter that the tokenizer takes
        # apart leaves an accent, which it doesn't part from the marks.
        plain = pc.utf8_is_alpha(pc.utf8_normalize(pc.replace_substring(letters, "İ", "i\u0307"), "NFC"))
        marks = pc.if_else(plain, pc.replace_substring_regex(words, _BEFORE_MARKS, ""), "")
        ids = pc.binary_join_element_wise(
            self._ids(pc.if_else(plain, pc.ascii_lower(letters), words)), self._ids(marks),
            pa.scalar(b"", pa.large_binary())).take(coded.indices)
        data = ids.buffers()[2]
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]


def _parts(batch: pa.RecordBatch):
    """The batch in slices of about ``_TEXT_BYTES`` of text; a longer text is in one slice."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // _TEXT_BYTES)) + 1).tolist()
    return (batch.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(batch)]))


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the ids of every row of ``docs``, ``end_id`` after each, in
    ascending doc_id order; (shard, path, n_tokens) of the files.

    Rows without doc_id come first, a null text has only the end id, and
    repeated rows are written each time.  A shard ends with the document
    that takes it to ``shard_tokens``, so none is split.
    """
    folder, end = new_folder(docs.sparkSession, "tokens"), end_id.to_bytes(4, "little")

    def write(batches):
        encode_texts, first = encoder(tokenizer), TaskContext.get().partitionId() << 32
        names, held, size, number = [], [], 0, 0

        def shard():
            ids = np.frombuffer(b"".join(held), "<u4")
            path = write_new(folder, ".wvlt", encode(ids, np.array([len(h) // 4 for h in held]), names))
            return pa.RecordBatch.from_pydict(
                {"shard": [first + number], "path": [path], "n_tokens": [len(ids)]})

        for batch in batches:
            for part in _parts(batch):
                for name, ids in zip(part.column(0).to_pylist(), encode_texts(part.column(1).to_pylist())):
                    names.append(name)
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= shard_tokens:
                        yield shard()
                        names, held, size, number = [], [], 0, number + 1
        if names:
            yield shard()

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return checkpointed(rows.mapInArrow(write, "shard long, path string, n_tokens long"))


def read_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it in all shards.
    """
    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as file:
                    matrix = WaveletMatrix(file)
                    data = memoryview(matrix.decode().astype("<u4").tobytes())
                ends = np.cumsum(matrix.lengths)
                starts = ends - matrix.lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(matrix.names, pa.int64()), pa.array(starts + start), pa.array(matrix.lengths),
                    pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    placed = shards.select("path", before.alias("start"))
    slots = shards.sparkSession.sparkContext.defaultParallelism
    return (placed.repartitionByRange(4 * slots, "start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
