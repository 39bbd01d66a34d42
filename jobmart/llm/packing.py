"""Packing documents into fixed training windows with the sum-of-squares rule.

Each document's last part, shorter than a window, goes to the open window that keeps the
counts of partly filled windows even: among all fill levels it picks the one that minimises
the sum of their squared counts.  Even counts mean that some window fits almost any length, so
few stay open.  The counts live in one array indexed by fill level.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
DEFINITION = "byte_bpe_50k.json"
# The split pattern cannot read longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")
END_OF_TEXT = "<|endoftext|>"
END_ID = 1
SEQUENCES_PER_TASK = 1 << 40
IDS_AT_ONCE = 500_000


@functools.lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=vocabulary,
                             special_tokens={END_OF_TEXT: len(vocabulary)})


@functools.lru_cache(maxsize=2)
def slow_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode(text: str, ranks: bytes, definition: str) -> list[int]:
    """The ids of a text.  Both tokenizers give the same; the second takes any text, but longer."""
    if len(text) >= 100_000 and LONG_SPACE.search(text):
        return slow_tokenizer(definition).encode(text, add_special_tokens=False).ids
    return tokenizer(ranks).encode(text, allowed_special="all")


class Packer:
    """Places documents into windows of ``size`` ids and hands out the pieces.

    A piece is ``(doc, start, ids, sequence, offset)``.  The ids of open windows are kept until
    they are full: at the end, what is still open is cut anew into full windows, and the rest
    into windows whose length is a power of two, so nothing is padded.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}
        self.sequences = 0

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids in pieces:
            yield doc, start, ids, self.sequences, offset
            offset += len(ids)
        self.sequences += 1

    def level_for(self, length: int) -> int:
        """The fill level whose use adds least to the sum of squared counts; 0 opens a window."""
        counts, size = self.counts, self.size
        after = counts[length:size + 1].copy()
        after[-1] = 0  # full windows leave the array
        change = 2 * after + 1
        change[-1] = 0
        change[1:] -= 2 * counts[1:size - length + 1] - 1
        change[1:][counts[1:size - length + 1] == 0] = np.iinfo(np.int64).max
        # Of equal changes the fullest window wins.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield from self._emit([(doc, start, ids[start:start + self.size])])
        rest = ids[whole:]
        if not len(rest):
            return
        level = self.level_for(len(rest))
        pieces = self.open[level].pop() if level else []
        if level:
            self.counts[level] -= 1
        pieces.append((doc, whole, rest))
        level += len(rest)
        if level == self.size:
            yield from self._emit(pieces)
        else:
            self.counts[level] += 1
            self.open.setdefault(level, []).append(pieces)

    def close(self) -> Iterator[tuple]:
        left = [p for level in sorted(self.open, reverse=True)
                for pieces in self.open[level] for p in pieces]
        remaining = sum(len(ids) for _, _, ids in left)
        window: list[tuple] = []
        room = self._next_room(remaining)
        for doc, start, ids in left:
            while len(ids):
                window.append((doc, start, ids[:room]))
                taken = len(window[-1][2])
                start, ids, room, remaining = start + taken, ids[taken:], room - taken, remaining - taken
                if not room:
                    yield from self._emit(window)
                    window, room = [], self._next_room(remaining)
        self.open.clear()
        self.counts[:] = 0

    def _next_room(self, remaining: int) -> int:
        return self.size if remaining >= self.size else 1 << max(0, remaining.bit_length() - 1)


def pack(docs: DataFrame, vocabulary_folder: str | None = None, size: int = 2048,
         with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` and, unless turned off, ``ids``.  Each document ends with id 1, so a null or empty
    text is that single id.  Documents longer than a window are cut into full windows first.

    Every task packs its own input partition, which keeps the job free of shuffles; sequence
    ids never repeat across tasks.  ``vocabulary_folder`` defaults to ``TOKENIZER_DIR`` and is
    read on the Spark driver only.  Null ids and repeated rows are packed like any other row.
    """
    folder = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as ranks, \
            open(os.path.join(folder, DEFINITION), encoding="utf-8") as definition:
        vocabulary = docs.sparkSession.sparkContext.broadcast((ranks.read(), definition.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .mapInPandas(_packing_task(lambda: vocabulary.value, size, with_ids),
                     f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                     "sequence_id long, offset long" + ", ids array<int>" * with_ids)


def _packing_task(vocabulary: Callable[[], tuple[bytes, str]], size: int, with_ids: bool) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = vocabulary()
        packer, first = Packer(size), TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def rows(pieces: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame({
                "doc_id": pd.Series([doc[0] for doc, *_ in pieces], dtype=object),
                "start": [start for _, start, *_ in pieces],
                "length": [len(ids) for _, _, ids, *_ in pieces],
                "ids_crc32": [zlib.crc32(ids.tobytes()) for _, _, ids, *_ in pieces],
                "doc_tokens": [doc[1] for doc, *_ in pieces],
                "sequence_id": [first + sequence for *_, sequence, _ in pieces],
                "offset": [offset for *_, offset in pieces]}
                | ({"ids": [ids for _, _, ids, *_ in pieces]} if with_ids else {}))

        # Pieces leave in small tables: a batch of long documents would not fit otherwise.
        done: list[tuple] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text, *files), END_ID], dtype="<u4")
                done += packer.add((None if pd.isna(doc_id) else int(doc_id)
                                    if isinstance(doc_id, float) else doc_id, len(ids)), ids)
                waiting += len(ids)
                if waiting > IDS_AT_ONCE and done:
                    yield rows(done)
                    done, waiting = [], 0
        for piece in packer.close():
            done.append(piece)
            if len(done) > IDS_AT_ONCE // size:
                yield rows(done)
                done = []
        if done:
            yield rows(done)

    return run
