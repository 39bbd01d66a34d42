"""Passages that occur more than once in a corpus, found with an FM-index per shard.

A passage counts as repeated if ``min_words`` consecutive words also start somewhere else.
Streaming every document past the index of every shard would cost the square of the corpus, so
the texts are sharded by content.  The smallest hash among a window's eight-word runs is its
anchor.  Equal windows have equal anchors, so a stretch of windows around one anchor only needs
the index of that anchor's shard, and an anchor that occurs once needs none.  Equal stretches
travel once, however many documents hold them.

Within a shard, backward search over a wavelet matrix of the word sequence gives the matching
statistics: how often the words up to each place occur in the shard.  Once a match is as long as
``min_words``, its last word is dropped before the next word is put in front, so each word costs
one search step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import materialize, text_or_empty
from jobmart.operators.lookup import bounded_broadcast

ANCHOR_WORDS = 8
SHARD_WORDS = 250_000
# Odd multipliers that spread a hash over its 64 bits.
STEP = np.array([0x9E3779B97F4A7C15], np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def powers_of_two(most: int) -> list[int]:
    return [1 << i for i in range(most.bit_length() - 1)]


def stretches(words: list[bytes], min_words: int) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
    """Anchor, content hash, first word and number of words of each stretch of a text."""
    if len(words) < min_words:
        return np.empty(0, np.int64), [], np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = word_hashes(words)
    runs, factor, width = hashes, STEP, 1
    while 2 * width <= min(ANCHOR_WORDS, min_words):
        runs = runs[:-width] * factor + runs[width:]
        factor, width = factor * factor, 2 * width
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    runs ^= runs >> np.uint64(29)
    # The place of the leftmost least run in every window.
    span, at = min_words - width + 1, np.arange(len(runs))
    for h in [*powers_of_two(span), span - (1 << (span.bit_length() - 1))]:
        left, right = at[:len(at) - h], at[h:]
        at = np.where(runs[left] <= runs[right], left, right)
    start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    size = np.diff(np.r_[start, len(at)]) + min_words - 1
    raw = memoryview(hashes.tobytes())
    content = [xxhash.xxh64_intdigest(raw[8 * s:8 * (s + n)]) - (1 << 63) for s, n in zip(start, size)]
    return runs[at[start]].view(np.int64), content, start.astype(np.int32), size.astype(np.int32)


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Counts how often a sequence of up to ``depth`` symbols occurs in a cyclic text.

    Rotations are sorted by their first ``depth`` symbols only, which is all that matches of
    that length need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        size, places = len(text), np.arange(len(text))
        power = 1 << ((depth - 1).bit_length() - 1)
        rank = text.astype(np.int64)
        for h in powers_of_two(2 * power - 1):
            rank, _ = self._ranked(rank, np.roll(rank, -h))
        _, order = self._ranked(rank, np.roll(rank, power - depth))
        # Where the first depth - 1 symbols differ from the row before.
        long, short = rank[order], rank[(order + depth - 1 - power) % size]
        opens = np.r_[True, (long[1:] != long[:-1]) | (short[1:] != short[:-1])]
        self.opens, self.edges = Bits(opens), np.r_[places[opens], size]
        last = text[order - 1]
        self.smaller = np.r_[0, np.cumsum(np.bincount(text))[:-1]]
        self.levels: list[tuple[int, int, Bits]] = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, size - int(ones.sum()), Bits(ones)))
            last = np.r_[last[~ones], last[ones]]
        symbols = np.arange(len(self.smaller))
        self.origin = self._descend(symbols, np.zeros_like(symbols))

    @staticmethod
    def _ranked(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = first * (int(second.max()) + 1) + second
        order = np.argsort(key)
        new = np.r_[0, np.diff(key[order]) != 0]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(new)
        return rank, order

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, ones in self.levels:
            before = ones.rank(at)
            at = np.where((symbols >> bit) & 1 == 1, zeros + before, at - before)
        return at

    def prepend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that start with each symbol followed by what rows ``low`` to ``high`` share."""
        base = self.smaller[symbols] - self.origin[symbols]
        return base + self._descend(symbols, low), base + self._descend(symbols, high)

    def drop_last(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that share the first ``depth - 1`` symbols with row ``low``."""
        group = self.opens.rank(low + 1) - 1
        return self.edges[group], self.edges[group + 1]


def repeated_in_shard(shard: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Word ranges of a shard's stretches that lie in windows found twice or more.

    A stretch with several copies in the corpus stands in the index twice.
    """
    raw = [*shard["words"], *shard["words"][shard["copies"] > 1]]
    sizes = np.array([len(w) // 8 for w in raw])
    ends = np.cumsum(sizes + 1)
    # Symbol 0 parts the stretches.
    text = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)[1] + 1
    index = FMIndex(text, min_words)

    asked = np.argsort(-sizes[:len(shard)], kind="stable")
    lengths, last = sizes[asked], ends[asked] - 2
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(text))
    found = np.zeros(len(text) + 1, bool)
    for step in range(lengths[0]):
        live = int(np.searchsorted(-lengths, -step, "left"))
        low, high, at = low[:live], high[:live], last[:live] - step
        if step >= min_words:
            low, high = index.drop_last(low)
        low, high = index.prepend(text[at], low, high)
        if step >= min_words - 1:
            found[at[high - low > 1]] = True
    edges = np.flatnonzero(np.diff(np.r_[False, found]))
    begins, stops = edges[::2], edges[1::2]
    owner = np.searchsorted(ends, begins, "right")
    base = (ends - sizes - 1)[owner]
    return pd.DataFrame({"anchor": shard["anchor"].to_numpy()[owner],
                         "content": shard["content"].to_numpy()[owner],
                         "first": begins - base, "last": stops - base + min_words - 1})


def repeated_ranges(seen: DataFrame, min_words: int) -> DataFrame:
    """``(row_id, first, last)``: word ranges of each text, end exclusive, that are repeated."""
    places = seen.select("row_id", F.explode(F.arrays_zip(
        "s.anchor", "s.content", "s.start", "s.size")).alias("p")).select("row_id", "p.*")
    shared = materialize(places.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
                         .select("anchor"))
    places = materialize(places.join(bounded_broadcast(shared), "anchor", "left_semi"))
    distinct = materialize(places.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_id", "start", "size")).alias("p"))
        .select("anchor", "content", "copies", "p.*"))

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        def one(text: str, start: np.ndarray, size: np.ndarray) -> list[bytes]:
            words = text.encode("utf-8", "surrogatepass").split()
            return [word_hashes(words[s:s + n]).tobytes() for s, n in zip(start, size)]
        return pd.Series([one(*row) for row in zip(texts, starts, sizes)])

    wanted = distinct.groupBy("row_id").agg(
        F.collect_list(F.struct("anchor", "content", "copies", "start", "size")).alias("w"))
    pieces = materialize(seen.select("row_id", "text").join(wanted, "row_id").select(F.explode(
        F.arrays_zip("w.anchor", "w.content", "w.copies", cut("text", "w.start", "w.size").alias("words")))
        .alias("p")).select("p.*"))

    tasks = int(seen.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_pieces, n_words = pieces.agg(F.count("*"), F.coalesce(F.sum(F.length("words") / 8), F.lit(0))).first()
    shards = max(tasks, int(n_words) // SHARD_WORDS)
    # Anchors with more than a shard's share of different stretches are split by whole windows.
    crowded = F.broadcast(pieces.groupBy("anchor").agg(F.count("*").alias("n"))
                          .filter(F.col("n") > max(100, n_pieces // shards)).select("anchor"))
    windows = materialize(pieces.join(crowded, "anchor", "left_semi").select(
        "anchor", "content", "copies", F.posexplode(F.transform(
            F.sequence(F.lit(0), (F.length("words") / 8).cast("int") - min_words),
            lambda i: F.xxhash64(F.substring("words", i * 8 + 1, F.lit(8 * min_words))))))
        .withColumnRenamed("col", "window"))
    twice = windows.groupBy("window").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("anchor", "content", "pos")).alias("p")) \
        .filter("copies > 1").select("window", "copies", "p.*")
    single = pieces.drop("copies").join(twice, ["anchor", "content"]).select(
        F.col("window").alias("anchor"), F.col("window").alias("content"), "copies",
        F.substring("words", F.col("pos") * 8 + 1, F.lit(8 * min_words)).alias("words"))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        return repeated_in_shard(shard, min_words)

    found = materialize(pieces.join(crowded, "anchor", "left_anti").unionByName(single)
                        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
                        .groupBy("shard").applyInPandas(
                            search, "anchor long, content long, first int, last int"))
    split = windows.join(found.select(F.col("anchor").alias("window"), "first", "last"), "window") \
        .select("anchor", "content", (F.col("pos") + F.col("first")).alias("first"),
                (F.col("pos") + F.col("last")).alias("last"))
    found = materialize(found.unionByName(split))
    return places.join(bounded_broadcast(found), ["anchor", "content"]).select(
        "row_id", (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.col("last")).alias("last"))


def without_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``.

    Words are runs without ASCII white space.  Every word is removed that lies in a window of
    ``min_words`` words which also starts elsewhere in the corpus, in the same text or another;
    all windows are judged on the texts as they came.  ``text`` joins the kept words by spaces.

    A null text has no words.  A repeated row counts as another document, so both lose their
    words.  Null ids stay, and other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    @F.pandas_udf("anchor array<bigint>, content array<bigint>, start array<int>, size array<int>")
    def located(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([stretches(t.encode("utf-8", "surrogatepass").split(), min_words)
                                for t in texts], columns=["anchor", "content", "start", "size"])

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cleaned(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        def one(text: str, first: np.ndarray | None, last: np.ndarray | None) -> tuple[int, int, str]:
            words = text.encode("utf-8", "surrogatepass").split()
            if first is None:
                return len(words), 0, b" ".join(words).decode()
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()
        return pd.DataFrame([one(*row) for row in zip(texts, firsts, lasts)],
                            columns=["n_words", "n_removed", "text"])

    seen = materialize(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                                   text_or_empty().alias("text"))
                       .withColumn("s", located("text")))
    ranges = materialize(repeated_ranges(seen, min_words).groupBy("row_id").agg(
        F.collect_list(F.struct("first", "last")).alias("r")))
    return seen.select("row_id", "doc_id", "text").join(bounded_broadcast(ranges, 10_000), "row_id", "left") \
        .select("doc_id", cleaned("text", "r.first", "r.last").alias("c")).select("doc_id", "c.*")
