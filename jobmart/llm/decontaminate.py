"""Benchmark decontamination by spaced-seed hashing.

A benchmark passage that was lightly edited shares few long runs of words with its copy.  A
spaced seed hashes only some positions of a window, fixed by a mask, so an edit at an ignored
position does not hide the match.  Documents and benchmark items that share a seed hash are
aligned at that place, and the words along the alignment are compared, edits tolerated.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import materialize, row_key, text_or_empty
from jobmart.operators.lookup import bounded_broadcast

# Each mask keeps three pairs of neighbouring words and ignores the rest; the numbers are the kept
# words.  Six words rarely collide by chance, even common ones.  Slid over 15 words of which any
# three are changed, one of these masks meets unchanged words only.
MASKS = ((0, 1, 3, 4, 10, 11), (0, 1, 4, 5, 7, 8), (0, 1, 7, 8, 11, 12))
COVERED_WORDS, COVERED_EDITS = 15, 3


def masks_for(words: int, similarity: float) -> tuple[tuple[int, ...], ...]:
    """Masks that find every run of ``words`` words with a share of ``similarity`` unchanged.

    Short runs are cut into blocks, and each mask leaves out as many blocks as words may change.
    If none may, the only mask is the whole run.
    """
    edits = words - math.ceil(words * similarity)
    # A run shorter than the covered one counts as if its missing words were changed.
    if edits + max(COVERED_WORDS - words, 0) <= COVERED_EDITS:
        return MASKS
    n_blocks = min(words, max(5, edits + 3))
    cuts = [words * k // n_blocks for k in range(n_blocks + 1)]
    kept = [[p for k in chosen for p in range(cuts[k], cuts[k + 1])]
            for chosen in itertools.combinations(range(n_blocks), max(n_blocks - edits, 1))]
    return tuple(sorted({tuple(p - places[0] for p in places) for places in kept}))


def word_hashes(text: Column) -> Column:
    """Hash of each lower-cased word, punctuation ignored; an empty array if there is none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(df: DataFrame, words: str, masks: dict[tuple[int, ...], int]) -> DataFrame:
    """``df`` without its ``words``, one row per mask and place: ``at`` and ``seed``.

    ``masks`` numbers each mask.  A mask slides as far as its own last word allows; the places
    after that have a null seed.
    """
    others = [c for c in df.columns if c != words]
    # Masks share the hashes of word pairs.
    pairs = F.when(F.size(words) > 1, F.transform(
        F.sequence(F.lit(0), F.size(words) - 2),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))))
    paired = df.select(*others, F.col(words).alias("single"), pairs.alias("pairs"),
                       F.size(words).alias("n_words"))
    nothing = F.lit(None).cast("bigint")

    def of(mask: tuple[int, ...], number: int) -> Column:
        parts, left = [], list(mask)
        while left:
            start = left.pop(0)
            parts.append(("pairs" if left[:1] == [start + 1] else "single", start))
            if parts[-1][0] == "pairs":
                left.pop(0)
        last = mask[-1]
        return F.when(F.col("n_words") > last, F.concat(F.transform(
            F.sequence(F.lit(0), F.col("n_words") - 1 - last), lambda i: F.xxhash64(
                F.lit(number), *[F.get(c, i + start if start else i) for c, start in parts])),
            F.array_repeat(nothing, last))).otherwise(F.array_repeat(nothing, F.col("n_words")))

    return paired.select(*others, "n_words", F.posexplode(
        F.concat(*[of(m, n) for m, n in masks.items()])).alias("place", "seed")) \
        .withColumn("at", F.col("place") % F.col("n_words")).drop("place", "n_words")


def best_overlap(equal: Column, span: int) -> Column:
    """The most equal positions in any ``span`` neighbours of an array of 0 and 1."""
    width = F.least(F.lit(span), F.size(equal))
    return F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(equal) - width + 1),
        lambda i: F.aggregate(F.slice(equal, i, width), F.lit(0), lambda a, x: a + x)))


def contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 15,
                 similarity: float = 0.8) -> DataFrame:
    """Benchmark passages in documents: one row per document and item.

    Returns ``doc_id``, ``item_id``, ``first_word`` (where the item's first word would lie in
    the document), ``equal_words`` (equal positions along the whole alignment) and
    ``item_words``.  A pair is reported if some ``span`` neighbouring words of the item, or all
    of a shorter item, agree in at least ``similarity`` of their positions.

    No such pair is missed.  Items of one to four words match wherever all their words stand in
    a row, so leave out of ``benchmark`` what is too short to tell.  Null texts are empty.  Null
    ids match nothing but themselves; repeated rows are reported once.  Other columns of either
    table are ignored.
    """
    items = materialize(benchmark.select("item_id", word_hashes(text_or_empty()).alias("item"))
                        .filter(F.size("item") > 0).distinct())
    run = F.least(F.size("item"), F.lit(span))
    masks = {r.run: masks_for(r.run, similarity)
             for r in items.select(run.alias("run")).distinct().collect()} or {span: MASKS}
    numbers = {m: n for n, m in enumerate(sorted({m for some in masks.values() for m in some}))}
    # Short items have masks of few words, which longer items must not be searched with.
    runs = defaultdict(list)
    for words, some in masks.items():
        runs[some].append(words)
    item_seeds = reduce(DataFrame.unionByName, [
        seeds(items.filter(run.isin(words)), "item", {m: numbers[m] for m in some})
        for some, words in runs.items()])
    item_seeds = bounded_broadcast(materialize(
        item_seeds.filter("seed is not null").withColumnRenamed("at", "item_at").distinct()))
    # Only keys and seeds leave the scan; the words of the few hit documents are read again.
    keyed = docs.select("doc_id", text_or_empty().alias("text"))
    key = F.xxhash64("text").alias("text_key")
    hits = seeds(keyed.select("doc_id", key, word_hashes(F.col("text")).alias("words")), "words",
                 numbers) \
        .join(item_seeds, "seed") \
        .select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")) \
        .distinct()
    hits = materialize(hits.join(bounded_broadcast(items), "item_id"))
    found = bounded_broadcast(hits.groupBy(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.collect_list(F.struct("item_id", "shift", "item")).alias("hits")), 100_000)
    aligned = keyed.select("doc_id", "text", key) \
        .join(found, F.col("doc_id").eqNullSafe(F.col("hit_id"))
              & (F.col("text_key") == F.col("hit_key"))) \
        .select("doc_id", "hits", word_hashes(F.col("text")).alias("words"))

    def compared(words: Column) -> Column:
        return F.transform("hits", lambda h: F.struct(
            h["item_id"].alias("item_id"), h["shift"].alias("first_word"),
            F.transform(h["item"], lambda w, i: F.when(
                (i + h["shift"] >= 0) & F.coalesce(F.get(words, i + h["shift"]) == w, F.lit(False)),
                1).otherwise(0)).alias("equal")))

    needed = F.ceil(F.least(F.lit(span), F.size("h.equal")) * F.lit(similarity))
    return aligned.select("doc_id", F.explode(compared(F.col("words"))).alias("h")) \
        .filter(best_overlap(F.col("h.equal"), span) >= needed) \
        .select("doc_id", "h.item_id", F.struct(
            F.aggregate("h.equal", F.lit(0), lambda a, x: a + x).alias("equal_words"),
            F.col("h.first_word").alias("first_word"),
            F.size("h.equal").alias("item_words")).alias("best")) \
        .groupBy("doc_id", "item_id").agg(F.max("best").alias("best")) \
        .select("doc_id", "item_id", "best.first_word", "best.equal_words", "best.item_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 15,
                      similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay.

    Each row is judged by its own text, also where a ``doc_id`` is missing or repeated.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    gone = bounded_broadcast(materialize(
        contaminated(keyed, benchmark, span, similarity)
        .select(F.col("doc_id").alias("gone")).distinct()))
    return docs.join(gone, row_key() == gone["gone"], "left_anti")
