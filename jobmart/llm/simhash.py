"""Near-duplicates by SimHash, found by meeting in the middle.

Two fingerprints within ``d`` bits of each other have a value between them that is within
``d / 2`` bits of both.  So every fingerprint lists all variants within half the distance, and
fingerprints that list the same variant are near-duplicates.

A 64-bit fingerprint has 2,081 variants within two bits, too many for every document.  So the
variants are listed in two steps.  With the 64 bits in three blocks, four differing bits leave
some two blocks with at most two of them, and those 43 bits have a common variant within one
bit (44 variants for each pair of blocks).

Where fingerprints meet there, each is compared with the smallest and the largest one, then with
members of the groups that are still apart.  That settles nearly all meetings: either all who met
are connected, or all pairs that could connect them have been compared.  The third block's part of
the variants follows for the others only.  No link between groups is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import materialize, row_key
from jobmart.operators.lookup import bounded_broadcast

SEED = 42
BLOCKS = (range(0, 21), range(21, 42), range(42, 64))
HASHES_AT_ONCE = 65_536
ROWS_PER_TASK = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased.  A shorter text is one shingle;
    a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    stops = (ends[-n:] - 1).tolist()
    starts = [0, *ends[:n - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + HASHES_AT_ONCE], stops[at:at + HASHES_AT_ONCE])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each whole text."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch],
                                     dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of(F.col("text").cast("string")).alias("fingerprint"))


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def flips(positions: list[int], most: int) -> list[int]:
    """All values with up to ``most`` of the given bits set, each to be XOR-ed in."""
    return [signed(sum(1 << b for b in chosen)) for k in range(most + 1)
            for chosen in itertools.combinations(positions, k)]


def variants(bits: Column, positions: list[int], most: int) -> Column:
    """Every value within ``most`` bits, over the given bit positions; the others are zero."""
    mask = F.lit(signed(sum(1 << b for b in positions)))
    return F.transform(F.lit(flips(positions, most)), lambda f: bits.bitwiseAND(mask).bitwiseXOR(f))


def spread(df: DataFrame, column: str) -> DataFrame:
    """Short rows that are about to multiply, dealt over all shuffle partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def stored(df: DataFrame, rows: int) -> DataFrame:
    """A step over about ``rows`` short rows, stored by as many tasks as they need.

    Joining groups takes many steps, which on few rows cost little but their tasks.
    """
    return materialize(df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)))


def meetings(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(part, variant, fingerprint, low, high)`` where two blocks of fingerprints share a variant.

    ``part`` is the block left out; ``low`` and ``high`` are the smallest and largest fingerprint
    that list the variant.  Two fingerprints within ``max_bits`` meet at least once.
    """
    fewest = -(-max_bits // len(BLOCKS))  # some block holds at least this many differences
    reach = -(-(max_bits - fewest) // 2)

    def without(skipped: int) -> Column:
        positions = [b for j, block in enumerate(BLOCKS) if j != skipped for b in block]
        return F.transform(variants(F.col("fingerprint"), positions, reach), lambda v: F.struct(
            F.lit(skipped).alias("part"), v.alias("variant")))

    listed = [without(skipped) for skipped in range(len(BLOCKS))]
    met = spread(prints.select("fingerprint"), "fingerprint") \
        .select("fingerprint", F.explode(F.concat(*listed)).alias("v")) \
        .select("fingerprint", "v.part", "v.variant")
    # Only the smallest and largest fingerprint per variant travel, however many meet there.
    shared = materialize(met.groupBy("part", "variant").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .filter("low < high"))
    return met.join(bounded_broadcast(shared), ["part", "variant"]) \
        .select("part", "variant", "fingerprint", "low", "high")


def compared(met: DataFrame, others: list[str], max_bits: int) -> DataFrame:
    """Links ``(a, b)``, a > b, between each fingerprint and those in the columns ``others``."""
    near = F.filter(F.array_distinct(F.array(*others)), lambda other: (F.col("fingerprint") != other) & (
        F.bit_count(F.col("fingerprint").bitwiseXOR(other)) <= max_bits))
    return met.select("fingerprint", F.explode(near).alias("other")).select(
        F.greatest("fingerprint", "other").alias("a"), F.least("fingerprint", "other").alias("b")).distinct()


def unconnected(near: DataFrame, roots: DataFrame, rows: int) -> DataFrame:
    """The meetings of fingerprints that have different ``roots``, each with its root."""
    near = near.select("part", "variant", "fingerprint")
    rooted = stored(near.join(bounded_broadcast(roots), F.col("fingerprint") == F.col("node"), "left")
                    .select("part", "variant", "fingerprint", F.coalesce("root", "fingerprint").alias("root")), rows)
    apart = stored(rooted.groupBy("part", "variant").agg(
        F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        .select("part", "variant"), rows)
    return stored(rooted.join(bounded_broadcast(apart), ["part", "variant"], "left_semi"), rows)


def unsettled(near: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)`` from each fingerprint to the smallest one it is connected to by comparing, and
    the meetings in which pairs that matter are left to compare."""
    rows = near.count()
    roots = components(stored(compared(near, ["low", "high"], max_bits), rows))
    apart = unconnected(near, roots, rows)
    edges = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    groups = apart.groupBy("part", "variant", "root").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    ends = F.struct("root", "low", "high")
    # Up to three fingerprints have all been compared with one another by now.
    groups = stored(groups.groupBy("part", "variant").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.count_if(F.col("n") > 2).alias("large"),
        F.min(ends).alias("first"), F.max(ends).alias("last")).filter("n > 3"), rows)
    if groups.isEmpty():
        return edges, apart.limit(0)
    more = compared(apart.join(bounded_broadcast(groups), ["part", "variant"]),
                    ["first.low", "first.high", "last.low", "last.high"], max_bits)
    roots = components(edges.unionByName(stored(more, rows)))
    # Of two groups, one with at most two members has been compared in full.
    left = groups.filter("groups > 2 or large > 1").select("part", "variant")
    return (roots.select(F.col("node").alias("a"), F.col("root").alias("b")),
            unconnected(apart.join(bounded_broadcast(left), ["part", "variant"], "left_semi"), roots, rows))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)``, a > b, that connect all fingerprints within ``max_bits`` of each other.

    A link may stand for a chain of near fingerprints.  ``prints`` has distinct fingerprints.  Those that share a full variant are within
    ``max_bits`` of each other, so each is linked to the smallest one only.  However large the
    table, at most 2,081 fingerprints can share a variant when the distance is 4.  Variants are
    listed in full only where comparing has not settled a meeting.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: an odd distance has no value in its middle")
    half = max_bits // 2
    near = materialize(meetings(prints, max_bits))
    edges, left = unsettled(near, max_bits)
    if left.isEmpty():
        return edges
    listed = F.lit(None).cast("array<bigint>")
    for part, block in enumerate(BLOCKS):
        kept = F.lit(signed(sum(1 << b for j, other in enumerate(BLOCKS) if j != part
                                for b in other)))
        used = F.bit_count(F.col("fingerprint").bitwiseAND(kept).bitwiseXOR(F.col("variant")))
        for spent in range(half + 1):  # what the first step used up of half the distance
            listed = F.when((F.col("part") == part) & (used == spent), F.transform(
                variants(F.col("fingerprint"), list(block), half - spent),
                lambda v: v.bitwiseOR(F.col("variant")))).otherwise(listed)
    groups = spread(left, "fingerprint").select("fingerprint", F.explode(listed).alias("full")) \
        .groupBy("full").agg(F.collect_set("fingerprint").alias("met")).filter(F.size("met") > 1)
    full = groups.select(F.array_min("met").alias("b"), F.explode("met").alias("a")) \
        .filter("a > b").select("a", "b").distinct()
    return edges.unionByName(stored(full, left.count()))


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)``: the smallest node that each node of an undirected graph can reach.

    Alternates two steps until nothing changes: link every larger neighbour to the smallest
    neighbour, then every smaller neighbour too.  Rounds grow with the logarithm of the longest
    chain, and each round's links are stored, so no single task ever holds a component.
    """
    def content(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(edges.select("a", "b"))
    before = content(edges)
    rows = before[0]
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that the rows of a node with very many neighbours can be split in the join.
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), rows)
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                           F.col("low").alias("b"))
        large = stored(large.filter("a > b").distinct(), rows)
        low = stored(large.groupBy("a").agg(F.min("b").alias("low")), rows)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(low.withColumnRenamed("low", "b"))
                       .filter("a > b").distinct(), rows)
        now = content(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents within ``max_bits`` bits are linked; ``component_id`` is the smallest ``doc_id``
    reachable over links.  Equal texts share a fingerprint, so a thousand copies cost one row.
    Null texts count as empty, a null ``doc_id`` never names a component unless all are null,
    repeated rows stay, and other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = materialize(rooted)
    named = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    classes = materialize(rooted.join(named, "root").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all columns stay.

    The document with the smallest ``doc_id`` stays, and one row of it if it is repeated.
    Different texts that share a ``doc_id``, or have none, are different documents.  A row
    without a ``doc_id`` stays only if its group has no other document.
    """
    classes = materialize(near_duplicates(docs.select(row_key().alias("doc_id"), "text"),
                                          shingle_words, max_bits))
    gone = classes.filter("doc_id != component_id").select(F.col("doc_id").alias("gone")).distinct()
    gone = bounded_broadcast(materialize(gone))
    kept = docs.join(gone, row_key() == gone["gone"], "left_anti")
    repeated = materialize(classes.filter("doc_id = component_id").groupBy("doc_id")
                           .agg(F.count("*").alias("n")).filter("n > 1").select(F.col("doc_id").alias("again")))
    if repeated.isEmpty():
        return kept
    again = bounded_broadcast(repeated)
    once = kept.join(again, row_key() == again["again"], "left_anti")
    return once.unionByName(kept.join(again, row_key() == again["again"], "left_semi")
                            .withColumn("_row_key", row_key()).dropDuplicates(["_row_key"]).drop("_row_key"))
