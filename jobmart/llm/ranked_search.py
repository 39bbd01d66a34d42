"""Exact top documents for text queries, by best-first search over document intervals.

Each task lays its documents out as posting lists with one impact per document, and builds a
range-maximum table over every list.  The largest impact of each query term within an interval
of documents, summed, bounds every score in it.  The search takes the intervals with the highest
bounds, splits each at its document of greatest impact, scores that document, and stops once no
interval can reach the documents found.  Documents are never skipped by a guess.

Queries come in blocks, so what is sent to the tasks is bounded, however many queries there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from jobmart.llm.common import materialize, text_or_empty

QUERIES_AT_ONCE = 5_000
DOCUMENTS_AT_ONCE = 8_192
INTERVALS_AT_ONCE = 48
# Term frequency saturates with this scale; lengths count for a quarter of the norm.
SCALE, SATURATION, LENGTH_SHARE = 1_000_000_000, 12, 25
# ASCII letters become lower case and other ASCII characters but digits become spaces.
FOLD = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) \
    + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class Postings:
    """Posting lists of some documents, with a range-maximum table over each list's impacts."""

    def __init__(self, size: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        key = terms * size + docs
        order = np.argsort(key)
        self.size, self.key, self.docs = size, np.r_[key[order], -1], docs[order]
        self.impacts = np.r_[impacts[order], 0]
        # Row h holds the place of the greatest impact among 2 ** h postings from each place on.
        best = np.arange(len(order), dtype=np.int32)
        self.best = [best]
        for h in range(max(0, size.bit_length() - 1)):
            later = np.r_[best[1 << h:], best[len(best) - min(len(best), 1 << h):]]
            best = np.where(self.impacts[best] >= self.impacts[later], best, later)
            self.best.append(best)
        self.table = np.concatenate(self.best)

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document stands, or would stand, in each term's list."""
        return np.searchsorted(self.key[:-1], terms * self.size + docs[:, None])

    def greatest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Place of the greatest impact from ``first`` to before ``last``; -1 if there is none."""
        length = last - first
        height = np.frexp(np.maximum(length, 1).astype(float))[1] - 1
        row = height * (len(self.key) - 1)
        full = length > 0
        a = self.table[np.where(full, row + first, 0)]
        b = self.table[np.where(full, row + last - (1 << height), 0)]
        return np.where(full, np.where(self.impacts[a] >= self.impacts[b], a, b), -1)

    def search(self, terms: np.ndarray, times: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents and their scores, without those that score below ``least``.

        Equal scores rank by the document's number.
        """
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        first = self.places(terms, np.array([0]))
        last = self.places(terms, np.array([self.size]))
        bound, split = self._bounds(first, last, times)
        while True:
            live = bound >= max(least, 1)
            first, last, bound, split = first[live], last[live], bound[live], split[live]
            if not len(bound):
                return found, scores
            now = np.zeros(len(bound), bool)
            now[np.argsort(-bound)[:INTERVALS_AT_ONCE]] = True
            at = self.places(terms, split[now])
            here = self.key[at] == terms * self.size + split[now][:, None]
            found = np.r_[found, split[now]]
            scores = np.r_[scores, (np.where(here, self.impacts[at], 0) * times).sum(axis=1)]
            ranked = np.lexsort((found, -scores))[:top]
            found, scores = found[ranked], scores[ranked]
            if len(found) == top:
                least = max(least, int(scores[-1]))
            parts = np.r_[first[now], at + here], np.r_[at, last[now]]
            new_bound, new_split = self._bounds(*parts, times)
            first, last = np.r_[first[~now], parts[0]], np.r_[last[~now], parts[1]]
            bound, split = np.r_[bound[~now], new_bound], np.r_[split[~now], new_split]

    def _bounds(self, first: np.ndarray, last: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = self.greatest(first, last)
        most = self.impacts[best] * times
        chosen = best[np.arange(len(best)), most.argmax(axis=1)]
        return most.sum(axis=1), self.docs[chosen]


def top_documents(docs: DataFrame, queries: DataFrame, id_column: str, top: int = 20) -> DataFrame:
    """Each query's ``top`` documents: the query's id, ``rank``, ``doc_id`` and ``score``.

    With ``N`` documents that hold a term, ``L`` terms in all, ``n`` terms in a document and
    ``df`` documents that hold a term, its weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``.
    A document scores ``weight * (10**9 tf div (1000 tf + 12 m))`` per query term, repeats
    included, where ``m = 75 + 25 n N div L``.  Only scores above 0 are returned, and equal scores
    rank by ``doc_id``, those without one last.

    Null and empty texts hold no term.  A repeated document row is another document; a repeated
    query row counts once, and different texts under one id are ranked apart.  Other columns are
    ignored.
    """
    kind, doc_kind = queries.schema[id_column].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    schema = f"{id_column} {kind}, rank int, doc_id {doc_kind}, score long"
    wanted = queries.select(id_column, text_or_empty().alias("text")).distinct()
    ranked = [_ranked_block(docs, block, id_column, top, schema)
              for block in batched(wanted.toLocalIterator(), QUERIES_AT_ONCE)]
    result = docs.sparkSession.createDataFrame([], schema)
    for part in ranked:
        result = result.unionByName(part)
    return result


def _ranked_block(docs: DataFrame, block: tuple[Row, ...], id_column: str, top: int, schema: str) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(terms_of(row.text)) for row in block]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    known = spark.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = known.value
        for texts in batches:
            rows = []
            for text in texts:
                terms = terms_of(text)
                own = {numbers[t]: n for t, n in Counter(terms).items() if t in numbers}
                rows.append((len(terms), list(own), list(own.values())))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"])

    held = materialize(docs.select("doc_id", counted(text_or_empty()).alias("c")).select("doc_id", "c.*"))
    n_docs, n_terms = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    searches = [(np.array([numbers[t] for t in terms if weights[numbers[t]]], np.int64),
                 np.array([n for t, n in terms.items() if weights[numbers[t]]], np.int64)) for terms in asked]
    sent = spark.sparkContext.broadcast((weights, searches))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, searches = sent.value
        best = [pd.DataFrame({"doc_id": [], "score": np.empty(0, np.int64)}, dtype=object)] * len(searches)
        for rows in _gathered(batches, DOCUMENTS_AT_ONCE):
            # Numbered by id, so that ties fall to the smallest.
            rows = rows.sort_values("doc_id", ignore_index=True, na_position="last")
            sizes = rows["terms"].map(len).to_numpy()
            terms = np.concatenate(rows["terms"].to_numpy()).astype(np.int64)
            times = np.concatenate(rows["times"].to_numpy()).astype(np.int64)
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * rows["n"].to_numpy() * n_docs // max(n_terms, 1)
            impacts = weights[terms] * (SCALE * times // (1000 * times + SATURATION * np.repeat(norm, sizes)))
            lists = Postings(len(rows), np.repeat(np.arange(len(rows)), sizes), terms, impacts)
            for i, (asked_terms, asked_times) in enumerate(searches):
                if not len(asked_terms) or not len(terms):
                    continue
                least = int(best[i]["score"].iloc[-1]) if len(best[i]) == top else 0
                found, scores = lists.search(asked_terms, asked_times, top, least)
                if len(found):
                    new = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(object)[found], "score": scores})
                    best[i] = pd.concat([best[i], new]).sort_values(
                        ["score", "doc_id"], ascending=[False, True], na_position="last").head(top)
        for i, rows in enumerate(best):
            if len(rows):
                yield rows.assign(query=i)

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(held.mapInPandas(search, f"query int, doc_id {doc_kind}, score long"))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # First within groups of tasks: a query's rows grow with the number of tasks.
    for keys in (["query", F.spark_partition_id() % 64], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))) \
            .filter(F.col("rank") <= top)
    ids = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)],
                                f"query int, {id_column} {schema.split()[1].rstrip(',')}")
    return found.join(F.broadcast(ids), "query").select(id_column, "rank", "doc_id", "score")


def _gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Batches put together until they hold at least ``rows`` rows; the last may hold fewer."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
