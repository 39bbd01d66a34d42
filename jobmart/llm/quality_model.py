"""Quality classifier: a generalised additive model with pairwise interactions.

The model is a set of lookup tables, one per feature and one per chosen pair of features.
Boosting visits the features in turn, again and again, and each visit adds a shallow tree of
that feature alone to its table.  A score is the sum of one table entry per feature and pair,
so every decision can be read off the tables.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import bounded_share
from jobmart.operators.lookup import bounded_broadcast

FEATURES = ("log_words", "word_length", "distinct_words", "top_word", "repeats_previous",
            "symbols", "bars", "upper", "digits", "stops", "exclamations", "repeated_lines",
            "words_per_line", "bare_words")


def features(text: str | None) -> list[float]:
    """The features of one text in the order of ``FEATURES``; all zero without a word."""
    text = text or ""
    words = text.split()
    n, length = len(words), max(1, len(text))
    if not n:
        return [0.0] * len(FEATURES)
    times = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        math.log(n), sum(map(len, words)) / n, len(times) / n, max(times.values()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, sum(map(text.count, "#*$%&<>")) / n,
        text.count("|") / n, sum(map(str.isupper, text)) / length,
        sum(map(text.count, "0123456789")) / length, text.count(".") / n, text.count("!") / n,
        1 - len(set(lines)) / len(lines), n / len(lines),
        sum(k for w, k in times.items() if len(w) < 4 and not any(map(str.isalnum, w))) / n]


@dataclass
class AdditiveModel:
    """Bin edges and score tables; ``pairs`` maps two feature numbers to a 2-D table."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    intercept: float = 0.0

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right")
                         for j, e in enumerate(self.edges)], axis=1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.bins(x))))


def best_cut(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best split of one row of bins; 0 if none helps."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge) \
        - g[-1] ** 2 / (h[-1] + ridge)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) and gain[at] > 0 else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Step values per bin from a tree with up to ``leaves`` leaves over the ordered bins."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*best_cut(gradient[a:b], weight[a:b], ridge), a, b) for a, b in parts]
        gain, cut, a, b = max(cuts)
        if not cut:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    step = np.zeros(len(gradient))
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + ridge)
    return step


def pair_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """A tree that splits on one feature, then each side on the other; values and gain."""
    best, step = 0.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        sides, gain = np.zeros_like(gradient), 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            g, h = gradient[rows].sum(axis=0), weight[rows].sum(axis=0)
            side = shallow_tree(g, h, 2, ridge)
            sides[rows] = side
            gain += float((side * g).sum())
        if gain > best:
            best, step = gain, sides
    return step, best


def fit_tables(x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150,
               n_pairs: int = 4, rate: float = 0.15, leaves: int = 3,
               ridge: float = 2.0) -> AdditiveModel:
    """Fit by cyclic boosting: first every feature in turn, then the most telling pairs.

    With labels of one kind only, the tables stay zero and the intercept decides.
    """
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)[1:-1]))
             if len(x) else np.zeros(0) for j in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges],
                          intercept=float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    bins = model.bins(x)
    logits = model.logits(bins)

    def pull(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logits))
        return (np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size))

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step = rate * shallow_tree(*pull(bins[:, j], len(table)), leaves, ridge)
            table += step
            logits += step[bins[:, j]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.tables[a]), len(model.tables[b]))
        return bins[:, a] * shape[1] + bins[:, b], shape

    def gain(pair: tuple[int, int]) -> float:
        cells, shape = grid(*pair)
        return pair_tree(*(v.reshape(shape) for v in pull(cells, shape[0] * shape[1])), ridge)[1]

    ranked = sorted(itertools.combinations(range(len(edges)), 2), key=gain, reverse=True)
    model.pairs = {pair: np.zeros(grid(*pair)[1]) for pair in ranked[:n_pairs]}
    for _ in range(rounds // 5):
        for pair, table in model.pairs.items():
            cells, shape = grid(*pair)
            step = rate * pair_tree(*(v.reshape(shape) for v in pull(cells, table.size)), ridge)[0]
            table += step
            logits += step.ravel()[cells]
    return model


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs``.

    Learns from about ``max_rows`` labelled documents, picked by a hash of their id; all if
    there are fewer.  Only their features reach the Spark driver.  Null labels are left out.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = bounded_broadcast(bounded_share(known, "doc_id", max_rows))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t) for t in batch["text"]],
                                "y": batch["quality"].to_numpy(np.int64)})

    # Sorted, so that the order in which tasks end does not change the sums.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(chosen, "doc_id").select("text", "quality") \
        .mapInPandas(rows, "x array<double>, y long").toPandas()
    x = np.array(sample["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)
    return fit_tables(x[order], sample["y"].to_numpy()[order].astype(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each whole text.

    A null text scores like an empty one.  Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            x = np.array([features(t) for t in batch], dtype=float).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(x))

    return docs.select("doc_id", scored(F.col("text").cast("string")).alias("score"))
