"""Language identification for texts that mix languages.

A text is modelled as a mixture: each character trigram comes from one of the known languages,
with unknown proportions.  Expectation-maximisation finds the proportions that explain the
text's trigrams best.  Every further language must then raise the likelihood by more than a
penalty, so a short text is not split over languages by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import bounded_share

BUCKETS = 1 << 16
UNDETERMINED = "und"


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of a text's words and how often each occurs.

    Case is ignored, and runs of ASCII characters other than letters count as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
    codes = np.concatenate(([32], np.where(letters, codes, 32), [32])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ codes[2:] * np.uint64(0x165667B19E3779F9))
    return np.unique((mixed >> np.uint64(48)).astype(np.int64), return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    likelihood: np.ndarray  # trigram bucket x language

    def mixture(self, grams: np.ndarray, counts: np.ndarray, chosen: list[int],
                steps: int = 25) -> tuple[np.ndarray, float]:
        """Proportions of the chosen languages, and the text's log-likelihood under them."""
        given = self.likelihood[grams][:, chosen]
        share = np.full(len(chosen), 1 / len(chosen))
        for _ in range(steps if len(chosen) > 1 else 0):
            blame = given * share
            updated = counts @ (blame / blame.sum(axis=1, keepdims=True)) / counts.sum()
            done = np.abs(updated - share).max() < 1e-3
            share = updated
            if done:
                break
        return share, float(counts @ np.log(given @ share))

    def infer(self, text: str | None, penalty: float) -> tuple[str, float, list[str], list[float]]:
        """Main language, its proportion, and all selected languages with their proportions."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, [], []
        grams, counts = trigrams(text)
        if not len(grams):
            return UNDETERMINED, 0.0, [], []
        everyone = list(range(len(self.languages)))
        share, best = self.mixture(grams, counts, everyone)
        order = np.argsort(-share, kind="stable").tolist()
        cost = penalty * np.log(counts.sum() + 1)
        chosen, share, reached = order[:1], *self.mixture(grams, counts, order[:1])
        for language in order[1:]:
            if best - reached <= cost:  # not even all languages together are worth one more
                break
            wider, likelihood = self.mixture(grams, counts, [*chosen, language])
            if likelihood - reached <= cost:
                break
            chosen, share, reached = [*chosen, language], wider, likelihood
        ranked = sorted(zip(share.tolist(), chosen), key=lambda x: (-x[0], x[1]))
        return (self.languages[ranked[0][1]], ranked[0][0],
                [self.languages[i] for _, i in ranked], [s for s, _ in ranked])


def fit(labelled: DataFrame, max_docs: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Trigram likelihoods per language from labelled texts (``doc_id``, ``text``, ``lang``).

    Learns from about ``max_docs`` texts, picked by a hash of their id; all if there are fewer.
    Only one count per language and trigram bucket reaches the Spark driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                grams, counts = trigrams(text)
                totals.setdefault(language, np.zeros(BUCKETS, np.int64))[grams] += counts
        for language, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": language, "gram": used, "n": seen[used]})

    known = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    rows = bounded_share(known, "doc_id", max_docs).select("lang", "text") \
        .mapInPandas(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique().tolist())
    seen = np.zeros((BUCKETS, len(languages)))
    seen[rows["gram"], rows["lang"].map({v: i for i, v in enumerate(languages)})] = rows["n"]
    return LanguageModel(languages, (seen + smoothing) / (seen + smoothing).sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 3.0) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score``, ``languages``, ``shares``.

    ``lang_pred`` is the language with the largest proportion and ``score`` that proportion.
    A null text, a text without a letter, or a model without languages gives ``und`` with
    score 0.  ``penalty`` times the logarithm of the text's length is what another language
    must add to the log-likelihood.  Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def infer(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shared.value.infer(t, penalty) if shared.value.languages
                     else (UNDETERMINED, 0.0, [], []) for t in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "languages", "shares"])

    return docs.select("doc_id", infer(F.col("text").cast("string")).alias("r")) \
        .select("doc_id", "r.*")
