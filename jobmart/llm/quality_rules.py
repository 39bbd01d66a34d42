"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps one bit per failed rule and the
measurements behind them, so a policy is just a mask over the bits: changing it, comparing two
versions or asking what each rule costs needs no second look at the texts.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_bare_words", "n_stuttered")
WINDOW = 5
SYMBOLS = "#*$%&|<>"


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words inside a five-word window that occurs
    more than once, ``n_upper`` upper-case letters, ``n_bare_words`` words without a letter or
    digit and ``n_stuttered`` words equal to the word before.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    spaces = sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    bare = n and sum(1 for w in words if len(w) < 4 and w.isascii() and not w.isalnum()
                     and not any(c.isalnum() for c in w.decode("ascii")))
    return (n, len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), sum(map(str.isupper, text)), bare,
            sum(map(operator.eq, words, words[1:])))


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=list(MEASURES), dtype="int64")


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text, stated over the struct of measurements.

    A rule's place in ``RULES`` is its bit in every stored ledger, so only append.
    """

    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("symbol_heavy", lambda m: m["n_symbols"] > 0.2 * m["n_words"]),
    Rule("duplicate_lines", lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"]),
    Rule("shouting", lambda m: m["n_upper"] > 0.5 * m["word_chars"]),
    Rule("word_length", lambda m: (m["word_chars"] > 20 * m["n_words"])
         | (m["word_chars"] < 2 * m["n_words"])),
    Rule("bare_words", lambda m: m["n_bare_words"] > 0.3 * m["n_words"]),
    Rule("stuttering", lambda m: m["n_stuttered"] > 0.3 * m["n_words"]),
)


def mask_of(*names: str) -> int:
    """The bits of the named rules."""
    places = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


# Versions never change once used; a new idea gets a new version.
POLICIES = {
    "base": mask_of("too_few_words", "repeated_windows"),
    "v1": mask_of(*(rule.name for rule in RULES[:8])),
}


def failures(measurements: Column) -> Column:
    """One bit per failed rule."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.fails(measurements), F.lit(1 << i)).otherwise(F.lit(0))
                              .cast("long"))
    return bits


def passes(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(POLICIES[policy])) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, every measurement (long), and ``failures``: one bit per failed rule.

    A null text counts as empty and fails for having too few words.  Each input row gives one
    row; other columns are ignored.
    """
    return docs.select("doc_id", measured(F.col("text").cast("string")).alias("m")) \
        .select("doc_id", "m.*", failures(F.col("m")).alias("failures"))


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``failed`` and ``failed_alone``.

    ``failed_alone`` counts the documents that would be kept if this one rule were dropped.
    All counts come from a single pass over the ledger's bits.
    """
    mask = POLICIES[policy]
    within = F.col("failures").bitwiseAND(F.lit(mask))
    used = [(i, rule) for i, rule in enumerate(RULES) if mask >> i & 1]
    counts = entries.agg(*[c for i, _ in used for c in (
        F.count_if(within.bitwiseAND(F.lit(1 << i)) != 0).alias(f"failed_{i}"),
        F.count_if(within == (1 << i)).alias(f"alone_{i}"))])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(rule.name).alias("rule"), F.col(f"failed_{i}").alias("failed"),
        F.col(f"alone_{i}").alias("failed_alone")) for i, rule in used])).alias("r")).select("r.*")


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with all their columns.  A null text never passes."""
    return docs.filter(passes(failures(measured(docs["text"].cast("string"))), policy))
