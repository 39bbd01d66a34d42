"""Personal data: pattern matches, plus the terms around them that give a person away.

Removing an e-mail address is not enough when a nickname beside it appears with no one else.
The corpus shows how strongly a term reveals a protected value: with ``p(e)`` the share of
documents that hold value ``e`` and ``p(e|t)`` the same share among documents with term ``t``,
``t`` discloses ``1 - log p(e|t) / log p(e)`` of the information in ``e``: 0 for an unrelated
term, 1 for a term that occurs with ``e`` only.  Terms above one threshold are generalised,
terms above a higher one are removed, wherever they stand.

Terms are suspected where they stand beside a protected value.  How often they share a document
with it is then counted over whole documents.

Most protected values stand in a handful of documents.  So ``p(e|t)`` is smoothed towards
``p(e)`` instead of asking for many occurrences: the rarer a term, the less its count says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm import spans as S
from jobmart.llm.common import materialize, text_or_empty
from jobmart.operators.lookup import bounded_broadcast

# Where a run can start is fixed by what stands before it, so long runs are read once only.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = tuple(PATTERNS)
IP_VALUE = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)){3}$"
AROUND = 80
TERM = r"\p{L}{4,}"
# Weight of p(e) in the estimate of p(e|t), in documents.
PRIOR_DOCS = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    total = F.aggregate(
        F.sequence(F.lit(0), F.length(number) - 1), F.lit(0),
        lambda acc, i: acc + _luhn_term(
            F.substring(number, F.length(number) - i, F.lit(1)).cast("int"), i % 2 == 1))
    return total % 10 == 0


def _luhn_term(digit: Column, doubled: Column) -> Column:
    twice = digit * 2
    return F.when(~doubled, digit).when(twice > 9, twice - 9).otherwise(twice)


def holds(kind: str, value: Column) -> Column:
    """Whether a match of ``kind`` is a real value: ranges, lengths and check digits."""
    n = F.length(digits(value))
    if kind == "ip":
        return F.rlike(value, F.lit(IP_VALUE))
    if kind == "card":
        return F.when(n.between(14, 19), passes_luhn(digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return n.between(10, 15)
    return F.lit(True)


def entity(span: Column) -> Column:
    """Hash of the protected value, however it is spelled."""
    return F.xxhash64(F.when(span["kind"].isin("card", "phone"), digits(span["value"]))
                      .otherwise(F.lower(span["value"])))


def text_key() -> Column:
    """Equal texts hold the same data, so results are kept per text."""
    return F.xxhash64(text_or_empty())


def terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``spans`` and ``terms`` of each whole text.

    A null text has no spans, and only texts with a pattern match list their terms.
    """
    seen = docs.select("doc_id", text_key().alias("text_key"), text_or_empty().alias("text"))
    seen = seen.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"m_{k}")
                              for k, p in PATTERNS.items()])
    found = [S.find_spans(F.col("text"), F.col(f"m_{k}"), p, k, i,
                          lambda v, k=k: holds(k, v), AROUND)
             for i, (k, p) in enumerate(PATTERNS.items())]
    some = F.size(F.concat(*[f"m_{k}" for k in PATTERNS])) > 0
    return seen.select("doc_id", "text_key", S.merged(found).alias("spans"),
                       F.when(some, terms(F.col("text"))).alias("terms"))


def nearby_terms(span: Column) -> Column:
    """Terms just before or after a span; a word cut off at the window's edge is left out."""
    around = F.concat_ws(" ", F.regexp_replace(span["before"], r"^\p{L}+", ""),
                         F.regexp_replace(span["after"], r"\p{L}+$", ""))
    return terms(around)


def disclosing_terms(docs: DataFrame, found: DataFrame, min_contexts: int,
                     generalise_at: float, remove_at: float) -> DataFrame:
    """``term`` and ``action`` of all terms at or above the lower threshold for some value.

    ``found`` is the result of :func:`find_personal`.  A term counts only if it stands beside the
    value in ``min_contexts`` different contexts, so copies of one text prove nothing.
    """
    some = found.filter(F.size("spans") > 0)
    values = some.select(F.explode("spans").alias("s")).select(
        entity(F.col("s")).alias("entity"), F.xxhash64("s.before", "s.after").alias("context"),
        F.explode(nearby_terms(F.col("s"))).alias("term"))
    pairs = materialize(values.distinct()
                        .groupBy("entity", "term").agg(F.count("*").alias("n")).filter(F.col("n") >= min_contexts)
                        .select("entity", "term"))
    repeated = bounded_broadcast(materialize(pairs.select("entity").distinct()))
    # One row per document and value, and one per document and term: counts need no distinct rows.
    holding = some.select("terms", F.explode(F.array_distinct(F.transform("spans", entity))).alias("entity")) \
        .join(repeated, "entity", "left_semi")
    together = holding.select("entity", F.explode("terms").alias("term")) \
        .join(bounded_broadcast(pairs), ["entity", "term"], "left_semi") \
        .groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    holders = holding.groupBy("entity").agg(F.count("*").alias("n_entity"))
    # Counting before joining keeps a frequent term to one row per task; hashes keep it short.
    asked = materialize(pairs.select("term", F.xxhash64("term").alias("key")).distinct())
    n_term = places(docs, asked.select("key")).groupBy("key").agg(F.count("*").alias("n_term")) \
        .join(asked, "key").select("term", "n_term")
    total = found.agg(F.count("*").alias("n_docs"))
    scored = together.join(holders, "entity").join(n_term, "term") \
        .join(F.broadcast(total), F.lit(True)).filter(F.col("n_docs") > F.col("n_entity"))
    prior = F.col("n_entity") / F.col("n_docs")
    share = (F.col("n_both") + PRIOR_DOCS * prior) / (F.col("n_term") + PRIOR_DOCS)
    disclosure = 1 - F.log(F.least(share, F.lit(1.0))) / F.log(prior)
    return scored.groupBy("term").agg(F.max(disclosure).alias("most")).filter(F.col("most") >= generalise_at) \
        .select("term", F.when(F.col("most") >= remove_at, "removed").otherwise("generalised").alias("action"))


def places(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``(text_key, key)`` for every text that holds a term whose hash is among ``keys``."""
    return docs.select(text_key().alias("text_key"), F.explode(F.transform(
        terms(text_or_empty()), lambda t: F.xxhash64(t))).alias("key")) \
        .join(bounded_broadcast(keys), "key", "left_semi")


def term_spans(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """``text_key`` and ``added``: every occurrence of a disclosing term, once per text."""
    telling = telling.withColumn("key", F.xxhash64("term"))
    held = materialize(places(docs, telling.select("key")).distinct().join(bounded_broadcast(telling), "key")
                       .groupBy("text_key").agg(F.collect_list("term").alias("all"), F.collect_list(
                           F.when(F.col("action") == "removed", F.col("term"))).alias("removed")))
    # Only a text's own disclosing terms are looked for, as whole words.
    own = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("all", "|"), F.lit(r")(?!\p{L})"))
    texts = docs.select(text_key().alias("text_key"), text_or_empty().alias("text")) \
        .join(bounded_broadcast(held, 100_000), "text_key").withColumn("own", own) \
        .withColumn("m", F.regexp_extract_all("text", "own", F.lit(0)))
    found = S.find_spans(F.col("text"), F.col("m"), F.col("own"), "generalised", len(KINDS),
                         lambda v: F.array_contains("all", F.lower(v)))
    named = F.transform(found, lambda s: s.withField("kind", F.when(
        F.array_contains("removed", F.lower(s["value"])), "removed").otherwise("generalised")))
    return texts.select("text_key", named.alias("added")).groupBy("text_key").agg(F.first("added").alias("added"))


def sanitise_plan(docs: DataFrame, min_contexts: int = 2, generalise_at: float = 0.9,
                  remove_at: float = 0.95) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``spans`` and ``n_terms``.

    ``spans`` lists every protected value and every occurrence of a term that discloses one, with
    kind ``removed`` or ``generalised``, in whichever document it stands.  Null ids and texts,
    repeated rows and an empty table are allowed; a repeated row is reported as often as it
    occurs.  Other columns are ignored.
    """
    found = materialize(find_personal(docs))
    telling = materialize(disclosing_terms(docs, found, min_contexts, generalise_at, remove_at))
    added = bounded_broadcast(materialize(term_spans(docs, telling)), 100_000)
    more = F.coalesce("added", F.array().cast(S.SPANS))
    return found.join(added, "text_key", "left").select(
        "doc_id", "text_key", S.merged([F.col("spans"), more]).alias("spans"),
        F.size(more).cast("long").alias("n_terms"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; all other columns stay.

    Protected values become their kind, as in ``[email]``, generalised terms become ``[term]``, and
    removed terms leave nothing.  Where spans overlap, the first one counts.  A null text stays
    null.  ``thresholds`` are those of :func:`sanitise_plan`.
    """
    plan = materialize(sanitise_plan(docs, **thresholds).filter(F.size("spans") > 0)
                       .groupBy("text_key").agg(F.first("spans").alias("_spans")))
    told = docs.withColumn("_key", text_key()).join(
        bounded_broadcast(plan, 100_000), F.col("_key") == plan["text_key"], "left").drop(plan["text_key"])

    def replaced(done: Column, span: Column) -> Column:
        instead = F.when(span["kind"] == "removed", "").when(span["kind"] == "generalised", "[term]") \
            .otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        upto = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            F.concat(done["text"], upto, instead).alias("text"), span["end"].alias("at")))

    text = F.aggregate("_spans", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), replaced,
                       lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    return told.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)) \
        .select(docs.columns)
