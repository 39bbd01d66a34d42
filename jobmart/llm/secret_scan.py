"""Secret scanning with corpus-wide ownership counts.

Patterns find candidate credentials in every text.  A candidate alone does not say whether
it is live: documentation examples look the same.  So the corpus decides.  Each candidate's
hash is counted by distinct repositories and distinct owners.  A value that many owners
publish is a copied example; one that stays with a few owners is treated as live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm import spans as S
from jobmart.llm.common import materialize, text_or_empty
from jobmart.operators.lookup import bounded_broadcast

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
# Runs are maximal, so a length inside the pattern equals filtering whole runs by length.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Service tokens with a fixed prefix, and headers of private keys: reported only when live.
ISSUED = (r"(?<![A-Za-z0-9_-])(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}"
          r"|sk-[A-Za-z0-9_-]{20,}|AIza[A-Za-z0-9_-]{30,})")
KINDS = ("assign", "access", "hex", "issued")
BASE_KINDS = KINDS[:3]
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "issued": ISSUED}
MASK = "[SECRET]"


def credential(kind: Column, value: Column) -> Column:
    """The secret part of a match: what is assigned, or the whole match for other kinds."""
    return F.when(kind == "assign", F.regexp_extract(value, f"^{ASSIGN}$", 2)).otherwise(value)


def find_candidates(docs: DataFrame, carry: dict[str, Column]) -> DataFrame:
    """``carry`` columns plus ``spans``: every candidate span of each whole text.

    A null or empty text has no spans.  Each input row gives one row.
    """
    seen = docs.select(*[c.alias(n) for n, c in carry.items()], text_or_empty().alias("text"))
    seen = seen.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"m_{k}")
                              for k, p in PATTERNS.items()])
    found = [S.find_spans(
        F.col("text"), F.col(f"m_{k}"), p, k, i,
        (lambda v: F.length(F.regexp_extract(v, f"^{ASSIGN}$", 2)) >= 6) if k == "assign"
        else (lambda v: F.lit(True))) for i, (k, p) in enumerate(PATTERNS.items())]
    return seen.select(*carry, S.merged(found).alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per credential hash: how many distinct repositories and owners hold it.

    ``candidates`` has ``spans``, ``repository`` and ``owner``; a null repository or owner
    counts as one of its own.  Repeats are removed per (value, owner, repository) before the
    shuffle, so a value that fills a third of the corpus is a few rows per task.
    """
    held = candidates.filter(F.size("spans") > 0).select(
        "repository", "owner", F.explode(F.array_distinct(F.transform(
            "spans", lambda s: F.xxhash64(credential(s["kind"], s["value"]))))).alias("secret"))
    per_repository = held.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    per_owner = per_repository.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("secret").agg(F.sum("n").alias("n_repositories"),
                                           F.count("*").alias("n_owners"))


def live_secrets(candidates: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """Per candidate row (``row_id``): the hashes of its live credentials.

    A credential is live unless more than ``max_owners`` owners and more than
    ``max_repositories`` repositories hold it.
    """
    # Both sides of the join are stored first: a plain scan on each side lets adaptive
    # execution split the rows of a widely copied value.
    held = materialize(candidates.filter(F.size("spans") > 0).select(
        "row_id", F.explode(F.array_distinct(F.transform(
            "spans", lambda s: F.xxhash64(credential(s["kind"], s["value"]))))).alias("secret")))
    copied = materialize(ownership(candidates).filter(
        (F.col("n_owners") > max_owners) & (F.col("n_repositories") > max_repositories)))
    return held.join(copied, "secret", "left_anti").groupBy("row_id").agg(
        F.collect_list("secret").alias("live"))


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
         max_owners: int = 5, max_repositories: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``spans``, and ``live``, the hashes of live secrets.

    ``spans`` holds every span of the base kinds, and of the issued-token kind those that
    are live.  Null ids, null texts, repeated rows and an empty table are allowed; a repeated
    row is reported as often as it occurs.  Other columns of ``docs`` are ignored.
    """
    found = materialize(find_candidates(docs, {
        "doc_id": F.col("doc_id"), "repository": F.col(repository), "owner": F.col(owner),
        "row_id": F.monotonically_increasing_id()}))
    live = live_secrets(found, max_owners, max_repositories)
    return found.join(live, "row_id", "left").select(
        "doc_id",
        F.coalesce("live", F.array().cast("array<bigint>")).alias("live"), "spans").select(
        "doc_id", "live", F.filter("spans", lambda s: (s["kind"] != "issued") | F.array_contains(
            F.col("live"), F.xxhash64(s["value"]))).alias("spans"))


def redact(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
           max_owners: int = 5, max_repositories: int = 20, mask: str = MASK) -> DataFrame:
    """``docs`` with every live credential in ``text`` replaced by ``mask``.

    Widely copied examples stay.  All rows and columns are kept; ``n_chars``, if present,
    follows the new text.  Rows are matched by id and text, so repeated rows are treated
    alike.
    """
    key = {"key_id": F.col("doc_id"), "key_text": F.xxhash64(text_or_empty())}
    found = materialize(find_candidates(docs, key | {
        "repository": F.col(repository), "owner": F.col(owner)})
        .filter(F.size("spans") > 0).withColumn("row_id", F.struct("key_id", "key_text")))
    live = bounded_broadcast(materialize(
        live_secrets(found, max_owners, max_repositories)
        .select(F.col("row_id.key_id").alias("key_id"), F.col("row_id.key_text").alias("key_text"),
                F.array_distinct("live").alias("live"))), 100_000)
    joined = docs.join(live, docs["doc_id"].eqNullSafe(live["key_id"])
                       & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == live["key_text"]),
                       "left")
    text = docs["text"]
    for kind, pattern in PATTERNS.items():
        text = _masked(text, kind, pattern, live["live"], mask)
    clean = F.when(live["live"].isNull(), docs["text"]).otherwise(text)
    out = joined.select(*[docs[c] for c in docs.columns if c != "text"], clean.alias("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def _masked(text: Column, kind: str, pattern: str, live: Column, mask: str) -> Column:
    """``text`` with the live credentials among the matches of ``pattern`` masked."""
    def build(parts: Column) -> Column:
        kept = F.transform(parts["m"], lambda m: F.when(
            F.array_contains(live, F.xxhash64(credential(F.lit(kind), m))),
            F.concat(F.left(m, F.length(m) - F.length(credential(F.lit(kind), m))), F.lit(mask)))
            .otherwise(m))
        return F.array_join(F.zip_with(
            parts["gaps"], kept, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")

    return F.element_at(F.transform(F.array(F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
        F.split(text, pattern, -1).alias("gaps"))), build), 1)
