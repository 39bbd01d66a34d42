"""Runnable jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import (decontaminate, html_text, language_mixture, packing, personal_data,
                         quality_model, quality_rules, ranked_search, repeated_passages, secret_scan,
                         simhash)
from jobmart.llm import spans as S

SHINGLE_WORDS, MAX_BITS = 4, 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with how many of them look live."""
    found = secret_scan.scan(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *[S.count_of(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(S.written(base), 256).alias("base_sha256"), S.written(F.col("spans")).alias("spans"),
        F.size("live").cast("long").alias("n_live"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the terms around it that disclose it."""
    found = personal_data.sanitise_plan(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select(
        "doc_id", *[S.count_of(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(S.written(base), 256).alias("base_sha256"), S.written(F.col("spans")).alias("spans"),
        "n_terms")


def remainder(column: str, divisor: int) -> Column:
    """``crc32`` of an id written as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string")) % divisor


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_model.fit(docs, labels.filter(remainder("doc_id", 5) != 0))
    return quality_model.score(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language mixture of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = language_mixture.fit(docs.filter(remainder("doc_id", 4) != 2))
    return language_mixture.identify(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score",
        "languages", "shares")


def quality_rules_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measurements, failure bits and verdict."""
    entries = quality_rules.ledger(table(spark, folder, "documents"))
    failed = F.col("failures")
    base = quality_rules.passes(failed, "base")
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & quality_rules.passes(failed, "v1")).alias("kept"),
        "failures")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and where it lies."""
    return decontaminate.contaminated(table(spark, folder, "documents"),
                                      table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packing.pack(table(spark, folder, "documents"), with_ids=False)


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 35 words that the corpus repeats."""
    return repeated_passages.without_repeats(table(spark, folder, "documents"), min_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.top_documents(table(spark, folder, "documents"),
                                       table(spark, folder, "benchmark"), "item_id", top=20)
