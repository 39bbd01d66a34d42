"""Clean a document corpus for training, stage by stage.

``STAGES`` lists the steps in order.  Each takes the documents that the step before kept and
returns those that it keeps, with the columns of ``documents``; the last one returns packed
training sequences.  Every step's result is written as Parquet and read again by the next, so
a lost executor never costs more than the step that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobmart.llm import decontaminate, packing, quality_rules, secret_scan, simhash
from jobmart.llm.common import release_intermediates
from jobmart.llm.jobs import MAX_BITS, SHINGLE_WORDS, table
from jobmart.operators.tables import shared_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the current policy accepts."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their live credentials masked."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    The stages' results stay under the shared checkpoint folder, one folder per run.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        release_intermediates(spark)
        docs = spark.read.parquet(path)
    return docs
