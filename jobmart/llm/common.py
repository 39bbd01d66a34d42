"""Helpers that the training-data operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.tables import shared_folder

_written: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    the next join sees a plain scan that adaptive execution can split when it is skewed.
    """
    path = f"{shared_folder(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_intermediates(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` wrote in this process.

    Call it once the results that read them are stored.
    """
    jvm = spark.sparkContext._jvm
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """A document's id together with a hash of its text, never null.

    Ids may be missing or repeated, so an id alone does not tell which row is meant.  Rows with
    an id sort before those without.
    """
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                    F.xxhash64(text_or_empty()).alias("text_key"))


def bounded_share(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, picked by a hash of ``key``; all rows if there are fewer.

    The choice depends on the key only, so a retried task picks the same rows.
    """
    total = df.count()
    if total <= max_rows:
        return df
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("share")), F.lit(1_000_000))
                     < F.lit(int(1_000_000 * max_rows / total)))
