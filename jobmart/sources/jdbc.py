"""Relational lookup tables over JDBC.

Lookups live in a relational database so other systems can share them.  They
are read whole (optionally split into parallel range reads on a numeric column)
and replaced whole by truncating and re-inserting, which keeps the table's
declared column types.  Connection properties are passed in by the caller and
never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a partition column, as ``partitions`` parallel range reads."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  column_types: str | None = None) -> None:
    """Replace all rows of ``table`` with ``df``, keeping its declared column types.

    An existing table is truncated, not dropped; a missing one is created with
    ``column_types`` (e.g. ``"industry_id INTEGER, industry_name VARCHAR(100)"``).
    """
    w = df.write.mode("overwrite").option("truncate", True)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties)
