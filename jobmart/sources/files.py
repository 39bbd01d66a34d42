"""File sources and sinks: landed CSV feeds, nested JSON, file listings, Parquet tables.

Landed feeds are header CSV files whose declared types are never trusted: every
column is read as text by its header name and cast later by the loads, so a
value like ``3700000000`` or ``7.0`` is never silently turned into NULL by a
too-narrow declared type.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader and writer options for quoted CSV whose fields may hold commas, quotes
# (doubled inside a quoted field) and newlines.  Whitespace is kept as is.  The
# writer puts NULL as an unquoted empty field and an empty string as "".  The
# reader's null token is a control character that never occurs in text, so an
# unquoted empty field still reads as NULL while "" stays an empty string.
NULL_TOKEN = "\u0000"
CSV_READ = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "nullValue": NULL_TOKEN, "mode": "FAILFAST"}
CSV_WRITE = {"header": True, "quote": '"', "escape": '"',
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


FILE_PATH = "_file_path"


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_text(spark: SparkSession, paths: str | Sequence[str],
                  columns: Sequence[str] | None = None, multiline: bool = True,
                  with_path: bool = False) -> DataFrame:
    """Read header CSV file(s) with every column as text, selecting ``columns`` by name.

    Fails when a required column is missing, or when a file's header has other columns or
    another order than the first file's: values are never matched by place.  ``multiline``
    allows quoted newlines.  Files larger than a scan's usual share are then read in several
    tasks (:func:`read_large_csv`), which takes a second pass, so enable it only for feeds whose
    text can span lines.  ``with_path`` adds each row's file as ``_file_path``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    opts = dict(CSV_READ, multiLine=multiline, inferSchema=False, enforceSchema=False)
    df = spark.read.options(**opts).csv(paths)
    if multiline and largest_file(spark, paths) > split_bytes(spark):
        df = read_large_csv(spark, paths, df.columns)
    elif with_path:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_PATH))
    if columns is None:
        return df if with_path else df.drop(FILE_PATH)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks required columns {missing}: {paths[:3]}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns], *[FILE_PATH] * with_path)


def split_bytes(spark: SparkSession) -> int:
    """The most bytes of a file that one task of a scan reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def largest_file(spark: SparkSession, paths: Sequence[str]) -> int:
    files = spark.read.format("binaryFile").load(list(paths))
    return files.agg(F.max("length")).first()[0] or 0


def whole_records(opened: dict[tuple[str, int], bool], parts: bool):
    """A function that joins the lines of quoted CSV to records, for ``mapInArrow``.

    Lines come in file order with their file and the start of their block.  ``opened`` tells of each
    block whether it begins inside quotes.  A record ends with the first line after which all
    quotes are closed.  The result has the records that lie within a block, ``first`` marking the
    first of a file.  With ``parts`` it has the pieces of the other records instead, ``first``
    marking the first piece of each.

    The function carries all it needs, so executors read large files without this package installed.
    """
    def rows(at: tuple[str, int], records: pa.Array, first: bool) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array([at[0]] * n, pa.string()), pa.array([at[1]] * n, pa.int64()),
             pa.array([first] * n, pa.bool_()), records.cast(pa.string())], ["file", "block", "first", "record"])

    def runs(batch: pa.RecordBatch) -> list[tuple[int, int]]:
        """Where the lines of each block begin and end in a batch."""
        n = batch.num_rows
        same = [batch[c].slice(1).equals(batch[c].slice(0, n - 1)) for c in ("file", "block")] if n else []
        if all(same):
            return [(0, n)] if n else []
        differs = pc.or_(*[pc.not_equal(batch[c].slice(1), batch[c].slice(0, n - 1)) for c in ("file", "block")])
        starts = [0, *(np.flatnonzero(differs.to_numpy(zero_copy_only=False)) + 1).tolist()]
        return list(zip(starts, [*starts[1:], n]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rest, is_open, tail, top = None, [], False, False, False

        def one(first: bool) -> pa.RecordBatch:
            return rows(at, pa.array(["\n".join(rest)], pa.string()), first)

        for batch in batches:
            for begin, end in runs(batch):
                key = (batch["file"][begin].as_py(), batch["block"][begin].as_py())
                if key != at:
                    if parts and rest:
                        yield one(not tail)
                    at, rest, is_open, tail, top = key, [], opened[key], opened[key], key[1] == 0
                lines = batch["value"].slice(begin, end - begin)
                odd = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) % 2 == 1
                ends = (np.flatnonzero(odd == is_open) + 1).tolist()  # all quotes are closed after these lines
                is_open = bool(odd[-1]) != is_open
                if not ends:
                    rest += lines.to_pylist()
                    continue
                rest += lines.slice(0, ends[0]).to_pylist()
                if tail == parts:
                    yield one(top and not parts)
                tail = top = False
                if not parts and len(ends) > 1:
                    yield rows(at, pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines), "\n"), False)
                rest = lines.slice(ends[-1]).to_pylist()
        if parts and rest:
            yield one(not tail)

    return join


def read_large_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Header CSV with quoted newlines as text columns and ``_file_path``, each file read by many tasks.

    A first pass counts the quotes of each block, which shows where a newline ends a record.
    Quotes must be paired, as they are where quotes inside a field are doubled.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")) \
        .select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("open"))
    opened = {(r["file"], r["block"]): r["open"] for r in blocks.collect()}

    shape = "file string, block long, first boolean, record string"
    whole = lines.mapInArrow(whole_records(opened, parts=False), shape)
    pieces = lines.mapInArrow(whole_records(opened, parts=True), shape)
    # Few rows: at most two pieces per block.
    order = Window.partitionBy("file").orderBy("block", "first")
    crossing = pieces.withColumn("nth", F.sum(F.col("first").cast("int")).over(order)) \
        .groupBy("file", "nth").agg(F.array_sort(F.collect_list(F.struct("block", "first", "record"))).alias("of")) \
        .select("file", F.col("of")[0]["block"].alias("block"), F.lit(False).alias("first"),
                F.array_join(F.col("of.record"), "\n").alias("record"))
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in CSV_READ.items() if k != "header"}
    rows = whole.unionByName(crossing).filter(~F.col("record").isin("", "\r")) \
        .select("file", "first", F.from_csv("record", schema, options).alias("row"))
    header = F.array(*[F.col("row")[c] for c in columns]) == F.array(*[F.lit(c) for c in columns])
    wrong = F.raise_error(F.concat(F.lit("CSV header differs from the first file's: "), "file")).cast("boolean")
    rows = rows.filter(F.when(~F.col("first"), True).when(header, False).otherwise(wrong))
    return rows.select("row.*", F.col("file").alias(FILE_PATH))


def read_inferred(spark: SparkSession, fmt: str, path: str | Sequence[str]) -> DataFrame:
    """Generic reader with header and type inference (a second pass over the data)."""
    return spark.read.format(fmt).options(header=True, inferSchema=True).load(path)


def read_nested_json(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read a multi-line JSON document (an array of records) against a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of the files under ``root``: path, modification_time, length.

    File contents are never read; Spark prunes the content column from the scan.
    Spark skips files whose names start with '_' or '.'.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .select(F.col("path"), F.col("modificationTime").alias("modification_time"),
                    F.col("length")))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: Sequence[str] = ()) -> None:
    """Write quoted header CSV that :func:`read_csv_text` reads back unchanged."""
    w = df.write.mode(mode).options(**CSV_WRITE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_files(df: DataFrame, fmt: str, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = (), **options) -> None:
    """Write ``df`` in any format and save mode (header on for text formats)."""
    w = df.write.format(fmt).mode(mode).options(**options)
    if fmt == "csv":
        w = w.options(**CSV_WRITE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Parquet tables stored as ``<folder>/<name>.parquet``."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
