"""Continuous loads: landing files are picked up as they arrive and merged per micro-batch.

A landing folder holds one CSV file per feed, zone and delivery day at
``<landing>/<zone>/<yyyy-mm-dd>/<feed file>``.  Each job reads its feed as a file
stream with a declared all-text schema (header names are checked), takes the
delivery day from the file's folder, and merges every micro-batch into its
table with the same replay used by the daily batch loads, so a micro-batch may
hold one delivery or several, in date order.

Exactly-once: the stream's checkpoint records which files were read, and every
batch's write carries its batch id.  A batch that runs again after a failure is skipped where
its write was finished and done anew where it was not, so no row is lost or stored twice.

* Insert-only tables (headcount snapshots, job skills, accepted job industries)
  append only their new rows, one folder per batch.
* Overwriting tables (postings, companies and their dimension) write the
  whole table anew per batch.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart import schemas
from jobmart.operators import merge
from jobmart.operators.tables import Warehouse
from jobmart.plans import business as B
from jobmart.plans import usage as U
from jobmart.functions.cleanse import utc_date
from jobmart.plans.reports import zone_of
from jobmart.sources.files import CSV_READ, text_schema
from jobmart.sources.landing import delivery_day, landing_glob, read_landed_files

def read_feed_stream(spark: SparkSession, landing: str, feed: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream a feed's landed CSV files as text rows plus ``delivered_on`` from the folder name.

    A batch takes all files that have landed, so a delivery split over several files is merged
    as one.  ``files_per_batch`` takes that many at a time, oldest first; set it only where
    every delivery is one file.
    """
    cols = schemas.FEED_COLUMNS[feed]
    opts = dict(CSV_READ, multiLine=feed in schemas.MULTILINE_FEEDS, enforceSchema=False)
    if files_per_batch is not None:
        opts["maxFilesPerTrigger"] = files_per_batch
    df = spark.readStream.schema(text_schema(cols)).options(**opts).csv(landing_glob(landing, feed))
    return df.select(*cols, delivery_day().alias("delivered_on"))


def read_file_stream(spark: SparkSession, landing: str, feed: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream the names of a feed's landed files.

    A stream of multi-line CSV would read each file in one task.  So the batches name the files that
    landed, and :func:`landed_rows` reads them in as many tasks as they need.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_glob(landing, feed)).select("path")


def landed_rows(batch: DataFrame, feed: str) -> DataFrame:
    """The rows of the files that a batch names, as text plus ``delivered_on``."""
    return read_landed_files(batch.sparkSession, [r["path"] for r in batch.collect()], feed)


class BatchTable:
    """A warehouse table fed by micro-batches, each written once under its batch id.

    Insert-only tables append the batch's new rows as one folder; others write the
    whole table anew.  A batch that was written already
    (a re-run after a restart) is skipped.
    """

    def __init__(self, wh: Warehouse, layer: str, name: str, schema: T.StructType,
                 keys: Sequence[str], append_only: bool, checkpoint: str):
        self.wh, self.layer, self.name = wh, layer, name
        self.schema, self.keys, self.append_only = schema, list(keys), append_only
        self.checkpoint = checkpoint
        self.started = False

    @functools.cached_property
    def query(self) -> str:
        """The streaming query's own id: a new checkpoint counts its batches from 0 again."""
        return self.wh.spark.read.json(f"{self.checkpoint}/metadata").first()["id"]

    def tag(self, batch_id: int) -> str:
        return f"{self.name}-{self.query}-b{batch_id}"

    def done(self, batch_id: int) -> bool:
        """Whether an earlier run wrote the batch.  Only the first batch after a start can repeat."""
        first, self.started = not self.started, True
        return first and self.wh.has_write(self.layer, self.name, self.tag(batch_id))

    def state(self) -> DataFrame | None:
        return self.wh.read(self.layer, self.name)

    def write(self, batch_id: int, rows: DataFrame, last_delivery=None) -> None:
        if self.append_only and self.state() is not None:
            self.wh.append(self.layer, self.name, rows, last_delivery, name=self.tag(batch_id))
        else:
            self.wh.publish(self.layer, self.name, rows, last_delivery, name=self.tag(batch_id))

    def read(self) -> DataFrame | None:
        return self.state()


def run_stream(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    q = (stream.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True))
    if name:
        q = q.queryName(name)
    q.start().awaitTermination()


def _last_day(batch: DataFrame):
    return batch.agg(F.max("delivered_on")).first()[0]


def insert_only_stream(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                       feed: str, table: str, load: Callable[[DataFrame, DataFrame | None],
                                                             DataFrame],
                       files_per_batch: int | None = None) -> DataFrame:
    """Append each batch's new keys to an insert-only business table; return the table."""
    schema, keys = schemas.BUSINESS_TABLES[table]
    tbl = BatchTable(wh, "bv", table, schema, keys, append_only=True, checkpoint=checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if tbl.done(batch_id):
            return
        prior = tbl.state()
        loaded = load(batch, None)
        new = loaded if prior is None else merge.insert_new(prior, loaded, keys)
        tbl.write(batch_id, new, _last_day(batch))

    run_stream(read_feed_stream(spark, landing, feed, files_per_batch), on_batch, checkpoint)
    return tbl.read()


def stream_employee_counts(spark, wh, landing, checkpoint, files_per_batch=None):
    return insert_only_stream(spark, wh, landing, checkpoint, "headcount_feed",
                              "employee_counts", B.load_employee_counts, files_per_batch)


def stream_job_skills(spark, wh, landing, checkpoint, files_per_batch=None):
    return insert_only_stream(spark, wh, landing, checkpoint, "job_skill_feed", "job_skills",
                              B.load_job_skills, files_per_batch)


def stream_job_industry_validation(spark, wh, landing, checkpoint, industry_lookup: DataFrame,
                                   files_per_batch=None) -> DataFrame:
    """Route unknown industry ids to the quarantine table and append new accepted pairs.

    The quarantine is the warehouse table ``bv.job_industry_rejects``; each batch
    appends its rejects there under the same batch tag as its accepted pairs.
    """
    schema, keys = schemas.BUSINESS_TABLES["job_industries"]
    tbl = BatchTable(wh, "bv", "job_industries", schema, keys, append_only=True, checkpoint=checkpoint)
    quarantine = BatchTable(wh, "bv", "job_industry_rejects", schemas.JOB_INDUSTRY_REJECTS, [],
                            append_only=True, checkpoint=checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, rejects = B.load_job_industries(batch, industry_lookup)
        if not quarantine.done(batch_id):
            quarantine.write(batch_id, rejects)
        if tbl.done(batch_id):
            return
        prior = tbl.state()
        new = accepted if prior is None else merge.insert_new(prior, accepted, keys)
        tbl.write(batch_id, new, _last_day(batch))

    run_stream(read_feed_stream(spark, landing, "job_industry_feed", files_per_batch), on_batch,
               checkpoint)
    return tbl.read()


def read_quarantine(wh: Warehouse) -> DataFrame | None:
    """Every row the job-industry stream quarantined, as committed."""
    return wh.read("bv", "job_industry_rejects")


def stream_job_postings_upsert(spark, wh, landing, checkpoint, files_per_batch=None):
    """Merge each batch of posting files into the business postings table."""
    tbl = BatchTable(wh, "bv", "job_postings", schemas.BV_JOB_POSTINGS, ["job_id", "work_type"],
                     append_only=False, checkpoint=checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not tbl.done(batch_id):
            rows = landed_rows(batch, "posting_feed")
            tbl.write(batch_id, B.load_job_postings(rows, tbl.state()), _last_day(rows))

    run_stream(read_file_stream(spark, landing, "posting_feed", files_per_batch), on_batch,
               checkpoint)
    return tbl.read()


def stream_company_dimension(spark, wh, landing, checkpoint, files_per_batch=None):
    """Per batch: merge company files into the business table, then upsert the dimension."""
    bv = BatchTable(wh, "bv", "companies", schemas.BV_COMPANIES, ["company_id"], False,
                    checkpoint)
    uv = BatchTable(wh, "uv", "DimCompanies", schemas.UV_DIM_COMPANIES, ["company_id"], False,
                    checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = landed_rows(batch, "company_feed")
        day = _last_day(rows)
        if not bv.done(batch_id):
            bv.write(batch_id, B.load_companies(rows, bv.state()), day)
        if not uv.done(batch_id):
            uv.write(batch_id, U.dim_companies(bv.read(), uv.state()), day)

    run_stream(read_file_stream(spark, landing, "company_feed", files_per_batch), on_batch,
               checkpoint)
    return uv.read()


# ------------------------------------------------------------------ arrival gate

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType())])


def stream_arrival_gate(spark: SparkSession, wh: Warehouse, listing_folder: str,
                        checkpoint: str, expected: int = 9, files_per_batch: int = 1,
                        lateness: str = "1 day") -> DataFrame:
    """Count fresh files per zone and UTC day from a stream of file-listing records.

    ``listing_folder`` receives JSON records (path, modification_time, length) as
    files land.  Counts are kept per zone and one-day event-time window; a file
    up to ``lateness`` late still counts for its own day, after which the day's
    state is dropped.  Each batch's updated counts are upserted into the result.
    """
    stream = (spark.readStream.schema(LISTING_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).json(listing_folder))
    base = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    fresh = (stream.filter(~(base.startswith("_") | base.startswith(".")))
             .withWatermark("modification_time", lateness)
             .groupBy(zone_of("path").alias("zone"), F.window("modification_time", "1 day"))
             .agg(F.count(F.lit(1)).alias("fresh_files")))
    out = BatchTable(wh, "uv", "arrival_gate", T.StructType([
        T.StructField("zone", T.StringType()), T.StructField("run_date", T.DateType()),
        T.StructField("fresh_files", T.LongType())]), ["zone", "run_date"], False, checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if out.done(batch_id):
            return
        upd = batch.select("zone", utc_date(F.col("window.start")).alias("run_date"),
                           "fresh_files")
        prior = out.state()
        out.write(batch_id, upd if prior is None else merge.upsert(prior, upd, out.keys))

    q = (fresh.writeStream.outputMode("update").foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    res = out.read()
    return res.select("zone", "run_date", "fresh_files",
                      F.when(F.col("fresh_files") == expected, "OK").otherwise("Terminate")
                      .alias("verdict"))
