"""The daily layer jobs: business-layer load, usage-layer refresh, resume and backfill.

``BusinessLayer.run`` is the daily job: it gates on the arrival of the day's
files, then brings each of the nine business tables up to the run date from the
delivered rows it has not applied yet, publishing each table atomically with
the last delivery it holds.  Because every load is a replay, a table that fell
behind (a stopped run, a skipped day) catches up in one pass.  Deliveries that come
after later ones were loaded change only their own keys, which are computed anew.

``UsageLayer.run`` rebuilds the seven usage tables from the current business
tables and lookups, merging into the stored usage tables, and serves the salary
and posting tables as views.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators import merge
from jobmart.operators.tables import Warehouse, same_rows, stored_once
from jobmart.plans import business as B
from jobmart.plans import usage as U
from jobmart.plans.market import retired_jobs
from jobmart.plans.reports import arrival_gate
from jobmart.sources.files import write_csv

BV, UV = "bv", "uv"
BUSINESS_ORDER = ["companies", "company_industries", "company_specialities", "employee_counts",
                  "job_benefits", "job_industries", "job_skills", "job_salaries", "job_postings"]
USAGE_ORDER = ["DimCompanies", "DimCompanyIndustries", "DimCompanySpecialities",
               "FactCompanyEmployeeGrowth", "DimJobBenefits", "DimJobIndustries", "DimJobSkills"]

SIMPLE_LOADS: dict[str, Callable[[DataFrame, DataFrame | None], DataFrame]] = {
    "companies": B.load_companies,
    "company_industries": B.load_company_industries,
    "company_specialities": B.load_company_specialities,
    "employee_counts": B.load_employee_counts,
    "job_benefits": B.load_job_benefits,
    "job_skills": B.load_job_skills,
    "job_salaries": B.load_job_salaries,
    "job_postings": B.load_job_postings,
}


# Insert-only tables: a daily load appends just its new keys instead of rewriting the table.
INSERT_ONLY = {"company_industries", "company_specialities", "employee_counts",
               "job_industries", "job_skills"}


def in_parallel(fn: Callable[[str], object], names: list[str], workers: int = 9) -> list:
    """Run independent table jobs as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(names)))) as pool:
        return list(pool.map(fn, names))


class StopRequested(RuntimeError):
    """Raised when a run is told to stop after a number of table writes."""


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count (lazy; one small job per table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class BusinessLayer:
    """Loads the nine business tables of ``warehouse`` from the delivered feed rows.

    ``feeds`` maps feed names to all their delivered rows (with ``delivered_on``);
    ``industry_lookup`` is the current industry lookup; rejected job-industry rows
    are written as header CSV under ``rejects_path``, one folder per run date.
    Insert-only tables append their new rows as one folder per load; once a table
    has ``max_folders`` folders its next load writes it anew as a whole.
    """

    def __init__(self, warehouse: Warehouse, feeds: Mapping[str, DataFrame],
                 industry_lookup: DataFrame, rejects_path: str | None = None,
                 max_folders: int = 32):
        self.wh = warehouse
        self.feeds = feeds
        self.industry_lookup = industry_lookup
        self.rejects_path = rejects_path
        self.max_folders = max_folders

    def gate(self, listing: DataFrame, zone: str, run_date: str) -> str:
        """Arrival verdict for one zone and day ('OK' or 'Terminate')."""
        row = (arrival_gate(listing, run_date, run_date)
               .filter(F.col("zone") == zone).select("verdict").first())
        return row["verdict"] if row else "Terminate"

    def load_table(self, table: str, deliveries: DataFrame, target: DataFrame | None
                   ) -> tuple[DataFrame, DataFrame | None]:
        if table == "job_industries":
            return B.load_job_industries(deliveries, self.industry_lookup, target)
        return SIMPLE_LOADS[table](deliveries, target), None

    def run(self, run_date: str, *, reapply: bool = False,
            stop_after_writes: int | None = None, tables: list[str] | None = None
            ) -> DataFrame:
        """Bring each business table up to ``run_date``; return its row counts.

        A table applies the deliveries after the last one it committed.  With ``reapply`` it
        applies all of them again, up to the newest day it holds, so that re-running an old
        day never rolls a table back.  ``stop_after_writes`` stops
        the run after that many table writes, as an outage would.
        """
        day = dt.date.fromisoformat(str(run_date))
        current = self.wh.state()

        def apply(table: str) -> bool:
            st = current.get((BV, table))
            last = st.last_delivery if st else None
            feed = self.feeds[schemas.TABLE_FEED[table]]
            done = max(day, last) if last else day
            todo = feed.filter(F.col("delivered_on") <= F.lit(done))
            if last is not None and not reapply:
                if last >= day:
                    return False
                todo = todo.filter(F.col("delivered_on") > F.lit(last))
            self.add(table, todo, done, f"run_date={day.isoformat()}")
            return True

        order = tables or BUSINESS_ORDER
        if stop_after_writes is None:
            in_parallel(apply, order)
        else:
            writes = 0
            for table in order:
                writes += apply(table)
                if writes >= stop_after_writes:
                    raise StopRequested(f"stopped after {writes} table writes")
        return self.counts()

    def add(self, table: str, new: DataFrame, newest: dt.date, label: str) -> None:
        """Merge deliveries that follow those the table holds; ``newest`` is their last day.

        Rejected rows are written to a folder named ``label``.
        """
        target = self.wh.read(BV, table)
        if table in INSERT_ONLY and target is not None:
            loaded, rejects = self.load_table(table, new, None)
            keys = schemas.BUSINESS_TABLES[table][1]
            self._write_rejects(rejects, label)
            self.wh.append(BV, table, merge.insert_new(target.select(*keys), loaded, keys),
                           last_delivery=newest, max_folders=self.max_folders)
        else:
            nxt, rejects = self.load_table(table, new, target)
            self._write_rejects(rejects, label)
            self.wh.publish(BV, table, nxt, last_delivery=newest)

    def add_late(self, table: str, late: DataFrame, known: DataFrame, newest: dt.date, label: str) -> None:
        """Merge deliveries older than some that the table holds, as if all had come in order.

        Only keys in ``late`` can change.  Their rows are computed anew from ``known``: all
        deliveries loaded so far, the late ones included.  Every other stored row stays.
        """
        keys = schemas.BUSINESS_TABLES[table][1]
        touched, rejects = self.load_table(table, late, None)
        touched = touched.select(*[F.col(k).alias(f"late_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"late_{k}")) for k in keys])
        redone = self.load_table(table, known, None)[0].join(touched, same, "left_semi")
        stored = self.wh.read(BV, table)
        self._write_rejects(rejects, label)
        self.wh.publish(BV, table, redone if stored is None else
                        stored.join(touched, same, "left_anti").unionByName(redone), last_delivery=newest)

    def _write_rejects(self, rejects: DataFrame | None, folder: str) -> None:
        """Rejected rows as header CSV, in a new folder per run under the day's folder."""
        if rejects is not None and self.rejects_path:
            write_csv(rejects, f"{self.rejects_path}/{folder}/run-{uuid.uuid4().hex[:12]}")

    def counts(self) -> DataFrame:
        cur = self.wh.state()
        return row_counts(self.wh.spark, {
            t: self.wh.read(BV, t, cur[(BV, t)]) for t in BUSINESS_ORDER if (BV, t) in cur})

    def backfill(self, late_day: str, run_date: str, tables: list[str] | None = None
                 ) -> DataFrame:
        """Load a delivery that arrived after later days were loaded.

        Days after the newest one that a table holds are loaded too, up to ``run_date``.
        """
        current = self.wh.state()
        delivered = F.col("delivered_on")
        for table in tables or BUSINESS_ORDER:
            st = current.get((BV, table))
            run, held = dt.date.fromisoformat(str(run_date)), st.last_delivery if st else None
            newest = max(run, held or run)
            known = self.feeds[schemas.TABLE_FEED[table]].filter(delivered <= F.lit(newest))
            new = (delivered == F.lit(late_day).cast("date")) | (delivered > F.lit(held) if held else F.lit(True))
            self.add_late(table, known.filter(new), known, newest, f"backfill={late_day}")
        return self.counts()


def retire_jobs(wh: Warehouse, as_of: dt.date, keep_days: int = 30) -> DataFrame:
    """Move all rows of jobs that ended long ago from the business tables to archive tables.

    Returns ``kept_rows`` and ``archived_rows`` per table.  Rows reach the archive before they leave
    the business table, and a row is archived once.  So a run that stopped half-way can be
    repeated, and a second run moves nothing.
    """
    retired = stored_once(retired_jobs(wh.read(BV, "job_postings"), as_of, keep_days))
    found = []
    # Postings go last: they say which jobs have ended.
    for table in ["job_benefits", "job_industries", "job_skills", "job_salaries", "job_postings"]:
        keys, rows = schemas.BUSINESS_TABLES[table][1], wh.read(BV, table)
        moved, held = rows.join(retired, "job_id", "left_semi").select(rows.columns), wh.read(BV, f"{table}_archive")
        if not moved.isEmpty():
            last = wh.state()[BV, table].last_delivery
            wh.append(BV, f"{table}_archive", moved if held is None else merge.insert_new(
                held.select(*keys), moved, keys))
            wh.publish(BV, table, rows.join(retired, "job_id", "left_anti").select(rows.columns), last)
        elif held is None:
            wh.publish(BV, f"{table}_archive", rows.limit(0))
        found.append(row_counts(wh.spark, {table: wh.read(BV, table)}).withColumnRenamed("row_count", "kept_rows").join(
            row_counts(wh.spark, {table: wh.read(BV, f"{table}_archive")}).withColumnRenamed(
                "row_count", "archived_rows"), "table_name"))
    return reduce(DataFrame.unionByName, found)


class UsageLayer:
    """Refreshes the usage tables and views of ``warehouse`` from its business tables."""

    def __init__(self, warehouse: Warehouse, industry_lookup: DataFrame, skill_lookup: DataFrame):
        self.wh = warehouse
        self.industry_lookup = industry_lookup
        self.skill_lookup = skill_lookup

    def run(self) -> DataFrame:
        """Bring every usage table up to date with the business layer; return row counts.

        Dimensions keyed by company or job are rebuilt and merged.  The headcount
        fact and the two job-pair dimensions grow with the data, so once stored
        they only append the business rows they lack; a pair dimension is merged
        in full only when the lookup renamed one of its codes.
        """
        cur = self.wh.state()
        bv = {t: self.wh.read(BV, t, cur[(BV, t)]) for t in BUSINESS_ORDER if (BV, t) in cur}
        uv = lambda t: self.wh.read(UV, t, cur[(UV, t)]) if (UV, t) in cur else None
        as_of = max((st.last_delivery for (layer, _), st in cur.items()
                     if layer == BV and st.last_delivery is not None), default=None)
        builds = {
            "DimCompanies": lambda: U.dim_companies(bv["companies"], uv("DimCompanies")),
            "DimCompanyIndustries": lambda: U.dim_company_industries(
                bv["company_industries"], uv("DimCompanyIndustries")),
            "DimCompanySpecialities": lambda: U.dim_company_specialities(
                bv["company_specialities"], uv("DimCompanySpecialities")),
            "DimJobBenefits": lambda: U.dim_job_benefits(bv["job_benefits"], uv("DimJobBenefits")),
        }
        pair_dims = {
            "DimJobIndustries": ("job_industries", self.industry_lookup, "industry_id",
                                 "industry_name", U.dim_job_industries,
                                 schemas.UV_DIM_JOB_INDUSTRIES),
            "DimJobSkills": ("job_skills", self.skill_lookup, "skill_abr", "skill_name",
                             U.dim_job_skills, schemas.UV_DIM_JOB_SKILLS),
        }

        def refresh(table: str) -> None:
            target = uv(table)
            if table in builds:
                self.wh.publish(UV, table, builds[table](), as_of)
            elif table == "FactCompanyEmployeeGrowth":
                if target is None:
                    self.wh.publish(UV, table, U.fact_employee_growth(bv["employee_counts"]), as_of)
                else:
                    self.wh.append(UV, table, U.new_fact_snapshots(bv["employee_counts"], target),
                                   as_of)
            else:
                source, lookup, code, name, full, schema = pair_dims[table]
                lookup = lookup.withColumn(code, F.col(code).cast(
                    schema[code].dataType))
                keys = schemas.USAGE_TABLES[table][1]
                if target is not None and U.renamed_codes(target, lookup, code, name).isEmpty():
                    self.wh.append(UV, table, U.new_enriched_pairs(
                        bv[source], lookup, target, keys, code, name, schema), as_of)
                else:
                    self.wh.publish(UV, table, full(bv[source], lookup, target), as_of)

        in_parallel(refresh, USAGE_ORDER)
        for view, source in schemas.USAGE_VIEWS.items():
            if (BV, source) in cur:
                self.wh.register(BV, source, bv[source].schema, cur[(BV, source)].location)
            self.wh.create_view(UV, view, BV, source)
        return self.counts()

    def counts(self) -> DataFrame:
        cur = self.wh.state()
        tables = {t: self.wh.read(UV, t, cur[(UV, t)]) for t in USAGE_ORDER if (UV, t) in cur}
        for view in schemas.USAGE_VIEWS:
            tables[view] = self.wh.table(UV, view)
        return row_counts(self.wh.spark, tables)


def snapshot(wh: Warehouse) -> dict[str, DataFrame]:
    """Current business and usage tables, read from their folders."""
    return {table: wh.read(layer, table, st) for (layer, table), st in wh.state().items()
            if layer in (BV, UV)}


def changed_rows(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, rows present in only one of two states."""
    spark = next(iter(after.values())).sparkSession
    return row_counts(spark, {t: same_rows(before[t], after[t]) for t in after if t in before}
                      ).withColumnRenamed("row_count", "changed_rows")
