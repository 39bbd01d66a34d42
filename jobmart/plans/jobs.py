"""Runnable jobs over a folder of delivered tables, one function per job.

Every function takes a ``SparkSession`` and the folder holding the delivered
feed tables and lookups as Parquet (``<folder>/<table>.parquet``, one row per
delivered CSV row, with its ``delivered_on`` day).  Jobs that write a warehouse
keep it under the session's shared checkpoint folder (``spark.checkpoint.dir``),
in a new sub-folder per run.

The functions compose the library: cleaning and merging in
:mod:`jobmart.plans.business`, dimensions in :mod:`jobmart.plans.usage`, reports
in :mod:`jobmart.plans.reports`, layer jobs in :mod:`jobmart.plans.layers`.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators.tables import Warehouse, same_rows, shared_folder
from jobmart.plans import business as B
from jobmart.plans import layers as LY
from jobmart.plans import lookups as LK
from jobmart.plans import market as M
from jobmart.plans import reports as R
from jobmart.plans import skills as S
from jobmart.plans import usage as U
from jobmart.sources import files
from jobmart.sources import jdbc

LOOKUP_RUN_DATE = "2024-03-14"
FIRST_DAY, LAST_DAY = "2024-03-01", "2024-03-14"


# ------------------------------------------------------------------ inputs

def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return files.read_table(spark, folder, name)


def feeds(spark: SparkSession, folder: str, names: Sequence[str] = schemas.FEEDS
          ) -> dict[str, DataFrame]:
    return files.read_tables(spark, folder, names)


def new_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """A warehouse in a fresh folder under ``root`` (default: the shared checkpoint folder)."""
    run = uuid.uuid4().hex[:12]
    base = root or f"{shared_folder(spark)}/jobmart"
    return Warehouse(spark, f"{base}/run-{run}", suffix=f"_{run}")


def _industry_lookup(spark, folder, run_date=LOOKUP_RUN_DATE):
    return LK.industry_lookup(feed(spark, folder, "industry_list"), run_date)


def _skill_lookup(spark, folder, run_date=LOOKUP_RUN_DATE):
    return LK.skill_lookup(feed(spark, folder, "skill_list"), run_date)


# ----------------------------------------------------------- business loads
#
# The load jobs replay every delivery, oldest first, into an empty business
# table, publish it in a new warehouse and return the published table.  The
# ``_rows`` helpers compute the same table without publishing it; the reports
# build on those.

def published(spark: SparkSession, layer: str, table: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``layer.table`` of a new warehouse and read it back."""
    wh = new_warehouse(spark)
    wh.publish(layer, table, df)
    return wh.read(layer, table)


def _load_companies_rows(spark, folder):
    return B.load_companies(feed(spark, folder, "company_feed"))


def _load_company_industries_rows(spark, folder):
    return B.load_company_industries(feed(spark, folder, "company_industry_feed"))


def _load_company_specialities_rows(spark, folder):
    return B.load_company_specialities(feed(spark, folder, "company_speciality_feed"))


def _load_employee_counts_rows(spark, folder):
    return B.load_employee_counts(feed(spark, folder, "headcount_feed"))


def _load_job_benefits_rows(spark, folder):
    return B.load_job_benefits(feed(spark, folder, "benefit_feed"))


def _load_job_industries_rows(spark, folder):
    return B.load_job_industries(feed(spark, folder, "job_industry_feed"),
                                 _industry_lookup(spark, folder))[0]


def _load_job_salaries_rows(spark, folder):
    return B.load_job_salaries(feed(spark, folder, "salary_feed"))


def _load_job_skills_rows(spark, folder):
    return B.load_job_skills(feed(spark, folder, "job_skill_feed"))


def _load_job_postings_rows(spark, folder):
    return B.load_job_postings(feed(spark, folder, "posting_feed"))


def load_companies(spark, folder):
    """Companies table: every delivery replayed, sentinels cleaned, changed companies overwritten."""
    return published(spark, "bv", "companies", _load_companies_rows(spark, folder))


def load_companies_landed(spark, landing: str):
    """Company load from landed multi-line CSV files, read by header name."""
    from jobmart.sources.landing import read_landed
    return published(spark, "bv", "companies",
                     B.load_companies(read_landed(spark, landing, "company_feed")))


def load_job_postings_landed(spark, landing: str):
    """Posting load from landed multi-line CSV files, read by header name."""
    from jobmart.sources.landing import read_landed
    return published(spark, "bv", "job_postings",
                     B.load_job_postings(read_landed(spark, landing, "posting_feed")))


def load_companies_literal(spark, folder):
    """Companies table in compatibility mode: changes to or from NULL are not seen."""
    return published(spark, "bv", "companies",
                     B.load_companies(feed(spark, folder, "company_feed"), compat=True))


def load_company_industries(spark, folder):
    """Distinct company-industry pairs with the day each was first delivered."""
    return published(spark, "bv", "company_industries",
                     _load_company_industries_rows(spark, folder))


def load_company_specialities(spark, folder):
    """Distinct company-speciality pairs with the day each was first delivered."""
    return published(spark, "bv", "company_specialities",
                     _load_company_specialities_rows(spark, folder))


def load_employee_counts(spark, folder):
    """Headcount snapshots keyed by company and raw time text, first delivery wins."""
    return published(spark, "bv", "employee_counts", _load_employee_counts_rows(spark, folder))


def load_job_benefits(spark, folder):
    """Job benefits keyed by (job, type); a changed inferred flag is updated."""
    return published(spark, "bv", "job_benefits", _load_job_benefits_rows(spark, folder))


def load_job_benefits_literal(spark, folder):
    """Job benefits in compatibility mode: a changed flag only moves the date."""
    return published(spark, "bv", "job_benefits",
                     B.load_job_benefits(feed(spark, folder, "benefit_feed"), compat=True))


def load_job_industries(spark, folder):
    """Accepted job-industry pairs, published; the rejects go to a header CSV folder beside them."""
    wh = new_warehouse(spark)
    accepted, rejects = B.load_job_industries(feed(spark, folder, "job_industry_feed"),
                                              _industry_lookup(spark, folder))
    files.write_csv(rejects, f"{wh.root}/rejects/job_industries")
    wh.publish("bv", "job_industries", accepted)
    return wh.read("bv", "job_industries")


def load_job_salaries(spark, folder):
    """Salaries with an imputed median, overwritten when any amount or label changes."""
    return published(spark, "bv", "job_salaries", _load_job_salaries_rows(spark, folder))


def load_job_skills(spark, folder):
    """Distinct job-skill pairs with the day each was first delivered."""
    return published(spark, "bv", "job_skills", _load_job_skills_rows(spark, folder))


def load_job_postings(spark, folder):
    """Postings keyed by (job, work type): trimmed, defaulted, latest delivery wins."""
    return published(spark, "bv", "job_postings", _load_job_postings_rows(spark, folder))


def job_industry_rejects(spark, folder, rejects_path: str | None = None):
    """Rejected job-industry rows with their reason, written to a header CSV rejects folder.

    Returns the rejects read back from that folder.
    """
    _, rejects = B.split_job_industries(feed(spark, folder, "job_industry_feed"),
                                        feed(spark, folder, "industry_list"))
    path = rejects_path or f"{new_warehouse(spark).root}/rejects/job_industries"
    files.write_csv(rejects, path)
    return files.read_csv_text(spark, path, multiline=False).select(
        F.col("job_id").cast("bigint"), F.col("industry_id").cast("bigint"),
        F.col("delivered_on").cast("date"), "reason")


# ------------------------------------------------------------------ lookups

def industry_lookup_refresh(spark, folder, run_date=LOOKUP_RUN_DATE, url=None, properties=None):
    """Replace the industry lookup whole (over JDBC when ``url`` is given) and read it back."""
    df = _industry_lookup(spark, folder, run_date)
    if url:
        jdbc.replace_table(df, url, "industries", properties or {}, schemas.LOOKUP_INDUSTRIES_DDL)
        return jdbc.read_table(spark, url, "industries", properties or {})
    wh = new_warehouse(spark)
    wh.publish("ref", "industries", df)
    return wh.read("ref", "industries")


def skill_lookup_refresh(spark, folder, run_date=LOOKUP_RUN_DATE, url=None, properties=None,
                         skills_json: str | None = None):
    """Flatten the skill list, replace the skill lookup whole and read it back.

    With ``skills_json`` the list is read from that nested JSON document against
    its declared schema; otherwise from ``<folder>/skill_list.parquet``.
    """
    if skills_json:
        raw = files.read_nested_json(spark, schemas.SKILLS_JSON, skills_json)
        df = LK.skill_lookup(raw, run_date)
    else:
        df = _skill_lookup(spark, folder, run_date)
    if url:
        jdbc.replace_table(df, url, "skills", properties or {}, schemas.LOOKUP_SKILLS_DDL)
        return jdbc.read_table(spark, url, "skills", properties or {})
    wh = new_warehouse(spark)
    wh.publish("ref", "skills", df)
    return wh.read("ref", "skills")


# ----------------------------------------------------------------- usage layer

def _dim_companies(spark, folder):
    return U.dim_companies(_load_companies_rows(spark, folder))


def _dim_company_industries(spark, folder):
    return U.dim_company_industries(_load_company_industries_rows(spark, folder))


def _dim_company_specialities(spark, folder):
    return U.dim_company_specialities(_load_company_specialities_rows(spark, folder))


def _fact(spark, folder):
    return U.fact_employee_growth(_load_employee_counts_rows(spark, folder))


def _dim_job_industries(spark, folder):
    return U.dim_job_industries(_load_job_industries_rows(spark, folder),
                                _industry_lookup(spark, folder))


def _dim_job_skills(spark, folder):
    return U.dim_job_skills(_load_job_skills_rows(spark, folder), _skill_lookup(spark, folder))


def dim_companies(spark, folder):
    """Company dimension: the companies table plus a size band."""
    return published(spark, "uv", "DimCompanies", _dim_companies(spark, folder))


def dim_company_industries(spark, folder):
    """One row per company with its sorted industries joined by ', '."""
    return published(spark, "uv", "DimCompanyIndustries", _dim_company_industries(spark, folder))


def dim_company_specialities(spark, folder):
    """One row per company with its sorted specialities joined by ','."""
    return published(spark, "uv", "DimCompanySpecialities", _dim_company_specialities(spark, folder))


def dim_job_benefits(spark, folder):
    """One row per job and inferred flag with its sorted benefit types."""
    return published(spark, "uv", "DimJobBenefits",
                     U.dim_job_benefits(_load_job_benefits_rows(spark, folder)))


def dim_job_industries(spark, folder):
    """Job-industry pairs with the industry name from the lookup."""
    return published(spark, "uv", "DimJobIndustries", _dim_job_industries(spark, folder))


def dim_job_skills(spark, folder):
    """Job-skill pairs with the skill name from the lookup (NULL when unknown)."""
    return published(spark, "uv", "DimJobSkills", _dim_job_skills(spark, folder))


def fact_employee_growth(spark, folder):
    """Headcount fact: every snapshot with its company's highest counts."""
    return published(spark, "uv", "FactCompanyEmployeeGrowth", _fact(spark, folder))


def _headcounts_and_refreshes(spark, folder):
    """The headcount table, and the days on which a delivery refreshed the layers."""
    return (_load_employee_counts_rows(spark, folder),
            feed(spark, folder, "headcount_feed").select(
                F.col("delivered_on").alias("refresh_date")).distinct())


def fact_employee_growth_literal(spark, folder):
    """Headcount fact in compatibility mode, refreshed after every delivery."""
    return published(spark, "uv", "FactCompanyEmployeeGrowth",
                     U.fact_employee_growth_literal(
                         *_headcounts_and_refreshes(spark, folder)))


def dim_salaries_view(spark, folder):
    """Publish the salary table in the business layer and serve it through a usage view."""
    wh = new_warehouse(spark)
    wh.publish("bv", "job_salaries", _load_job_salaries_rows(spark, folder))
    wh.create_view("uv", "DimSalaries", "bv", "job_salaries")
    return wh.table("uv", "DimSalaries")


def fact_job_postings_view(spark, folder):
    """Publish the postings table in the business layer and serve it through a usage view."""
    wh = new_warehouse(spark)
    wh.publish("bv", "job_postings", _load_job_postings_rows(spark, folder))
    wh.create_view("uv", "FactJobPostings", "bv", "job_postings")
    return wh.table("uv", "FactJobPostings")


# ------------------------------------------------------------------- reports

def companies_with_speciality(spark, folder):
    """Company dimension rows of companies that list a speciality."""
    return R.companies_with_speciality(_dim_companies(spark, folder),
                                       _dim_company_specialities(spark, folder))


def companies_without_industry(spark, folder):
    """Companies in the dimension with no industry listed."""
    return R.companies_without_industry(_dim_companies(spark, folder),
                                        _dim_company_industries(spark, folder))


def company_size_distribution(spark, folder):
    """Companies per size band."""
    return R.company_size_distribution(_dim_companies(spark, folder))


def skill_demand_ranking(spark, folder):
    """Skill codes ranked by distinct jobs asking for them (ties share a rank)."""
    return R.skill_demand_ranking(_dim_job_skills(spark, folder))


def industry_posting_counts(spark, folder):
    """Jobs and hiring companies per industry."""
    return R.industry_posting_counts(_dim_job_industries(spark, folder),
                                     _load_job_postings_rows(spark, folder))


def yearly_salary_by_industry(spark, folder):
    """Yearly salary ranges and mean median per industry."""
    return R.yearly_salary_by_industry(_load_job_salaries_rows(spark, folder),
                                       _dim_job_industries(spark, folder))


def industry_skill_matrix(spark, folder):
    """Jobs per (industry, skill) pair occurring on the same job."""
    return R.industry_skill_matrix(_dim_job_industries(spark, folder),
                                   _dim_job_skills(spark, folder))


def unmatched_job_skills(spark, folder):
    """Loaded skill codes the skill lookup does not know, with pair and job counts."""
    return R.unmatched_job_skills(_load_job_skills_rows(spark, folder), _skill_lookup(spark, folder))


def skills_per_job(spark, folder):
    """Each job's distinct skill codes as a sorted array."""
    return R.skills_per_job(_load_job_skills_rows(spark, folder))


def benefit_prevalence(spark, folder):
    """Share of jobs with benefits that list each benefit type."""
    return R.benefit_prevalence(_load_job_benefits_rows(spark, folder))


def latest_headcount(spark, folder):
    """Each company's most recent headcount snapshot by record time."""
    return R.latest_headcount(_fact(spark, folder))


def headcount_changes(spark, folder):
    """Change in employees between each company's consecutive snapshots."""
    return R.headcount_changes(_fact(spark, folder))


def company_profile(spark, folder):
    """One wide row per company: band, industries, specialities, headcount, jobs."""
    fact = _fact(spark, folder)
    return R.company_profile(_dim_companies(spark, folder), _dim_company_industries(spark, folder),
                             _dim_company_specialities(spark, folder), R.latest_headcount(fact),
                             _load_job_postings_rows(spark, folder))


def follower_leaders(spark, folder):
    """Top companies by latest follower count."""
    return R.follower_leaders(R.latest_headcount(_fact(spark, folder)),
                              _dim_companies(spark, folder))


def company_headcount_history(spark, folder, company_id: int = 1):
    """One company's headcount snapshots with its highest counts."""
    return R.company_headcount_history(_fact(spark, folder), company_id)


def fact_grain_duplicates(spark, folder):
    """Company and record-time keys the compatibility fact stores more than once."""
    return R.fact_grain_duplicates(
        U.fact_employee_growth_literal(
                         *_headcounts_and_refreshes(spark, folder)))


def remote_share_by_company_size(spark, folder):
    """Share of remote postings per company size band."""
    return R.remote_share_by_company_size(_load_job_postings_rows(spark, folder),
                                          _dim_companies(spark, folder))


def top_hiring_companies(spark, folder, n: int = 10):
    """Top companies by distinct jobs posted."""
    return R.top_hiring_companies(_load_job_postings_rows(spark, folder), _dim_companies(spark, folder), n)


def engagement_by_experience_level(spark, folder):
    """Views, applications and apply rate per experience level."""
    return R.engagement_by_experience_level(_load_job_postings_rows(spark, folder))


def postings_by_listed_month(spark, folder):
    """Stored postings per UTC month of first listing."""
    return R.postings_by_listed_month(_load_job_postings_rows(spark, folder))


def posting_company_orphans(spark, folder):
    """Postings naming a company the companies table lacks."""
    return R.posting_company_orphans(_load_job_postings_rows(spark, folder), _load_companies_rows(spark, folder))


def work_type_domain(spark, folder):
    """Distinct stored work types with their posting counts."""
    return R.work_type_domain(_load_job_postings_rows(spark, folder))


def first_postings(spark, folder, n: int = 100):
    """The first postings by key, a checkable preview."""
    return R.first_postings(_load_job_postings_rows(spark, folder), n)


def salary_imputation_summary(spark, folder):
    """Stored salaries per pay period, with imputed and missing medians."""
    raw = feed(spark, folder, "salary_feed")
    return R.salary_imputation_summary(B.load_job_salaries(raw), B.clean_salaries(raw))


def salary_job_id_fits_int(spark, folder):
    """Per salary row, whether its job id fits a 32-bit integer."""
    return R.salary_job_id_fits_int(feed(spark, folder, "salary_feed"))


def approx_salary_quantiles(spark, folder):
    """Estimated median and 90th percentile of maximum salary per pay period."""
    return R.approx_salary_quantiles(_load_job_salaries_rows(spark, folder))


def approx_jobs_per_skill(spark, folder):
    """Estimated distinct jobs per skill code (HyperLogLog++)."""
    return R.approx_distinct_per(feed(spark, folder, "job_skill_feed"), "skill_abr", "job_id",
                                 "jobs_estimate")


def approx_companies_per_industry(spark, folder):
    """Estimated distinct companies per industry text (HyperLogLog++)."""
    return R.approx_distinct_per(feed(spark, folder, "company_industry_feed"), "industry",
                                 "company_id", "companies_estimate")


def company_change_counts(spark, folder):
    """Per company: deliveries, changes between deliveries, last change day."""
    from jobmart.operators.merge import change_points
    keys = ["company_id"]
    attrs = [f.name for f in schemas.BV_COMPANIES.fields if f.name not in ("company_id",
                                                                            "ingest_date")]
    pts = change_points(B.clean_companies(feed(spark, folder, "company_feed")), keys, attrs)
    return pts.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("changed").alias("changes"),
        F.max(F.when(F.col("changed"), F.col("delivered_on"))).alias("last_change"))


def feed_volume_by_day(spark, folder):
    """Rows and distinct rows per feed and delivery day."""
    return R.feed_volume_by_day(feeds(spark, folder))


def feed_duplicate_keys(spark, folder):
    """Merge keys a single delivery repeats, per feed."""
    return R.feed_duplicate_keys(feeds(spark, folder, list(R.FEED_KEYS)))


def arrival_gate(spark, folder, first_day=FIRST_DAY, last_day=LAST_DAY):
    """Per landing zone and day: fresh files and the OK/Terminate verdict."""
    return R.arrival_gate(feed(spark, folder, "landed_files"), first_day, last_day)


def files_modified_on_day(spark, folder, day: str = "2024-03-05"):
    """Landed files modified on a given UTC day."""
    return R.files_modified_on_day(feed(spark, folder, "landed_files"), day)


# ------------------------------------------------------------ files and tables

def partitioned_posting_archive(spark, folder, day: str | None = None):
    """Archive the raw posting deliveries as an external table partitioned by delivery day.

    Returns the archived rows read back through the table (one day with ``day``).
    """
    wh = new_warehouse(spark)
    path = f"{wh.root}/archive/posting_feed"
    files.write_files(feed(spark, folder, "posting_feed"), "parquet", path,
                      partition_by=["delivered_on"])
    wh.create_databases()
    name = f"{wh.databases['bv']}.posting_archive"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    out = spark.table(name)
    if day is not None:
        out = out.filter(F.col("delivered_on") == F.lit(day).cast("date"))
    return out.select("job_id", "company_id", "title", "description", "views", "delivered_on")


def create_layer_tables(spark, folder):
    """Create both layer databases and register every typed table, twice (re-runnable)."""
    wh = new_warehouse(spark)
    tables = {t: ("bv", s) for t, (s, _) in schemas.BUSINESS_TABLES.items()}
    tables.update({t: ("uv", s) for t, (s, _) in schemas.USAGE_TABLES.items()})
    wh.publish("bv", "job_skills", _load_job_skills_rows(spark, folder))
    wh.create_layer_tables(tables)
    return wh.create_layer_tables(tables)


def clear_business_table(spark, folder):
    """Load the job-skills table, then delete all its rows keeping schema and registration."""
    wh = new_warehouse(spark)
    wh.publish("bv", "job_skills", _load_job_skills_rows(spark, folder))
    wh.clear("bv", "job_skills", schemas.BV_JOB_SKILLS)
    return wh.table("bv", "job_skills")


def widen_headcount_column(spark, folder):
    """Load employee counts, then widen both count columns from int to bigint."""
    wh = new_warehouse(spark)
    wh.publish("bv", "employee_counts", _load_employee_counts_rows(spark, folder))
    wh.widen("bv", "employee_counts", {"employee_count": "bigint", "follower_count": "bigint"})
    return wh.table("bv", "employee_counts")


def lookup_rename_propagation(spark, folder, renamed_list: DataFrame,
                              run_date=LOOKUP_RUN_DATE):
    """Rebuild the job-industry dimension after the lookup was replaced by ``renamed_list``.

    The dimension is first built with the current lookup and published; the
    lookup is then replaced and the dimension merged again, which updates names
    only and keeps every row's date.
    """
    wh = new_warehouse(spark)
    pairs = _load_job_industries_rows(spark, folder)
    wh.publish("ref", "industries", _industry_lookup(spark, folder, run_date))
    wh.publish("uv", "DimJobIndustries", U.dim_job_industries(pairs, wh.read("ref", "industries")))
    wh.publish("ref", "industries", LK.industry_lookup(renamed_list, run_date))
    nxt = U.dim_job_industries(pairs, wh.read("ref", "industries"), wh.read("uv", "DimJobIndustries"))
    wh.publish("uv", "DimJobIndustries", nxt)
    return wh.read("uv", "DimJobIndustries")


# ------------------------------------------------------------------- layer jobs

def newest_delivery(tables) -> str:
    """The last day on which any of the feeds was delivered."""
    days = [df.agg(F.max("delivered_on").alias("day")) for df in tables.values()]
    return str(functools.reduce(DataFrame.unionByName, days).agg(F.max("day")).first()[0])


def _layers(spark, folder, wh):
    ind = _industry_lookup(spark, folder)
    bl = LY.BusinessLayer(wh, feeds(spark, folder), ind, f"{wh.root}/rejects/job_industries")
    ul = LY.UsageLayer(wh, ind, _skill_lookup(spark, folder))
    return bl, ul


def refresh_business_layer(spark, folder, zone: str | None = None, run_date: str = LAST_DAY):
    """Gate on the zone's arrivals for the run date, then load every feed up to that date."""
    wh = new_warehouse(spark)
    bl, _ = _layers(spark, folder, wh)
    listing = feed(spark, folder, "landed_files")
    if zone is None:
        zone = listing.orderBy("path").select(R.zone_of("path").alias("z")).first()["z"]
    if bl.gate(listing, zone, run_date) != "OK":
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return bl.run(run_date)


def refresh_usage_layer(spark, folder):
    """Load the business layer up to the last day, then refresh the usage layer from it."""
    wh = new_warehouse(spark)
    bl, ul = _layers(spark, folder, wh)
    bl.run(newest_delivery(bl.feeds))
    return ul.run()


def replay_delivery_idempotent(spark, folder):
    """Re-apply every loaded delivery with its own run date and count the rows that change."""
    wh = new_warehouse(spark)
    bl, ul = _layers(spark, folder, wh)
    bl.run(newest_delivery(bl.feeds))
    ul.run()
    before = LY.snapshot(wh)
    bl.run(newest_delivery(bl.feeds), reapply=True)
    ul.run()
    return LY.changed_rows(before, LY.snapshot(wh))


def resume_after_stop(spark, folder, stop_day: str = "2024-03-07", stop_after_writes: int = 4):
    """Stop the business load part-way through a day, restart it, and finish all days.

    The restarted run skips the tables that already hold the stopped day.
    """
    wh = new_warehouse(spark)
    bl, _ = _layers(spark, folder, wh)
    bl.run("2024-03-06")
    try:
        bl.run(stop_day, stop_after_writes=stop_after_writes)
    except LY.StopRequested:
        pass
    restarted = Warehouse(spark, wh.root, suffix=wh.databases["bv"][2:])
    bl2, _ = _layers(spark, folder, restarted)
    bl2.run(stop_day)
    return bl2.run(newest_delivery(bl2.feeds))


def backfill_late_delivery(spark, folder, late_day: str = "2024-03-05"):
    """Load all days but one in order, then the late day; compare with an in-order load.

    The late day is loaded by :meth:`BusinessLayer.backfill`, which computes the day's
    keys anew.  Returns the rows that differ from a
    load of all days in order, per table.
    """
    wh = new_warehouse(spark)
    tables = {"companies": "company_feed", "job_salaries": "salary_feed",
              "job_benefits": "benefit_feed", "job_skills": "job_skill_feed"}
    order = list(tables)
    all_feeds = feeds(spark, folder, list(tables.values()))
    late = dt.date.fromisoformat(late_day)
    withheld = {n: df.filter(F.col("delivered_on") != F.lit(late)) for n, df in all_feeds.items()}
    bl = LY.BusinessLayer(wh, withheld, _industry_lookup(spark, folder))
    bl.run((late - dt.timedelta(days=1)).isoformat(), tables=order)
    newest = newest_delivery(all_feeds)
    bl.run(newest, tables=order)
    bl.feeds = all_feeds
    bl.backfill(late_day, newest, tables=order)
    return LY.row_counts(spark, {
        t: same_rows(wh.read("bv", t), LY.SIMPLE_LOADS[t](all_feeds[f]))
        for t, f in tables.items()}).withColumnRenamed("row_count", "mismatched_rows")


def posting_salary_coverage(spark, folder):
    """Per work type, stored postings and the share whose job has a salary."""
    return R.posting_salary_coverage(_load_job_postings_rows(spark, folder),
                                     _load_job_salaries_rows(spark, folder))


def late_headcount_snapshots(spark, folder, late_days: int = 7):
    """Per delivery day, snapshots stored and those recorded over a week earlier."""
    return R.late_headcount_snapshots(_load_employee_counts_rows(spark, folder), late_days)


def company_history(spark, folder):
    """Every version of each company's record with the days it was valid."""
    return B.company_history(feed(spark, folder, "company_feed"))


def delivery_reconciliation(spark, folder):
    """Per feed and day, what the loads did with every delivered row."""
    return B.delivery_reconciliation(feeds(spark, folder), _industry_lookup(spark, folder))


# -------------------------------------------------------------- labour market

def repost_chains(spark, folder):
    """Openings that a company posts again under new job ids, as chains of jobs."""
    return M.repost_chains(_load_job_postings_rows(spark, folder))


def open_jobs_by_day(spark, folder):
    """Jobs open and jobs newly listed on each delivery day, per industry."""
    days = feed(spark, folder, "posting_feed").select(F.col("delivered_on").alias("day")).distinct()
    return M.open_jobs_by_day(_load_job_postings_rows(spark, folder), _dim_job_industries(spark, folder), days)


def industry_salary_trend(spark, folder):
    """Median yearly salary per industry and delivery week, archives included."""
    def both(*names):
        tables = [feed(spark, folder, name) for name in names]
        return tables[0].unionByName(tables[1])
    return M.industry_salary_trend(both("salary_archive", "salary_feed"),
                                   both("job_industry_archive", "job_industry_feed"),
                                   feed(spark, folder, "industry_list"))


def job_profile(spark, folder):
    """One wide row per stored posting: company, industries, skills, benefits and salary."""
    return M.job_profiles(
        _load_job_postings_rows(spark, folder), _dim_companies(spark, folder), _dim_job_industries(spark, folder),
        _load_job_skills_rows(spark, folder), _load_job_benefits_rows(spark, folder),
        _load_job_salaries_rows(spark, folder))


def search_index_updates(spark, folder):
    """Per delivery day, the job profiles that are new or changed, for a job search index."""
    return M.profile_updates(
        B.posting_history(feed(spark, folder, "posting_feed")), company_history(spark, folder),
        _dim_job_industries(spark, folder), _load_job_skills_rows(spark, folder),
        B.first_benefits(feed(spark, folder, "benefit_feed")), B.salary_history(feed(spark, folder, "salary_feed")))


def skill_bundles(spark, folder, min_share: float = 0.001):
    """Sets of skills that jobs ask for together."""
    return S.skill_bundles(_load_job_skills_rows(spark, folder), min_share)


def skill_pay_premium(spark, folder):
    """How much each skill raises or lowers a job's yearly pay, its other skills being equal."""
    return S.skill_pay_premium(_load_job_salaries_rows(spark, folder), _load_job_skills_rows(spark, folder),
                               feed(spark, folder, "skill_list").select("skills.*"))


def vacancy_duration(spark, folder):
    """How long vacancies stay open per experience level, those still open included."""
    cutoff = feed(spark, folder, "posting_feed").agg(F.max("delivered_on")).first()[0]
    return M.vacancy_duration(_load_job_postings_rows(spark, folder), cutoff or dt.date.fromisoformat(LAST_DAY))


def retire_ended_postings(spark, folder, as_of: str | None = None, keep_days: int = 30):
    """Load the job tables, then move jobs that ended long ago to archive tables."""
    wh = new_warehouse(spark)
    bl, _ = _layers(spark, folder, wh)
    newest = newest_delivery(bl.feeds)
    bl.run(newest, tables=["job_postings", "job_benefits", "job_industries", "job_skills", "job_salaries"])
    last = feed(spark, folder, "posting_feed").agg(F.max("delivered_on")).first()[0]
    return LY.retire_jobs(wh, dt.date.fromisoformat(as_of) if as_of else last, keep_days)


def feed_profile(spark, folder):
    """Per delivery and column: missing values, numbers, distinct values and the most frequent one."""
    return R.feed_profile(feeds(spark, folder))
