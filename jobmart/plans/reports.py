"""Analytical reports and audits over the business and usage tables.

Each report is a pure function of DataFrames.  Heavy inputs are pre-aggregated
on their own key before they are joined to anything, so a company or industry
holding a large share of the rows is combined map-side and never reaches one
task whole; rankings are computed from counts per distinct value rather than a
global window over all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.cleanse import (
    NA, fill_text, fits_int, number_value, utc_date, utc_month_of_epoch_millis)
from jobmart.operators.lookup import bounded_broadcast


# ------------------------------------------------------------------ helpers

def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Competition rank by ``value`` descending: 1 + rows with a strictly greater value.

    The window runs over one row per *distinct value* (with its multiplicity),
    not over the rows, and is joined back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)
                          .cast("int").alias(out))
    return df.join(ranks, value, "left")


def top_n(df: DataFrame, order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k), numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form: equal for equal rows (NULLs equal), a short shuffle key.

    For a fixed schema the JSON text identifies the row, so distinct counts over
    the fingerprint equal distinct counts over the rows without shuffling the
    rows' long text.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


# ---------------------------------------------------------- skills and industries

def skill_demand_ranking(dim_job_skills: DataFrame) -> DataFrame:
    per_code = dim_job_skills.groupBy("skill_abr").agg(
        F.max("skill_name").alias("skill_name"), F.count_distinct("job_id").alias("jobs"))
    return rank_desc(per_code, "jobs").select("skill_abr", "skill_name", "jobs", "rank")


def industry_posting_counts(dim_job_industries: DataFrame, postings: DataFrame) -> DataFrame:
    """Jobs and hiring companies per industry; a job without a posting adds to jobs only."""
    job_company = postings.select("job_id", "company_id").distinct()
    pairs = dim_job_industries.select("job_id", "industry_id", "industry_name")
    joined = pairs.join(job_company, "job_id", "left")
    return joined.groupBy("industry_id").agg(
        F.max("industry_name").alias("industry_name"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("company_id").alias("companies"))


def yearly_salary_by_industry(salaries: DataFrame, dim_job_industries: DataFrame) -> DataFrame:
    yearly = salaries.filter(F.col("pay_period") == "YEARLY").select(
        "job_id", "min_salary", "max_salary", "med_salary")
    joined = yearly.join(dim_job_industries.select("job_id", "industry_id", "industry_name"),
                         "job_id", "inner")
    return joined.groupBy("industry_id").agg(
        F.max("industry_name").alias("industry_name"),
        F.count(F.lit(1)).alias("salaries"),
        F.min("min_salary").alias("lowest_min"),
        F.max("max_salary").alias("highest_max"),
        F.avg(F.col("med_salary").cast("double")).alias("mean_med"))


def industry_skill_matrix(dim_job_industries: DataFrame, dim_job_skills: DataFrame) -> DataFrame:
    """Jobs per (industry, skill) pair occurring together on a job.

    Each job fans out to its industries times its skills, both bounded per job.
    """
    ind = dim_job_industries.select("job_id", "industry_id", "industry_name")
    sk = dim_job_skills.select("job_id", "skill_abr", "skill_name")
    return (ind.join(sk, "job_id", "inner")
            .groupBy("industry_id", "skill_abr")
            .agg(F.max("industry_name").alias("industry_name"),
                 F.max("skill_name").alias("skill_name"),
                 F.count_distinct("job_id").alias("jobs")))


def unmatched_job_skills(job_skills: DataFrame, skill_lookup: DataFrame) -> DataFrame:
    codes = bounded_broadcast(skill_lookup.select("skill_abr").dropna().distinct())
    return (job_skills.join(codes, "skill_abr", "left_anti")
            .groupBy("skill_abr")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("job_id").alias("jobs")))


def skills_per_job(job_skills: DataFrame) -> DataFrame:
    return (job_skills.groupBy("job_id")
            .agg(F.array_sort(F.collect_set("skill_abr")).alias("skills"))
            .withColumn("n_skills", F.size("skills").cast("int")))


def benefit_prevalence(job_benefits: DataFrame) -> DataFrame:
    total = job_benefits.select(F.count_distinct("job_id")).scalar()
    return (job_benefits.groupBy("type")
            .agg(F.count_distinct("job_id").alias("jobs"),
                 F.count_distinct(F.when(F.col("inferred") == "1", F.col("job_id")))
                 .alias("inferred_jobs"))
            .select("type", "jobs", (F.col("jobs") / total).cast("double").alias("share"),
                    "inferred_jobs"))


# ---------------------------------------------------------------- companies

def latest_headcount(fact: DataFrame) -> DataFrame:
    """Each company's snapshot with the greatest record time (ties: greatest time text)."""
    latest = (fact.filter(F.col("date_time_recorded").isNotNull())
              .groupBy("company_id")
              .agg(F.max(F.struct("date_time_recorded", "time_recorded", "employee_count",
                                  "follower_count")).alias("_l")))
    return latest.select("company_id", *[F.col("_l")[c].alias(c) for c in (
        "time_recorded", "date_time_recorded", "employee_count", "follower_count")])


def headcount_changes(fact: DataFrame) -> DataFrame:
    """Change in employees between a company's consecutive snapshots, by record time.

    A company's snapshots are split by UTC day of record, so a company with most
    of the snapshots is spread over many tasks.  Within a day the previous
    snapshot comes from a window; the first snapshot of a day takes the last one
    of the company's previous day with snapshots, found from one row per company
    and day.
    """
    snaps = (fact.filter(F.col("date_time_recorded").isNotNull()
                         & F.col("employee_count").isNotNull())
             .select("company_id", "time_recorded", "date_time_recorded", "employee_count")
             .withColumn("_day", utc_date("date_time_recorded")))
    w = Window.partitionBy("company_id", "_day").orderBy("date_time_recorded", "time_recorded")
    snaps = snaps.withColumn("_prev", F.lag("employee_count").over(w)).withColumn(
        "_pos", F.row_number().over(w))
    day_last = snaps.groupBy("company_id", "_day").agg(
        F.max(F.struct("date_time_recorded", "time_recorded", "employee_count"))
        ["employee_count"].alias("_last"))
    wd = Window.partitionBy("company_id").orderBy("_day")
    carry = day_last.select("company_id", "_day",
                            F.lag("_last").over(wd).alias("_prev_day_last"))
    out = snaps.join(carry, ["company_id", "_day"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev"))
    out = out.withColumn("prev_employee_count", prev.cast("bigint"))
    change = (F.col("employee_count") - F.col("prev_employee_count")).cast("bigint")
    return out.select(
        "company_id", "time_recorded", "date_time_recorded",
        F.col("employee_count").cast("bigint").alias("employee_count"),
        "prev_employee_count", change.alias("change"),
        F.when(F.col("prev_employee_count") != 0,
               change.cast("double") / F.col("prev_employee_count")).alias("pct_change"))


def company_profile(dim_companies: DataFrame, dim_company_industries: DataFrame,
                    dim_company_specialities: DataFrame, latest: DataFrame,
                    postings: DataFrame) -> DataFrame:
    jobs = postings.groupBy("company_id").agg(F.count_distinct("job_id").alias("jobs"))
    out = (dim_companies.select("company_id", "name", "formatted_company_size")
           .join(dim_company_industries.select("company_id", "industries"), "company_id", "left")
           .join(dim_company_specialities.select("company_id", "specialities"), "company_id",
                 "left")
           .join(latest.select("company_id",
                               F.col("employee_count").cast("bigint").alias("latest_employee_count"),
                               F.col("follower_count").cast("bigint").alias("latest_follower_count")),
                 "company_id", "left")
           .join(jobs, "company_id", "left"))
    return out.withColumn("jobs", F.coalesce("jobs", F.lit(0).cast("bigint")))


def remote_share_by_company_size(postings: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Share of remote postings per company size band ('unknown' without a company row)."""
    per_company = postings.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(number_value("remote_allowed") == 1).alias("_remote"))
    bands = dim_companies.select("company_id", "formatted_company_size")
    joined = per_company.join(bands, "company_id", "left")
    return (joined.groupBy(F.coalesce("formatted_company_size", F.lit("unknown")).alias("band"))
            .agg(F.sum("_rows").alias("postings"), F.sum("_remote").alias("remote_postings"))
            .withColumn("share", F.col("remote_postings") / F.col("postings")))


def top_hiring_companies(postings: DataFrame, dim_companies: DataFrame, n: int = 10) -> DataFrame:
    per_company = (postings.filter(F.col("company_id") != 0)
                   .groupBy("company_id").agg(F.count_distinct("job_id").alias("jobs")))
    top = top_n(per_company, [F.col("jobs").desc(), F.col("company_id").asc()], n)
    return (top.join(dim_companies.select("company_id", "name"), "company_id", "left")
            .select("rank", "company_id", "name", "jobs"))


def follower_leaders(latest: DataFrame, dim_companies: DataFrame, n: int = 20) -> DataFrame:
    withf = latest.filter(F.col("follower_count").isNotNull()).select(
        "company_id", F.col("follower_count").cast("bigint").alias("follower_count"))
    top = top_n(withf, [F.col("follower_count").desc(), F.col("company_id").asc()], n)
    return (top.join(dim_companies.select("company_id", "name"), "company_id", "left")
            .select("rank", "company_id", "name", "follower_count"))


def companies_without_industry(dim_companies: DataFrame,
                               dim_company_industries: DataFrame) -> DataFrame:
    return dim_companies.join(dim_company_industries.select("company_id"), "company_id",
                              "left_anti").select("company_id", "name")


def companies_with_speciality(dim_companies: DataFrame,
                              dim_company_specialities: DataFrame) -> DataFrame:
    """Company rows that have at least one speciality (semi-join, like ``IN (subquery)``)."""
    return dim_companies.join(dim_company_specialities.select("company_id"), "company_id",
                              "left_semi").select(
        "company_id", "name", "company_size", "formatted_company_size", "state", "country",
        "city", "ingest_date")


def company_size_distribution(dim_companies: DataFrame) -> DataFrame:
    return dim_companies.groupBy("formatted_company_size").agg(
        F.count(F.lit(1)).alias("companies"))


def company_headcount_history(fact: DataFrame, company_id: int) -> DataFrame:
    return fact.filter(F.col("company_id") == F.lit(company_id))


def fact_grain_duplicates(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("company_id", "time_recorded").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


# ----------------------------------------------------------------- postings

def engagement_by_experience_level(postings: DataFrame) -> DataFrame:
    agg = postings.groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum("applies"), F.lit(0)).cast("bigint").alias("total_applies"))
    return agg.withColumn("apply_rate", F.when(
        F.col("total_views") != 0, F.col("total_applies") / F.col("total_views")))


def postings_by_listed_month(postings: DataFrame) -> DataFrame:
    return (postings.withColumn("month", utc_month_of_epoch_millis("original_listed_time"))
            .filter(F.col("month").isNotNull())
            .groupBy("month").agg(F.count(F.lit(1)).alias("postings"),
                                  F.count_distinct("job_id").alias("jobs")))


def posting_company_orphans(postings: DataFrame, companies: DataFrame) -> DataFrame:
    per_company = (postings.filter(F.col("company_id") != 0)
                   .groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("postings"),
                        F.count_distinct("job_id").alias("jobs")))
    return per_company.join(companies.select("company_id"), "company_id", "left_anti")


def work_type_domain(postings: DataFrame) -> DataFrame:
    return postings.groupBy("work_type").agg(F.count(F.lit(1)).alias("postings"))


def first_postings(postings: DataFrame, n: int = 100) -> DataFrame:
    return (postings.orderBy(F.col("job_id").asc(), F.col("work_type").asc_nulls_first())
            .limit(n)
            .select("job_id", "work_type", "title", "company_id", "locations", "applies",
                    "views", "ingest_date"))


# ----------------------------------------------------------------- salaries

def salary_imputation_summary(salaries: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """Stored salaries per pay period, how many had an imputed median, how many lack one.

    The stored row came from the delivery on its ingest_date (the last insert or
    overwrite), so the imputation flag is looked up on that delivery's cleaned
    rows with the same key and values.
    """
    keys = ["salary_id", "job_id"]
    vals = ["max_salary", "med_salary", "min_salary", "pay_period", "currency",
            "compensation_type"]
    src = cleaned_feed.select(*keys, *vals, F.col("delivered_on").alias("ingest_date"),
                              F.col("med_imputed").alias("_imp"))
    s, c = salaries.alias("s"), src.alias("c")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*keys, *vals, "ingest_date"]]
    flags = (s.join(c, on, "left")
             .groupBy(*[F.col(f"s.{k}") for k in keys])
             .agg(F.max(F.col("c._imp")).alias("_imp"),
                  F.first(F.col("s.pay_period")).alias("pay_period"),
                  F.first(F.col("s.med_salary")).alias("med_salary")))
    return flags.groupBy("pay_period").agg(
        F.count(F.lit(1)).alias("salaries"),
        F.count_if(F.coalesce(F.col("_imp"), F.lit(False))).alias("imputed"),
        F.count_if(F.col("med_salary").isNull()).alias("missing_med"))


def salary_job_id_fits_int(salary_feed: DataFrame) -> DataFrame:
    return salary_feed.select("salary_id", "job_id", "delivered_on",
                              fits_int("job_id").alias("fits_int"))


def approx_salary_quantiles(salaries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of max_salary per pay period from a quantile sketch.

    ``accuracy`` bounds the rank error by n / accuracy.
    """
    q = F.percentile_approx("max_salary", [0.5, 0.9], accuracy)
    return (salaries.filter(F.col("max_salary").isNotNull())
            .groupBy("pay_period")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pay_period", "n", F.col("_q")[0].cast("float").alias("p50_max"),
                    F.col("_q")[1].cast("float").alias("p90_max")))


# --------------------------------------------------------------- estimates

def approx_distinct_per(df: DataFrame, group: str, counted: str, out: str,
                        rsd: float = 0.01) -> DataFrame:
    """Distinct ``counted`` per ``group`` text (NULL as 'N/A') from a HyperLogLog++ sketch."""
    return (fill_text(df.select(group, counted), NA, [group])
            .groupBy(group)
            .agg(F.approx_count_distinct(counted, rsd).cast("double").alias(out)))


# --------------------------------------------------------------- feed audits

def feed_volume_by_day(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct whole rows per feed and delivery day."""
    parts = []
    for name, df in feeds.items():
        parts.append(df.select("delivered_on", row_fingerprint(df).alias("_fp"))
                     .groupBy("delivered_on")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct("_fp").alias("distinct_rows"))
                     .select(F.lit(name).alias("feed"), "delivered_on", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Merge key of each feed whose loads resolve repeated keys.
FEED_KEYS = {
    "company_feed": ["company_id"],
    "headcount_feed": ["company_id", "time_recorded"],
    "salary_feed": ["salary_id", "job_id"],
    "posting_feed": ["job_id", "formatted_work_type"],
    "benefit_feed": ["job_id", "type"],
}


def feed_duplicate_keys(feeds: Mapping[str, DataFrame],
                        keys: Mapping[str, Sequence[str]] = FEED_KEYS) -> DataFrame:
    """Keys that one delivery repeats, per feed, with row and distinct-row counts."""
    parts = []
    for name, df in feeds.items():
        ks = keys[name]
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in ks])
        parts.append(df.select("delivered_on", *ks, row_fingerprint(df).alias("_fp"))
                     .groupBy("delivered_on", *ks)
                     .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_fp").alias("distinct_rows"))
                     .filter(F.col("n") > 1)
                     .select(F.lit(name).alias("feed"), "delivered_on", key_text.alias("key_text"),
                             "n", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ landing folders

def zone_of(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^/?(?:.*/)?landing/([^/]+)/", 1)


def fresh_files(listing: DataFrame, path: str = "path",
                modified: str = "modification_time") -> DataFrame:
    """Landed files with zone and UTC modification day; hidden files ('_', '.') left out."""
    base = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    return (listing.filter(~(base.startswith("_") | base.startswith(".")))
            .select(zone_of(path).alias("zone"), utc_date(modified).alias("run_date")))


def arrival_gate(listing: DataFrame, first_day: str | dt.date, last_day: str | dt.date,
                 expected: int = 9, path: str = "path",
                 modified: str = "modification_time") -> DataFrame:
    """Per zone and run date: files modified that day, and 'OK' when exactly ``expected``.

    Every zone seen in the listing gets a row for every day in the range, with 0
    when nothing arrived.  File names are not checked.
    """
    files = fresh_files(listing, path, modified)
    counts = files.groupBy("zone", "run_date").agg(F.count(F.lit(1)).alias("fresh_files"))
    all_zones = listing.select(zone_of(path).alias("zone")).distinct()
    days = F.sequence(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))
    grid = all_zones.select("zone", F.explode(days).alias("run_date"))
    return (grid.join(counts, ["zone", "run_date"], "left")
            .withColumn("fresh_files", F.coalesce("fresh_files", F.lit(0).cast("bigint")))
            .withColumn("verdict", gate_verdict("fresh_files", expected)))


def gate_verdict(n: str | Column, expected: int = 9) -> Column:
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c == expected, F.lit("OK")).otherwise(F.lit("Terminate"))


def files_modified_on_day(listing: DataFrame, day: str | dt.date,
                          modified: str = "modification_time") -> DataFrame:
    return listing.filter(utc_date(modified) == F.lit(str(day)).cast("date"))


# ------------------------------------------------------------ feed health

def posting_salary_coverage(postings: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per work type: stored postings, how many have a salary row for their job, and the share.

    Salaries and postings arrive in separate feeds; a drop in coverage points at a
    broken or late salary delivery.  A semi-join on the distinct salaried jobs.
    """
    salaried = salaries.select("job_id").distinct().withColumn("_paid", F.lit(1))
    joined = postings.select("job_id", "work_type").join(salaried, "job_id", "left")
    return (joined.groupBy("work_type")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count("_paid").alias("with_salary"))
            .withColumn("share", F.col("with_salary") / F.col("postings")))


def late_headcount_snapshots(employee_counts: DataFrame, late_days: int = 7) -> DataFrame:
    """Per delivery day: snapshots stored, those recorded more than ``late_days`` before it.

    Measures how far behind the headcount feed runs; snapshots without a record
    time count as stored but not as late.
    """
    lag = F.datediff(F.col("ingest_date"), F.col("date_recorded"))
    return (employee_counts.groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_if(lag > late_days).alias("late_snapshots"),
                 F.count_distinct(F.when(lag > late_days, F.col("company_id")))
                 .alias("late_companies"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of each delivery on its raw values, before any cleaning.

    Per feed, day and column: ``rows``, ``nulls``, ``numbers``, ``distinct_values`` and the most
    frequent value with its count; of equally frequent ones the smallest by code point.  Equal
    values are counted together first, so a value that fills a column costs a row per task.
    """
    parts = []
    for feed, df in feeds.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in df.columns if c != "delivered_on"])).alias("cell")
        parts.append(df.select(F.lit(feed).alias("feed"), "delivered_on", cells)
                     .select("feed", "delivered_on", "cell.*"))
    key = ["feed", "delivered_on", "column_name"]
    counts = reduce(DataFrame.unionByName, parts).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    some = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counts.groupBy(*key).agg(
        F.sum("n").alias("rows"), some(~known).alias("nulls"),
        some(number_value("value").isNotNull()).alias("numbers"), F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top")).select(
        *key, "rows", "nulls", "numbers", "distinct_values", F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))
