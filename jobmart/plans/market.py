"""Labour-market reports: openings posted again, open jobs per day, pay per sector, job profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.functions.cleanse import NA, number_value, size_band
from jobmart.operators import merge
from jobmart.operators.lookup import bounded_broadcast, lookup_enrich
from jobmart.plans.business import DELIVERED, clean_salaries

DAY_MS = 86_400_000


def millis(column: str) -> Column:
    """Epoch milliseconds of number text, NULL for other text."""
    return F.floor(number_value(column)).try_cast("bigint")


def utc_date(column: str) -> Column:
    return F.date_from_unix_date(F.floor(number_value(column) / DAY_MS).try_cast("int"))


def repost_chains(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Openings that a company posts again under new job ids, one row per chain of jobs.

    An opening is a company, a title and a place.  A job joins the chain of the job listed before
    it if at most ``max_gap_days`` lie between them.  ``postings`` is the postings table.

    Jobs within one stretch of ``max_gap_days`` always share a chain.  So each stretch becomes one
    row in an aggregate first, and an opening with very many jobs needs only a row per stretch.
    """
    opening = ["company_id", "title", "locations"]
    gap = max_gap_days * DAY_MS
    jobs = postings.withColumn("listed", millis("original_listed_time")).filter(
        (F.col("company_id") != 0) & F.col("title").isNotNull() & F.col("locations").isNotNull()
        & F.col("listed").isNotNull()).groupBy(*opening, "job_id").agg(F.min("listed").alias("listed"))
    stretches = jobs.groupBy(*opening, F.floor(F.col("listed") / gap).alias("stretch")).agg(
        F.min(F.struct("listed", "job_id")).alias("first"), F.max("listed").alias("last"),
        F.count(F.lit(1)).alias("jobs"))
    w = Window.partitionBy(*opening).orderBy("stretch")
    starts = F.coalesce(F.col("first.listed") - F.lag("last").over(w) > gap, F.lit(True))
    chains = stretches.withColumn("starts", starts.cast("int")) \
        .withColumn("chain", F.sum("starts").over(w)).groupBy(*opening, "chain").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("jobs").alias("jobs"))
    return chains.filter("jobs > 1").select(
        *opening, F.col("first.job_id").alias("first_job_id"), "jobs",
        F.timestamp_millis("first.listed").alias("first_listed"), F.timestamp_millis("last").alias("last_listed"))


def open_jobs_by_day(postings: DataFrame, job_industries: DataFrame, days: DataFrame) -> DataFrame:
    """Jobs open, and jobs newly listed, per day and industry.

    A posting is open from the day it was listed until it was closed or, failing that, expired.
    ``job_industries`` is the published dimension; a job without an industry counts under NULL.
    ``days`` has one column, ``day``.

    Each job's overlapping postings are merged, and every stretch adds one at its start and takes
    one off after its end.  Running sums of these changes give the stock, so no job is repeated
    for the days it stays open.
    """
    bounds = days.agg(F.min("day"), F.max("day")).first()
    never = F.lit("9999-12-31").cast("date")
    spans = postings.select("job_id", utc_date("original_listed_time").alias("listed"), F.coalesce(
        utc_date("closed_time"), utc_date("expiry"), never).alias("ends")) \
        .filter("listed <= ends").distinct()
    w = Window.partitionBy("job_id").orderBy("listed", "ends")
    before = F.max("ends").over(w.rowsBetween(Window.unboundedPreceding, -1))
    stays = spans.withColumn("starts", F.coalesce(F.col("listed") > before, F.lit(True)).cast("int")) \
        .withColumn("stay", F.sum("starts").over(w)).groupBy("job_id", "stay").agg(
            F.min("listed").alias("listed"), F.max("ends").alias("ends"))
    industries = job_industries.select("job_id", "industry_id", "industry_name")
    sector = ["industry_id", "industry_name"]
    changes = stays.join(industries, "job_id", "left").select(*sector, F.explode(F.array(
        F.struct(F.col("listed").alias("from"), F.lit(1).alias("change")),
        F.struct(F.date_add(F.least("ends", F.date_sub(never, 1)), 1).alias("from"), F.lit(-1).alias("change"))))
        .alias("c")).groupBy(*sector, "c.from").agg(F.sum("c.change").alias("change"))
    w = Window.partitionBy(*sector).orderBy("from")
    stock = changes.select(*sector, "from", F.sum("change").over(w).alias("open_jobs"),
                           F.coalesce(F.date_sub(F.lead("from").over(w), 1), never).alias("to")) \
        .withColumns({"from": F.greatest("from", F.lit(bounds[0])), "to": F.least("to", F.lit(bounds[1]))}) \
        .filter("open_jobs > 0 and from <= to") \
        .select(*sector, "open_jobs", F.explode(F.sequence("from", "to")).alias("day")) \
        .join(bounded_broadcast(days.select("day").distinct()), "day", "left_semi")
    listed = spans.select("job_id", F.col("listed").alias("day")).distinct() \
        .join(industries, "job_id", "left").groupBy("day", *sector).agg(F.count(F.lit(1)).alias("listed_jobs"))
    s, l = stock.alias("s"), listed.alias("l")
    return s.join(l, merge.null_safe_on(stock, listed, ["day", *sector]), "left").select(
        "s.day", "s.industry_id", "s.industry_name", "s.open_jobs",
        F.coalesce("l.listed_jobs", F.lit(0)).alias("listed_jobs"))


def vacancy_duration(postings: DataFrame, cutoff: dt.date) -> DataFrame:
    """How long vacancies stay open per experience level (Kaplan-Meier estimate).

    A job still open on ``cutoff``, or last seen open when it expired, counts as open for as long
    as it was seen, so that long vacancies are not left out.  One row per level and duration after
    which a job closed: jobs ``at_risk``, jobs ``closed`` and the ``share_open`` after that time.
    """
    last = F.lit(cutoff)
    jobs = postings.withColumn("listed", utc_date("original_listed_time")).filter("listed is not null") \
        .groupBy("job_id").agg(F.max(F.struct("ingest_date", "work_type", "experience_level", "listed",
                                              utc_date("closed_time").alias("closed"),
                                              utc_date("expiry").alias("expiry"))).alias("j")).select("j.*")
    ended = F.coalesce(F.col("closed") <= last, F.lit(False))
    seen = F.when(ended, F.col("closed")).otherwise(F.least("expiry", last))
    lengths = jobs.select("experience_level", F.date_diff(seen, "listed").alias("days_open"), ended.alias("ended")) \
        .filter("days_open >= 0").groupBy("experience_level", "days_open").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("closed"))
    # One row per level and number of days from here on.
    level = Window.partitionBy("experience_level")
    rows = lengths.withColumn("at_risk", F.sum("n").over(level.orderBy(F.desc("days_open")))).filter("closed > 0")
    return rows.select("experience_level", "days_open", "at_risk", "closed", F.product(
        1 - F.col("closed") / F.col("at_risk")).over(level.orderBy("days_open")).alias("share_open"))


def retired_jobs(postings: DataFrame, as_of: dt.date, keep_days: int = 30) -> DataFrame:
    """``job_id`` of jobs whose postings all ended more than ``keep_days`` before ``as_of``."""
    never = F.lit("9999-12-31").cast("date")
    ends = F.coalesce(utc_date("closed_time"), utc_date("expiry"), never)
    return postings.groupBy("job_id").agg(F.max(ends).alias("ends")) \
        .filter(F.col("ends") < F.date_sub(F.lit(as_of), keep_days)).select("job_id")


def industry_salary_trend(salaries: DataFrame, job_industries: DataFrame, industry_list: DataFrame) -> DataFrame:
    """Exact median yearly salary per industry and delivery week.

    ``salaries`` and ``job_industries`` are delivered rows, archives included.  Within a week a
    salary counts once, by its latest delivery, and once in each industry of its job.

    The median comes from how often each amount occurs.  A group therefore costs as many rows as
    it has different amounts, however many salaries it holds.
    """
    attrs = [f.name for f in schemas.BV_JOB_SALARIES.fields
             if f.name not in ("salary_id", "job_id", "ingest_date")]
    weekly = clean_salaries(salaries).withColumn("week_start", F.date_trunc("week", DELIVERED).cast("date"))
    latest = merge.replay_upsert(weekly, ["week_start", "salary_id", "job_id"], attrs)
    yearly = latest.filter((F.col("pay_period") == "YEARLY") & F.col("med_salary").isNotNull())
    names = industry_list.select(F.col("industry_id").cast("bigint").alias("industry_id"),
                                 F.coalesce("industry_name", F.lit(NA)).alias("industry_name"))
    pairs = job_industries.select(F.col("job_id").cast("bigint").alias("job_id"),
                                  F.col("industry_id").cast("bigint").alias("industry_id")).distinct()
    group = ["week_start", "industry_id"]
    amounts = yearly.join(pairs.join(bounded_broadcast(names.select("industry_id")), "industry_id", "left_semi"),
                          "job_id").groupBy(*group, "med_salary").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group)
    ranked = amounts.withColumns({
        "upto": F.sum("n").over(w.orderBy("med_salary")), "salaries": F.sum("n").over(w)})
    # The first amount at or beyond each of the two middle places.
    middle = [F.min(F.when(2 * F.col("upto") >= F.col("salaries") + more, F.col("med_salary"))).cast("double")
              for more in (0, 1)]
    found = ranked.groupBy(*group).agg(F.first("salaries").alias("salaries"),
                                       ((middle[0] + middle[1]) / 2).alias("median_salary"))
    return lookup_enrich(found, names, "industry_id", ["industry_name"]).select(
        *group, "industry_name", "salaries", "median_salary")


def job_profiles(postings: DataFrame, companies: DataFrame, job_industries: DataFrame, job_skills: DataFrame,
                 job_benefits: DataFrame, job_salaries: DataFrame) -> DataFrame:
    """One wide row per stored posting with its company, industries, skills, benefits and salary.

    ``companies`` and ``job_industries`` are published dimensions, the others business tables.
    Each list is made by job first, so the joins find all sides partitioned by ``job_id`` already.
    The salary is the one that changed last; of several, the one with the greatest id.
    """
    def listed(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.groupBy("job_id").agg(F.array_sort(F.collect_set(column)).alias(name))

    pay = ["pay_period", "currency", "min_salary", "med_salary", "max_salary"]
    salary = job_salaries.groupBy("job_id").agg(F.max_by(
        F.struct(*pay), F.struct("ingest_date", "salary_id")).alias("pay"))
    known = companies.select("company_id", F.col("name").alias("company_name"), "formatted_company_size")
    parts = [listed(job_industries, "industry_name", "industries"), listed(job_skills, "skill_abr", "skills"),
             listed(job_benefits, "type", "benefits"), salary]
    wide = postings.join(known, "company_id", "left")
    for part in parts:
        wide = wide.join(part, "job_id", "left")
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("industries", "skills", "benefits")]
    return wide.select("job_id", "work_type", "title", "company_id", "company_name", "formatted_company_size",
                       "locations", "experience_level", "remote_allowed", *lists, *[f"pay.{c}" for c in pay])


def profile_updates(postings: DataFrame, companies: DataFrame, job_industries: DataFrame, job_skills: DataFrame,
                    job_benefits: DataFrame, job_salaries: DataFrame) -> DataFrame:
    """Job profiles that are new or changed, per delivery day, to keep a search index current.

    ``postings``, ``companies`` and ``job_salaries`` are histories with ``valid_from`` and ``valid_to``;
    the others hold pairs dated by their first delivery.  Storing each day's rows by ``job_id`` and
    ``work_type`` leaves exactly that day's :func:`job_profiles`.

    Each job carries the dated values of its parts.  A profile is made only for days on which one of
    them changed, so the work follows the changes and not the number of days.
    """
    def dated(df: DataFrame, key: str, day: str, value: Column, name: str) -> DataFrame:
        return df.filter(value.isNotNull()).groupBy(key).agg(
            F.collect_set(F.struct(F.col(day).alias("day"), value.alias("value"))).alias(name))

    pay = ["pay_period", "currency", "min_salary", "med_salary", "max_salary"]
    # Of the salaries that changed on one day, the one with the greatest id counts.
    salaries = job_salaries.groupBy("job_id", "valid_from").agg(F.max_by(F.struct(*pay), "salary_id").alias("pay"))
    company = F.struct(F.col("name").alias("company_name"), size_band("company_size").alias("formatted_company_size"))
    wide = postings.join(dated(companies, "company_id", "valid_from", company, "company"), "company_id", "left")
    for part in (dated(job_industries, "job_id", "ingest_date", F.col("industry_name"), "industries"),
                 dated(job_skills, "job_id", "ingest_date", F.col("skill_abr"), "skills"),
                 dated(job_benefits, "job_id", "ingest_date", F.col("type"), "benefits"),
                 dated(salaries, "job_id", "valid_from", F.col("pay"), "salary")):
        wide = wide.join(part, "job_id", "left")
    lists, singles = ["industries", "skills", "benefits"], ["company", "salary"]
    wide = wide.withColumns({c: F.coalesce(c, F.array().cast(wide.schema[c].dataType)) for c in lists + singles})
    later = F.filter(F.concat(*[F.col(f"{c}.day") for c in lists + singles]), lambda day: (
        day > F.col("valid_from")) & F.coalesce(day < F.col("valid_to"), F.lit(True)))
    wide = wide.withColumn("run_date", F.explode(F.array_union(F.array("valid_from"), later)))

    def known(c: str) -> Column:
        return F.filter(c, lambda part: part["day"] <= F.col("run_date"))

    wide = wide.withColumns(
        {c: F.array_sort(F.array_distinct(F.transform(known(c), lambda part: part["value"]))) for c in lists}
        | {c: F.array_max(known(c))["value"] for c in singles})
    columns = ["title", "company_id", "company.company_name", "company.formatted_company_size", "locations",
               "experience_level", "remote_allowed", *lists, *[f"salary.{c}" for c in pay]]
    w = Window.partitionBy("job_id", "work_type").orderBy("run_date")
    profile = wide.select("run_date", "job_id", "work_type", F.struct(*columns).alias("profile")) \
        .withColumn("before", F.lag("profile").over(w)).filter(~F.col("profile").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "new").otherwise("changed")
    return profile.select("run_date", change.alias("change"), "job_id", "work_type", "profile.*")
