"""Business-layer loads: clean each daily feed and merge it into its typed table.

Every load takes the delivered rows of one or more days (a ``delivered_on``
column says which day each row came in; the run date of a delivery is that day)
and, optionally, the table as currently stored.  It returns the next state of
the table after applying the deliveries oldest first.  Because the merges are
replays (see :mod:`jobmart.operators.merge`), the same call serves the first
load, a daily load, a late delivery and a re-run of old days.

Cleaning conforms types *before* keys are compared, so ``'7'`` and ``'7.0'``
are one value, and repeated keys within one delivery are resolved to the
greatest row instead of being inserted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.functions.cleanse import (
    NA, as_float, conform, desc_nulls_low, epoch_seconds, fill_text, midpoint, number_value,
    replace_sentinels, truncated, utc_date_of_seconds)
from jobmart.operators import merge
from jobmart.operators.lookup import bounded_broadcast

DELIVERED = "delivered_on"
REJECT_REASON = "invalid industry ids"

# Placeholder values that mean "unknown" in the company feed, per column.
COMPANY_SENTINELS = {
    "state": ["0"],
    "country": ["0"],
    "city": ["0"],
    "zip_code": ["0"],
    "address": ["0", "-", "."],
}

# Latest epoch second that still maps to a valid timestamp (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799


def _id(c: str) -> F.Column:
    return F.col(c).try_cast("bigint").alias(c)


def _attrs(schema, keys) -> list[str]:
    return [f.name for f in schema.fields if f.name not in keys and f.name != "ingest_date"]


# ------------------------------------------------------------------ companies

def clean_companies(feed: DataFrame) -> DataFrame:
    df = replace_sentinels(fill_text(feed), COMPANY_SENTINELS)
    return df.withColumns({"company_id": F.col("company_id").try_cast("bigint"),
                           "company_size": truncated("company_size", "int")})


def load_companies(feed: DataFrame, target: DataFrame | None = None,
                   compat: bool = False) -> DataFrame:
    """Companies: overwrite a company whose attributes changed, insert new ones.

    ``compat=True`` detects change with plain inequality, so a change only to or
    from NULL (company_size is the one column that can be NULL) is missed.
    """
    keys = ["company_id"]
    attrs = _attrs(schemas.BV_COMPANIES, keys)
    src = clean_companies(feed)
    if compat:
        out = merge.replay_scd1_literal(src, keys, attrs, "company_size", target=target)
    else:
        out = merge.replay_scd1(src, keys, attrs, target=target)
    return conform(out, schemas.BV_COMPANIES)


def company_history(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Every version of each company's record with the days it was valid.

    The open versions (NULL ``valid_to``) are the companies table, dated by ``valid_from``.
    ``target`` is the stored history, which newer deliveries extend.
    """
    attrs = _attrs(schemas.BV_COMPANIES, ["company_id"])
    return merge.replay_versions(clean_companies(feed), ["company_id"], attrs, target=target)


# ------------------------------------------------------------ pair accumulations

def clean_pairs(feed: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return fill_text(feed.select(_id(id_col), F.col(text_col).cast("string"), DELIVERED), NA,
                     [text_col])


def _pairs(feed: DataFrame, id_col: str, text_col: str, schema,
           target: DataFrame | None) -> DataFrame:
    out = merge.replay_first(clean_pairs(feed, id_col, text_col), [id_col, text_col], target=target)
    return conform(out, schema)


def load_company_industries(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Distinct company-industry pairs, dated by the first delivery holding them."""
    return _pairs(feed, "company_id", "industry", schemas.BV_COMPANY_INDUSTRIES, target)


def load_company_specialities(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Distinct company-speciality pairs, dated by the first delivery holding them."""
    return _pairs(feed, "company_id", "speciality", schemas.BV_COMPANY_SPECIALITIES, target)


def load_job_skills(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Distinct job-skill pairs, dated by the first delivery; unknown codes load too."""
    return _pairs(feed, "job_id", "skill_abr", schemas.BV_JOB_SKILLS, target)


# ------------------------------------------------------------- employee counts

def clean_employee_counts(feed: DataFrame) -> DataFrame:
    df = fill_text(feed).withColumn("company_id", F.col("company_id").try_cast("bigint"))
    secs = epoch_seconds("time_recorded")
    secs = F.when(F.abs(secs) <= F.lit(MAX_EPOCH_SECONDS), secs)
    return df.withColumns({
        "employee_count": truncated("employee_count", "int"),
        "follower_count": truncated("follower_count", "int"),
        "date_time_recorded": F.timestamp_seconds(secs),
        "date_recorded": utc_date_of_seconds(secs),
    })


def load_employee_counts(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Headcount snapshots keyed by company and raw epoch text; insert-only.

    A key is stored from its earliest delivery; within that delivery the row with
    the greatest (employee_count, follower_count), NULL lowest, wins.
    """
    keys = ["company_id", "time_recorded"]
    cols = ["employee_count", "follower_count", "date_time_recorded", "date_recorded"]
    out = merge.replay_first(
        clean_employee_counts(feed), keys, cols, target=target,
        prefer=[*desc_nulls_low("employee_count"), *desc_nulls_low("follower_count")])
    return conform(out, schemas.BV_EMPLOYEE_COUNTS)


# ----------------------------------------------------------------- benefits

def clean_benefits(feed: DataFrame) -> DataFrame:
    return fill_text(feed).withColumn("job_id", F.col("job_id").try_cast("bigint"))


def load_job_benefits(feed: DataFrame, target: DataFrame | None = None,
                      compat: bool = False) -> DataFrame:
    """Job-benefit pairs keyed by (job_id, type); a changed inferred flag is updated.

    ``compat=True`` keeps the first inferred flag forever and only moves the date
    when a later delivery differs.
    """
    keys = ["job_id", "type"]
    src = clean_benefits(feed)
    if compat:
        out = merge.replay_touch_only(src, keys, ["inferred"], target=target)
    else:
        out = merge.replay_scd1(src, keys, ["inferred"], target=target)
    return conform(out, schemas.BV_JOB_BENEFITS)


def first_benefits(feed: DataFrame) -> DataFrame:
    """Job-benefit pairs dated by the first delivery holding them; the benefits table moves that date."""
    return merge.replay_first(clean_benefits(feed), ["job_id", "type"])


# ------------------------------------------------------------- job industries

def split_job_industries(feed: DataFrame, lookup: DataFrame,
                         max_lookup_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Split job-industry rows into (accepted, rejected) against the industry lookup.

    A NULL id or an id the lookup lacks is rejected with a reason; an id whose
    name is NULL still counts as known.  Semi- and anti-joins against the lookup's
    ids, which are broadcast only when their count is within ``max_lookup_rows``.
    """
    df = feed.select(_id("job_id"), _id("industry_id"), DELIVERED)
    ids = bounded_broadcast(
        lookup.select(F.col("industry_id").cast("bigint").alias("industry_id"))
        .dropna().distinct(), max_lookup_rows)
    accepted = df.join(ids, "industry_id", "left_semi").select(df.columns)
    rejected = (df.join(ids, "industry_id", "left_anti")
                .withColumn("reason", F.lit(REJECT_REASON)))
    return accepted, conform(rejected, schemas.JOB_INDUSTRY_REJECTS)


def load_job_industries(feed: DataFrame, lookup: DataFrame, target: DataFrame | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Accumulate accepted job-industry pairs; returns (table, rejects)."""
    accepted, rejected = split_job_industries(feed, lookup)
    out = merge.replay_first(accepted, ["job_id", "industry_id"], target=target)
    return conform(out, schemas.BV_JOB_INDUSTRIES), rejected


# ------------------------------------------------------------------ salaries

def clean_salaries(feed: DataFrame) -> DataFrame:
    df = fill_text(feed)
    impute = ((F.col("med_salary") == NA) & (F.col("max_salary") != NA)
              & (F.col("min_salary") != NA))
    med = F.when(impute, midpoint("max_salary", "min_salary")).otherwise(
        number_value("med_salary"))
    return df.withColumns({
        "salary_id": F.col("salary_id").try_cast("bigint"),
        "job_id": F.col("job_id").try_cast("bigint"),
        "med_salary": med.cast("float"),
        "max_salary": as_float("max_salary"),
        "min_salary": as_float("min_salary"),
        "med_imputed": impute,
    })


def load_job_salaries(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Salaries keyed by (salary_id, job_id): impute a missing median, overwrite on change."""
    keys = ["salary_id", "job_id"]
    attrs = _attrs(schemas.BV_JOB_SALARIES, keys)
    out = merge.replay_scd1(clean_salaries(feed), keys, attrs, target=target)
    return conform(out, schemas.BV_JOB_SALARIES)


def salary_history(feed: DataFrame) -> DataFrame:
    """Every version of each salary with the days it was valid."""
    keys = ["salary_id", "job_id"]
    return merge.replay_versions(clean_salaries(feed), keys, _attrs(schemas.BV_JOB_SALARIES, keys))


# ------------------------------------------------------------------ postings

# Posting feed columns the business table does not keep.
POSTING_DROPPED = ["description", "max_salary", "med_salary", "min_salary", "pay_period",
                   "skills_desc", "work_type", "currency", "compensation_type"]


def clean_postings(feed: DataFrame) -> DataFrame:
    """Drop unused columns, default gaps and rename to the business layout."""
    df = feed.drop(*POSTING_DROPPED)
    count = lambda c: F.when(F.col(c).isNull(), F.lit(0)).otherwise(truncated(c, "int"))
    df = df.withColumns({
        "job_id": F.col("job_id").try_cast("bigint"),
        # Only a missing id means "unknown company" (0); text that is not a number stays NULL.
        "company_id": F.when(F.col("company_id").isNull(), F.lit(0).cast("bigint")).otherwise(
            F.coalesce(F.col("company_id").try_cast("bigint"), truncated("company_id", "bigint"))),
        "applies": count("applies"),
        "views": count("views"),
        "remote_allowed": F.coalesce(F.col("remote_allowed"), F.lit("0")),
        "formatted_experience_level": F.coalesce(F.col("formatted_experience_level"), F.lit(NA)),
    })
    return df.withColumnsRenamed({"location": "locations",
                                  "formatted_experience_level": "experience_level",
                                  "formatted_work_type": "work_type"})


def load_job_postings(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Postings keyed by (job_id, work_type): every delivered key is overwritten."""
    keys = ["job_id", "work_type"]
    cols = _attrs(schemas.BV_JOB_POSTINGS, keys)
    out = merge.replay_upsert(clean_postings(feed), keys, cols, target=target)
    return conform(out, schemas.BV_JOB_POSTINGS)


def posting_history(feed: DataFrame) -> DataFrame:
    """Every version of each posting with the days it was valid."""
    keys = ["job_id", "work_type"]
    return merge.replay_versions(clean_postings(feed), keys, _attrs(schemas.BV_JOB_POSTINGS, keys))


def stamp_delivery(df: DataFrame, run_date: str) -> DataFrame:
    """Tag the rows of one landed file with its delivery (run) date."""
    return df.withColumn(DELIVERED, F.lit(run_date).cast("date"))


# ------------------------------------------------------------ reconciliation

def delivery_reconciliation(feeds: dict[str, DataFrame], industry_lookup: DataFrame) -> DataFrame:
    """What became of every delivered row: one row per feed and delivery day.

    ``delivered`` is the sum of ``rejected``, ``repeated``, ``inserted``, ``updated`` and
    ``unchanged`` rows.  A feed's inserted rows, over all days, are the rows of its table.
    """
    industries, rejects = split_job_industries(feeds["job_industry_feed"], industry_lookup)
    overwritten = {
        "company_feed": (clean_companies, "changed"), "benefit_feed": (clean_benefits, "changed"),
        "salary_feed": (clean_salaries, "changed"), "posting_feed": (clean_postings, "always")}
    cleaned = {
        "company_industry_feed": lambda f: clean_pairs(f, "company_id", "industry"),
        "company_speciality_feed": lambda f: clean_pairs(f, "company_id", "speciality"),
        "job_skill_feed": lambda f: clean_pairs(f, "job_id", "skill_abr"),
        "headcount_feed": clean_employee_counts, "job_industry_feed": lambda f: industries}
    parts = [rejects.groupBy(DELIVERED).agg(F.count(F.lit(1)).alias("rejected"))
             .withColumn("feed", F.lit("job_industry_feed"))]
    for table, (schema, keys) in schemas.BUSINESS_TABLES.items():
        feed = schemas.TABLE_FEED[table]
        clean, overwrite = overwritten.get(feed) or (cleaned[feed], "never")
        parts.append(merge.merge_outcomes(clean(feeds[feed]), keys, _attrs(schema, keys), overwrite=overwrite)
                     .withColumn("feed", F.lit(feed)))
    counts = ["rejected", "repeated", "inserted", "updated", "unchanged"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    summed = rows.groupBy("feed", DELIVERED).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["delivered", *counts]])
    return summed.withColumn("delivered", F.col("delivered") + F.col("rejected"))
