"""Usage-layer builds: dimensions and facts derived from the business tables.

Each build takes the whole business table (renames in a lookup must reach old
rows, so the usage layer always rescans) and, optionally, the usage table as
stored, and returns the usage table's next state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.functions.cleanse import conform, size_band
from jobmart.operators import merge
from jobmart.operators.lookup import bounded_broadcast, lookup_enrich
from jobmart.operators.reshape import partition_max, rollup_list


def name_per_code(lookup: DataFrame, code: str, name: str) -> DataFrame:
    """One row per lookup code; should a code appear twice, its greatest name wins."""
    return lookup.groupBy(code).agg(F.max(name).alias(name))


def dim_companies(companies: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Company dimension: the business row plus its size band; every company is upserted."""
    src = conform(companies.withColumn("formatted_company_size", size_band("company_size")),
                  schemas.UV_DIM_COMPANIES)
    return src if target is None else merge.upsert(target, src, ["company_id"])


def dim_company_industries(company_industries: DataFrame,
                           target: DataFrame | None = None) -> DataFrame:
    """One row per company with its industries joined by ', '; a change moves the date."""
    src = rollup_list(company_industries, ["company_id"], "industry", ", ", "industries")
    src = conform(src, schemas.UV_DIM_COMPANY_INDUSTRIES)
    if target is None:
        return src
    return merge.merge_conditional(target, src, ["company_id"], ["industries"],
                                   ["industries", "ingest_date"])


def dim_company_specialities(company_specialities: DataFrame,
                             target: DataFrame | None = None) -> DataFrame:
    """One row per company with its specialities joined by ','; a change updates the list."""
    src = rollup_list(company_specialities, ["company_id"], "speciality", ",", "specialities")
    src = conform(src, schemas.UV_DIM_COMPANY_SPECIALITIES)
    if target is None:
        return src
    return merge.merge_conditional(target, src, ["company_id"], ["specialities"],
                                   ["specialities"])


def dim_job_benefits(job_benefits: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One row per (job, inferred flag) with the benefit types joined by ','.

    Groups that no longer exist in the business table (emptied when a benefit's
    flag changed) are removed from the stored dimension.
    """
    keys = ["job_id", "inferred"]
    src = conform(rollup_list(job_benefits, keys, "type", ",", "type"),
                  schemas.UV_DIM_JOB_BENEFITS)
    if target is None:
        return src
    merged = merge.merge_conditional(target, src, keys, ["type"], ["type"])
    live = src.select(*keys)
    return merged.join(live, merge.null_safe_on(merged, live, keys), "left_semi")


def dim_job_industries(job_industries: DataFrame, industry_lookup: DataFrame,
                       target: DataFrame | None = None) -> DataFrame:
    """Job-industry pairs with the industry name; a renamed industry updates the name only.

    The row keeps the business row's ingest_date, not the lookup's.
    """
    lookup = industry_lookup.select(F.col("industry_id").cast("bigint").alias("industry_id"),
                                    "industry_name")
    src = lookup_enrich(job_industries, lookup, "industry_id", ["industry_name"])
    if target is None:  # the pairs are unique already
        return conform(src, schemas.UV_DIM_JOB_INDUSTRIES)
    keys = ["job_id", "industry_id"]
    out = merge.replay_scd1(src, keys, ["industry_name"], date_col="ingest_date", target=target)
    return conform(out, schemas.UV_DIM_JOB_INDUSTRIES)


def dim_job_skills(job_skills: DataFrame, skill_lookup: DataFrame,
                   target: DataFrame | None = None) -> DataFrame:
    """Job-skill pairs with the skill name (NULL for unknown codes, matched exactly)."""
    lookup = name_per_code(skill_lookup, "skill_abr", "skill_name")
    src = lookup_enrich(job_skills, lookup, "skill_abr", ["skill_name"])
    if target is None:
        return conform(src, schemas.UV_DIM_JOB_SKILLS)
    keys = ["job_id", "skill_abr"]
    out = merge.replay_scd1(src, keys, ["skill_name"], date_col="ingest_date", target=target)
    return conform(out, schemas.UV_DIM_JOB_SKILLS)


def _with_maxima(employee_counts: DataFrame) -> DataFrame:
    return partition_max(employee_counts, ["company_id"], {
        "total_employees_as_of_now": "employee_count",
        "total_followers_as_of_now": "follower_count"})


def fact_employee_growth(employee_counts: DataFrame,
                         target: DataFrame | None = None) -> DataFrame:
    """Headcount fact: snapshots with each company's maxima, insert-only by (company, time).

    The maxima are those at load time over all the company's snapshots; stored
    rows keep the maxima they were inserted with.
    """
    src = conform(_with_maxima(employee_counts), schemas.UV_FACT_EMPLOYEE_GROWTH)
    if target is None:
        return src
    keys = ["company_id", "time_recorded"]
    return target.unionByName(merge.insert_new(target, src, keys))


def fact_employee_growth_literal(employee_counts: DataFrame, refreshes: DataFrame,
                                 max_dates: int = 100_000) -> DataFrame:
    """Headcount fact in compatibility mode, refreshed after every delivery, in closed form.

    At each refresh every business snapshot is a candidate and is inserted unless
    a stored fact has its (time, company, employee count) or, for any company, its
    follower count; NULL matches nothing.  Since a (company, time) key is unique in
    the business table, this reduces to:

    * a snapshot with a follower count is inserted once, at its own delivery, if it
      is among the first delivered snapshots with that follower count, else never;
    * a snapshot without one is inserted at its own delivery, and again at every
      later refresh when its employee count is NULL too (nothing can match it).

    Maxima are those of the company's snapshots delivered up to the refresh.
    ``refreshes`` has one ``refresh_date`` per delivery, also of deliveries that brought no
    new snapshot; it is broadcast after a size check.
    Everything is an equi-join or an aggregate; no pairs of snapshots are formed.
    """
    ec = employee_counts
    days = refreshes.select("refresh_date").distinct()
    last_day = days.agg(F.max("refresh_date")).scalar()
    days = bounded_broadcast(days, max_dates)
    first_with_followers = (ec.filter(F.col("follower_count").isNotNull())
                            .groupBy("follower_count")
                            .agg(F.min("ingest_date").alias("_first_day")))
    once = (ec.join(first_with_followers, "follower_count", "left")
            .filter(F.col("follower_count").isNull() | (F.col("ingest_date") == F.col("_first_day")))
            .filter(F.col("follower_count").isNotNull() | F.col("employee_count").isNotNull())
            .withColumn("refresh_date", F.col("ingest_date")))
    # Snapshots without both counts come back at every later refresh: one row per
    # calendar day from their delivery on, kept where a delivery (refresh) happened.
    repeated = (ec.filter(F.col("follower_count").isNull() & F.col("employee_count").isNull())
                .withColumn("refresh_date", F.explode(F.sequence(F.col("ingest_date"), last_day)))
                .join(days, "refresh_date", "left_semi"))
    inserted = once.select(ec.columns + ["refresh_date"]).unionByName(
        repeated.select(ec.columns + ["refresh_date"]))
    # Snapshots and refreshes of a company form one sequence with a row per day.  Its running
    # maxima are those as of each refresh, so no snapshot is compared with a range of days.
    asked = inserted.select("company_id", "refresh_date").distinct()
    daily = ec.groupBy("company_id", F.col("ingest_date").alias("refresh_date")).agg(
        F.max("employee_count").alias("_e"), F.max("follower_count").alias("_f"))
    w = Window.partitionBy("company_id").orderBy("refresh_date")
    running = daily.unionByName(asked, allowMissingColumns=True).groupBy("company_id", "refresh_date").agg(
        F.max("_e").alias("_e"), F.max("_f").alias("_f")).select(
        "company_id", "refresh_date", F.max("_e").over(w).alias("total_employees_as_of_now"),
        F.max("_f").over(w).alias("total_followers_as_of_now"))
    return conform(inserted.join(running, ["company_id", "refresh_date"], "left"), schemas.UV_FACT_EMPLOYEE_GROWTH)


# ------------------------------------------------------- incremental refreshes

def renamed_codes(target: DataFrame, lookup: DataFrame, code: str, name: str) -> DataFrame:
    """Codes whose stored name differs (NULL-safely) from the lookup's current name.

    Reads only the code and name columns of the stored dimension and reduces them
    to distinct pairs map-side; an unknown code (no lookup row) stays NULL on both
    sides and is not a change.
    """
    stored = target.select(code, name).distinct()
    current = name_per_code(lookup, code, name).withColumnRenamed(name, "_current")
    return (stored.join(bounded_broadcast(current), code, "left")
            .filter(~F.col(name).eqNullSafe(F.col("_current"))).select(code).distinct())


def new_enriched_pairs(pairs: DataFrame, lookup: DataFrame, target: DataFrame,
                       keys: list[str], code: str, name: str, schema) -> DataFrame:
    """Business pairs not yet in the stored dimension, enriched with the lookup name."""
    fresh = merge.insert_new(target.select(*keys), pairs, keys)
    look = name_per_code(lookup, code, name)
    return conform(lookup_enrich(fresh, look, code, [name]), schema)


def new_fact_snapshots(employee_counts: DataFrame, target: DataFrame) -> DataFrame:
    """Snapshots not yet in the stored fact, with their companies' maxima at load time.

    Only the stored fact's key columns are read, and the maxima are taken over
    the snapshots of the companies that have new ones.
    """
    keys = ["company_id", "time_recorded"]
    fresh = merge.insert_new(target.select(*keys), employee_counts, keys)
    touched = fresh.select("company_id").distinct()
    maxima = (employee_counts.join(touched, "company_id", "left_semi")
              .groupBy("company_id")
              .agg(F.max("employee_count").alias("total_employees_as_of_now"),
                   F.max("follower_count").alias("total_followers_as_of_now")))
    return conform(fresh.join(maxima, "company_id", "left"), schemas.UV_FACT_EMPLOYEE_GROWTH)
