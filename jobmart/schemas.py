"""Column layouts, stored types and merge keys of every feed and table.

Feeds arrive as header CSV files, so every feed column is text until a load
casts it.  The business ("bv") and usage ("uv") tables have fixed types; their
loads end with :func:`jobmart.functions.cleanse.conform` against the schemas
below so that a load can never publish a column of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
F = T.FloatType()
D = T.DateType()
TS = T.TimestampType()


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Header columns of each landed feed file, in file order.  Ids are read as
# text like everything else and cast by the loads.
FEED_COLUMNS: dict[str, list[str]] = {
    "company_feed": ["company_id", "name", "description", "company_size", "state", "country",
                     "city", "zip_code", "address", "url"],
    "company_industry_feed": ["company_id", "industry"],
    "company_speciality_feed": ["company_id", "speciality"],
    "headcount_feed": ["company_id", "employee_count", "follower_count", "time_recorded"],
    "benefit_feed": ["job_id", "inferred", "type"],
    "job_industry_feed": ["job_id", "industry_id"],
    "job_skill_feed": ["job_id", "skill_abr"],
    "salary_feed": ["salary_id", "job_id", "max_salary", "med_salary", "min_salary", "pay_period",
                    "currency", "compensation_type"],
    "posting_feed": ["job_id", "company_id", "title", "description", "max_salary", "med_salary",
                     "min_salary", "pay_period", "formatted_work_type", "location", "applies",
                     "original_listed_time", "remote_allowed", "views", "job_posting_url",
                     "application_url", "application_type", "expiry", "closed_time",
                     "formatted_experience_level", "skills_desc", "listed_time", "posting_domain",
                     "sponsored", "work_type", "currency", "compensation_type", "scraped"],
}

# File name each feed lands under, one file per zone and delivery day.
FEED_FILES: dict[str, str] = {
    "company_feed": "companies.csv",
    "company_industry_feed": "company_industries.csv",
    "company_speciality_feed": "company_specialities.csv",
    "headcount_feed": "employee_counts.csv",
    "benefit_feed": "benefits.csv",
    "job_industry_feed": "job_industries.csv",
    "job_skill_feed": "job_skills.csv",
    "salary_feed": "salaries.csv",
    "posting_feed": "job_postings.csv",
}

# Feeds whose text fields may span lines and must be read with multiLine.
MULTILINE_FEEDS = {"company_feed", "posting_feed"}

FEEDS = list(FEED_COLUMNS)

# ---------------------------------------------------------------- business layer

BV_COMPANIES = schema(
    ("company_id", L), ("name", S), ("description", S), ("company_size", I), ("state", S),
    ("country", S), ("city", S), ("zip_code", S), ("address", S), ("url", S), ("ingest_date", D))
BV_COMPANY_INDUSTRIES = schema(("company_id", L), ("industry", S), ("ingest_date", D))
BV_COMPANY_SPECIALITIES = schema(("company_id", L), ("speciality", S), ("ingest_date", D))
BV_EMPLOYEE_COUNTS = schema(
    ("company_id", L), ("employee_count", I), ("follower_count", I), ("time_recorded", S),
    ("date_time_recorded", TS), ("date_recorded", D), ("ingest_date", D))
BV_JOB_BENEFITS = schema(("job_id", L), ("inferred", S), ("type", S), ("ingest_date", D))
BV_JOB_INDUSTRIES = schema(("job_id", L), ("industry_id", L), ("ingest_date", D))
BV_JOB_SKILLS = schema(("job_id", L), ("skill_abr", S), ("ingest_date", D))
BV_JOB_SALARIES = schema(
    ("salary_id", L), ("job_id", L), ("max_salary", F), ("med_salary", F), ("min_salary", F),
    ("pay_period", S), ("currency", S), ("compensation_type", S), ("ingest_date", D))
BV_JOB_POSTINGS = schema(
    ("job_id", L), ("title", S), ("company_id", L), ("locations", S), ("applies", I),
    ("original_listed_time", S), ("remote_allowed", S), ("views", I), ("job_posting_url", S),
    ("application_url", S), ("application_type", S), ("expiry", S), ("closed_time", S),
    ("experience_level", S), ("listed_time", S), ("posting_domain", S), ("sponsored", S),
    ("work_type", S), ("scraped", S), ("ingest_date", D))
JOB_INDUSTRY_REJECTS = schema(
    ("job_id", L), ("industry_id", L), ("delivered_on", D), ("reason", S))

# ------------------------------------------------------------------- usage layer

UV_DIM_COMPANIES = schema(
    ("company_id", L), ("name", S), ("description", S), ("company_size", I),
    ("formatted_company_size", S), ("state", S), ("country", S), ("city", S), ("zip_code", S),
    ("address", S), ("url", S), ("ingest_date", D))
UV_DIM_COMPANY_INDUSTRIES = schema(("company_id", L), ("industries", S), ("ingest_date", D))
UV_DIM_COMPANY_SPECIALITIES = schema(("company_id", L), ("specialities", S), ("ingest_date", D))
UV_FACT_EMPLOYEE_GROWTH = schema(
    ("company_id", L), ("employee_count", L), ("follower_count", L), ("time_recorded", S),
    ("date_time_recorded", TS), ("date_recorded", D), ("total_employees_as_of_now", L),
    ("total_followers_as_of_now", L), ("ingest_date", D))
UV_DIM_JOB_BENEFITS = schema(("job_id", L), ("inferred", S), ("type", S), ("ingest_date", D))
UV_DIM_JOB_INDUSTRIES = schema(
    ("job_id", L), ("industry_id", L), ("industry_name", S), ("ingest_date", D))
UV_DIM_JOB_SKILLS = schema(("job_id", L), ("skill_abr", S), ("skill_name", S), ("ingest_date", D))

# ----------------------------------------------------------------- lookup tables

LOOKUP_INDUSTRIES = schema(("industry_id", I), ("industry_name", S), ("ingest_date", S))
LOOKUP_SKILLS = schema(("skill_id", I), ("skill_abr", S), ("skill_name", S), ("ingest_date", S))
# Declared relational column types of the lookup tables.
LOOKUP_INDUSTRIES_DDL = "industry_id INTEGER, industry_name VARCHAR(100), ingest_date VARCHAR(20)"
LOOKUP_SKILLS_DDL = ("skill_id INTEGER, skill_abr VARCHAR(20), skill_name VARCHAR(100), "
                     "ingest_date VARCHAR(20)")
# Layout of the nested skills JSON document.
SKILLS_JSON = T.StructType([
    T.StructField("skill_id", L, True),
    T.StructField("skills", T.StructType([
        T.StructField("skill_abr", S, True), T.StructField("skill_name", S, True)]), True),
])

# Business tables: schema and merge key.
BUSINESS_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "companies": (BV_COMPANIES, ["company_id"]),
    "company_industries": (BV_COMPANY_INDUSTRIES, ["company_id", "industry"]),
    "company_specialities": (BV_COMPANY_SPECIALITIES, ["company_id", "speciality"]),
    "employee_counts": (BV_EMPLOYEE_COUNTS, ["company_id", "time_recorded"]),
    "job_benefits": (BV_JOB_BENEFITS, ["job_id", "type"]),
    "job_industries": (BV_JOB_INDUSTRIES, ["job_id", "industry_id"]),
    "job_skills": (BV_JOB_SKILLS, ["job_id", "skill_abr"]),
    "job_salaries": (BV_JOB_SALARIES, ["salary_id", "job_id"]),
    "job_postings": (BV_JOB_POSTINGS, ["job_id", "work_type"]),
}

# Usage tables: schema and merge key.  DimSalaries and FactJobPostings are views.
USAGE_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "DimCompanies": (UV_DIM_COMPANIES, ["company_id"]),
    "DimCompanyIndustries": (UV_DIM_COMPANY_INDUSTRIES, ["company_id"]),
    "DimCompanySpecialities": (UV_DIM_COMPANY_SPECIALITIES, ["company_id"]),
    "FactCompanyEmployeeGrowth": (UV_FACT_EMPLOYEE_GROWTH, ["company_id", "time_recorded"]),
    "DimJobBenefits": (UV_DIM_JOB_BENEFITS, ["job_id", "inferred"]),
    "DimJobIndustries": (UV_DIM_JOB_INDUSTRIES, ["job_id", "industry_id"]),
    "DimJobSkills": (UV_DIM_JOB_SKILLS, ["job_id", "skill_abr"]),
}
USAGE_VIEWS = {"DimSalaries": "job_salaries", "FactJobPostings": "job_postings"}

# Which feed each business table is loaded from.
TABLE_FEED = {
    "companies": "company_feed",
    "company_industries": "company_industry_feed",
    "company_specialities": "company_speciality_feed",
    "employee_counts": "headcount_feed",
    "job_benefits": "benefit_feed",
    "job_industries": "job_industry_feed",
    "job_skills": "job_skill_feed",
    "job_salaries": "salary_feed",
    "job_postings": "posting_feed",
}
