"""Business loads against a brute-force day-by-day fold, on the small and the odd tables."""

import math
from collections import Counter

import pandas as pd
import pytest

from jobmart.plans import business as B
from tests import brute

SETS = ["sf0.001", "odd"]


def pdf(data_dir, folder, name):
    return pd.read_parquet(f"{data_dir}/{folder}/{name}.parquet")


def sdf(spark, data_dir, folder, name):
    return spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 3)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(df):
    return {tuple(norm(v) for v in r) for r in df.collect()}


def tuples(s):
    return {tuple(norm(v) for v in r) for r in s}


@pytest.mark.parametrize("folder", SETS)
@pytest.mark.parametrize("literal", [False, True])
def test_load_companies(spark, data_dir, folder, literal):
    got = rows(B.load_companies(sdf(spark, data_dir, folder, "company_feed"), compat=literal))
    want = tuples(brute.load_companies(pdf(data_dir, folder, "company_feed"), literal))
    assert got == want


@pytest.mark.parametrize("folder", SETS)
@pytest.mark.parametrize("literal", [False, True])
def test_load_job_benefits(spark, data_dir, folder, literal):
    got = rows(B.load_job_benefits(sdf(spark, data_dir, folder, "benefit_feed"), compat=literal))
    want = tuples(brute.load_job_benefits(pdf(data_dir, folder, "benefit_feed"), literal))
    assert got == want


@pytest.mark.parametrize("folder", SETS)
@pytest.mark.parametrize("feed,fn", [
    ("company_industry_feed", B.load_company_industries),
    ("company_speciality_feed", B.load_company_specialities),
    ("job_skill_feed", B.load_job_skills),
])
def test_pair_loads(spark, data_dir, folder, feed, fn):
    got = rows(fn(sdf(spark, data_dir, folder, feed)))
    want = tuples(brute.load_pairs(pdf(data_dir, folder, feed)))
    assert got == want


@pytest.mark.parametrize("folder", SETS)
def test_load_employee_counts(spark, data_dir, folder):
    got = rows(B.load_employee_counts(sdf(spark, data_dir, folder, "headcount_feed")))
    want = tuples(brute.load_employee_counts(pdf(data_dir, folder, "headcount_feed")))
    assert got == want


@pytest.mark.parametrize("folder", SETS)
def test_load_job_salaries(spark, data_dir, folder):
    got = rows(B.load_job_salaries(sdf(spark, data_dir, folder, "salary_feed")))
    want = tuples(brute.load_job_salaries(pdf(data_dir, folder, "salary_feed")))
    assert got == want


@pytest.mark.parametrize("folder", SETS)
def test_load_job_postings(spark, data_dir, folder):
    got = rows(B.load_job_postings(sdf(spark, data_dir, folder, "posting_feed")))
    want = tuples(brute.load_job_postings(pdf(data_dir, folder, "posting_feed")))
    assert got == want


@pytest.mark.parametrize("folder", SETS)
def test_load_job_industries_partitions_input(spark, data_dir, folder):
    lookup = pdf(data_dir, folder, "industry_list")
    accepted, rejects = B.load_job_industries(sdf(spark, data_dir, folder, "job_industry_feed"),
                                              sdf(spark, data_dir, folder, "industry_list"))
    want_acc, want_rej = brute.load_job_industries(
        pdf(data_dir, folder, "job_industry_feed"), set(lookup["industry_id"].dropna().astype(int)))
    assert rows(accepted) == tuples(want_acc)
    got_rej = Counter(tuple(norm(v) for v in r) for r in rejects.collect())
    assert got_rej == Counter(tuple(norm(v) for v in r) for r in want_rej)
