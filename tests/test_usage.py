"""Usage-layer builds: the compatibility fact against a brute-force fold, merges into a stored target."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans import business as B
from jobmart.plans import usage as U
from tests import brute
from tests.test_loads import norm, pdf, sdf


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_employee_growth_literal_matches_fold(spark, data_dir, folder):
    business = brute.load_employee_counts(pdf(data_dir, folder, "headcount_feed"))
    deliveries = sdf(spark, data_dir, folder, "headcount_feed").select("delivered_on").distinct()
    want = Counter(tuple(norm(v) for v in r) for r in brute.fact_literal(
        business, {r.delivered_on for r in deliveries.collect()}))
    ec = B.load_employee_counts(sdf(spark, data_dir, folder, "headcount_feed"))
    refreshes = deliveries.withColumnRenamed("delivered_on", "refresh_date")
    got = Counter(tuple(norm(v) for v in r)
                  for r in U.fact_employee_growth_literal(ec, refreshes).collect())
    assert got == want


def test_fact_literal_drops_shared_follower_count_and_repeats_empty_snapshots(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    ts = dt.datetime(2024, 2, 1)
    rows = [
        (1, 10, 50, "100", ts, ts.date(), d1),
        (2, 11, 50, "100", ts, ts.date(), d2),    # same followers as company 1: dropped
        (3, None, None, "200", ts, ts.date(), d1),  # nothing to match: inserted at each refresh
    ]
    ec = spark.createDataFrame(rows, schemas.BV_EMPLOYEE_COUNTS)
    # The third delivery brings no new snapshot and still refreshes the fact.
    refreshes = spark.createDataFrame([(d1,), (d2,), (dt.date(2024, 3, 3),)], "refresh_date date")
    out = U.fact_employee_growth_literal(ec, refreshes).orderBy("company_id", "ingest_date").collect()
    assert [r["company_id"] for r in out] == [1, 3, 3, 3]


def test_fact_keeps_every_snapshot_and_company_maxima(spark):
    d1 = dt.date(2024, 3, 1)
    rows = [(1, 10, 5, "1", None, None, d1), (1, 8, 7, "2", None, None, d1),
            (1, None, None, "3", None, None, d1), (2, None, None, "1", None, None, d1)]
    ec = spark.createDataFrame(rows, schemas.BV_EMPLOYEE_COUNTS)
    got = {(r["company_id"], r["time_recorded"]): (r["total_employees_as_of_now"],
                                                   r["total_followers_as_of_now"])
           for r in U.fact_employee_growth(ec).collect()}
    assert got == {(1, "1"): (10, 7), (1, "2"): (10, 7), (1, "3"): (10, 7), (2, "1"): (None, None)}


def test_dim_company_industries_sorted_by_code_point_and_latest_date(spark):
    rows = [(1, "b", dt.date(2024, 3, 1)), (1, "B", dt.date(2024, 3, 2)), (1, " a", dt.date(2024, 3, 1)),
            (2, "N/A", dt.date(2024, 3, 3))]
    ci = spark.createDataFrame(rows, schemas.BV_COMPANY_INDUSTRIES)
    got = {r[0]: (r[1], r[2]) for r in U.dim_company_industries(ci).collect()}
    assert got == {1: (" a, B, b", dt.date(2024, 3, 2)), 2: ("N/A", dt.date(2024, 3, 3))}


def test_dim_job_benefits_drops_emptied_groups(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    feed = spark.createDataFrame(
        [(7, "0", "Dental", d1), (7, "0", "Vision", d1), (7, "1", "Dental", d2), (7, "1", "Vision", d2)],
        "job_id bigint, inferred string, type string, delivered_on date")
    day1 = B.load_job_benefits(feed.filter(F.col("delivered_on") == d1))
    dim1 = U.dim_job_benefits(day1)
    day2 = B.load_job_benefits(feed.filter(F.col("delivered_on") == d2), day1)
    dim2 = U.dim_job_benefits(day2, dim1)
    assert [tuple(r) for r in dim2.collect()] == [(7, "1", "Dental,Vision", d2)]


def test_dim_job_industries_rename_updates_name_only(spark):
    d1 = dt.date(2024, 3, 1)
    pairs = spark.createDataFrame([(5, 1, d1), (6, 2, d1)], schemas.BV_JOB_INDUSTRIES)
    old = spark.createDataFrame([(1, "Old"), (2, "Two")], "industry_id int, industry_name string")
    new = spark.createDataFrame([(1, "Renamed"), (2, "Two")], "industry_id int, industry_name string")
    first = U.dim_job_industries(pairs, old)
    again = U.dim_job_industries(pairs, new, first)
    assert {tuple(r) for r in again.collect()} == {(5, 1, "Renamed", d1), (6, 2, "Two", d1)}
