"""Sketch-based estimates against exact answers computed by brute force."""

from collections import defaultdict

import pandas as pd
import pytest

from jobmart.plans import jobs
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    for job, feed, group, counted, out in [
        (jobs.approx_jobs_per_skill, "job_skill_feed", "skill_abr", "job_id", "jobs_estimate"),
        (jobs.approx_companies_per_industry, "company_industry_feed", "industry", "company_id",
         "companies_estimate")]:
        pdf = pd.read_parquet(f"{path}/{feed}.parquet")
        exact = defaultdict(set)
        for g, c in zip(pdf[group], pdf[counted]):
            exact[brute.fill(g)].add(c)
        got = {r[group]: r[out] for r in job(spark, path).collect()}
        assert set(got) == set(exact)
        for g, ids in exact.items():
            assert abs(got[g] - len(ids)) <= 0.05 * len(ids), (g, got[g], len(ids))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_quantiles_are_values_with_close_rank(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    stored = brute.load_job_salaries(pd.read_parquet(f"{path}/salary_feed.parquet"))
    groups = defaultdict(list)
    for row in stored:
        if row[2] is not None:
            groups[row[5]].append(row[2])
    got = {r["pay_period"]: r for r in jobs.approx_salary_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for period, values in groups.items():
        values.sort()
        n = len(values)
        assert got[period]["n"] == n
        for q, col in ((0.5, "p50_max"), (0.9, "p90_max")):
            est = got[period][col]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) <= 1e-3 * max(1, abs(v))]
            assert ranks, (period, col, est)
            # Ranks are whole numbers, so q * n between two ranks is at least half a rank
            # from any value; the tolerance is 0.01 * n but never below one rank.
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n), (period, col)
