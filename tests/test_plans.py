"""Physical plans of the loads and reports: no nested loops, products or Python in the hot path."""

import pytest

from jobmart.plans import jobs

CHECKED = ["_load_companies_rows", "_load_job_postings_rows", "_load_job_salaries_rows",
           "_load_employee_counts_rows", "_load_job_benefits_rows", "_load_job_industries_rows",
           "_dim_job_skills", "_fact", "headcount_changes", "company_profile",
           "industry_skill_matrix", "feed_volume_by_day", "arrival_gate", "company_change_counts",
           "remote_share_by_company_size", "top_hiring_companies", "fact_grain_duplicates"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_nested_loop_product_or_python(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in p, f"{name}: {bad}"


@pytest.mark.parametrize("name", ["_load_companies_rows", "_load_job_postings_rows",
                                  "_load_job_salaries_rows"])
def test_replay_load_shuffles_twice_at_most(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert p.count("Exchange hashpartitioning") <= 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(jobs._load_job_skills_rows(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<job_id:bigint,skill_abr:string,delivered_on:date>" in p
    p = plan(jobs._load_job_postings_rows(spark, f"{data_dir}/sf0.001"))
    assert "description" not in p.split("ReadSchema:")[1].split("\n")[0]
