"""Spark jobs against their DuckDB reference SQL over the same delivered tables."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from jobmart.plans import jobs
from jobmart.plans.oracle import all_sql

TABLES = ["company_feed", "company_industry_feed", "company_speciality_feed", "headcount_feed",
          "benefit_feed", "job_industry_feed", "job_skill_feed", "salary_feed", "posting_feed",
          "industry_list", "skill_list", "landed_files"]

# Jobs whose reference SQL is checked here; the others need input written first
# (CSV landing files, renamed lookups, streams) and are checked elsewhere.
NEEDS_INPUT = {"lookup_rename_propagation"}
CHECKED = sorted(n for n in all_sql()
                 if hasattr(jobs, n) and not n.startswith("stream_") and n not in NEEDS_INPUT)


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    rel = duck.sql(all_sql()[name])
    want = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    assert len(df.columns) == len(rel.columns)
    assert got == want, (sorted(got - want, key=str)[:5], sorted(want - got, key=str)[:5])
