"""Skill reports and search index updates against plain Python versions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from jobmart.operators.tables import same_rows
from jobmart.plans import jobs
from jobmart.plans import skills as S

PAIRS = "job_id long, skill_abr string"


def bundles(pairs, least):
    held = defaultdict(set)
    for job, code in pairs:
        if code != "N/A":
            held[job].add(code)
    counts = defaultdict(int)
    for codes in held.values():
        for size in range(1, len(codes) + 1):
            for some in itertools.combinations(sorted(codes), size):
                counts[some] += 1
    total = len(held)
    return {k: (n, n / total / math.prod(counts[c,] / total for c in k))
            for k, n in counts.items() if len(k) > 1 and n >= max(2, least * total)}


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_skill_bundles_equal_counting_every_subset(spark, share):
    rng = random.Random(3)
    codes = ["IT", "it", "IT ", "SALE", "é", "N/A", "MGMT", "ENG"]
    pairs = [(job, code) for job in range(100) for code in rng.sample(codes, rng.randrange(6))]
    found = {tuple(r.skills): (r.jobs, pytest.approx(r.lift))
             for r in S.skill_bundles(spark.createDataFrame(pairs, PAIRS), share).collect()}
    want = bundles(pairs, share)
    assert {len(k) for k in want} >= {2, 3} and want == found


def test_few_jobs_have_no_bundles(spark):
    for pairs in ([], [(1, "A"), (1, "B")], [(1, "N/A"), (2, "N/A")], [(1, "A"), (2, "B")]):
        assert S.skill_bundles(spark.createDataFrame(pairs, PAIRS)).collect() == []


def test_skill_bundles_of_all_feeds(spark, data_dir):
    for name in ("sf0.001", "odd"):
        pairs = [tuple(r) for r in jobs._load_job_skills_rows(spark, f"{data_dir}/{name}").select("job_id", "skill_abr").collect()]
        found = {tuple(r.skills): (r.jobs, pytest.approx(r.lift)) for r in jobs.skill_bundles(spark, f"{data_dir}/{name}").collect()}
        assert found and bundles(pairs, 0.001) == found


def premiums(salaries, pairs, codes):
    """Least squares over one row per salary; the penalty is one more row per skill."""
    known = sorted({c for c in codes if c})
    held = defaultdict(set)
    for job, code in pairs:
        held[job].add(code)
    paid = [(job, amount) for job, period, amount in salaries if period == "YEARLY" and amount and amount > 0]
    rows = [[1.0, *[float(c in held[job]) for c in known]] for job, _ in paid]
    rows += [[0.0, *[float(c == d) for d in known]] for c in known]
    logs = [math.log(amount) for _, amount in paid] + [0.0] * len(known)
    solved = np.linalg.lstsq(np.array(rows), np.array(logs), rcond=None)[0][1:]
    return {c: (len({job for job, _ in paid if c in held[job]}), pytest.approx(math.exp(x))) for c, x in zip(known, solved)}


def test_pay_premiums_equal_least_squares(spark):
    rng = random.Random(5)
    codes = ["A", "B", "C", "all", "unused", None]
    pairs = [(job, c) for job in range(60) for c in ["all", *rng.sample(["A", "B", "C", "a", "unlisted"], rng.randrange(5))]]
    salaries = [(rng.randrange(60), rng.choice(["YEARLY", "YEARLY", "yearly"]), rng.choice([None, 0.0, -5.0, 50000.0, 64000.0, 90000.0]))
                for _ in range(300)]
    table = spark.createDataFrame(salaries, "job_id long, pay_period string, med_salary float")
    listed = spark.createDataFrame([(c,) for c in codes * 2], "skill_abr string")
    job_skills = spark.createDataFrame(pairs, PAIRS)
    found = {r.skill_abr: (r.jobs, r.pay_factor) for r in S.skill_pay_premium(table, job_skills, listed).collect()}
    assert found == premiums(salaries, pairs, codes) and found["unused"] == (0, 1.0)
    unpaid = S.skill_pay_premium(table.limit(0), job_skills, listed).collect()
    assert {(r.jobs, r.pay_factor) for r in unpaid} == {(0, 1.0)}
    assert S.skill_pay_premium(table, job_skills, listed.limit(0)).collect() == []
    with pytest.raises(ValueError, match="more than 2 codes"):
        S.skill_pay_premium(table, job_skills, listed, max_skills=2)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pay_premiums_of_all_feeds(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    salaries = jobs._load_job_salaries_rows(spark, folder).select("job_id", "pay_period", "med_salary").collect()
    pairs = jobs._load_job_skills_rows(spark, folder).select("job_id", "skill_abr").collect()
    codes = [r[0] for r in jobs.feed(spark, folder, "skill_list").select("skills.skill_abr").collect()]
    found = {r.skill_abr: (r.jobs, r.pay_factor) for r in jobs.skill_pay_premium(spark, folder).collect()}
    assert len(found) > 30 and found == premiums(salaries, pairs, codes)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_an_index_kept_by_updates_equals_the_profiles(spark, data_dir, name, monkeypatch):
    """Every day's updates are exactly the profiles that differ from the day before."""
    folder = f"{data_dir}/{name}"
    updates = defaultdict(list)
    for r in jobs.search_index_updates(spark, folder).collect():
        updates[r.run_date].append(r)
    whole = jobs.feed
    index = {}
    for day in (dt.date(2024, 3, 1) + dt.timedelta(n) for n in range(14)):
        for r in updates.pop(day, []):
            change, row = r.change, tuple(r)[2:]
            key = row[:2]
            assert change == ("changed" if key in index else "new") and index.get(key) != row
            index[key] = row
        if day.day not in (1, 2, 7, 14):
            continue

        def until(spark, folder, table):
            df = whole(spark, folder, table)
            return df.filter(df.delivered_on <= day) if "delivered_on" in df.columns else df

        monkeypatch.setattr(jobs, "feed", until)
        profiles = [tuple(r) for r in jobs.job_profile(spark, folder).collect()]
        monkeypatch.setattr(jobs, "feed", whole)
        assert len(profiles) == len(index) and {p[:2]: p for p in profiles} == index
    assert index and not updates


def test_updates_add_up_to_the_last_profiles(spark, data_dir):
    found = jobs.search_index_updates(spark, f"{data_dir}/sf0.01")
    found.createOrReplaceTempView("updates")
    latest = spark.sql("select * except (run_date, change, place) from (select *, row_number() over ("
                       "partition by job_id, work_type order by run_date desc) as place from updates) where place = 1")
    assert same_rows(latest, jobs.job_profile(spark, f"{data_dir}/sf0.01")).isEmpty()
