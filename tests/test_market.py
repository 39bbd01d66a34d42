"""Reconciliation, company history and labour-market reports against plain Python versions."""

import datetime as dt
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators import merge
from jobmart.operators.tables import same_rows
from jobmart.plans import business as B
from jobmart.plans import jobs
from jobmart.plans import layers as LY
from jobmart.plans import market as M
from jobmart.plans import reports as R

DAY = dt.timedelta(days=1)
START = dt.date(2024, 3, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def in_any_order(rows):
    return sorted(map(tuple, rows), key=str)


def ms(day, extra=0):
    return str(float((day - dt.date(1970, 1, 1)).days * M.DAY_MS + extra))


def test_every_delivered_row_is_accounted_for(spark, folder):
    found = jobs.delivery_reconciliation(spark, folder).collect()
    feeds = jobs.feeds(spark, folder)
    delivered = {(name, r[0]): r[1] for name, df in feeds.items()
                 for r in df.groupBy("delivered_on").count().collect()}
    assert {(r.feed, r.delivered_on): r.delivered for r in found} == delivered
    assert all(r.delivered == r.rejected + r.repeated + r.inserted + r.updated + r.unchanged for r in found)
    inserted = Counter()
    for r in found:
        inserted[r.feed] += r.inserted
    for table, feed in schemas.TABLE_FEED.items():
        assert inserted[feed] == getattr(jobs, f"_load_{table}_rows")(spark, folder).count(), table


@pytest.mark.parametrize("overwrite", ["always", "never", "changed"])
def test_merge_outcomes_equal_a_daily_merge(spark, overwrite):
    rng = random.Random(overwrite)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "a", "b"]), START + rng.randrange(6) * DAY)
            for _ in range(120)]
    stored, want = {9: "z", 1: None}, {}
    for day in sorted({r[2] for r in rows}):
        kept = {}
        today = [r for r in rows if r[2] == day]
        for key, value, _ in today:
            kept[key] = max(kept.get(key), value, key=lambda v: v or "")
        counts = Counter("inserted" if k not in stored else "updated" if overwrite == "always" or (
            overwrite == "changed" and stored[k] != v) else "unchanged" for k, v in kept.items())
        stored |= {k: v for k, v in kept.items() if k not in stored or overwrite != "never"}
        want[day] = (day, len(today), len(today) - len(kept), counts["inserted"], counts["updated"], counts["unchanged"])
    source = spark.createDataFrame(rows, "id int, value string, delivered_on date")
    target = spark.createDataFrame([(9, "z", START - DAY), (1, None, START - DAY)], "id int, value string, ingest_date date")
    found = merge.merge_outcomes(source, ["id"], ["value"], overwrite=overwrite, target=target)
    assert in_any_order(found.collect()) == in_any_order(want.values())


def test_open_versions_are_the_companies_table(spark, folder):
    feed = jobs.feed(spark, folder, "company_feed")
    history = B.company_history(feed)
    current = history.filter("valid_to is null").drop("valid_to").withColumnRenamed("valid_from", "ingest_date")
    assert same_rows(current, B.load_companies(feed)).isEmpty()
    early = B.company_history(feed.filter("delivered_on <= '2024-03-06'"))
    assert same_rows(B.company_history(feed.filter("delivered_on > '2024-03-06'"), early), history).isEmpty()


def test_a_return_to_old_values_is_a_new_version(spark):
    rows = [(1, v, START + i * DAY) for i, v in enumerate(["a", "a", None, "a", "a"])] + [(2, None, START)]
    found = merge.replay_versions(spark.createDataFrame(rows, "id int, v string, delivered_on date"), ["id"], ["v"])
    assert in_any_order(found.collect()) == in_any_order([
        (1, "a", START, START + 2 * DAY), (1, None, START + 2 * DAY, START + 3 * DAY),
        (1, "a", START + 3 * DAY, None), (2, None, START, None)])


def test_repost_chains_equal_a_walk(spark):
    rng = random.Random(4)
    rows = [(job, rng.choice([0, 1, 2, None]), rng.choice(["clerk", "Clerk", None]), rng.choice(["Rome", "Oslo"]),
             rng.choice([ms(START + rng.randrange(400) * DAY), ms(START + 30 * rng.randrange(12) * DAY), "soon", None]))
            for job in range(300) for _ in range(rng.randrange(1, 3))]
    first = defaultdict(dict)
    for job, company, title, place, listed in rows:
        if company and title and listed not in (None, "soon"):
            times = first[company, title, place]
            times[job] = min(times.get(job, float("inf")), float(listed))
    want = []
    for opening, times in first.items():
        chain = []
        for listed, job in [*sorted((t, j) for j, t in times.items()), (float("inf"), None)]:
            if chain and listed - chain[-1][0] > 30 * M.DAY_MS:
                if len(chain) > 1:
                    want.append((*opening, chain[0][1], len(chain), chain[0][0], chain[-1][0]))
                chain = []
            chain.append((listed, job))
    found = M.repost_chains(spark.createDataFrame(
        rows, "job_id long, company_id long, title string, locations string, original_listed_time string"))
    found = found.withColumns({c: F.unix_millis(c).cast("double") for c in ("first_listed", "last_listed")})
    assert want and in_any_order(found.collect()) == in_any_order(want)


def test_open_jobs_equal_a_count_per_day(spark):
    rng = random.Random(6)

    def time(most):
        return rng.choice([None, "x", *[ms(START + rng.randrange(-9, most) * DAY, rng.randrange(M.DAY_MS))] * 6])

    postings = [(job, time(12), time(20), time(25)) for job in range(150) for _ in range(rng.randrange(1, 4))]
    industries = [(job, i, None if i == 3 else f"i{i}") for job in range(150) for i in rng.sample(range(1, 5), rng.randrange(3))]
    days = [START + i * DAY for i in (0, 1, 2, 5, 9, 11)]
    sectors = defaultdict(list)
    for job, *sector in industries:
        sectors[job].append(tuple(sector))

    def date(*texts):
        text = next((t for t in texts if t not in (None, "x")), None)
        return dt.date(1970, 1, 1) + int(float(text) // M.DAY_MS) * DAY if text else None

    open_, listed = defaultdict(set), defaultdict(set)
    for job, began, closed, expired in postings:
        for day in days:
            if date(began) and date(began) <= day <= (date(closed, expired) or day):
                for sector in sectors[job] or [(None, None)]:
                    open_[day, *sector].add(job)
                    if date(began) == day:
                        listed[day, *sector].add(job)
    want = [(*k, len(v), len(listed[k])) for k, v in open_.items()]
    found = M.open_jobs_by_day(
        spark.createDataFrame(postings, "job_id long, original_listed_time string, closed_time string, expiry string"),
        spark.createDataFrame(industries, "job_id long, industry_id long, industry_name string"),
        spark.createDataFrame([(d,) for d in days], "day date"))
    assert in_any_order(found.collect()) == in_any_order(want)


def test_salary_medians_equal_sorted_lists(spark):
    rng = random.Random(7)
    rows = [(s, s % 60, rng.choice(["90000.0", "x", None]), rng.choice([None, *map(str, range(50000, 50030))]),
             rng.choice(["40000", None]), rng.choice(["YEARLY", "YEARLY", "HOURLY"]), "USD", None,
             START + rng.randrange(20) * DAY) for s in range(120) for _ in range(3)]
    feed = spark.createDataFrame(rows, "salary_id long, job_id long, max_salary string, med_salary string, min_salary string, "
                                       "pay_period string, currency string, compensation_type string, delivered_on date")
    pairs = [(job, i) for job in range(60) for i in (1, job % 3 + 2, 99)] * 2
    names = [(1, "one"), (2, None), (3, "three"), (4, "four")]
    latest = {}
    for r in B.clean_salaries(feed).collect():
        key = r.delivered_on - r.delivered_on.weekday() * DAY, r.salary_id
        order = r.delivered_on, *[(v is not None, v or 0) for v in (r.max_salary, r.med_salary, r.min_salary)], r.pay_period
        latest[key] = max(latest.get(key, (order, r)), (order, r), key=lambda x: x[0])
    groups = defaultdict(list)
    for (week, _), (_, r) in latest.items():
        for job, industry in set(pairs):
            if job == r.job_id and industry != 99 and r.pay_period == "YEARLY" and r.med_salary is not None:
                groups[week, industry].append(r.med_salary)
    want = [(*k, dict(names)[k[1]] or "N/A", len(v), statistics.median(v)) for k, v in groups.items()]
    found = M.industry_salary_trend(feed, spark.createDataFrame(pairs, "job_id long, industry_id long"),
                                    spark.createDataFrame(names, "industry_id long, industry_name string"))
    assert {len(v) % 2 for v in groups.values()} == {0, 1}
    assert in_any_order(found.collect()) == in_any_order(want)


def test_one_profile_per_stored_posting(spark, folder):
    found = jobs.job_profile(spark, folder).collect()
    postings = jobs._load_job_postings_rows(spark, folder).collect()
    assert Counter((r.job_id, r.work_type, r.title) for r in found) == Counter((r.job_id, r.work_type, r.title) for r in postings)
    lists = {"industries": ("_dim_job_industries", "industry_name"), "skills": ("_load_job_skills_rows", "skill_abr"),
             "benefits": ("_load_job_benefits_rows", "type")}
    for name, (source, column) in lists.items():
        held = defaultdict(set)
        for r in getattr(jobs, source)(spark, folder).collect():
            held[r.job_id].add(r[column])
        assert all(r[name] == sorted(held[r.job_id] - {None}) for r in found), name
    pay = {}
    for r in jobs._load_job_salaries_rows(spark, folder).collect():
        pay[r.job_id] = max(pay.get(r.job_id, r), r, key=lambda s: (s.ingest_date, s.salary_id))
    for r in found:
        own = pay.get(r.job_id)
        assert r.med_salary == (own and own.med_salary) and r.pay_period == (own and own.pay_period)


def test_vacancy_durations_equal_a_plain_estimate(spark):
    rng = random.Random(9)
    cutoff = START + 20 * DAY
    time = lambda most: rng.choice([None, "x", *[ms(START + rng.randrange(most) * DAY)] * 4])
    rows = [(job, rng.choice(["a", "b", None]), START + rng.randrange(3) * DAY, rng.choice(["x", "y"]), time(15), time(30), time(30))
            for job in range(200) for _ in range(2)]
    date = lambda text: None if text in (None, "x") else dt.date(1970, 1, 1) + int(float(text) // M.DAY_MS) * DAY
    best = {}
    for job, kind, day, level, *times in rows:
        listed, closed, expiry = map(date, times)
        if listed:
            order = (day, kind or "", level, listed, closed or dt.date.min, expiry or dt.date.min)
            best[job] = max(best.get(job, (order,)), (order, level, listed, closed, expiry))
    spans = defaultdict(list)
    for _, level, listed, closed, expiry in best.values():
        ended = closed is not None and closed <= cutoff
        days = ((closed if ended else min(expiry or cutoff, cutoff)) - listed).days
        if days >= 0:
            spans[level].append((days, ended))
    want = []
    for level, found in spans.items():
        share = 1.0
        for days in sorted({d for d, ended in found if ended}):
            at_risk, closed = sum(d >= days for d, _ in found), sum(d == days and e for d, e in found)
            share *= 1 - closed / at_risk
            want.append((level, days, at_risk, closed, pytest.approx(share)))
    found = M.vacancy_duration(spark.createDataFrame(
        rows, "job_id long, work_type string, ingest_date date, experience_level string, original_listed_time string, "
              "closed_time string, expiry string"), cutoff)
    assert sorted(map(tuple, found.collect())) == sorted(want, key=lambda r: r[:2])


def test_retired_jobs_move_once_and_whole(spark, folder):
    wh = jobs.new_warehouse(spark)
    layer, _ = jobs._layers(spark, folder, wh)
    tables = ["job_postings", "job_benefits", "job_industries", "job_skills", "job_salaries"]
    layer.run("2024-03-14", tables=tables)
    before = {t: wh.read("bv", t) for t in tables}
    as_of = dt.date(2024, 4, 20)
    first = in_any_order(LY.retire_jobs(wh, as_of).collect())
    gone = {r.job_id for r in M.retired_jobs(before["job_postings"], as_of).collect()}
    assert gone and {r[0] for r in first} == set(tables)
    for table, kept, archived in first:
        now, archive = wh.read("bv", table), wh.read("bv", f"{table}_archive")
        assert same_rows(now.unionByName(archive), before[table]).isEmpty()
        assert (kept, archived) == (now.count(), archive.count())
        assert {r.job_id for r in archive.collect()} <= gone and not gone & {r.job_id for r in now.collect()}
    assert in_any_order(LY.retire_jobs(wh, as_of).collect()) == first


def test_feed_profile_equals_counting(spark, folder):
    feeds = {n: df for n, df in jobs.feeds(spark, folder).items() if n in ("salary_feed", "company_industry_feed", "posting_feed")}
    want = []
    for feed, df in feeds.items():
        cells = defaultdict(Counter)
        for row in df.collect():
            for column, value in row.asDict().items():
                if column != "delivered_on":
                    cells[row.delivered_on, column][None if value is None else str(value)] += 1
        for (day, column), counts in cells.items():
            known = {v: n for v, n in counts.items() if v is not None}
            numbers = sum(n for v, n in known.items() if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", v, re.ASCII))
            top = min(known.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
            want.append((feed, day, column, counts.total(), counts[None], numbers, len(known), *top))
    assert in_any_order(R.feed_profile(feeds).collect()) == in_any_order(want)
