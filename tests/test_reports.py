"""Reports and audits on hand-built rows, compared with direct brute-force answers."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from jobmart.plans import reports as R

TS = dt.datetime


def test_rank_desc_shares_ranks_and_leaves_gaps(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1), ("e", 3)],
                               "code string, jobs bigint")
    got = {r["code"]: r["rank"] for r in R.rank_desc(df, "jobs").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "e": 3, "d": 5}


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(3, 10), (1, 10), (2, 7), (4, 1)], "company_id bigint, jobs bigint")
    got = [(r["rank"], r["company_id"]) for r in
           R.top_n(df, [F.col("jobs").desc(), F.col("company_id")], 3).collect()]
    assert sorted(got) == [(1, 1), (2, 3), (3, 2)]


def test_headcount_changes_cross_day_boundaries(spark):
    rows = [  # company 1 over three days, one day skipped; company 2 starts at zero
        (1, 10, "a", TS(2024, 1, 1, 10)), (1, 12, "b", TS(2024, 1, 1, 11)),
        (1, 9, "c", TS(2024, 1, 3, 9)), (1, 9, "c2", TS(2024, 1, 3, 9)),
        (1, 15, "d", TS(2024, 1, 4, 0)),
        (2, 0, "a", TS(2024, 1, 1)), (2, 5, "b", TS(2024, 1, 2)),
        (3, None, "a", TS(2024, 1, 1)), (3, 4, "b", None),
    ]
    fact = spark.createDataFrame(rows, "company_id bigint, employee_count bigint, "
                                       "time_recorded string, date_time_recorded timestamp")
    got = {(r["company_id"], r["time_recorded"]): (r["prev_employee_count"], r["change"],
                                                   r["pct_change"])
           for r in R.headcount_changes(fact).collect()}
    by_company = defaultdict(list)
    for c, e, t, ts in rows:
        if e is not None and ts is not None:
            by_company[c].append((ts, t, e))
    want = {}
    for c, snaps in by_company.items():
        prev = None
        for ts, t, e in sorted(snaps):
            want[(c, t)] = (prev, None if prev is None else e - prev,
                            None if not prev else (e - prev) / prev)
            prev = e
    assert got == want


def test_latest_headcount_ties_go_to_greatest_time_text(spark):
    fact = spark.createDataFrame(
        [(1, "100", TS(2024, 1, 1), 5, 50), (1, "99", TS(2024, 1, 1), 6, 60),
         (1, "x", None, 7, 70), (2, "x", None, 1, 1)],
        "company_id bigint, time_recorded string, date_time_recorded timestamp, "
        "employee_count bigint, follower_count bigint")
    assert [tuple(r) for r in R.latest_headcount(fact).collect()] == [
        (1, "99", TS(2024, 1, 1), 6, 60)]


def test_feed_audits_treat_nulls_as_equal(spark):
    d = dt.date(2024, 3, 1)
    feed = spark.createDataFrame([(1, None, d), (1, None, d), (1, "a", d), (None, "b", d),
                                  (None, "b", d)], "company_id bigint, industry string, delivered_on date")
    vol = R.feed_volume_by_day({"company_industry_feed": feed}).collect()
    assert [tuple(r) for r in vol] == [("company_industry_feed", d, 5, 3)]
    dup = R.feed_duplicate_keys({"company_feed": feed}, {"company_feed": ["company_id"]})
    assert {(r["key_text"], r["n"], r["distinct_rows"]) for r in dup.collect()} == {
        ("1", 3, 2), ("", 2, 1)}


def test_arrival_gate_counts_exactly_nine_fresh_files(spark):
    def listing(zone, day, n, hour=1):
        return [(f"/landing/{zone}/{day}/f{i}.csv", TS(2024, 3, int(day[-2:]), hour), 10)
                for i in range(n)]
    rows = (listing("a", "2024-03-01", 8) + listing("b", "2024-03-01", 9)
            + listing("c", "2024-03-01", 10) + listing("d", "2024-03-01", 9)
            + [("/landing/d/2024-02-29/old.csv", TS(2024, 2, 29), 10),
               ("/landing/e/_SUCCESS", TS(2024, 3, 1), 0),
               ("/landing/b/2024-03-01/.hidden", TS(2024, 3, 1), 3)])
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")
    got = {(r["zone"], str(r["run_date"])): (r["fresh_files"], r["verdict"])
           for r in R.arrival_gate(df, "2024-03-01", "2024-03-02").collect()}
    assert got[("a", "2024-03-01")] == (8, "Terminate")
    assert got[("b", "2024-03-01")] == (9, "OK")
    assert got[("c", "2024-03-01")] == (10, "Terminate")
    assert got[("d", "2024-03-01")] == (9, "OK")
    assert got[("e", "2024-03-01")] == (0, "Terminate")
    assert got[("b", "2024-03-02")] == (0, "Terminate")
    assert len(got) == 10


def test_benefit_prevalence_share_over_all_jobs(spark):
    d = dt.date(2024, 3, 1)
    jb = spark.createDataFrame([(1, "1", "Dental", d), (2, "0", "Dental", d), (2, "1", "Vision", d),
                                (3, "1.0", "N/A", d)], "job_id bigint, inferred string, type string, "
                                                       "ingest_date date")
    got = {r["type"]: (r["jobs"], round(r["share"], 4), r["inferred_jobs"])
           for r in R.benefit_prevalence(jb).collect()}
    assert got == {"Dental": (2, 0.6667, 1), "Vision": (1, 0.3333, 1), "N/A": (1, 0.3333, 0)}
