"""Cleansing functions on hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from jobmart.functions import cleanse as C
from jobmart.plans import business as B


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_number_text_truncates_toward_zero(spark):
    vals = ["7", "7.0", "7.9", "-7.9", "N/A", "1E2", " 12", "1,200", "", None, "x", ".5", "3000000000"]
    got = [r[0] for r in one_col(spark, vals).select(C.truncated("v", "int")).collect()]
    assert got == [7, 7, 7, -7, None, 100, 12, None, None, None, None, 0, None]


def test_size_bands(spark):
    got = [r[0] for r in one_col(spark, [0, 2, 3, 5, 6, 10, -1, None], "int")
           .select(C.size_band("v")).collect()]
    assert got == ["small", "small", "medium", "medium", "large", "large", "N/A", "N/A"]


def test_company_sentinels_are_exact(spark):
    rows = [(1, None, None, None, None, None, "-", None, a, None, dt.date(2024, 3, 1))
            for a in ["0", "-", ".", None, "00", " - "]]
    feed = spark.createDataFrame(rows, "company_id bigint, name string, description string, "
                                       "company_size string, state string, country string, "
                                       "city string, zip_code string, address string, url string, "
                                       "delivered_on date")
    got = [(r["address"], r["city"]) for r in B.clean_companies(feed).collect()]
    assert got == [("N/A", "-"), ("N/A", "-"), ("N/A", "-"), ("N/A", "-"), ("00", "-"),
                   (" - ", "-")]


def test_salary_midpoint_only_when_median_missing_and_bounds_present(spark):
    rows = [(1, 1, "21", None, "10"), (2, 1, "21", "12", "10"), (3, 1, "21", None, None),
            (4, 1, "21", "x", "10"), (5, 1, "21", "N/A", "y")]
    feed = spark.createDataFrame(
        [r + ("YEARLY", "USD", "BASE", dt.date(2024, 3, 1)) for r in rows],
        "salary_id bigint, job_id bigint, max_salary string, med_salary string, "
        "min_salary string, pay_period string, currency string, compensation_type string, "
        "delivered_on date")
    got = {r["salary_id"]: r["med_salary"] for r in B.clean_salaries(feed).collect()}
    assert got == {1: 15.5, 2: 12.0, 3: None, 4: None, 5: None}


def test_epoch_seconds_to_utc_timestamp_and_date(spark):
    feed = spark.createDataFrame(
        [(1, "5", "6", t, dt.date(2024, 3, 1)) for t in ["1700000000", "1.709300E+09", None, "x"]],
        "company_id bigint, employee_count string, follower_count string, time_recorded string, "
        "delivered_on date")
    got = [(r["time_recorded"], r["date_time_recorded"], r["date_recorded"])
           for r in B.clean_employee_counts(feed).collect()]
    assert got[0] == ("1700000000", dt.datetime(2023, 11, 14, 22, 13, 20), dt.date(2023, 11, 14))
    assert got[1][1] == dt.datetime(2024, 3, 1, 13, 33, 20)
    assert got[2] == ("N/A", None, None)
    assert got[3] == ("x", None, None)


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = one_col(spark, [1700000000], "bigint").select(C.utc_date_of_seconds("v"))
        assert df.first()[0] == dt.date(2023, 11, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fits_int_is_false_on_overflow(spark):
    got = [r[0] for r in one_col(spark, [3700000000, 5, -2147483648, 2147483648], "bigint")
           .select(C.fits_int("v")).collect()]
    assert got == [False, True, True, False]


def test_epoch_millis_month(spark):
    got = [r[0] for r in one_col(spark, ["1709336200000.0", "1706745599999", "x", None])
           .select(C.utc_month_of_epoch_millis("v")).collect()]
    assert got == ["2024-03", "2024-01", None, None]


def test_conform_fails_on_missing_column(spark):
    import pytest
    from jobmart import schemas
    with pytest.raises(ValueError):
        C.conform(one_col(spark, ["a"]), schemas.BV_JOB_SKILLS)
    assert C.conform(spark.createDataFrame([(1, "a", dt.date(2024, 3, 1))],
                                           "job_id int, skill_abr string, ingest_date date")
                     .withColumn("extra", F.lit(1)), schemas.BV_JOB_SKILLS).columns == [
        "job_id", "skill_abr", "ingest_date"]
