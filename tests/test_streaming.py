"""Streaming loads over a landing folder built by the test, with a restart in between."""

import datetime as dt
import os
import tempfile

import pytest

from jobmart import schemas
from jobmart.operators.tables import Warehouse
from jobmart.plans import business as B
from jobmart.sources import files
from jobmart.streaming import jobs as streams

HEADCOUNT = "company_id string, employee_count string, follower_count string, time_recorded string"


def land(spark, landing, day, rows):
    df = spark.createDataFrame(rows, HEADCOUNT).coalesce(1)
    files.write_csv(df, f"{landing}/z/{day}/employee_counts.csv")


def test_headcount_stream_restarts_without_loss_or_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse(spark, f"{root}/wh", suffix="_s1")
    days = {
        "2024-03-01": [("1", "10", "5", "1700000000"), ("1", "11", "5", "1700000000"),
                       ("2", "N/A", None, None)],
        "2024-03-02": [("1", "12", "6", "1700000000"), ("1", "7.0", "6", "1.7E+09"),
                       ("3", " 4 ", "1,200", "1700000100")],
        "2024-03-03": [("2", "3", "3", None), ("3", "5", "5", "1700000200")],
    }
    land(spark, landing, "2024-03-01", days["2024-03-01"])
    land(spark, landing, "2024-03-02", days["2024-03-02"])
    streams.stream_employee_counts(spark, wh, landing, checkpoint)
    land(spark, landing, "2024-03-03", days["2024-03-03"])
    streams.stream_employee_counts(spark, wh, landing, checkpoint)
    out = streams.stream_employee_counts(spark, wh, landing, checkpoint)  # nothing new

    batch = spark.createDataFrame(
        [r + (dt.date.fromisoformat(d),) for d, rs in days.items() for r in rs],
        HEADCOUNT + ", delivered_on date")
    want = B.load_employee_counts(batch)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert out.count() == 5  # (2, NULL time) is re-sent on the 3rd: the same key


def test_headcount_stream_with_a_new_checkpoint_keeps_new_files(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    wh = Warehouse(spark, f"{root}/wh", suffix="_s2")
    land(spark, f"{root}/landing", "2024-03-01", [("1", "10", "5", "1700000000")])
    streams.stream_employee_counts(spark, wh, f"{root}/landing", f"{root}/first")
    land(spark, f"{root}/landing", "2024-03-02", [("2", "10", "5", "1700000000")])
    out = streams.stream_employee_counts(spark, wh, f"{root}/landing", f"{root}/second")
    assert sorted(r.company_id for r in out.collect()) == [1, 2]


def test_a_cut_off_row_stops_the_stream(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{root}/landing/z/2024-03-01")
    with open(f"{root}/landing/z/2024-03-01/employee_counts.csv", "w") as file:
        file.write("company_id,employee_count,follower_count,time_recorded\n1,2,3,1700000000\n2\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        streams.stream_employee_counts(spark, Warehouse(spark, f"{root}/wh", suffix="_s3"),
                                       f"{root}/landing", f"{root}/checkpoint")


def test_a_delivery_split_over_files_is_merged_as_one(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = [("1", "10", "5", "1700000000"), ("1", "30", "5", "1700000000"),
            ("1", "20", "5", "1700000000")]
    path = f"{root}/landing/z/2024-03-01/employee_counts.csv"
    files.write_csv(spark.createDataFrame(rows, HEADCOUNT).repartition(3, "employee_count"), path)
    out = streams.stream_employee_counts(spark, Warehouse(spark, f"{root}/wh", suffix="_s4"),
                                         f"{root}/landing", f"{root}/checkpoint")
    assert [(r.company_id, r.employee_count) for r in out.collect()] == [(1, 30)]


def test_a_large_landed_file_is_read_by_many_tasks(spark):
    """Made-up companies whose descriptions span lines."""
    landing = tempfile.mkdtemp(prefix="stream-")
    cols = schemas.FEED_COLUMNS["company_feed"]
    rows = [(str(n), "x", f"first, {n}\nsecond", *[None] * (len(cols) - 3)) for n in range(200)]
    path = f"{landing}/z/2024-03-01/companies.csv"
    files.write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).coalesce(1), path)
    seen, usual = [], spark.conf.get("spark.sql.files.maxPartitionBytes")

    def on_batch(batch, _):
        found = streams.landed_rows(batch, "company_feed")
        seen.append((found.rdd.getNumPartitions(), sorted(r.description for r in found.collect())))

    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        streams.run_stream(streams.read_file_stream(spark, landing, "company_feed"), on_batch, f"{landing}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(seen) == 1 and seen[0][0] > 2
    assert seen[0][1] == sorted(r[2] for r in rows)
