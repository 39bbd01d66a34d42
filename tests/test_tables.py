"""Warehouse tables: whole writes, added rows, views, clearing, widening, layer jobs."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators.tables import Warehouse, same_rows
from jobmart.plans import jobs
from jobmart.plans import layers as LY
from jobmart.plans import lookups as LK
from jobmart.sources import files


@pytest.fixture()
def wh(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    return Warehouse(spark, root, suffix="_" + root.rsplit("-", 1)[-1].replace(".", "_"))


def skills(spark, rows):
    return spark.createDataFrame(rows, schemas.BV_JOB_SKILLS)


def test_publish_switches_versions_and_view_follows(spark, wh):
    d = dt.date(2024, 3, 1)
    wh.publish("bv", "job_skills", skills(spark, [(1, "IT", d)]))
    wh.create_view("uv", "Skills", "bv", "job_skills")
    assert wh.table("uv", "Skills").count() == 1
    wh.publish("bv", "job_skills", skills(spark, [(1, "IT", d), (2, "HR", d)]))
    assert wh.table("uv", "Skills").count() == 2
    again = Warehouse(spark, wh.root, suffix="_other")
    assert again.read("bv", "job_skills").count() == 2


def test_unfinished_writes_are_never_read(spark, wh):
    d = dt.date(2024, 3, 1)
    assert wh.read("bv", "job_skills") is None and not wh.has_write("bv", "job_skills", "batch-1")
    wh.publish("bv", "job_skills", skills(spark, [(1, "IT", d)]), d)
    whole = wh.stored("bv", "job_skills")
    # Executors that were lost leave part files, but not the file that Spark writes last.
    unfinished = skills(spark, [(9, "lost", d)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{whole.location}/{wh._folder('batch-1', d)}")
    unfinished.parquet(f"{wh.root}/bv/job_skills/{wh._folder()}/{wh._folder('batch-1', d)}")
    again = Warehouse(spark, wh.root, suffix="_unfinished")
    assert again.stored("bv", "job_skills") == whole and not again.has_write("bv", "job_skills", "batch-1")
    again.append("bv", "job_skills", skills(spark, [(2, "HR", d)]), "2024-03-02", name="batch-1")
    assert again.has_write("bv", "job_skills", "batch-1")
    assert again.stored("bv", "job_skills").last_delivery == dt.date(2024, 3, 2)
    assert {r.job_id for r in wh.read("bv", "job_skills").collect()} == {1, 2}


def test_clear_keeps_schema_and_registration(spark, wh):
    wh.publish("bv", "job_skills", skills(spark, [(1, "IT", dt.date(2024, 3, 1))]))
    wh.clear("bv", "job_skills", schemas.BV_JOB_SKILLS)
    t = wh.table("bv", "job_skills")
    assert t.count() == 0 and t.schema == schemas.BV_JOB_SKILLS


def test_widen_keeps_values(spark, wh):
    row = (1, 2147483647, -5, "1", None, None, dt.date(2024, 3, 1))
    wh.publish("bv", "employee_counts", spark.createDataFrame([row], schemas.BV_EMPLOYEE_COUNTS))
    wh.widen("bv", "employee_counts", {"employee_count": "bigint", "follower_count": "bigint"})
    t = wh.table("bv", "employee_counts")
    assert dict(t.dtypes)["employee_count"] == "bigint"
    assert tuple(t.first()) == row


def test_create_layer_tables_is_rerunnable(spark, wh):
    tables = {t: ("bv", s) for t, (s, _) in schemas.BUSINESS_TABLES.items()}
    wh.publish("bv", "job_skills", skills(spark, [(1, "IT", dt.date(2024, 3, 1))]))
    first = wh.create_layer_tables(tables).count()
    assert wh.create_layer_tables(tables).count() == first == 9
    assert wh.table("bv", "job_skills").count() == 1


def test_resume_after_stop_equals_uninterrupted_load(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    straight = {r[0]: r[1] for r in jobs.refresh_business_layer(spark, folder).collect()}
    resumed = {r[0]: r[1] for r in jobs.resume_after_stop(spark, folder).collect()}
    assert resumed == straight and len(straight) == 9


def test_tables_of_a_stopped_and_restarted_load_hold_the_same_rows(spark, data_dir, wh):
    folder = f"{data_dir}/sf0.001"
    ind = LK.industry_lookup(files.read_table(spark, folder, "industry_list"), "2024-03-14")
    bl = LY.BusinessLayer(wh, jobs.feeds(spark, folder), ind)
    bl.run("2024-03-06")
    with pytest.raises(LY.StopRequested):
        bl.run("2024-03-07", stop_after_writes=4)
    restarted = Warehouse(spark, wh.root, suffix=wh.databases["bv"][2:] + "_again")
    LY.BusinessLayer(restarted, bl.feeds, ind).run("2024-03-14")
    other = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), suffix="_unbroken")
    LY.BusinessLayer(other, bl.feeds, ind).run("2024-03-14")
    for table in LY.BUSINESS_ORDER:
        assert same_rows(restarted.read("bv", table), other.read("bv", table)).count() == 0, table


def test_backfill_and_replay_change_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert all(r[1] == 0 for r in jobs.backfill_late_delivery(spark, folder).collect())
    assert all(r[1] == 0 for r in jobs.replay_delivery_idempotent(spark, folder).collect())


@pytest.mark.parametrize("loads", [["2024-03-14"], ["2024-03-03", "2024-03-09", "2024-03-14"]])
def test_late_and_repeated_days_end_as_an_in_order_load(spark, data_dir, wh, loads):
    folder = f"{data_dir}/sf0.001"
    ind = LK.industry_lookup(files.read_table(spark, folder, "industry_list"), "2024-03-14")
    complete, late = jobs.feeds(spark, folder), dt.date(2024, 3, 5)
    bl = LY.BusinessLayer(wh, {n: df.filter(F.col("delivered_on") != F.lit(late))
                               for n, df in complete.items()}, ind)
    for day in loads:
        bl.run(day)
    bl.feeds = complete
    bl.backfill("2024-03-05", "2024-03-05")
    other = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), suffix="_in_order")
    LY.BusinessLayer(other, complete, ind).run("2024-03-14")
    for table in LY.BUSINESS_ORDER:
        assert same_rows(wh.read("bv", table), other.read("bv", table)).count() == 0, table
    bl.run("2024-03-05", reapply=True)
    for table in LY.BUSINESS_ORDER:
        assert same_rows(wh.read("bv", table), other.read("bv", table)).count() == 0, table


def test_a_new_session_appends_to_a_widened_table(spark, wh):
    row = (1, 2147483647, -5, "1", None, None, dt.date(2024, 3, 1))
    wh.publish("bv", "employee_counts", spark.createDataFrame([row], schemas.BV_EMPLOYEE_COUNTS))
    wh.widen("bv", "employee_counts", {"employee_count": "bigint"})
    later = Warehouse(spark, wh.root, suffix="_later")  # its catalog knows no table yet
    more = spark.createDataFrame([(2, *row[1:])], schemas.BV_EMPLOYEE_COUNTS)
    later.append("bv", "employee_counts", more)
    t = later.table("bv", "employee_counts")
    assert dict(t.dtypes)["employee_count"] == "bigint"
    assert sorted(map(tuple, t.collect())) == [row, (2, *row[1:])]


def test_partitioned_archive_prunes_by_day(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    day = "2024-03-05"
    out = jobs.partitioned_posting_archive(spark, folder, day=day)
    want = files.read_table(spark, folder, "posting_feed").filter(
        F.col("delivered_on") == F.lit(day).cast("date")).count()
    assert out.count() == want
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*delivered_on", plan), plan


def test_usage_refresh_in_two_steps_equals_one_build(spark, data_dir, wh):
    folder = f"{data_dir}/odd"
    ind = LK.industry_lookup(files.read_table(spark, folder, "industry_list"), "2024-03-14")
    sk = LK.skill_lookup(files.read_table(spark, folder, "skill_list"), "2024-03-14")
    bl = LY.BusinessLayer(wh, jobs.feeds(spark, folder), ind)
    ul = LY.UsageLayer(wh, ind, sk)
    bl.run("2024-03-07")
    ul.run()
    bl.run("2024-03-14")
    ul.run()
    renamed = ind.withColumn("industry_name", F.when(F.col("industry_id") == 1, F.lit("Renamed"))
                             .otherwise(F.col("industry_name")))
    LY.UsageLayer(wh, renamed, sk).run()
    stepwise = LY.snapshot(wh)

    other = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), suffix="_once")
    LY.BusinessLayer(other, jobs.feeds(spark, folder), ind).run("2024-03-14")
    LY.UsageLayer(other, renamed, sk).run()
    once = LY.snapshot(other)
    # A changed speciality or benefit list keeps its stored date, and stored fact
    # rows keep the maxima of their own load, so those are compared without them.
    without = {"DimCompanySpecialities": ["ingest_date"], "DimJobBenefits": ["ingest_date"],
               "FactCompanyEmployeeGrowth": ["total_employees_as_of_now",
                                             "total_followers_as_of_now"]}
    for table in LY.USAGE_ORDER:
        cols = [c for c in once[table].columns if c not in without.get(table, [])]
        assert same_rows(stepwise[table], once[table], cols).count() == 0, table


def test_insert_only_tables_append_then_compact(spark, data_dir, wh):
    folder = f"{data_dir}/sf0.001"
    ind = LK.industry_lookup(files.read_table(spark, folder, "industry_list"), "2024-03-14")
    bl = LY.BusinessLayer(wh, jobs.feeds(spark, folder), ind, max_folders=3)
    states = []
    for day in ("2024-03-02", "2024-03-04", "2024-03-06", "2024-03-14"):
        bl.run(day, tables=["job_skills"])
        states.append(wh.stored("bv", "job_skills"))
        assert states[-1].last_delivery == dt.date.fromisoformat(day)
    assert [len(s.paths) for s in states] == [1, 2, 3, 1]
    assert states[0].location == states[2].location != states[3].location
    want = jobs._load_job_skills_rows(spark, folder)
    assert same_rows(wh.read("bv", "job_skills"), want).count() == 0


def test_refresh_returns_nothing_when_the_gate_fails(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    # No zone receives exactly nine files on a day outside the deliveries.
    out = jobs.refresh_business_layer(spark, folder, run_date="2024-01-01")
    assert out.count() == 0


def test_command_line_lists_runnable_jobs(capsys):
    from jobmart.__main__ import job_names, main
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names() and "load_companies" in listed
    assert "lookup_rename_propagation" not in listed  # needs a renamed lookup argument
