"""File sources on rows the test builds: quoted multi-line CSV, landing folders, nested JSON."""

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile

import pyspark
import pytest
from pyspark import cloudpickle

from jobmart import schemas
from jobmart.plans import lookups
from jobmart.sources import files

# Made-up company rows with awkward text: commas, doubled quotes, newlines,
# Unicode, padding spaces, an empty string and NULLs.
ODD = [
    ("1", 'Acme, "Big" Co', "line one\nline two, with comma", " 12", "  padded  "),
    ("2", "Ünïcødé 東京", "", None, "-"),
    ("3", None, '"quoted"\n"twice"', "1,200", " - "),
    ("3", None, '"quoted"\n"twice"', "1,200", " - "),
]
COLS = ["company_id", "name", "description", "company_size", "address"]


def test_csv_round_trip_keeps_text_exactly(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "companies.csv")
    df = spark.createDataFrame(ODD, ", ".join(f"{c} string" for c in COLS))
    files.write_csv(df, path)
    back = files.read_csv_text(spark, path, COLS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD, key=str)


@pytest.mark.parametrize("share", [40, 700, 5000])
def test_a_large_file_with_quoted_newlines_is_read_by_many_tasks(spark, share):
    """Made-up text whose records cross the tasks' shares, one of them longer than several shares."""
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "companies.csv")
    rows = [(str(n), *row[1:]) for n in range(60) for row in ODD] + [("99", "x", 'long "text"\n\n,\r\n' * 300, "", None)]
    files.write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS)).coalesce(1), path)
    whole = files.read_csv_text(spark, path, COLS)
    assert whole.rdd.getNumPartitions() == 1
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", share)
    try:
        split = files.read_csv_text(spark, path, COLS)
        assert split.rdd.getNumPartitions() > 2
        assert sorted(map(tuple, split.collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_lines_are_joined_to_records_where_this_package_is_not_installed():
    """A Python process outside the project stands for an executor; the lines are made up."""
    work = tempfile.mkdtemp(prefix="bare-")
    with open(f"{work}/join", "wb") as fh:
        fh.write(cloudpickle.dumps(files.whole_records({("f", 0): False}, parts=False)))
    script = ("import pyarrow as pa; from pyspark import cloudpickle; join = cloudpickle.load(open('join', 'rb'))\n"
              "lines = pa.RecordBatch.from_pydict({'value': ['a', '1', '\"x', 'y\"', '2'], 'file': ['f'] * 5, 'block': [0] * 5})\n"
              "print([r for b in join(iter([lines])) for r in b['record'].to_pylist()])")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYTHONPATH": os.path.dirname(os.path.dirname(pyspark.__file__))}
    done = subprocess.run([sys.executable, "-c", script], cwd=work, env=env, capture_output=True, text=True)
    assert done.stdout.strip() == str(["a", "1", '"x\ny"', "2"]), done.stderr


def test_missing_header_column_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "x.csv")
    files.write_csv(spark.createDataFrame([("1",)], "company_id string"), path)
    with pytest.raises(ValueError):
        files.read_csv_text(spark, path, ["company_id", "name"])


@pytest.mark.parametrize("second", ["name string, company_id string", "company_id string"])
def test_a_later_file_with_another_header_fails(spark, second):
    folder = tempfile.mkdtemp(prefix="csv-")
    files.write_csv(spark.createDataFrame([("1", "a")], "company_id string, name string"), f"{folder}/1")
    files.write_csv(spark.createDataFrame([("b", "2")[:second.count(",") + 1]], second), f"{folder}/2")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_csv_text(spark, [f"{folder}/1", f"{folder}/2"], ["company_id", "name"]).collect()


def test_nested_skill_json_flattens_with_fills(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "skills.json")
    doc = [{"skill_id": 1, "skills": {"skill_abr": "IT", "skill_name": "Information Technology"}},
           {"skill_id": 2, "skills": {"skill_abr": "HR", "skill_name": None}},
           {"skill_id": 3, "skills": None}]
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    raw = files.read_nested_json(spark, schemas.SKILLS_JSON, path)
    got = sorted(tuple(r) for r in lookups.skill_lookup(raw, "2024-03-14").collect())
    assert got == [(1, "IT", "Information Technology", "2024-03-14"),
                   (2, "HR", "N/A", "2024-03-14"), (3, "N/A", "N/A", "2024-03-14")]


def test_file_listing_skips_hidden_files_and_reads_no_content(spark):
    root = tempfile.mkdtemp(prefix="list-")
    os.makedirs(f"{root}/z/2024-03-01")
    for name in ("a.csv", "b.csv", "_SUCCESS", ".hidden"):
        with open(f"{root}/z/2024-03-01/{name}", "w") as fh:
            fh.write("x\n")
    listing = files.list_files(spark, root)
    assert sorted(os.path.basename(r["path"]) for r in listing.collect()) == ["a.csv", "b.csv"]
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString().split(
        "ReadSchema:")[1].split("\n")[0]
