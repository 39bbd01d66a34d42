"""Command line: run one job over a folder of delivered tables and write or show its result.

    python -m jobmart list
    python -m jobmart run load_companies /data/feeds --output /data/out/companies
    python -m jobmart run top_hiring_companies /data/feeds --show 10
    python -m jobmart daily /data/warehouse /data/landing/zone1 2024-03-14 --lookups /data/lookups

The session is taken from ``spark-submit``/``pyspark`` settings; set
``spark.checkpoint.dir`` to a folder every executor can reach for the jobs that
keep a warehouse.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from jobmart.plans import daily, jobs
from jobmart.sources.files import read_table


def job_names() -> list[str]:
    def runnable(f) -> bool:
        params = list(inspect.signature(f).parameters.values())
        return ([q.name for q in params[:2]] == ["spark", "folder"]
                and all(q.default is not q.empty for q in params[2:]))
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__ and runnable(f)
                  and n not in ("feed", "feeds"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="jobmart")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here (Parquet)")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    day = sub.add_parser("daily", help="load a day's landed files into a lasting warehouse")
    day.add_argument("warehouse", help="the warehouse's folder; created by the first run")
    day.add_argument("landing", help="folder holding <yyyy-mm-dd>/<feed file>.csv")
    day.add_argument("run_date", help="yyyy-mm-dd")
    day.add_argument("--lookups", required=True,
                     help="folder holding industry_list.parquet and skill_list.parquet")
    args = p.parse_args(argv)
    if args.cmd == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}".rstrip())
        return 0
    if args.cmd == "daily":
        spark = SparkSession.builder.appName("jobmart-daily").getOrCreate()
        done = daily.run_day(spark, args.warehouse, args.landing, args.run_date,
                             read_table(spark, args.lookups, "industry_list"),
                             read_table(spark, args.lookups, "skill_list")).collect()
        for row in done:
            print(*row, sep="\t")
        return 0 if done[0]["verdict"] == "OK" else 1
    spark = SparkSession.builder.appName(f"jobmart-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
