"""Skills across the job market: sets that jobs ask for together, and what each skill pays."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.cleanse import NA
from jobmart.operators.lookup import bounded_broadcast


def skill_bundles(job_skills: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more skills that at least ``min_share`` of the jobs, and two jobs, ask for.

    ``job_skills`` is the stored table, one row per job and code.  ``lift`` compares the jobs asking
    for the whole set with those expected if its skills were independent.  Fewer than two jobs give no row.
    """
    known = job_skills.filter((F.col("skill_abr") != NA) & F.col("job_id").isNotNull())
    total = known.select("job_id").distinct().count()
    least = max(2, math.ceil(Decimal(str(min_share)) * total))
    if least > total:
        return known.sparkSession.createDataFrame([], "skills array<string>, jobs long, lift double")
    baskets = known.groupBy("job_id").agg(F.collect_set("skill_abr").alias("items"))
    # Half a job below the bound, so that rounding cannot matter.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    single = known.groupBy("skill_abr").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least) \
        .select("skill_abr", (F.col("n") / total).alias("share"))
    sets = found.filter("size(items) > 1").select(F.array_sort("items").alias("skills"), F.col("freq").alias("jobs"))
    return sets.withColumn("skill_abr", F.explode("skills")).join(bounded_broadcast(single), "skill_abr") \
        .groupBy("skills", "jobs").agg(F.product("share").alias("expected")) \
        .select("skills", "jobs", (F.col("jobs") / total / F.col("expected")).alias("lift"))


def skill_pay_premium(salaries: DataFrame, job_skills: DataFrame, skill_list: DataFrame,
                      penalty: float = 1.0, max_skills: int = 5_000) -> DataFrame:
    """How much each listed skill changes a job's yearly pay when its other skills stay the same.

    A ridge regression of the logarithm of yearly medians on the jobs' skills; ``penalty`` weighs the
    squared coefficients, the intercept excepted.  A skill without salaries has 0 jobs and factor 1.
    Infinite amounts are left out.

    Spark sums salaries per pair of skills.  Only these sums, which grow with the skill list and not with
    the data, are collected to solve for the coefficients; a list beyond ``max_skills`` is refused.
    """
    codes = skill_list.select("skill_abr").dropna().distinct()
    known = sorted(r[0] for r in codes.limit(max_skills + 1).collect())
    if len(known) > max_skills:
        raise ValueError(f"the skill list holds more than {max_skills} codes")
    amount = F.col("med_salary").cast("double")
    pay = salaries.filter((F.col("pay_period") == "YEARLY") & (amount > 0) & (amount < float("inf"))) \
        .groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln(amount)).alias("pay"))
    held = job_skills.join(F.broadcast(codes), "skill_abr", "left_semi") \
        .groupBy("job_id").agg(F.array_sort(F.collect_set("skill_abr")).alias("skills"))
    # NULL stands for the intercept, which every salary has.
    terms = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("skills", F.array().cast("array<string>")))
    sums = pay.join(held, "job_id", "left").groupBy(terms.alias("terms")).agg(
        F.sum("n").alias("n"), F.sum("pay").alias("pay"), F.count(F.lit(1)).alias("jobs")) \
        .withColumn("a", F.explode("terms")).withColumn("b", F.explode("terms")) \
        .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("pay").alias("pay"), F.sum("jobs").alias("jobs")).collect()

    place = {None: 0} | {code: i for i, code in enumerate(known, 1)}
    together = np.zeros((len(place), len(place)))
    paid, jobs = np.zeros(len(place)), [0] * len(place)
    for row in sums:
        together[place[row.a], place[row.b]] = row.n
        if row.b is None:
            paid[place[row.a]], jobs[place[row.a]] = row.pay, row.jobs
    # Taking the means out first leaves the skills' own equations.
    counts, n = together[0, 1:], max(together[0, 0], 1.0)
    squares = together[1:, 1:] - np.outer(counts, counts) / n + penalty * np.eye(len(known))
    factors = np.exp(np.linalg.solve(squares, paid[1:] - counts * paid[0] / n)) if known else []
    return salaries.sparkSession.createDataFrame(
        [(code, jobs[place[code]], float(f)) for code, f in zip(known, factors)],
        "skill_abr string, jobs long, pay_factor double")
