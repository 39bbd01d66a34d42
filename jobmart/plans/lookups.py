"""Reference lookups: the industry list and the nested skill list.

Both are cleaned (NULL text becomes 'N/A'), stamped with the run date as text
and then replace the stored lookup whole, in a relational database over JDBC or
in the warehouse.  The loads and the usage layer read them back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.functions.cleanse import NA, conform


def industry_lookup(industry_list: DataFrame, run_date: str) -> DataFrame:
    """industry_id as int, NULL names as 'N/A', ingest_date the run date as 'yyyy-MM-dd'."""
    df = industry_list.select(
        F.col("industry_id").cast("int").alias("industry_id"),
        F.coalesce(F.col("industry_name").cast("string"), F.lit(NA)).alias("industry_name"),
        F.lit(str(run_date)).alias("ingest_date"))
    return conform(df, schemas.LOOKUP_INDUSTRIES)


def skill_lookup(skill_list: DataFrame, run_date: str) -> DataFrame:
    """Lift ``skills.skill_abr`` and ``skills.skill_name`` to columns; NULLs become 'N/A'."""
    df = skill_list.select(
        F.col("skill_id").cast("int").alias("skill_id"),
        F.coalesce(F.col("skills.skill_abr"), F.lit(NA)).alias("skill_abr"),
        F.coalesce(F.col("skills.skill_name"), F.lit(NA)).alias("skill_name"),
        F.lit(str(run_date)).alias("ingest_date"))
    return conform(df, schemas.LOOKUP_SKILLS)
