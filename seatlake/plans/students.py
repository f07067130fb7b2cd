"""Distinct students from stored sketches, for any selection of provinces and years.

Distinct counts do not add up: a student who looked at plans of two provinces or in two years
counts once in their union. A sketch per province and year is a few kilobytes
and merges with any other, so a new selection never reads the plan records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.plans.common import PLAN_YEAR_SQL, plan_year

#: Two to this power are the cells of a sketch; 14 gives a standard error below 1 % in 16 kB.
SKETCH_BITS = 14

_STORED = "city string, year int, students binary"


def add_student_sketches(batch: DataFrame, path: str) -> None:
    """Append the sketches of a batch of plan records to those stored at ``path``.

    A batch may be added again, as after a failed run, or overlap with others: a
    student counts once however often they are added. Records without a
    student, a province or a plan year are left out.
    """
    known = batch.select("city", plan_year().alias("year"), "sid").where("city IS NOT NULL AND year IS NOT NULL AND sid IS NOT NULL")
    known.groupBy("city", "year").agg(F.hll_sketch_agg("sid", SKETCH_BITS).alias("students")).write.mode("append").parquet(path)


def compact_student_sketches(spark: SparkSession, path: str, target: str) -> None:
    """Write the sketches of many batches to the new folder ``target``, one per province and year."""
    stored = spark.read.schema(_STORED).parquet(path)
    stored.groupBy("city", "year").agg(F.hll_union_agg("students").alias("students")).write.parquet(target)


def student_counts(spark: SparkSession, path: str, condition: str = "true") -> DataFrame:
    """``city, year, students_est`` by province and year, by each of them, and overall.

    A null stands for all provinces or all years that fulfil ``condition``, such as
    ``"year >= 2020 AND city IN ('北京', '天津')"``.
    """
    stored = spark.read.schema(_STORED).parquet(path).where(condition)
    return stored.cube("city", "year").agg(F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students_est"))


# Exact counts, from which the estimates may be off by a few hundredths.
STUDENT_COUNTS_SQL = f"""
SELECT city, plan_year AS year, count(DISTINCT sid) AS students
FROM (SELECT city, sid, {PLAN_YEAR_SQL} AS plan_year FROM admission_plans)
WHERE city IS NOT NULL AND plan_year IS NOT NULL AND sid IS NOT NULL GROUP BY CUBE (city, plan_year)
"""
