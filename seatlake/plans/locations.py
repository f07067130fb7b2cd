"""Reports over where universities are, the Double First-Class list and exam candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.operators.join import ratio
from seatlake.plans.common import SEATS_SQL, seat_sum, with_seats


def universities_per_province(located: DataFrame) -> DataFrame:
    """Distinct universities per province from ``(city, uni_name)`` rows; repeats count once."""
    return located.groupBy("city").agg(F.count_distinct("uni_name").alias("uni_cnt"))


def province_985_count(province_985: DataFrame) -> DataFrame:
    """Distinct 985 universities located in each province."""
    return universities_per_province(province_985)


def province_211_count(province_211: DataFrame) -> DataFrame:
    """Distinct 211 universities located in each province."""
    return universities_per_province(province_211)


PROVINCE_985_COUNT_SQL = (
    "SELECT city, count(DISTINCT uni_name) AS uni_cnt FROM province_985 GROUP BY city"
)
PROVINCE_211_COUNT_SQL = (
    "SELECT city, count(DISTINCT uni_name) AS uni_cnt FROM province_211 GROUP BY city"
)


def province_university_count(locations: DataFrame) -> DataFrame:
    """Distinct universities located in each province; branch campuses count on their own."""
    return universities_per_province(locations.where(F.col("city").isNotNull()))


PROVINCE_UNIVERSITY_COUNT_SQL = """
SELECT city, count(DISTINCT uni_name) AS uni_cnt FROM university_locations
WHERE city IS NOT NULL GROUP BY city
"""


def province_first_class_count(disciplines: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct Double First-Class universities located in each province.

    A university is first-class when it has any listed discipline; its
    province comes from the location list by exact name.
    """
    first_class = disciplines.select("uni_name").distinct()
    located = locations.where(F.col("city").isNotNull()).select("uni_name", "city")
    return universities_per_province(first_class.join(located, "uni_name", "inner"))


PROVINCE_FIRST_CLASS_COUNT_SQL = """
SELECT l.city, count(DISTINCT l.uni_name) AS uni_cnt
FROM (SELECT DISTINCT uni_name FROM first_class_disciplines) d
JOIN university_locations l ON d.uni_name = l.uni_name
WHERE l.city IS NOT NULL GROUP BY l.city
"""


def first_class_discipline_lookup(
    disciplines: DataFrame, uni: str | None = None, discipline: str | None = None
) -> DataFrame:
    """Distinct (university, discipline) rows matching the given exact values; omitted ones match all."""
    rows = disciplines.select("uni_name", "discipline")
    if uni is not None:
        rows = rows.where(F.col("uni_name") == F.lit(uni))
    if discipline is not None:
        rows = rows.where(F.col("discipline") == F.lit(discipline))
    return rows.distinct()


FIRST_CLASS_DISCIPLINE_LOOKUP_SQL = "SELECT DISTINCT uni_name, discipline FROM first_class_disciplines"


def admission_ratio(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Seats per registered exam candidate, for every candidate row (province and year).

    The fact is summed per exact (city, year) before the join, so the join
    sees one row per province and year on each side.
    """
    sums = (
        with_seats(fact.where(F.col("city").isNotNull() & F.col("year").isNotNull()))
        .groupBy("city", "year")
        .agg(seat_sum("sum_plan"))
    )
    return candidates.select("city", "year", "candidates").join(sums, ["city", "year"], "left").select(
        "city", "year", "candidates", "sum_plan", ratio("sum_plan", "candidates").alias("ratio")
    )


ADMISSION_RATIO_SQL = f"""
WITH s AS (
  SELECT city, year, sum({SEATS_SQL}) AS sum_plan FROM admission_plans
  WHERE city IS NOT NULL AND year IS NOT NULL GROUP BY city, year)
SELECT c.city, c.year, c.candidates, s.sum_plan, s.sum_plan / nullif(c.candidates, 0) AS ratio
FROM exam_candidates c LEFT JOIN s ON c.city = s.city AND c.year = s.year
"""
