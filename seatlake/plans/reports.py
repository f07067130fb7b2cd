"""The national seat reports.

Each report is a function of DataFrames. ``fact`` is the admission-plan
table as stored (all text); seats are parsed on the fly by
:func:`seatlake.plans.common.with_seats`. Every report reduces the fact with
a map-side combined aggregation before any shuffle or join, so the fact is
scanned once per report, only the columns a report uses are read, and its
filters reach the Parquet scan.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables of
the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.operators.aggregate import bottom_k, sum_by_key, sum_global, top_k
from seatlake.operators.join import complete_against, ratio, restrict_to_list, scalar_value
from seatlake.session import work_root
from seatlake.plans.common import LIBERAL_ARTS, SCIENCE, SEATS, SEATS_SQL, seat_sum, valid_code, with_seats


# Columns that a national report groups by; each set is one grain of the summaries.
SUMMARY_GRAINS = {
    "source": ["city"],
    "track": ["subject"],
    "major": ["major_code", "profess"],
    "university": ["uniname"],
    "total": [],
}


def seat_summaries(fact: DataFrame) -> dict[str, DataFrame]:
    """Seats at every grain of the national reports, from one scan and one aggregation.

    A report over the grain it groups by equals the report over the fact:
    seats are sums of sums, null where no row has any. The summaries hold one
    row per province, track, (code, name) pair and university, and are
    checkpointed.
    """
    work_root(fact.sparkSession)
    keys = [key for grain in SUMMARY_GRAINS.values() for key in grain]
    grouped = (
        with_seats(fact)
        .groupingSets([[F.col(key) for key in grain] for grain in SUMMARY_GRAINS.values()], *keys)
        .agg(F.sum(SEATS).alias(SEATS), F.grouping_id().alias("_grain"))
        .checkpoint(eager=True)
    )
    # grouping_id() has a bit for every key that a grain leaves out, the first key highest.
    left_out = {name: sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in grain) for name, grain in SUMMARY_GRAINS.items()}
    return {name: grouped.where(F.col("_grain") == left_out[name]).select(*grain, SEATS) for name, grain in SUMMARY_GRAINS.items()}


def seats_by_source(fact: DataFrame) -> DataFrame:
    """Seats offered to students of each source province (non-null ``city``)."""
    return sum_by_key(with_seats(fact.where(F.col("city").isNotNull())), ["city"], SEATS, "sum_plan")


SEATS_BY_SOURCE_SQL = f"""
SELECT city, sum({SEATS_SQL}) AS sum_plan
FROM admission_plans WHERE city IS NOT NULL GROUP BY city
"""


def major_name_pairs(fact: DataFrame) -> DataFrame:
    """Every (code, name) pair of the fact, sorted by code then name, nulls first.

    A total order over the whole fact: Spark range-partitions on the sort keys
    and sorts each range in parallel. Equal pairs may come in any order, so a
    row id is added as a last sort key; a pair held by a third of all rows is
    then split over several ranges instead of landing in one task.
    """
    pairs = fact.select(
        F.col("major_code").alias("m_code"),
        F.col("profess").alias("m_name"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return pairs.orderBy(F.col("m_code").asc_nulls_first(), F.col("m_name").asc_nulls_first(), "_row").drop("_row")


MAJOR_NAME_PAIRS_SQL = """
SELECT major_code AS m_code, profess AS m_name FROM admission_plans
ORDER BY m_code ASC NULLS FIRST, m_name ASC NULLS FIRST
"""


def major_canonical_name(fact: DataFrame) -> DataFrame:
    """One display name per code: the smallest non-null name in binary order.

    The distinct (code, name) pairs are hashed first: the smallest text of a
    group needs a sort, which then runs over those few pairs and not the fact.
    """
    return (
        fact.where(F.col("major_code").isNotNull() & F.col("profess").isNotNull())
        .select(F.col("major_code").alias("m_code"), "profess")
        .distinct()
        .groupBy("m_code")
        .agg(F.min("profess").alias("m_name"))
    )


MAJOR_CANONICAL_NAME_SQL = """
SELECT major_code AS m_code, min(profess) AS m_name FROM admission_plans
WHERE major_code IS NOT NULL AND profess IS NOT NULL GROUP BY major_code
"""


def major_totals(fact: DataFrame) -> DataFrame:
    """Seats and display name per valid major code, from one scan.

    The display name of a code is the smallest non-null name over all rows
    of that code. Seats are summed per (code, name) first, so that finding
    the smallest name sorts those few pairs and not the fact.
    """
    by_name = (
        with_seats(fact.where(valid_code()))
        .groupBy(F.col("major_code").alias("m_code"), "profess")
        .agg(seat_sum("profess_cnt"))
    )
    return by_name.groupBy("m_code").agg(F.min("profess").alias("m_name"), F.sum("profess_cnt").alias("profess_cnt"))


def top_majors(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` major codes with the most seats, with display names."""
    return top_k(major_totals(fact), "profess_cnt", ["m_code"], k)


def bottom_majors(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` major codes with the fewest seats (null totals first), with display names."""
    return bottom_k(major_totals(fact), "profess_cnt", ["m_code"], k)


_MAJOR_TOTALS_SQL = f"""
WITH totals AS (
  SELECT major_code AS m_code, sum({SEATS_SQL}) AS profess_cnt FROM admission_plans
  WHERE major_code IS NOT NULL AND major_code <> 'None' GROUP BY major_code),
names AS (
  SELECT major_code AS m_code, min(profess) AS m_name FROM admission_plans
  WHERE major_code IS NOT NULL AND profess IS NOT NULL GROUP BY major_code)
"""

TOP_MAJORS_SQL = (
    _MAJOR_TOTALS_SQL
    + """
SELECT t.m_code, n.m_name, t.profess_cnt
FROM (SELECT * FROM totals ORDER BY profess_cnt DESC NULLS LAST, m_code ASC LIMIT 10) t
LEFT JOIN names n ON t.m_code = n.m_code
"""
)

BOTTOM_MAJORS_SQL = (
    _MAJOR_TOTALS_SQL
    + """
SELECT t.m_code, n.m_name, t.profess_cnt
FROM (SELECT * FROM totals ORDER BY profess_cnt ASC NULLS FIRST, m_code ASC LIMIT 10) t
LEFT JOIN names n ON t.m_code = n.m_code
"""
)


def seats_by_province(fact: DataFrame, provinces: DataFrame, by_source: DataFrame | None = None) -> DataFrame:
    """Seats for every listed province; null where the fact has none, never 0."""
    totals = by_source if by_source is not None else seats_by_source(fact)
    return complete_against(provinces.select("p_name"), "p_name", totals, "city").select("p_name", "sum_plan")


SEATS_BY_PROVINCE_SQL = f"""
SELECT p.p_name, s.sum_plan FROM province_names p
LEFT JOIN ({SEATS_BY_SOURCE_SQL}) s ON p.p_name = s.city
"""


def university_totals(fact: DataFrame) -> DataFrame:
    """Seats per non-null university name (``uniname``, ``plan_sum``)."""
    return sum_by_key(with_seats(fact.where(F.col("uniname").isNotNull())), ["uniname"], SEATS, "plan_sum")


def top_universities(fact: DataFrame, k: int = 10, totals: DataFrame | None = None) -> DataFrame:
    """The ``k`` universities with the most seats; ties by name."""
    return top_k(totals if totals is not None else university_totals(fact), "plan_sum", ["uniname"], k)


TOP_UNIVERSITIES_SQL = f"""
SELECT uniname, sum({SEATS_SQL}) AS plan_sum FROM admission_plans
WHERE uniname IS NOT NULL GROUP BY uniname
ORDER BY plan_sum DESC NULLS LAST, uniname ASC LIMIT 10
"""


def track_seats(fact: DataFrame, track: str, name: str) -> DataFrame:
    """National seats of one exam track (exact spelling); no row when none match."""
    return with_seats(fact.where(F.col("subject") == F.lit(track))).groupBy("subject").agg(seat_sum(name))


def liberal_arts_seats(fact: DataFrame) -> DataFrame:
    """National seats in the liberal-arts track (exact spelling ``文史``): ``subject``, ``la_sum``."""
    return track_seats(fact, LIBERAL_ARTS, "la_sum")


def science_seats(fact: DataFrame) -> DataFrame:
    """National seats in the science track (exact spelling ``理工``): ``subject``, ``s_sum``."""
    return track_seats(fact, SCIENCE, "s_sum")


LIBERAL_ARTS_SEATS_SQL = f"""
SELECT subject, sum({SEATS_SQL}) AS la_sum FROM admission_plans
WHERE subject = '{LIBERAL_ARTS}' GROUP BY subject
"""

SCIENCE_SEATS_SQL = f"""
SELECT subject, sum({SEATS_SQL}) AS s_sum FROM admission_plans
WHERE subject = '{SCIENCE}' GROUP BY subject
"""


def total_seats(fact: DataFrame) -> DataFrame:
    """Exactly one row: all seats of the fact (``number1``), null when none."""
    return sum_global(with_seats(fact), SEATS, "number1")


TOTAL_SEATS_SQL = f"SELECT sum({SEATS_SQL}) AS number1 FROM admission_plans"


def list_share(
    fact: DataFrame,
    names: DataFrame,
    seats_col: str,
    ratio_col: str,
    total: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Seats of each listed university and its fraction of the unfiltered national total.

    Rows pair with every list entry of the same exact name, so a name listed
    twice counts twice. Per-university totals are aggregated before the join;
    the national total is a scalar subquery, computed once.
    """
    per_uni = totals if totals is not None else university_totals(fact)
    # The national total reads only the plan column.
    national = total if total is not None else total_seats(fact)
    listed = (
        restrict_to_list(per_uni, "uniname", names, "uni_name")
        .groupBy("uniname")
        .agg(F.sum("plan_sum").alias(seats_col))
    )
    return listed.select("uniname", seats_col, ratio(seats_col, scalar_value(national, "number1")).alias(ratio_col))


def share_985(fact: DataFrame, list_985: DataFrame, total: DataFrame | None = None, totals=None) -> DataFrame:
    """Seats of each 985 university and its fraction of all seats nationwide."""
    return list_share(fact, list_985, "cnt_985", "whole_ratio_985", total, totals)


def share_211(fact: DataFrame, list_211: DataFrame, total: DataFrame | None = None, totals=None) -> DataFrame:
    """Seats of each 211 university and its fraction of all seats nationwide."""
    return list_share(fact, list_211, "cnt_211", "whole_ratio_211", total, totals)


def _share_sql(list_table: str, seats_col: str, ratio_col: str) -> str:
    return f"""
WITH total AS ({TOTAL_SEATS_SQL})
SELECT a.uniname, sum({SEATS_SQL}) AS {seats_col},
       sum({SEATS_SQL}) / nullif((SELECT number1 FROM total), 0) AS {ratio_col}
FROM admission_plans a JOIN {list_table} l ON a.uniname = l.uni_name
GROUP BY a.uniname
"""


SHARE_985_SQL = _share_sql("list_985", "cnt_985", "whole_ratio_985")
SHARE_211_SQL = _share_sql("list_211", "cnt_211", "whole_ratio_211")
