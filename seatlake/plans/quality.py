"""Data-quality reports and cleaning of the admission-plan fact."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.functions.seats import seats
from seatlake.functions.text import clean_text
from seatlake.operators.dedupe import exact_distinct, latest_versions, row_repeat_counts
from seatlake.operators.quality import first_reason, text_profile, value_conflicts
from seatlake.operators.graph import bipartite_components
from seatlake.plans.common import SEATS_SQL, valid_code
from seatlake.schema import FACT_COLUMNS, TEXT_COLUMNS


def clean_admissions(fact: DataFrame) -> DataFrame:
    """Cleaned copy of the fact; no row is dropped.

    Text is trimmed of ASCII white space, ``''`` and ``'None'`` become null,
    ``plan`` becomes its seats as a double, ``fetched_at`` is unchanged.
    Cleaning the output again (with ``plan`` as text) changes nothing.
    """
    cols = [seats("plan").alias(c) if c == "plan" else clean_text(c).alias(c) for c in TEXT_COLUMNS]
    return fact.select(*cols, "fetched_at")


def _clean_sql(column: str) -> str:
    ws = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
    return f"CASE WHEN trim({column}, {ws}) IN ('', 'None') THEN NULL ELSE trim({column}, {ws}) END AS {column}"


CLEAN_ADMISSIONS_SQL = (
    "SELECT "
    + ", ".join(f"{SEATS_SQL} AS plan" if c == "plan" else _clean_sql(c) for c in TEXT_COLUMNS)
    + ", fetched_at FROM admission_plans"
)


def current_records(fact: DataFrame) -> DataFrame:
    """The cleaned fact with each record in its latest collected version only; rows without an id are left out."""
    return latest_versions(clean_admissions(fact), "id", "fetched_at")


CURRENT_RECORDS_SQL = f"""SELECT * FROM (SELECT DISTINCT * FROM ({CLEAN_ADMISSIONS_SQL}) WHERE id IS NOT NULL)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)"""


def null_profile(fact: DataFrame) -> DataFrame:
    """Null, empty, placeholder and padded counts for each of the 18 text columns."""
    return text_profile(fact, TEXT_COLUMNS)


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty, count(*) FILTER (WHERE {c} = 'None') AS n_none,
       count(*) FILTER (WHERE {c} IS NOT NULL
                        AND {c} <> trim({c}, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))) AS n_padded
FROM admission_plans"""
    for c in TEXT_COLUMNS
)

def bad_row_reason() -> Column:
    """Column: the first failed rule of a fact row, or null for a good row.

    Rules in order: 'plan' (no seats), 'university' (no university name),
    'major' (no usable major code).
    """
    code = F.col("major_code")
    uni = F.col("uniname")
    return first_reason(
        [
            ("plan", seats("plan").isNull()),
            ("university", uni.isNull() | (uni == F.lit(""))),
            ("major", code.isNull() | (code == F.lit("")) | (code == F.lit("None"))),
        ]
    )


def quarantine_bad_plans(fact: DataFrame) -> DataFrame:
    """Fact rows that cannot be counted or attributed: ``id``, ``fetched_at``, ``reason``."""
    return fact.select("id", "fetched_at", bad_row_reason().alias("reason")).where(F.col("reason").isNotNull())


QUARANTINE_BAD_PLANS_SQL = f"""
SELECT id, fetched_at, CASE
  WHEN ({SEATS_SQL}) IS NULL THEN 'plan'
  WHEN uniname IS NULL OR uniname = '' THEN 'university'
  WHEN major_code IS NULL OR major_code = '' OR major_code = 'None' THEN 'major' END AS reason
FROM admission_plans
WHERE ({SEATS_SQL}) IS NULL OR uniname IS NULL OR uniname = '' OR major_code IS NULL OR major_code = ''
   OR major_code = 'None'
"""


# Partition value of the good rows in a routed fact.
CLEAN = "clean"


def route_bad_plans(fact: DataFrame, path: str) -> None:
    """Write every row once, partitioned by ``outcome``: 'clean' for good rows, else the reason.

    The clean table is partition ``outcome=clean`` and the quarantine table every
    other partition, both read with partition pruning. Spark sorts rows that it
    deals to partitions, so only the bad ones are dealt; the good ones go straight
    to their folder, after the others.
    """
    routed = fact.withColumn("outcome", bad_row_reason())
    routed.where("outcome IS NOT NULL").write.partitionBy("outcome").parquet(path)
    routed.where("outcome IS NULL").drop("outcome").write.parquet(os.path.join(path, f"outcome={CLEAN}"))


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Good rows of a routed fact."""
    return spark.read.parquet(path).where(F.col("outcome") == F.lit(CLEAN)).drop("outcome")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows with their ``reason``."""
    df = spark.read.parquet(path).where(F.col("outcome") != F.lit(CLEAN))
    return df.withColumnRenamed("outcome", "reason")


def dedupe_exact_rows(fact: DataFrame) -> DataFrame:
    """Every distinct row of the fact once (all 19 columns, nulls equal)."""
    return exact_distinct(fact.select(*FACT_COLUMNS))


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM admission_plans"


def latest_plan_version(fact: DataFrame, buckets: int = 1) -> DataFrame:
    """The most recently collected version(s) of each record id, by ``fetched_at``; each task has ids of one bucket."""
    return latest_versions(fact.select(*FACT_COLUMNS), "id", "fetched_at", buckets)


LATEST_PLAN_VERSION_SQL = """
SELECT DISTINCT a.* FROM admission_plans a
JOIN (SELECT id, max(fetched_at) AS m FROM admission_plans WHERE id IS NOT NULL GROUP BY id) b
  ON a.id = b.id AND a.fetched_at = b.m
"""


def duplicate_record_ids(fact: DataFrame) -> DataFrame:
    """Ids on two or more rows: rows, distinct rows and distinct collection times.

    Rows are first counted per distinct full row, so the per-id step sees
    each distinct row once with its number of copies.
    """
    copies = row_repeat_counts(fact.where(F.col("id").isNotNull()).select(*FACT_COLUMNS))
    return (
        copies.groupBy("id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_distinct("fetched_at").alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


DUPLICATE_RECORD_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM admission_plans WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(c) AS n_rows, count(*) AS n_distinct, count(DISTINCT fetched_at) AS n_versions
FROM d GROUP BY id HAVING sum(c) >= 2
"""


def major_name_conflicts(fact: DataFrame) -> DataFrame:
    """Major codes recorded under two or more distinct names."""
    return value_conflicts(fact, "major_code", "profess", "m_code", "n_names", "names")


MAJOR_NAME_CONFLICTS_SQL = """
SELECT major_code AS m_code, count(DISTINCT profess) AS n_names, list_sort(list(DISTINCT profess)) AS names
FROM admission_plans WHERE major_code IS NOT NULL AND profess IS NOT NULL
GROUP BY major_code HAVING count(DISTINCT profess) >= 2
"""


def university_code_conflicts(fact: DataFrame) -> DataFrame:
    """University codes seen with two or more distinct university names."""
    return value_conflicts(fact, "unicode", "uniname", "unicode", "n_names", "names")


UNIVERSITY_CODE_CONFLICTS_SQL = """
SELECT unicode, count(DISTINCT uniname) AS n_names, list_sort(list(DISTINCT uniname)) AS names
FROM admission_plans WHERE unicode IS NOT NULL AND uniname IS NOT NULL
GROUP BY unicode HAVING count(DISTINCT uniname) >= 2
"""


def province_coverage(fact: DataFrame, provinces: DataFrame) -> DataFrame:
    """Listed provinces without facts and fact provinces that are not listed."""
    counts = fact.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    listed = provinces.select(F.col("p_name").alias("name")).distinct().withColumn("in_list", F.lit(True))
    both = listed.join(counts, "name", "full_outer")
    in_list = F.col("in_list").isNotNull()
    has_rows = F.col("n_rows").isNotNull()
    return both.where(in_list != has_rows).select(
        "name", in_list.alias("in_list"), F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


PROVINCE_COVERAGE_SQL = """
WITH c AS (SELECT city AS name, count(*) AS n_rows FROM admission_plans WHERE city IS NOT NULL GROUP BY city),
l AS (SELECT DISTINCT p_name AS name FROM province_names)
SELECT name, true AS in_list, 0::BIGINT AS n_rows FROM l WHERE name NOT IN (SELECT name FROM c)
UNION ALL
SELECT name, false AS in_list, n_rows FROM c WHERE name NOT IN (SELECT name FROM l WHERE name IS NOT NULL)
"""


def major_name_groups(fact: DataFrame) -> DataFrame:
    """Major codes linked (transitively) by shared names: ``m_code``, ``group_id``, ``group_size``.

    ``group_id`` is the smallest code of the group in binary order; a code
    whose names occur with no other code is a group of one.
    """
    edges = fact.where(valid_code() & F.col("profess").isNotNull() & (F.col("profess") != F.lit(""))).select(
        "major_code", "profess"
    )
    groups = bipartite_components(edges, "major_code", "profess")
    sizes = groups.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, groups["component"] == sizes["group_id"]).select(
        F.col("major_code").alias("m_code"), "group_id", "group_size"
    )


def plan_revisions(fact: DataFrame) -> DataFrame:
    """Records collected more than once: seats of the first and the latest version and the change.

    Per id with two or more collection times: ``n_versions``, ``first_fetched``,
    ``last_fetched``, ``first_seats``, ``last_seats`` and ``change`` (null when
    either version has no seats). Rows of one id and time are copies, so each
    end of the history has one value; ``min``/``max`` over (time, seats) pairs
    keep the choice deterministic and are combined map-side like any other
    aggregate.
    """
    s = seats("plan")
    agg = (
        fact.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct("fetched_at").alias("n_versions"),
            F.min(F.struct(F.col("fetched_at").alias("t"), s.alias("s"))).alias("first"),
            F.max(F.struct(F.col("fetched_at").alias("t"), s.alias("s"))).alias("last"),
        )
        .where(F.col("n_versions") >= 2)
    )
    return agg.select(
        "id",
        "n_versions",
        F.col("first.t").alias("first_fetched"),
        F.col("last.t").alias("last_fetched"),
        F.col("first.s").alias("first_seats"),
        F.col("last.s").alias("last_seats"),
        (F.col("last.s") - F.col("first.s")).alias("change"),
    )


PLAN_REVISIONS_SQL = f"""
WITH v AS (SELECT id, fetched_at, {SEATS_SQL} AS s FROM admission_plans WHERE id IS NOT NULL),
a AS (SELECT id, count(DISTINCT fetched_at) AS n_versions, min(fetched_at) AS first_fetched,
             max(fetched_at) AS last_fetched FROM v GROUP BY id HAVING count(DISTINCT fetched_at) >= 2)
SELECT a.id, a.n_versions, a.first_fetched, a.last_fetched,
       (SELECT min(s) FROM v WHERE v.id = a.id AND v.fetched_at = a.first_fetched) AS first_seats,
       (SELECT max(s) FROM v WHERE v.id = a.id AND v.fetched_at = a.last_fetched) AS last_seats,
       (SELECT max(s) FROM v WHERE v.id = a.id AND v.fetched_at = a.last_fetched)
       - (SELECT min(s) FROM v WHERE v.id = a.id AND v.fetched_at = a.first_fetched) AS change
FROM a
"""
