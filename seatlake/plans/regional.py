"""The regional offices' plan records in one clean and, where possible, complete form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.functions.seats import ascii_trim, seats
from seatlake.functions.text import clean_text
from seatlake.plans.common import SEATS_SQL
from seatlake.plans.insights import STANDARD_TRACKS, TRACK_SYNONYMS

_TEXTS = ["city", "subject", "sub_type", "major_code", "profess", "uniname"]
RECORD = ["plan_id", "city", "subject", "sub_type", "major_code", "profess", "plan", "uniname", "unicode"]


def only_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``_key`` and ``_only``: the one ``value`` that occurs with a key; keys with several or none are left out."""
    found = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(value).alias("_only"), F.max(value).alias("_last"))
    return found.where("_only = _last").drop("_last")


def _filled(rows: DataFrame, given: DataFrame, value: str, key: str) -> DataFrame:
    """``rows`` with nulls of ``value`` replaced by the only one that ``given`` has for the row's ``key``."""
    names = only_value(given, key, value)
    return rows.join(names, F.col(key) == F.col("_key"), "left").withColumn(value, F.coalesce(value, "_only")).drop("_key", "_only")


def complete_plans(plans: DataFrame, locations: DataFrame) -> DataFrame:
    """One cleaned row per plan record, gaps filled where the other records leave no choice.

    A missing major code follows from the major's name, then a missing name or
    category from the code. Only values that were given count as evidence, and given
    values stay. ``complete`` tells whether the track is a standard one and nothing is missing.
    """
    cleaned = plans.select("plan_id", *(clean_text(name).alias(name) for name in _TEXTS), seats("plan").alias("plan")).replace(TRACK_SYNONYMS, subset=["subject"])
    rows = _filled(cleaned, cleaned, "major_code", "profess")
    for name in ("profess", "sub_type"):
        rows = _filled(rows, cleaned, name, "major_code")
    codes = (
        locations.groupBy(ascii_trim("uni_name").alias("_name")).agg(F.count(F.lit(1)).alias("_n"), F.min("unicode").alias("unicode")).where("_n = 1").drop("_n")
    )
    whole = F.coalesce(F.col("subject").isin(*STANDARD_TRACKS), F.lit(False))
    for name in RECORD[1:]:
        whole = whole & F.col(name).isNotNull()
    return rows.join(codes, F.col("uniname") == F.col("_name"), "left").select(*RECORD, whole.alias("complete"))


def store_completed(plans: DataFrame, path: str) -> DataFrame:
    """Store complete and incomplete records apart, in ``complete=true`` and ``complete=false`` below ``path``, and read them."""
    plans.write.partitionBy("complete").parquet(path)
    return plans.sparkSession.read.schema(plans.schema).parquet(path)


_TRIM = "trim({}, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))"


def _only_sql(key: str, value: str) -> str:
    return f"SELECT {key} AS k, min({value}) AS v FROM cleaned WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {value}) = 1"


COMPLETE_PLANS_SQL = f"""
WITH texts AS (SELECT plan_id, {", ".join(f"nullif(nullif({_TRIM.format(name)}, ''), 'None') AS {name}" for name in _TEXTS)}, {SEATS_SQL} AS plan FROM regional_plans),
cleaned AS (SELECT * REPLACE (CASE subject WHEN '理科' THEN '理工' WHEN '文科' THEN '文史' ELSE subject END AS subject) FROM texts),
coded AS (SELECT cleaned.* REPLACE (coalesce(major_code, v) AS major_code) FROM cleaned LEFT JOIN ({_only_sql("profess", "major_code")}) ON profess = k),
named AS (SELECT coded.* REPLACE (coalesce(profess, n.v) AS profess, coalesce(sub_type, s.v) AS sub_type) FROM coded
          LEFT JOIN ({_only_sql("major_code", "profess")}) n ON major_code = n.k LEFT JOIN ({_only_sql("major_code", "sub_type")}) s ON major_code = s.k),
codes AS (SELECT {_TRIM.format("uni_name")} AS name, min(unicode) AS unicode FROM university_locations GROUP BY 1 HAVING count(*) = 1)
SELECT plan_id, city, subject, sub_type, major_code, profess, plan, uniname, unicode,
       coalesce(subject IN ('理工', '文史', '综合', '艺术类', '体育类'), false) AND city IS NOT NULL AND major_code IS NOT NULL AND profess IS NOT NULL
       AND sub_type IS NOT NULL AND plan IS NOT NULL AND uniname IS NOT NULL AND unicode IS NOT NULL AS complete
FROM named LEFT JOIN codes ON uniname = name
"""
