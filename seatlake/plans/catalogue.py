"""The offer catalogue behind a search for study places, and plan files that are delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.functions.seats import ascii_trim
from seatlake.plans.loading import parse_plan_lines, parsed_fields_sql
from seatlake.plans.quality import CURRENT_RECORDS_SQL, current_records
from seatlake.session import work_root
from seatlake.sources.records import upsert_records

OFFER = ["uniname", "major_code", "city", "subject", "year"]


def university_profiles(locations: DataFrame, list_985: DataFrame, list_211: DataFrame, disciplines: DataFrame) -> DataFrame:
    """One row per university named in any list: ``name, home_city, in_985, in_211, first_class``.

    Names and cities lose surrounding ASCII white space; of several cities the smallest counts.
    """
    tiers = {"in_985": list_985, "in_211": list_211, "first_class": disciplines}
    rows = locations.select(ascii_trim("uni_name").alias("name"), ascii_trim("city").alias("home_city"))
    for tier, listed in tiers.items():
        rows = rows.unionByName(listed.select(ascii_trim("uni_name").alias("name"), F.lit(True).alias(tier)), allowMissingColumns=True)
    return rows.groupBy("name").agg(
        F.min("home_city").alias("home_city"), *[F.coalesce(F.bool_or(tier), F.lit(False)).alias(tier) for tier in tiers]
    )


def offer_catalogue(
    fact: DataFrame, locations: DataFrame, list_985: DataFrame, list_211: DataFrame, disciplines: DataFrame
) -> DataFrame:
    """Current seats per university, major, source province, track and year, with names, home province and tiers.

    Only the latest collected version of each record counts. A null is a value
    of its own in the five key columns; a group without any seats has null seats.
    """
    work_root(fact.sparkSession)
    # Offers and names both follow from the seats of each offer under each name.
    named = current_records(fact).groupBy(*OFFER, "profess").agg(F.sum("plan").alias("seats")).checkpoint()
    offers = named.groupBy(*OFFER).agg(F.sum("seats").alias("seats"))
    names = (
        named.where("major_code IS NOT NULL AND profess IS NOT NULL").select(F.col("major_code").alias("code"), "profess").distinct()
        .groupBy("code").agg(F.min("profess").alias("m_name"))
    )
    tiers = ["in_985", "in_211", "first_class"]
    return (
        offers.join(names, F.col("major_code") == F.col("code"), "left")
        .join(university_profiles(locations, list_985, list_211, disciplines), F.col("uniname") == F.col("name"), "left")
        .select(*OFFER, "m_name", "seats", "home_city", *[F.coalesce(tier, F.lit(False)).alias(tier) for tier in tiers])
    )


_TRIMMED = "trim({}, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))"
_UNIVERSITY = _TRIMMED.format("uni_name")

OFFER_CATALOGUE_SQL = f"""
WITH latest AS ({CURRENT_RECORDS_SQL}),
names AS (SELECT major_code, min(profess) AS m_name FROM latest WHERE major_code IS NOT NULL GROUP BY major_code),
homes AS (SELECT {_UNIVERSITY} AS uniname, min({_TRIMMED.format("city")}) AS home_city FROM university_locations GROUP BY 1),
offers AS (SELECT uniname, major_code, city, subject, year, sum(plan) AS seats FROM latest GROUP BY ALL)
SELECT offers.uniname, offers.major_code, city, subject, year, m_name, seats, home_city,
       coalesce(offers.uniname IN (SELECT {_UNIVERSITY} FROM list_985), false) AS in_985,
       coalesce(offers.uniname IN (SELECT {_UNIVERSITY} FROM list_211), false) AS in_211,
       coalesce(offers.uniname IN (SELECT {_UNIVERSITY} FROM first_class_disciplines), false) AS first_class
FROM offers LEFT JOIN names ON offers.major_code = names.major_code LEFT JOIN homes ON offers.uniname = homes.uniname
"""


def load_deliveries(spark: SparkSession, deliveries: DataFrame, path: str, buckets: int) -> DataFrame:
    """Bring delivered plan files into the record table at ``path`` and return all stored rows.

    Rows with the same ``file_name`` and ``issued_at`` are one delivery. The
    latest-issued delivery of a file replaces everything stored from that file;
    outdated and repeated deliveries change nothing, in whatever order they come.
    """
    rows = parse_plan_lines(deliveries, keep=["line_id", "file_name", "issued_at"])
    return upsert_records(spark, rows, path, "file_name", "issued_at", buckets)


RELOAD_CORRECTED_FILES_SQL = f"""
SELECT line_id, file_name, issued_at, {parsed_fields_sql()} FROM plan_deliveries
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY file_name)
"""
