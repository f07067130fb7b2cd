"""Universities compared: with each other, with a fair split of their seats, and with their own usual changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.operators.similar import most_similar
from seatlake.operators.skyline import skyline
from seatlake.plans.common import PLAN_YEAR_SQL, PLAN_YEARS, plan_year
from seatlake.plans.quality import CLEAN_ADMISSIONS_SQL, CURRENT_RECORDS_SQL, clean_admissions, current_records


def similar_universities(fact: DataFrame, k: int = 5) -> DataFrame:
    """For each university the ``k`` others whose planned majors are most alike, as alternatives for applicants.

    Majors are distinct codes; seats and years don't matter. Universities without a
    major in common with another have no row.
    """
    return most_similar(clean_admissions(fact).select("uniname", "major_code"), "uniname", "major_code", k)


SIMILAR_UNIVERSITIES_SQL = f"""
WITH majors AS (SELECT DISTINCT uniname, major_code FROM ({CLEAN_ADMISSIONS_SQL}) WHERE uniname IS NOT NULL AND major_code IS NOT NULL),
sizes AS (SELECT uniname, count(*) AS n FROM majors GROUP BY uniname),
pairs AS (SELECT a.uniname, b.uniname AS other, count(*) AS n_common FROM majors a JOIN majors b USING (major_code)
          WHERE a.uniname <> b.uniname GROUP BY ALL),
compared AS (SELECT pairs.uniname, other, n_common, n_common / (one.n + two.n - n_common) AS similarity
             FROM pairs JOIN sizes one ON one.uniname = pairs.uniname JOIN sizes two ON two.uniname = other)
SELECT uniname, row_number() OVER (PARTITION BY uniname ORDER BY similarity DESC, other)::INT AS rank, other, n_common, similarity
FROM compared QUALIFY rank <= 5
"""


def province_quotas(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Planned seats of each university, year and province beside a fair split by exam candidates.

    The split gives seat after seat to the province with the most candidates for
    each ``2 * seats + 1``. All seats but the last few follow from a rounded share:
    with P provinces, rounding the shares of ``total - P / 2`` seats never gives too many, and
    no province gets more than its rounded share of ``total + P / 2``. Only the seats
    between the two, P to 2P a university and year, are ranked.
    """
    taking_part = candidates.where("candidates > 0").select(F.col("year").alias("exam_year"), F.col("city").alias("province"), "candidates").distinct()
    planned = current_records(fact).where("uniname IS NOT NULL").groupBy("uniname", "year", "city").agg(F.coalesce(F.sum("plan"), F.lit(0.0)).alias("planned"))
    listed = planned.join(taking_part, (F.col("year") == F.col("exam_year")) & (F.col("city") == F.col("province")))
    totals = listed.groupBy("uniname", "year").agg(F.floor(F.sum("planned")).alias("total")).where("total >= 1")
    each_year = taking_part.groupBy("exam_year").agg(F.sum("candidates").alias("everyone"), F.count(F.lit(1)).alias("provinces"))

    def rounded_share(half_provinces: str) -> F.Column:
        return F.expr(f"greatest(0L, (candidates * (2 * total {half_provinces} provinces) + everyone) div (2 * everyone))")

    shares = (
        totals.join(taking_part, F.col("year") == F.col("exam_year")).join(each_year, "exam_year")
        .select("uniname", "year", "province", "candidates", "total", rounded_share("-").alias("sure"), rounded_share("+").alias("most"))
    )
    of_university = Window.partitionBy("uniname", "year")
    turn = F.row_number().over(of_university.orderBy(F.desc(F.col("candidates") / (2 * F.col("seat") - 1)), "province"))
    won = (
        shares.withColumn("left", F.col("total") - F.sum("sure").over(of_university)).where("most > sure")
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
        .withColumn("turn", turn).where(F.col("turn") <= F.col("left"))
        .groupBy("uniname", "year", "province").agg(F.count(F.lit(1)).alias("won"))
    )
    keys = ["uniname", "year", "province"]
    quota = F.col("sure") + F.coalesce("won", F.lit(0))
    return (
        shares.join(won, keys, "left").join(planned.withColumnRenamed("city", "province"), keys, "left")
        .select("uniname", "year", F.col("province").alias("city"), "candidates", F.coalesce("planned", F.lit(0.0)).alias("planned"), quota.alias("quota"))
        .withColumn("gap", F.col("planned") - F.col("quota"))
    )


def unusual_seat_changes(fact: DataFrame, factor: float = 10.0) -> DataFrame:
    """Majors whose seats changed far more from one year to the next than is usual at their university.

    ``usual`` is the university's median change over all majors and pairs of years,
    ``spread`` the median distance from it; a change further away than ``factor``
    spreads is returned. Medians are taken over counted values, so a university with
    very many majors sends each distinct change once from every task.
    """
    years = F.col("uniname").isNotNull() & F.col("major_code").isNotNull() & F.col("year").isin(*PLAN_YEARS)
    yearly = current_records(fact).where(years).groupBy("uniname", "major_code").pivot("year", list(PLAN_YEARS)).agg(F.sum("plan"))
    steps = F.array(*(
        F.struct(F.lit(later).alias("year"), F.col(earlier).alias("prev_seats"), F.col(later).alias("seats"), (F.col(later) - F.col(earlier)).alias("change"))
        for earlier, later in zip(PLAN_YEARS, PLAN_YEARS[1:])
    ))
    changes = yearly.select("uniname", "major_code", F.inline(steps)).where("change IS NOT NULL")

    def median(value: F.Column, name: str) -> F.Column:
        return F.percentile(value, 0.5).alias(name)

    usual = changes.groupBy("uniname").agg(median(F.col("change"), "usual"))
    apart = F.abs(F.col("change") - F.col("usual"))
    spread = changes.join(usual, "uniname").groupBy("uniname").agg(F.first("usual").alias("usual"), median(apart, "spread"))
    return changes.join(spread, "uniname").where(apart > factor * F.col("spread"))


UNUSUAL_SEAT_CHANGES_SQL = f"""
WITH yearly AS (SELECT uniname, major_code, year, sum(plan) AS seats FROM ({CURRENT_RECORDS_SQL})
                WHERE uniname IS NOT NULL AND major_code IS NOT NULL AND year IN ('2019', '2020', '2021') GROUP BY ALL),
changes AS (SELECT now.uniname, now.major_code, now.year, before.seats AS prev_seats, now.seats, now.seats - before.seats AS change
            FROM yearly now JOIN yearly before ON now.uniname = before.uniname AND now.major_code = before.major_code
                 AND now.year::INT = before.year::INT + 1 WHERE now.seats IS NOT NULL AND before.seats IS NOT NULL),
typical AS (SELECT uniname, median(change) AS usual FROM changes GROUP BY uniname),
spreads AS (SELECT uniname, any_value(usual) AS usual, median(abs(change - usual)) AS spread FROM changes JOIN typical USING (uniname) GROUP BY uniname)
SELECT changes.*, usual, spread FROM changes JOIN spreads USING (uniname) WHERE abs(change - usual) > 10 * spread
"""


def offer_skyline(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Universities whose offer no other university beats in the same plan year.

    An offer counts by its seats, the number of different majors and the share of
    seats for students of the university's own province. Whoever weighs the three, in
    whatever way, finds their best university here. Universities without a known
    province or without seats take no part.
    """
    home = locations.groupBy(F.col("uni_name").alias("uniname")).agg(F.min("city").alias("home_city")).where("home_city IS NOT NULL")
    offered = (
        current_records(fact).where("uniname IS NOT NULL").groupBy(plan_year().alias("year"), "uniname", "major_code", "city").agg(F.sum("plan").alias("plan"))
        .join(home, "uniname").groupBy("year", "uniname", "home_city")
        .agg(F.sum("plan").alias("seats"), F.count_distinct("major_code").alias("n_majors"), F.sum(F.when(F.col("city") == F.col("home_city"), F.col("plan"))).alias("local"))
        .where("seats > 0").select("year", "uniname", "home_city", "seats", "n_majors", (F.coalesce("local", F.lit(0.0)) / F.col("seats")).alias("local_share"))
    )
    return skyline(offered.checkpoint(), ["n_majors", "local_share", "seats"], ["year"])


OFFER_SKYLINE_SQL = f"""
WITH home AS (SELECT uni_name AS uniname, min(city) AS home_city FROM university_locations GROUP BY uni_name),
offered AS (SELECT year, uniname, home_city, sum(plan) AS seats, count(DISTINCT major_code) AS n_majors,
                   coalesce(sum(plan) FILTER (WHERE city = home_city), 0) / sum(plan) AS local_share
            FROM (SELECT * REPLACE ({PLAN_YEAR_SQL} AS year) FROM ({CURRENT_RECORDS_SQL})) JOIN home USING (uniname)
            WHERE home_city IS NOT NULL AND year IS NOT NULL GROUP BY ALL HAVING sum(plan) > 0)
SELECT * FROM offered WHERE NOT EXISTS (
    SELECT * FROM offered better WHERE better.year = offered.year
    AND better.seats >= offered.seats AND better.n_majors >= offered.n_majors AND better.local_share >= offered.local_share
    AND (better.seats > offered.seats OR better.n_majors > offered.n_majors OR better.local_share > offered.local_share))
"""
