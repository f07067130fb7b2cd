"""Seat breakdowns by province, track, year, level, category and university.

All of these are grouped sums over the fact: one scan, a map-side combined
aggregation and one shuffle of partial rows. Per-group rankings number the
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.functions.text import nfkc_trim
from seatlake.operators.aggregate import sum_if, top_k_per_group
from seatlake.operators.join import ratio
from seatlake.operators.ranking import running_share
from seatlake.plans.common import (
    BACHELOR,
    LIBERAL_ARTS,
    PLAN_YEAR_SQL,
    PLAN_YEARS,
    SCIENCE,
    SEATS,
    SEATS_SQL,
    VOCATIONAL,
    plan_year,
    seat_sum,
    valid_code,
    with_seats,
)
from seatlake.plans.reports import university_totals

_YEARS_SQL = ", ".join(f"'{y}'" for y in PLAN_YEARS)


def seats_by_province_track(fact: DataFrame) -> DataFrame:
    """Seats per (source province, exam track); every spelling of a track is its own group."""
    rows = fact.where(F.col("city").isNotNull() & F.col("subject").isNotNull())
    return with_seats(rows).groupBy("city", "subject").agg(seat_sum("sum_plan"))


SEATS_BY_PROVINCE_TRACK_SQL = f"""
SELECT city, subject, sum({SEATS_SQL}) AS sum_plan FROM admission_plans
WHERE city IS NOT NULL AND subject IS NOT NULL GROUP BY city, subject
"""


def seats_rollup(fact: DataFrame) -> DataFrame:
    """Seats by (province, track), by province and overall in one result.

    The fact is first summed per (province, track); only those few rows are
    expanded to the three grains by ``rollup`` (sums of sums, null when no
    row has seats), instead of tripling every fact row. ``grouping_id``
    tells a subtotal from a null key. The overall row exists even without facts.
    """
    base = with_seats(fact).groupBy("city", "subject").agg(seat_sum("sum_plan"))
    agg = base.rollup("city", "subject").agg(F.sum("sum_plan").alias("sum_plan"), F.grouping_id().alias("_g"))
    overall = base.agg(F.sum("sum_plan").alias("sum_plan")).select(
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("subject"), "sum_plan", F.lit(3).cast("long").alias("_g")
    )
    agg = agg.where(F.col("_g") != 3).unionByName(overall)
    grain = (
        F.when(F.col("_g") == 0, F.lit("city_subject")).when(F.col("_g") == 1, F.lit("city")).otherwise(F.lit("all"))
    )
    return agg.select(grain.alias("grain"), "city", "subject", "sum_plan")


SEATS_ROLLUP_SQL = f"""
SELECT CASE grouping_id(city, subject) WHEN 0 THEN 'city_subject' WHEN 1 THEN 'city' ELSE 'all' END AS grain,
       city, subject, sum({SEATS_SQL}) AS sum_plan
FROM admission_plans GROUP BY ROLLUP (city, subject)
"""


def top_majors_by_province(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per source province, the ``k`` valid major codes with the most seats.

    Names are the codes' display names over the whole fact (rows without a
    province included). One aggregation at (province, code) feeds both the
    ranking and the names.
    """
    by_name = (
        with_seats(fact.where(valid_code()))
        .groupBy("city", F.col("major_code").alias("m_code"), "profess")
        .agg(seat_sum("profess_cnt"))
    )
    per_city = by_name.groupBy("city", "m_code").agg(F.sum("profess_cnt").alias("profess_cnt"), F.min("profess").alias("_name"))
    names = per_city.groupBy("m_code").agg(F.min("_name").alias("m_name"))
    ranked = top_k_per_group(per_city.where(F.col("city").isNotNull()), ["city"], "profess_cnt", ["m_code"], k)
    return ranked.join(names, "m_code", "left").select("city", "rank", "m_code", "m_name", "profess_cnt")


TOP_MAJORS_BY_PROVINCE_SQL = f"""
WITH t AS (
  SELECT city, major_code AS m_code, sum({SEATS_SQL}) AS profess_cnt FROM admission_plans
  WHERE city IS NOT NULL AND major_code IS NOT NULL AND major_code <> 'None' GROUP BY city, major_code),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY profess_cnt DESC NULLS LAST, m_code ASC) AS rank FROM t),
n AS (SELECT major_code AS m_code, min(profess) AS m_name FROM admission_plans
      WHERE major_code IS NOT NULL AND profess IS NOT NULL GROUP BY major_code)
SELECT r.city, r.rank, r.m_code, n.m_name, r.profess_cnt FROM r LEFT JOIN n ON r.m_code = n.m_code
WHERE r.rank <= 10
"""


def top_universities_by_province(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per source province, the ``k`` universities offering it the most seats."""
    per_city = (
        with_seats(fact.where(F.col("city").isNotNull() & F.col("uniname").isNotNull()))
        .groupBy("city", "uniname")
        .agg(seat_sum("plan_sum"))
    )
    return top_k_per_group(per_city, ["city"], "plan_sum", ["uniname"], k).select(
        "city", "rank", "uniname", "plan_sum"
    )


TOP_UNIVERSITIES_BY_PROVINCE_SQL = f"""
WITH t AS (
  SELECT city, uniname, sum({SEATS_SQL}) AS plan_sum FROM admission_plans
  WHERE city IS NOT NULL AND uniname IS NOT NULL GROUP BY city, uniname),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY plan_sum DESC NULLS LAST, uniname ASC) AS INTEGER)
      AS rank FROM t)
SELECT city, rank, uniname, plan_sum FROM r WHERE rank <= 10
"""


def seats_by_year_track(fact: DataFrame) -> DataFrame:
    """Rows and seats per (plan year, exam track), year text as given."""
    rows = fact.where(F.col("year").isNotNull() & F.col("subject").isNotNull())
    return with_seats(rows).groupBy("year", "subject").agg(F.count(F.lit(1)).alias("n_rows"), seat_sum("sum_plan"))


SEATS_BY_YEAR_TRACK_SQL = f"""
SELECT year, subject, count(*) AS n_rows, sum({SEATS_SQL}) AS sum_plan FROM admission_plans
WHERE year IS NOT NULL AND subject IS NOT NULL GROUP BY year, subject
"""


def _with_previous_year(per_year: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``prev_seats`` (the same keys' seats in the year before, if that year has rows) and ``change``.

    The window runs over at most one row per plan year and key.
    """
    w = Window.partitionBy(*keys).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year.cast("int") == F.col("year").cast("int") - 1, F.lag("seats").over(w))
    return per_year.select(*keys, "year", "seats", prev.alias("prev_seats")).withColumn(
        "change", F.col("seats") - F.col("prev_seats")
    )


def year_over_year_seats(fact: DataFrame) -> DataFrame:
    """Each university's seats per plan year and the change from the year before."""
    per_year = (
        with_seats(fact.where(F.col("uniname").isNotNull() & F.col("year").isin(*PLAN_YEARS)))
        .groupBy("uniname", "year")
        .agg(seat_sum("seats"))
    )
    return _with_previous_year(per_year, ["uniname"])


def province_year_seats(fact: DataFrame) -> DataFrame:
    """Seats offered to each source province per plan year and the change from the year before.

    Every year that the data names counts, however its text is written.
    """
    named = fact.withColumn("year", plan_year().cast("string"))
    per_year = (
        with_seats(named.where(F.col("city").isNotNull() & F.col("year").isNotNull()))
        .groupBy("city", "year")
        .agg(seat_sum("seats"))
    )
    return _with_previous_year(per_year, ["city"])


PROVINCE_YEAR_SEATS_SQL = f"""
WITH y AS (
  SELECT city, CAST({PLAN_YEAR_SQL} AS VARCHAR) AS year, sum({SEATS_SQL}) AS seats FROM admission_plans
  WHERE city IS NOT NULL AND {PLAN_YEAR_SQL} IS NOT NULL GROUP BY ALL)
SELECT a.city, a.year, a.seats, b.seats AS prev_seats, a.seats - b.seats AS change
FROM y a LEFT JOIN y b ON a.city = b.city AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1
"""


YEAR_OVER_YEAR_SEATS_SQL = f"""
WITH y AS (
  SELECT uniname, year, sum({SEATS_SQL}) AS seats FROM admission_plans
  WHERE uniname IS NOT NULL AND year IN ({_YEARS_SQL}) GROUP BY uniname, year)
SELECT a.uniname, a.year, a.seats, b.seats AS prev_seats, a.seats - b.seats AS change
FROM y a LEFT JOIN y b ON a.uniname = b.uniname AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1
"""


def new_majors_by_year(fact: DataFrame) -> DataFrame:
    """(university, code, year) offered in 2020 or 2021 but not by that university the year before.

    One aggregation marks the plan years of each (university, code) as bits of
    a number, combined map-side, and each year is kept when the bit of the year
    before is missing.
    """
    place = F.array_position(F.array(*map(F.lit, PLAN_YEARS)), F.col("year")).cast("int") - 1
    years = (
        fact.where(F.col("uniname").isNotNull() & valid_code() & F.col("year").isin(*PLAN_YEARS))
        .groupBy("uniname", F.col("major_code").alias("m_code"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), place)).alias("_years"))
    )
    new = [
        F.when(F.col("_years").bitwiseAND(3 << (i - 1)) == (1 << i), F.lit(PLAN_YEARS[i])) for i in range(1, len(PLAN_YEARS))
    ]
    return years.select("uniname", "m_code", F.explode(F.array_compact(F.array(*new))).alias("year"))


NEW_MAJORS_BY_YEAR_SQL = f"""
WITH o AS (
  SELECT DISTINCT uniname, major_code AS m_code, year FROM admission_plans
  WHERE uniname IS NOT NULL AND major_code IS NOT NULL AND major_code <> 'None' AND year IN ({_YEARS_SQL}))
SELECT a.uniname, a.m_code, a.year FROM o a
WHERE a.year <> '2019' AND NOT EXISTS (
  SELECT 1 FROM o b WHERE b.uniname = a.uniname AND b.m_code = a.m_code
  AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1)
"""


def cumulative_university_share(fact: DataFrame) -> DataFrame:
    """Universities ranked by seats with the running share of all seats they hold."""
    ranked = running_share(
        university_totals(fact),
        order=[F.col("plan_sum").desc_nulls_last(), F.col("uniname").asc()],
        value="plan_sum",
    )
    return ranked.select(
        "uniname", "rank", "plan_sum", "cum_sum", ratio("cum_sum", "_grand_total").alias("cum_share")
    )


CUMULATIVE_UNIVERSITY_SHARE_SQL = f"""
WITH u AS (
  SELECT uniname, sum({SEATS_SQL}) AS plan_sum FROM admission_plans WHERE uniname IS NOT NULL GROUP BY uniname),
r AS (
  SELECT uniname, plan_sum,
         row_number() OVER (ORDER BY plan_sum DESC NULLS LAST, uniname ASC) AS rank,
         sum(coalesce(plan_sum, 0)) OVER (ORDER BY plan_sum DESC NULLS LAST, uniname ASC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sum
  FROM u)
SELECT uniname, rank, plan_sum, cum_sum, cum_sum / nullif((SELECT sum(plan_sum) FROM u), 0) AS cum_share FROM r
"""


def local_admission_share(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of each located university's seats that go to students of its home province."""
    per_city = (
        with_seats(fact.where(F.col("uniname").isNotNull()))
        .groupBy("uniname", "city")
        .agg(seat_sum("s"))
    )
    home = (
        locations.where(F.col("city").isNotNull())
        .select(F.col("uni_name").alias("uniname"), F.col("city").alias("home_city"))
        .distinct()
    )
    joined = per_city.join(home, "uniname", "inner")
    return (
        joined.groupBy("uniname", "home_city")
        .agg(
            sum_if(F.col("city") == F.col("home_city"), F.col("s")).alias("local_seats"),
            F.sum("s").alias("all_seats"),
        )
        .withColumn("local_share", ratio("local_seats", "all_seats"))
    )


LOCAL_ADMISSION_SHARE_SQL = f"""
SELECT a.uniname, l.city AS home_city,
       sum(CASE WHEN a.city = l.city THEN {SEATS_SQL} END) AS local_seats,
       sum({SEATS_SQL}) AS all_seats,
       sum(CASE WHEN a.city = l.city THEN {SEATS_SQL} END) / nullif(sum({SEATS_SQL}), 0) AS local_share
FROM admission_plans a JOIN university_locations l ON a.uniname = l.uni_name
WHERE a.uniname IS NOT NULL AND l.city IS NOT NULL
GROUP BY a.uniname, l.city
"""


def tier_seats_by_province(fact: DataFrame, list_985: DataFrame, list_211: DataFrame) -> DataFrame:
    """Seats each source province gets from 985 and 211 universities and their shares.

    Lists are taken as sets. The fact is first reduced to one row per
    (province, university); the list flags are then joined to that.
    """
    per_uni = (
        with_seats(fact.where(F.col("city").isNotNull()))
        .groupBy("city", "uniname")
        .agg(seat_sum("s"))
    )
    flag_985 = list_985.select(F.col("uni_name").alias("uniname")).distinct().withColumn("_in985", F.lit(True))
    flag_211 = list_211.select(F.col("uni_name").alias("uniname")).distinct().withColumn("_in211", F.lit(True))
    flagged = per_uni.join(flag_985, "uniname", "left").join(flag_211, "uniname", "left")
    return (
        flagged.groupBy("city")
        .agg(
            sum_if(F.col("_in985"), F.col("s")).alias("seats_985"),
            sum_if(F.col("_in211"), F.col("s")).alias("seats_211"),
            F.sum("s").alias("all_seats"),
        )
        .withColumn("share_985", ratio("seats_985", "all_seats"))
        .withColumn("share_211", ratio("seats_211", "all_seats"))
    )


TIER_SEATS_BY_PROVINCE_SQL = f"""
WITH a AS (
  SELECT city, uniname, {SEATS_SQL} AS s,
         uniname IN (SELECT uni_name FROM list_985) AS in985,
         uniname IN (SELECT uni_name FROM list_211) AS in211
  FROM admission_plans WHERE city IS NOT NULL)
SELECT city, sum(CASE WHEN in985 THEN s END) AS seats_985, sum(CASE WHEN in211 THEN s END) AS seats_211,
       sum(s) AS all_seats,
       sum(CASE WHEN in985 THEN s END) / nullif(sum(s), 0) AS share_985,
       sum(CASE WHEN in211 THEN s END) / nullif(sum(s), 0) AS share_211
FROM a GROUP BY city
"""


def major_offer_breadth(fact: DataFrame) -> DataFrame:
    """Per valid major code: distinct universities, distinct source provinces, seats.

    Seats are first summed per (code, university, province), a grain bounded
    by the combinations that occur; the distinct counts then run over those
    rows instead of expanding every fact row once per distinct count.
    """
    base = (
        with_seats(fact.where(valid_code()))
        .groupBy(F.col("major_code").alias("m_code"), "uniname", "city")
        .agg(F.sum(SEATS).alias("s"))
    )
    return base.groupBy("m_code").agg(
        F.count_distinct("uniname").alias("n_universities"),
        F.count_distinct("city").alias("n_provinces"),
        F.sum("s").alias("seats"),
    )


MAJOR_OFFER_BREADTH_SQL = f"""
SELECT major_code AS m_code, count(DISTINCT uniname) AS n_universities, count(DISTINCT city) AS n_provinces,
       sum({SEATS_SQL}) AS seats
FROM admission_plans WHERE major_code IS NOT NULL AND major_code <> 'None' GROUP BY major_code
"""


def university_major_count(fact: DataFrame) -> DataFrame:
    """Per university: distinct valid codes, distinct names, distinct source provinces, seats.

    As in :func:`major_offer_breadth`, seats are first summed per
    (university, code, name, province) and the distinct counts run over that.
    """
    code = F.when(valid_code(), F.col("major_code"))
    base = (
        with_seats(fact.where(F.col("uniname").isNotNull()))
        .groupBy("uniname", code.alias("_code"), "profess", "city")
        .agg(F.sum(SEATS).alias("s"))
    )
    return base.groupBy("uniname").agg(
        F.count_distinct("_code").alias("n_codes"),
        F.count_distinct("profess").alias("n_names"),
        F.count_distinct("city").alias("n_provinces"),
        F.sum("s").alias("seats"),
    )


UNIVERSITY_MAJOR_COUNT_SQL = f"""
SELECT uniname,
       count(DISTINCT CASE WHEN major_code <> 'None' THEN major_code END) AS n_codes,
       count(DISTINCT profess) AS n_names, count(DISTINCT city) AS n_provinces, sum({SEATS_SQL}) AS seats
FROM admission_plans WHERE uniname IS NOT NULL GROUP BY uniname
"""


def counted_seats(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and seats per distinct key tuple, null being a value of its own."""
    return with_seats(fact).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), seat_sum("sum_plan"))


def seats_by_batch_level(fact: DataFrame) -> DataFrame:
    """Rows and seats per degree level and admission batch, null being a value."""
    return counted_seats(fact, ["level", "batch"])


def training_type_seats(fact: DataFrame) -> DataFrame:
    """Rows and seats per training type and plan status (joint programmes, special plans), null being a value."""
    return counted_seats(fact, ["type", "state"])


SEATS_BY_BATCH_LEVEL_SQL = f"""
SELECT level, batch, count(*) AS n_rows, sum({SEATS_SQL}) AS sum_plan FROM admission_plans GROUP BY level, batch
"""

TRAINING_TYPE_SEATS_SQL = f"""
SELECT type, state, count(*) AS n_rows, sum({SEATS_SQL}) AS sum_plan FROM admission_plans GROUP BY type, state
"""


def seats_by_category(fact: DataFrame) -> DataFrame:
    """Per (major category, exam track): distinct valid codes and seats."""
    code = F.when(valid_code(), F.col("major_code"))
    return (
        with_seats(fact.where(F.col("sub_type").isNotNull()))
        .groupBy("sub_type", "subject")
        .agg(F.count_distinct(code).alias("n_codes"), seat_sum("sum_plan"))
    )


SEATS_BY_CATEGORY_SQL = f"""
SELECT sub_type, subject, count(DISTINCT CASE WHEN major_code <> 'None' THEN major_code END) AS n_codes,
       sum({SEATS_SQL}) AS sum_plan
FROM admission_plans WHERE sub_type IS NOT NULL GROUP BY sub_type, subject
"""

# Seat-count bins of the histogram: (label, lower bound inclusive), ascending.
PLAN_BINS = [("below_1", None), ("1", 1), ("2-5", 2), ("6-10", 6), ("11-50", 11), ("51-100", 51), ("above_100", 101)]


def plan_size_histogram(fact: DataFrame) -> DataFrame:
    """Plan records per seat-count bin, with their seats; rows without seats go to ``no_value``."""
    s = F.col(SEATS)
    bin_col = F.when(s.isNull(), F.lit("no_value"))
    for (label, _), (_, upper) in zip(PLAN_BINS, PLAN_BINS[1:]):
        bin_col = bin_col.when(s < F.lit(upper), F.lit(label))
    bin_col = bin_col.otherwise(F.lit(PLAN_BINS[-1][0]))
    return (
        with_seats(fact)
        .groupBy(bin_col.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(s).alias("seats"))
    )


PLAN_SIZE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT {SEATS_SQL} AS x FROM admission_plans)
SELECT CASE WHEN x IS NULL THEN 'no_value' WHEN x < 1 THEN 'below_1' WHEN x < 2 THEN '1' WHEN x < 6 THEN '2-5'
            WHEN x < 11 THEN '6-10' WHEN x < 51 THEN '11-50' WHEN x < 101 THEN '51-100' ELSE 'above_100' END AS bin,
       count(*) AS n_rows, sum(x) AS seats
FROM s GROUP BY 1
"""


def vocational_share_by_province(fact: DataFrame) -> DataFrame:
    """Bachelor and vocational seats per source province and the vocational share."""
    agg = (
        with_seats(fact.where(F.col("city").isNotNull()))
        .groupBy("city")
        .agg(
            sum_if(F.col("level") == F.lit(BACHELOR), F.col(SEATS)).alias("bachelor_seats"),
            sum_if(F.col("level") == F.lit(VOCATIONAL), F.col(SEATS)).alias("vocational_seats"),
        )
    )
    voc = F.coalesce(F.col("vocational_seats"), F.lit(0.0))
    both = F.coalesce(F.col("bachelor_seats"), F.lit(0.0)) + voc
    return agg.withColumn("vocational_share", ratio(voc, both))


VOCATIONAL_SHARE_BY_PROVINCE_SQL = f"""
WITH a AS (
  SELECT city, sum(CASE WHEN level = '{BACHELOR}' THEN {SEATS_SQL} END) AS bachelor_seats,
         sum(CASE WHEN level = '{VOCATIONAL}' THEN {SEATS_SQL} END) AS vocational_seats
  FROM admission_plans WHERE city IS NOT NULL GROUP BY city)
SELECT city, bachelor_seats, vocational_seats,
       coalesce(vocational_seats, 0) / nullif(coalesce(bachelor_seats, 0) + coalesce(vocational_seats, 0), 0)
       AS vocational_share
FROM a
"""


def track_share_by_province(fact: DataFrame) -> DataFrame:
    """Liberal-arts and science seats per source province and the liberal-arts share."""
    subject = F.col("subject")
    return (
        with_seats(fact.where(F.col("city").isNotNull()))
        .groupBy("city")
        .agg(
            sum_if(subject == F.lit(LIBERAL_ARTS), F.col(SEATS)).alias("la_sum"),
            sum_if(subject == F.lit(SCIENCE), F.col(SEATS)).alias("s_sum"),
            seat_sum("all_sum"),
        )
        .withColumn("la_share", ratio("la_sum", "all_sum"))
    )


TRACK_SHARE_BY_PROVINCE_SQL = f"""
SELECT city, sum(CASE WHEN subject = '{LIBERAL_ARTS}' THEN {SEATS_SQL} END) AS la_sum,
       sum(CASE WHEN subject = '{SCIENCE}' THEN {SEATS_SQL} END) AS s_sum,
       sum({SEATS_SQL}) AS all_sum,
       sum(CASE WHEN subject = '{LIBERAL_ARTS}' THEN {SEATS_SQL} END) / nullif(sum({SEATS_SQL}), 0) AS la_share
FROM admission_plans WHERE city IS NOT NULL GROUP BY city
"""


def students_by_province(fact: DataFrame) -> DataFrame:
    """Exact number of distinct student ids per source province."""
    return (
        fact.where(F.col("city").isNotNull() & F.col("sid").isNotNull())
        .groupBy("city")
        .agg(F.count_distinct("sid").alias("n_students"))
    )


STUDENTS_BY_PROVINCE_SQL = """
SELECT city, count(DISTINCT sid) AS n_students FROM admission_plans
WHERE city IS NOT NULL AND sid IS NOT NULL GROUP BY city
"""


def university_name_variants(fact: DataFrame) -> DataFrame:
    """Spellings of university names that normalise (NFKC, trimmed) to a shared name.

    Rows are counted per spelling first; the Python normaliser then sees each
    distinct spelling once, never the fact's rows.
    """
    counts = fact.where(F.col("uniname").isNotNull()).groupBy("uniname").agg(F.count(F.lit(1)).alias("n_rows"))
    named = counts.withColumn("normalised", nfkc_trim("uniname"))
    w = Window.partitionBy("normalised")
    return (
        named.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("uniname", "normalised", "n_rows")
    )


def seats_by_university_code(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Seats and rows per university code, with the registered name and home province."""
    per_code = (
        with_seats(fact.where(F.col("unicode").isNotNull()))
        .groupBy("unicode")
        .agg(seat_sum("seats"), F.count(F.lit(1)).alias("n_rows"))
    )
    registry = locations.select("unicode", "uni_name", "city")
    return per_code.join(registry, "unicode", "left").select("unicode", "uni_name", "city", "seats", "n_rows")


SEATS_BY_UNIVERSITY_CODE_SQL = f"""
WITH p AS (SELECT unicode, sum({SEATS_SQL}) AS seats, count(*) AS n_rows FROM admission_plans
           WHERE unicode IS NOT NULL GROUP BY unicode)
SELECT p.unicode, l.uni_name, l.city, p.seats, p.n_rows FROM p LEFT JOIN university_locations l ON p.unicode = l.unicode
"""


def seats_by_study_length(fact: DataFrame) -> DataFrame:
    """Rows and seats per degree level and years of study (``stu_time``), null being a value."""
    return counted_seats(fact, ["level", "stu_time"])


SEATS_BY_STUDY_LENGTH_SQL = f"""
SELECT level, stu_time, count(*) AS n_rows, sum({SEATS_SQL}) AS sum_plan FROM admission_plans GROUP BY level, stu_time
"""
