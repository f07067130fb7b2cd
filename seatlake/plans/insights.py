"""Analyses without a single right answer: seat forecasts, exam-track inference, province clusters.

All three are built from grouped aggregates of the fact, so the work stays
in Spark and grows with the data; only per-key summaries are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.functions.seats import ascii_trim
from seatlake.operators.join import ratio, scalar_value
from seatlake.session import work_root
from seatlake.plans.common import LIBERAL_ARTS, PLAN_YEAR_SQL, SCIENCE, SEATS, SEATS_SQL, plan_year, seat_sum, valid_code, with_seats

# Forecasts -------------------------------------------------------------------------------


# How far a forecast follows the trend from the mean of the years: one or two
# yearly differences are mostly chance. 1 is the plain least-squares line.
TREND = 0.25


def seat_forecast(fact: DataFrame) -> DataFrame:
    """Planned seats per (university, major code) in the year after the latest one in the data.

    Seats are summed per university, code and plan year; a straight line is
    fitted through the yearly totals (closed form from five sums, so one
    aggregation fits every pair), flattened to ``TREND`` of its slope and
    evaluated in the common target year. One observed year gives a flat
    forecast. Forecasts are clipped at 0. Columns: uniname, m_code, n_years,
    last_year, last_seats, forecast_year, forecast_seats.
    """
    yearly = (
        with_seats(fact.where(F.col("uniname").isNotNull() & valid_code()))
        .groupBy("uniname", F.col("major_code").alias("m_code"), plan_year().cast("double").alias("x"))
        .agg(seat_sum("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    fit = yearly.groupBy("uniname", "m_code").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("x").alias("last_x"),
        F.max_by("y", "x").alias("last_seats"),
    )
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n_years", "sx", "sy", "sxy", "sxx"))
    slope = F.when(n >= 2, (n * sxy - sx * sy) / (n * sxx - sx * sx)).otherwise(F.lit(0.0))
    target = scalar_value(yearly.agg((F.max("x") + 1).alias("target")), "target")
    estimate = sy / n + TREND * slope * (target - sx / n)
    return fit.select(
        "uniname",
        "m_code",
        "n_years",
        F.col("last_x").cast("int").cast("string").alias("last_year"),
        "last_seats",
        target.cast("int").cast("string").alias("forecast_year"),
        F.greatest(estimate, F.lit(0.0)).alias("forecast_seats"),
    )


SEAT_FORECAST_SQL = f"""
WITH yearly AS (
  SELECT uniname, major_code AS m_code, CAST({PLAN_YEAR_SQL} AS DOUBLE) AS x, sum({SEATS_SQL}) AS y FROM admission_plans
  WHERE uniname IS NOT NULL AND major_code IS NOT NULL AND major_code <> 'None' AND {PLAN_YEAR_SQL} IS NOT NULL
  GROUP BY ALL HAVING sum({SEATS_SQL}) IS NOT NULL),
fit AS (
  SELECT uniname, m_code, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx,
         max(x) AS last_x, arg_max(y, x) AS last_seats FROM yearly GROUP BY uniname, m_code),
target AS (SELECT max(x) + 1 AS t FROM yearly)
SELECT uniname, m_code, n AS n_years, CAST(CAST(last_x AS INTEGER) AS VARCHAR) AS last_year, last_seats,
       CAST(CAST(t AS INTEGER) AS VARCHAR) AS forecast_year,
       greatest(sy / n + {TREND} * (CASE WHEN n >= 2 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) ELSE 0 END)
                * (t - sx / n), 0) AS forecast_seats
FROM fit, target
"""

# Exam-track inference --------------------------------------------------------------------

# Exam tracks taken as standard spellings: science, liberal arts, combined, arts, sports.
STANDARD_TRACKS = (SCIENCE, LIBERAL_ARTS, "综合", "艺术类", "体育类")
# Other spellings of a standard track: "science" and "liberal arts" in their short forms.
TRACK_SYNONYMS = {"理科": SCIENCE, "文科": LIBERAL_ARTS}
# What a row without a usable track is judged by, from coarse to fine.
EVIDENCE_LEVELS = [
    [],
    ["sub_type"],
    ["major_code"],
    ["major_code", "city"],
    ["uniname", "major_code"],
    ["uniname", "major_code", "city"],
]
EVIDENCE_KEYS = ["uniname", "major_code", "sub_type", "city"]
# Rows that the estimate of the coarser level counts for at the next finer one.
PRIOR_ROWS = 100.0


def spelled_track(col) -> F.Column:
    """The standard track a spelling stands for (trimmed, synonyms mapped), or null."""
    trimmed = ascii_trim(col)
    mapped = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in TRACK_SYNONYMS.items() for x in kv]), trimmed), trimmed
    )
    return F.when(mapped.isin(*STANDARD_TRACKS), mapped)


def track_inference(fact: DataFrame) -> DataFrame:
    """The exam track of each row whose subject is missing or not a standard spelling.

    A padded or synonym spelling is mapped to its standard track. Otherwise
    the shares of the standard tracks are estimated from coarse to fine (see
    ``EVIDENCE_LEVELS``): at every level they are the track counts of its rows
    mixed with ``PRIOR_ROWS`` rows of the coarser estimate, so thin evidence
    counts little and none is dropped. The largest share decides. This is done
    once for each distinct key. Columns: id, fetched_at, subject (as recorded),
    inferred_subject, method (respelled or inferred), confidence (the share; 1
    for a respelling).
    """
    work_root(fact.sparkSession)
    spelled = fact.withColumn("track", spelled_track(F.col("subject")))
    standard = F.coalesce(F.col("subject").isin(*STANDARD_TRACKS), F.lit(False))
    counts = [f"n{i}" for i in range(len(STANDARD_TRACKS))]
    fine = (
        spelled.groupBy(*EVIDENCE_KEYS)
        .agg(
            *[F.count_if(standard & (F.col("track") == track)).alias(n) for n, track in zip(counts, STANDARD_TRACKS)],
            F.count_if(F.col("track").isNull()).alias("open"),
        )
        .checkpoint(eager=True)
    )
    keys = fine.where("open > 0").select(*EVIDENCE_KEYS, *[F.lit(1 / len(counts)).alias(f"p{i}") for i in range(len(counts))])
    for level in EVIDENCE_LEVELS:
        known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in level], F.lit(True))
        seen = fine.where(known).groupBy(*level).agg(*[F.sum(n).alias(n) for n in counts])
        # Without keys there is one row: the national counts.
        keys = keys.join(seen, level, "left") if level else keys.join(F.broadcast(seen))
        total = reduce(lambda a, b: a + b, [F.coalesce(n, F.lit(0)) for n in counts])
        keys = keys.select(*EVIDENCE_KEYS, *[
            ((F.coalesce(n, F.lit(0)) + PRIOR_ROWS * F.col(f"p{i}")) / (total + PRIOR_ROWS)).alias(f"p{i}") for i, n in enumerate(counts)
        ])
    best = F.array_max(F.array(*[F.struct(F.col(f"p{i}").alias("share"), F.lit(track).alias("track")) for i, track in enumerate(STANDARD_TRACKS)]))
    judged = keys.select(*[F.col(k).alias(f"_{k}") for k in EVIDENCE_KEYS], best.alias("best"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in EVIDENCE_KEYS])
    inferred = spelled.where(F.col("track").isNull()).join(judged, same).select(
        "id", "fetched_at", "subject", F.col("best.track").alias("inferred_subject"), F.lit("inferred").alias("method"), F.col("best.share").alias("confidence")
    )
    respelled = spelled.where(F.col("track").isNotNull() & ~standard).select(
        "id", "fetched_at", "subject", F.col("track").alias("inferred_subject"), F.lit("respelled").alias("method"), F.lit(1.0).alias("confidence")
    )
    return respelled.unionByName(inferred)


# Province clusters -----------------------------------------------------------------------


def province_mix(fact: DataFrame) -> DataFrame:
    """Per source province, the share of its seats in each exam track and each major category.

    One aggregation per (province, track, category) is checkpointed and
    re-aggregated into the long table (province, feature, share), which is
    small: provinces times tracks plus categories. Only positive seats count.
    """
    return _province_features(fact)[0]


def _province_features(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    work_root(fact.sparkSession)
    s = F.col(SEATS)
    fine = (
        with_seats(fact.withColumn("city", ascii_trim(F.col("city"))).where("city != ''"))
        .groupBy("city", spelled_track(F.col("subject")).alias("track"), "sub_type")
        .agg(F.sum(F.when(s > 0, s)).alias("s_pos"), F.sum(s).alias("s_all"))
        .checkpoint(eager=True)
    )
    by_track = fine.where(F.col("track").isNotNull()).groupBy(
        "city", F.concat(F.lit("track:"), F.col("track")).alias("feature")
    ).agg(F.sum("s_pos").alias("s"))
    by_category = fine.where(F.col("sub_type").isNotNull()).groupBy(
        "city", F.concat(F.lit("category:"), F.col("sub_type")).alias("feature")
    ).agg(F.sum("s_pos").alias("s"))
    totals = fine.groupBy("city").agg(F.sum("s_pos").alias("pos_seats"), F.sum("s_all").alias("all_seats"))
    mix = (
        by_track.unionByName(by_category)
        .join(totals, "city")
        .where(F.col("s").isNotNull())
        .select("city", "feature", ratio("s", "pos_seats").alias("share"))
    )
    return mix, totals.select("city", "all_seats")


def province_major_clusters(fact: DataFrame, k: int = 4, seed: int = 17) -> DataFrame:
    """Cluster source provinces by their mix of exam tracks and major categories (k-means).

    Names are trimmed first. Fewer provinces than ``k`` give fewer clusters.
    Columns: city, cluster, all_seats, and the province's largest category
    and its share, to help read the clusters.
    """
    mix, seats = _province_features(fact)
    wide = mix.groupBy("city").pivot("feature").agg(F.first("share")).na.fill(0.0)
    feature_cols = [c for c in wide.columns if c != "city"]
    # One row per province: a bounded input, sorted into one partition so the
    # seeded k-means sees the same rows in the same order on every run.
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(wide.orderBy("city").coalesce(1))
    if vectors.select("features").distinct().limit(2).count() < 2:  # one mix only: nothing to tell apart
        assigned = vectors.select("city", F.lit(0).alias("cluster"))
    else:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
        assigned = model.transform(vectors).select("city", F.col("cluster").cast("int").alias("cluster"))
    top = (
        mix.where(F.col("feature").startswith("category:"))
        .withColumn("_r", F.row_number().over(Window.partitionBy("city").orderBy(F.desc("share"), "feature")))
        .where(F.col("_r") == 1)
        .select("city", F.regexp_replace("feature", "^category:", "").alias("top_category"), F.col("share").alias("top_share"))
    )
    return assigned.join(seats, "city").join(top, "city", "left")
