"""Forecasts, track inference and clusters: held-out accuracy and structural checks on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatlake.plans import insights
from seatlake.sources.tables import read_admissions
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fact(spark):
    return read_admissions(spark, data_dir("odd"))


def test_track_inference_held_out_accuracy(spark, fact):
    # Hide the track of about a tenth of the rows with a standard track, then infer it back.
    held = F.pmod(F.xxhash64("id", "fetched_at"), F.lit(10)) == 0
    standard = F.col("subject").isin(*insights.STANDARD_TRACKS)
    hidden = fact.withColumn("truth", F.when(held & standard, F.col("subject"))).withColumn(
        "subject", F.when(F.col("truth").isNotNull(), F.lit(None)).otherwise(F.col("subject"))
    )
    truth = hidden.where(F.col("truth").isNotNull()).select("id", "fetched_at", "truth").distinct()
    got = insights.track_inference(hidden.drop("truth")).join(truth, ["id", "fetched_at"])
    n = got.count()
    assert n > 100
    accuracy = got.where(F.col("inferred_subject") == F.col("truth")).count() / n
    majority = truth.groupBy("truth").count().agg(F.max("count")).first()[0] / truth.count()
    assert accuracy >= majority - 0.02


def test_track_inference_respells_padded_tracks(spark, fact):
    got = insights.track_inference(fact).where(F.col("subject").isin(" 理工", "文史 ", "理科")).collect()
    assert got
    assert all(r.method == "respelled" and r.inferred_subject in ("理工", "文史") for r in got)


def plans(spark, rows):
    """A fact with the given columns; the rest is null."""
    names = ["uniname", "major_code", "sub_type", "city", "subject", "year", "plan"]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).selectExpr(
        "*", "string(monotonically_increasing_id()) AS id", "timestamp'2021-06-01' AS fetched_at", "cast(null AS string) AS profess"
    )


def test_track_follows_the_major(spark):
    tracks = {"01": "理工", "02": "文史", "03": "艺术类"}
    rows = [(f"u{i % 7}", code, "s", f"c{i % 5}", track, "2020", "1") for i in range(40) for code, track in tracks.items()]
    rows += [("new", code, None, "c1", None, "2020", "1") for code in tracks] + [(None, None, None, None, "待定", "2020", "1")]
    got = {(r.uniname, r.major_code): r.inferred_subject for r in insights.track_inference(plans(spark, rows)).join(plans(spark, rows), "id").collect()}
    assert {code: got["new", code] for code in tracks} == tracks
    assert got[None, None] in tracks.values()


def test_seat_forecast_has_one_target_year(spark, fact):
    rows = [("u", "01", None, None, None, year, plan) for year, plan in [("2020", "10"), (" 2021", "20"), ("2022年", "30")]]
    rows += [("old", "01", None, None, None, "2019", "7")]
    got = {r.uniname: r for r in insights.seat_forecast(plans(spark, rows)).collect()}
    assert {r.forecast_year for r in got.values()} == {"2023"}
    assert got["u"].last_seats == 30 and abs(got["u"].forecast_seats - (20 + insights.TREND * 20)) < 1e-9
    assert got["old"].forecast_seats == 7


def test_seat_forecast_beats_last_year_on_held_out_plans(spark, fact):
    earlier = insights.seat_forecast(fact.where("year IN ('2019', '2020')")).where("n_years = 2")
    actual = insights.with_seats(fact.where("year = '2021'")).groupBy("uniname", F.col("major_code").alias("m_code")).agg(F.sum("_seats").alias("y"))
    errors = earlier.join(actual, ["uniname", "m_code"]).agg(F.avg(F.abs(F.col("forecast_seats") - F.col("y"))), F.avg(F.abs(F.col("last_seats") - F.col("y")))).first()
    assert errors[0] < errors[1]


def test_planted_province_groups_are_found(spark):
    rows = [("u", "01", f"kind{g}", f"c{g}{i}" + " " * (i % 2), "理工", "2020", "5") for g in range(3) for i in range(4) for _ in range(3)]
    rows += [("u", "01", "kind0", "", "理工", "2020", "5")]
    got = {r.city: r.cluster for r in insights.province_major_clusters(plans(spark, rows), k=3).collect()}
    assert len(got) == 12
    assert len({frozenset(c for c in got if got[c] == k) for k in set(got.values())} & {frozenset(f"c{g}{i}" for i in range(4)) for g in range(3)}) == 3
    assert insights.province_major_clusters(plans(spark, rows[:1])).count() == 1


def test_province_mix_shares(spark, fact):
    mix = insights.province_mix(fact)
    sums = mix.groupBy("city", F.split("feature", ":")[0].alias("kind")).agg(F.sum("share").alias("total")).collect()
    assert sums
    assert all(0 < r.total <= 1 + 1e-9 for r in sums)
