"""Comparisons and figures over time against plain Python, on small made-up plans."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from seatlake.operators.similar import most_similar
from seatlake.operators.skyline import skyline
from seatlake.plans import comparisons, history, jobs, quality, rules, students
from seatlake.schema import FACT_COLUMNS, FACT_SCHEMA
from seatlake.sources.tables import read_admissions
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


def records(spark, rows):
    """A fact with the given columns; the rest is null."""
    return spark.createDataFrame([tuple({"fetched_at": datetime(2021, 6, 1), **row}.get(c) for c in FACT_COLUMNS) for row in rows], FACT_SCHEMA)


@pytest.mark.parametrize("k", [1, 5])
def test_most_similar_sets_match_all_pairs(spark, k):
    random = Random(k)
    # One member is in every set, and some sets are copies, subsets or have only that member.
    sets = {f"s{i:02}": {"all"} | set(random.sample([f"m{j}" for j in range(30)], random.choice([0, 1, 3, 8, 15]))) for i in range(60)}
    sets |= {f"copy{i}": set(sets["s03"]) for i in range(8)} | {"alone": {"only here"}}
    expected = []
    for one, mine in sets.items():
        others = sorted((-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in sets.items() if other != one and mine & theirs)
        expected += [(one, rank, other, common, -similarity) for rank, (similarity, other, common) in enumerate(others[:k], 1)]
    rows = spark.createDataFrame([(item, m) for item, ms in sets.items() for m in ms] * 2 + [(None, "all"), ("s01", None)], "item string, member string")
    assert_same_rows(rows_of_spark(most_similar(rows, "item", "member", k)), expected)


def test_most_similar_moves_sets_and_not_their_pairs(spark):
    # Any two of the 300 sets share members, so there are 44,850 pairs.
    rows = spark.range(300).select(F.col("id").cast("string").alias("item"), F.explode(F.sequence(F.lit(0), F.col("id") % 7 + 10)).alias("member"))
    found = most_similar(rows, "item", "member", 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the sets move, once for each block that they meet, and then the best of each set.
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert found.count() == 600


@pytest.mark.parametrize("measures", ["ab", "abc", "abcd"])
def test_skyline_matches_all_pairs(spark, measures):
    random = Random(len(measures))
    # Few different values, so that many rows tie in some measures or in all, and rows on which measures pull apart.
    rows = [(random.choice("xy"), *(random.choice([-1.5, 0.0, 2.0, 2.5, 7.0, 1e9]) for _ in "abcd")) for _ in range(150)]
    rows += [("z", float(i), float(40 - i), float(i % 7), 0.0) for i in range(40)]

    def beats(one, other):
        mine, theirs = (row[1 : 1 + len(measures)] for row in (one, other))
        return one[0] == other[0] and mine != theirs and all(m >= t for m, t in zip(mine, theirs))

    expected = [row for row in rows if not any(beats(other, row) for other in rows)]
    odd = [(None, 1e10, 1e10, 1e10, 1e10), ("x", None, None, None, None)]
    points = spark.createDataFrame(rows + odd, "kind string, a double, b double, c double, d double")
    assert_same_rows(rows_of_spark(skyline(points, list(measures), ["kind"])), expected)
    assert skyline(points.limit(0), list(measures)).count() == 0


def test_student_sketches_merge_for_any_selection(spark):
    tables, folder = data_dir("sf0.01"), tempfile.mkdtemp()
    fact = read_admissions(spark, tables)
    # Batches that overlap, one of them added twice.
    for part in ("2019", "2020", "2020", "20"):
        students.add_student_sketches(fact.where(F.col("year").contains(part)), f"{folder}/sketches")
    students.compact_student_sketches(spark, f"{folder}/sketches", f"{folder}/compact")
    exact = {(city, year): n for city, year, n in duck(tables).execute(students.STUDENT_COUNTS_SQL).fetchall()}
    for name in ("sketches", "compact"):
        got = {(r.city, r.year): r.students_est for r in students.student_counts(spark, f"{folder}/{name}").collect()}
        assert got.keys() == exact.keys() and all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())
    chosen = fact.where("year LIKE '%2020%' OR year LIKE '%2021%'").agg(F.count_distinct(F.when(F.col("city").isNotNull(), F.col("sid")))).first()[0]
    both = students.student_counts(spark, f"{folder}/compact", "year >= 2020").where("city IS NULL AND year IS NULL").first()
    assert abs(both.students_est - chosen) <= 0.05 * chosen


def test_quotas_give_seat_after_seat(spark):
    random = Random(5)
    listed = [(f"p{i}", year, random.choice([3, 50, 50, 700, 9000])) for year in ("2020", "2021") for i in range(12)] + [("none", "2020", 0), ("p1", "2019", None)]
    fact = [
        {"id": str(i), "uniname": f"u{i % 9}", "year": random.choice(["2020", "2021", "2022"]), "city": f"p{random.randrange(13)}", "plan": random.choice(["1", "2.5", "40", "None"])}
        for i in range(120)
    ] + [{"id": "big", "uniname": "big", "year": "2020", "city": "p3", "plan": "5000"}]
    planned = defaultdict(float)
    for row in fact:
        planned[row["uniname"], row["year"], row["city"]] += 0 if row["plan"] == "None" else float(row["plan"])
    expected = []
    for university, year in {key[:2] for key in planned}:
        candidates = {city: n for city, y, n in listed if y == year and n}
        total, quota = int(sum(planned.get((university, year, city), 0) for city in candidates)), dict.fromkeys(candidates, 0)
        for _ in range(total):
            quota[min(candidates, key=lambda city: (-candidates[city] / (2 * quota[city] + 1), city))] += 1
        for city in candidates if total else []:
            seats = planned.get((university, year, city), 0)
            expected.append((university, year, city, candidates[city], seats, quota[city], seats - quota[city]))
    got = comparisons.province_quotas(records(spark, fact), spark.createDataFrame(listed, "city string, year string, candidates long"))
    assert_same_rows(rows_of_spark(got), expected)


def test_a_single_change_is_never_unusual(spark):
    years = [("2019", "10"), ("2020", "500")]
    rows = [{"id": f"a{y}", "uniname": "one", "major_code": "01", "year": y, "plan": p} for y, p in years]
    rows += [{"id": f"{m}{y}", "uniname": "many", "major_code": f"{m:02}", "year": y, "plan": str(10 + m % 3 * (y == "2020") + 90 * (m == 7 and y == "2020"))} for m in range(9) for y, _ in years]
    assert [(r.uniname, r.major_code, r.change, r.usual, r.spread) for r in comparisons.unusual_seat_changes(records(spark, rows)).collect()] == [("many", "07", 91.0, 1.0, 1.0)]


def test_a_day_is_what_was_collected_by_then(spark):
    fact = read_admissions(spark, data_dir("odd"))
    known = {(r.day, r.city): (r.n_records, r.sum_plan) for r in history.plans_as_of(fact).collect()}
    for day in sorted({day for day, _ in known})[::30]:
        then = quality.current_records(fact.where(F.to_date("fetched_at") <= F.lit(day))).where("city IS NOT NULL")
        expected = {r.city: (r.n, r.seats) for r in then.groupBy("city").agg(F.count("*").alias("n"), F.sum("plan").alias("seats")).collect()}
        assert {city: value for (at, city), value in known.items() if at == day} == expected


def test_reports_refreshed_in_any_pieces(spark):
    path = os.path.join(tempfile.mkdtemp(), "reports")
    fact, random = read_admissions(spark, data_dir("sf0.001")), Random(2)
    history.create_reports(spark, path, 4)
    piece = F.pmod(F.xxhash64("id", "fetched_at"), F.lit(3))
    for part in (2, 0, 2, 1):
        history.refresh_reports(spark, fact.where(piece == part), path, 4)
    assert_same_rows(rows_of_spark(history.read_reports(spark, path)), duck(data_dir("sf0.001")).execute(history.STORED_REPORTS_SQL).fetchall())
    # A record moves to another university and loses its seats.
    moved = {"id": "x", "uniname": "A", "plan": "5"}, {"id": "x", "uniname": "B", "plan": "None", "fetched_at": datetime(2021, 6, 2)}
    path += "-moved"
    history.create_reports(spark, path, 2)
    for row in (*moved, moved[0]):
        got = history.refresh_reports(spark, records(spark, [row]), path, 2).collect()
    assert [tuple(row) for row in got] == [("uniname", "B", 1, None)]


def test_planted_rules_are_found_without_their_longer_forms(spark):
    rows = [("p1", "law", "01", f"u{i % 9}", "文史") for i in range(60)] + [("p2", "law", "02", f"u{i % 3}", ["理工", "文科"][i % 2]) for i in range(200)]
    rows += [(" p3", "law", "02", "u1", "理科") for _ in range(50)] + [("p4", None, "03", "", "艺术类") for _ in range(49)]
    got = rules.track_rules(spark.createDataFrame(rows, "city string, sub_type string, major_code string, uniname string, subject string"))
    assert sorted(tuple(r) for r in got.select("city", "major_code", "track", "n_rows", "share").fillna("").collect()) == [
        ("", "01", "文史", 60, 1.0), ("p1", "", "文史", 60, 1.0), ("p3", "", "理工", 50, 1.0)
    ]


def test_a_rerun_replaces_the_stored_catalogue(spark):
    first = jobs.build_offer_catalogue(spark, data_dir("sf0.001"), "offers_rerun").count()
    again = jobs.build_offer_catalogue(spark, data_dir("sf0.001"), "offers_rerun").count()
    assert first == again == spark.table("offers_rerun.offer_catalogue").count()
