"""Ten hand-made plan rows exercising nulls, placeholders, ties and duplicate list entries.

Province and university names are invented for the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from seatlake.plans import reports
from seatlake.schema import FACT_SCHEMA
from tests.conftest import assert_same_rows

ROWS = [
    # city, subject, major_code, profess, plan, uniname
    ("甲省", "文史", "010101", "哲学", "10", "A大学"),
    ("甲省", "理工", "080101K", "力学(实验班)", "20", "A大学"),
    ("乙省", "理工", "080101K", "力学", "5", "B大学"),
    ("乙省", "文史", "None", "未分类", "100", "B大学"),
    (None, "理工", "020202", None, "25", "C学院"),
    ("甲省", "综合", None, "其他", "7", None),
    ("丙省", "文史", "030303", "法学", "None", "C学院"),
    ("乙省", "理工", "040404", "", "10", "C学院"),
    ("乙省", "理工", "040404", "教育学", "", "C学院"),
    ("戊省", "文史", "050505", "英语", "23", "D学院"),
]


@pytest.fixture(scope="module")
def fixture(spark):
    at = datetime.datetime(2021, 7, 1)
    data = []
    for i, (city, subject, code, name, plan, uni) in enumerate(ROWS):
        row = {f.name: None for f in FACT_SCHEMA.fields}
        row.update(id=str(i), city=city, subject=subject, major_code=code, profess=name, plan=plan, uniname=uni)
        row["fetched_at"] = at
        data.append(tuple(row[f.name] for f in FACT_SCHEMA.fields))
    fact = spark.createDataFrame(data, FACT_SCHEMA)
    provinces = spark.createDataFrame([(p,) for p in ["甲省", "乙省", "丙省", "丁省"]], "p_name string")
    l985 = spark.createDataFrame([("A大学",), ("Z大学",)], "uni_name string")
    l211 = spark.createDataFrame([("A大学",), ("B大学",), ("B大学",)], "uni_name string")
    return fact, provinces, l985, l211


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_seats_by_source(fixture):
    fact, *_ = fixture
    assert_same_rows(rows(reports.seats_by_source(fact)), [("甲省", 37), ("乙省", 115), ("丙省", None), ("戊省", 23)])


def test_canonical_names(fixture):
    fact, *_ = fixture
    expected = [
        ("010101", "哲学"),
        ("030303", "法学"),
        ("040404", ""),
        ("050505", "英语"),
        ("080101K", "力学"),
        ("None", "未分类"),
    ]
    assert_same_rows(rows(reports.major_canonical_name(fact)), expected)


def test_top_and_bottom_majors(fixture):
    fact, *_ = fixture
    assert_same_rows(rows(reports.top_majors(fact, 2)), [("020202", None, 25), ("080101K", "力学", 25)])
    assert_same_rows(rows(reports.bottom_majors(fact, 2)), [("030303", "法学", None), ("010101", "哲学", 10)])


def test_seats_by_province(fixture):
    fact, provinces, *_ = fixture
    expected = [("甲省", 37), ("乙省", 115), ("丙省", None), ("丁省", None)]
    assert_same_rows(rows(reports.seats_by_province(fact, provinces)), expected)


def test_top_universities(fixture):
    fact, *_ = fixture
    assert_same_rows(rows(reports.top_universities(fact, 2)), [("B大学", 105), ("C学院", 35)])


def test_tracks_and_total(fixture):
    fact, *_ = fixture
    assert rows(reports.liberal_arts_seats(fact)) == [("文史", 133.0)]
    assert rows(reports.science_seats(fact)) == [("理工", 60.0)]
    assert rows(reports.total_seats(fact)) == [(200.0,)]


def test_shares(fixture):
    fact, _, l985, l211 = fixture
    assert_same_rows(rows(reports.share_985(fact, l985)), [("A大学", 30, 0.15)])
    assert_same_rows(rows(reports.share_211(fact, l211)), [("A大学", 30, 0.15), ("B大学", 210, 1.05)])


def test_track_without_rows_gives_no_row(fixture):
    fact, *_ = fixture
    assert reports.track_seats(fact.where(F.col("subject") != "文史"), "文史", "la_sum").count() == 0


def test_total_of_empty_fact_is_null(fixture):
    fact, *_ = fixture
    assert rows(reports.total_seats(fact.limit(0))) == [(None,)]


def test_zero_total_gives_null_ratio(spark, fixture):
    fact, _, l985, _ = fixture
    zeroed = fact.withColumn("plan", F.lit("0"))
    assert_same_rows(rows(reports.share_985(zeroed, l985)), [("A大学", 0, None)])


def test_empty_lists_give_no_rows(spark, fixture):
    fact, *_ = fixture
    empty_names = spark.createDataFrame([], "uni_name string")
    empty_provinces = spark.createDataFrame([], "p_name string")
    assert reports.share_985(fact, empty_names).count() == 0
    assert reports.seats_by_province(fact, empty_provinces).count() == 0


def test_summaries_give_the_same_reports(spark, fixture):
    fact, provinces, l985, l211 = fixture
    seats = reports.seat_summaries(fact)
    for grain, make in (
        ("source", reports.seats_by_source),
        ("major", reports.major_canonical_name),
        ("major", lambda f: reports.top_majors(f, 2)),
        ("major", lambda f: reports.bottom_majors(f, 2)),
        ("university", lambda f: reports.top_universities(f, 2)),
        ("track", reports.liberal_arts_seats),
        ("total", reports.total_seats),
        ("source", lambda f: reports.seats_by_province(f, provinces)),
    ):
        assert_same_rows(rows(make(seats[grain])), rows(make(fact)))
