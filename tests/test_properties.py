"""Properties over random small facts: order and partitioning do not change results,
the smallest name equals the first row per code, and provinces plus the
null province add up to the national total."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatlake.operators.aggregate import first_per_key
from seatlake.plans import reports
from seatlake.schema import FACT_SCHEMA
from tests.conftest import assert_same_rows

PLANS = st.sampled_from(["1", "2", " 5", "12 ", "3.0", "None", "", "-", "3人", "１２", "0", None, "400"])
TEXT = st.sampled_from(["甲", "乙", "丙", "", " 甲", None])
CODES = st.sampled_from(["010101", "020202K", "None", "", None, "030303"])
NAMES = st.sampled_from(["哲学", "哲学(实验班)", "法学", "", None, "法学 "])

ROW = st.tuples(TEXT, CODES, NAMES, PLANS, TEXT)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _fact(spark, rows):
    at = datetime.datetime(2021, 7, 1)
    data = []
    for city, code, name, plan, uni in rows:
        row = {f.name: None for f in FACT_SCHEMA.fields}
        row.update(city=city, major_code=code, profess=name, plan=plan, uniname=uni, fetched_at=at)
        data.append(tuple(row[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(data, FACT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_results_ignore_order_and_partitions(spark, data, parts):
    fact = _fact(spark, data)
    shuffled = _fact(spark, list(reversed(data))).repartition(parts)
    for report in (reports.seats_by_source, reports.top_majors, reports.bottom_majors, reports.top_universities):
        assert_same_rows(rows(report(shuffled)), rows(report(fact)))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_smallest_name_is_first_row_per_code(spark, data):
    fact = _fact(spark, data).where(F.col("major_code").isNotNull() & F.col("profess").isNotNull())
    first = first_per_key(
        fact.select(F.col("major_code").alias("m_code"), F.col("profess").alias("m_name")), ["m_code"], [F.col("m_name")]
    )
    assert_same_rows(rows(reports.major_canonical_name(fact)), rows(first))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_provinces_and_null_province_add_up(spark, data):
    fact = _fact(spark, data)
    by_source = [r.sum_plan for r in reports.seats_by_source(fact).collect() if r.sum_plan is not None]
    null_city = reports.total_seats(fact.where(F.col("city").isNull())).first().number1
    total = reports.total_seats(fact).first().number1
    parts = by_source + ([null_city] if null_city is not None else [])
    if total is None:
        assert not parts
    else:
        assert abs(sum(parts) - total) < 1e-9


def _python_seats(text):
    import math
    import re

    if text is None:
        return None
    stripped = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, flags=re.ASCII):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="0123456789.eE+- \t\nNaIifd人１x", max_size=8), min_size=1, max_size=200))
def test_seat_parser_matches_python(spark, texts):
    from seatlake.functions.seats import seats

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, plan string")
    got = {r.i: r.s for r in df.select("i", seats("plan").alias("s")).collect()}
    for i, t in enumerate(texts):
        expected = _python_seats(t)
        assert got[i] == expected, (t, got[i], expected)
