"""Seat parsing, text cleaning and delimited-text parsing on small built rows."""

from __future__ import annotations

from seatlake.functions.seats import seats
from seatlake.functions.text import clean_text, is_padded

SEAT_CASES = [
    ("7", 7.0),
    ("3.0", 3.0),
    ("1e2", 100.0),
    (" 5", 5.0),
    ("12 ", 12.0),
    ("\t8\n", 8.0),
    (".5", 0.5),
    ("-2", -2.0),
    ("0", 0.0),
    (None, None),
    ("None", None),
    ("", None),
    ("-", None),
    ("3人", None),
    ("１２", None),  # full-width digits
    ("NaN", None),
    ("inf", None),
    ("Infinity", None),
    ("3d", None),
    ("0x10", None),
    ("1e400", None),
    ("1 2", None),
    ("\u00a05", None),  # no-break space is not ASCII white space
]


def test_seats_rule(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(SEAT_CASES)], "i int, plan string")
    got = {r.i: r.s for r in df.select("i", seats("plan").alias("s")).collect()}
    for i, (text, expected) in enumerate(SEAT_CASES):
        assert got[i] == expected, (text, got[i], expected)


def test_clean_text_is_idempotent(spark):
    values = [" a ", "None", "", "  ", None, "b c", " None ", "（注）", "\tx\t", "none"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text("v").alias("v"))
    twice = once.select(clean_text("v").alias("v"))
    assert [r.v for r in once.collect()] == ["a", None, None, None, None, "b c", None, "（注）", "x", "none"]
    assert once.collect() == twice.collect()


def test_is_padded(spark):
    df = spark.createDataFrame([(v,) for v in [" a", "a ", "a", None, "", "a b", "\ta"]], "v string")
    assert [r.p for r in df.select(is_padded("v").alias("p")).collect()] == [True, True, False, False, False, False, True]
