"""Shared predicates and the seat column of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.functions.seats import seats, seats_sql

SEATS = "_seats"

# DuckDB expression of a row's seats, used by the comparison queries.
SEATS_SQL = seats_sql("plan")

LIBERAL_ARTS = "文史"  # liberal-arts exam track
SCIENCE = "理工"  # science exam track
BACHELOR = "本科"  # bachelor degree level
VOCATIONAL = "专科"  # vocational degree level
PLAN_YEARS = ("2019", "2020", "2021")

# The plan year that a year text names, such as ' 2020' or '2021年', for the comparison queries.
PLAN_YEAR_SQL = "try_cast(nullif(regexp_extract(year, '[0-9]{4}'), '') AS INTEGER)"


def plan_year(col: str = "year") -> Column:
    """The plan year that a year text names; null if it holds no four digits."""
    return F.nullif(F.regexp_extract(col, "[0-9]{4}", 0), F.lit("")).cast("int")


def with_seats(fact: DataFrame) -> DataFrame:
    """The fact with a ``_seats`` double column (null when the row has no seats).

    Input that already carries ``_seats`` (such as a seat cube) is returned
    as it is.
    """
    if SEATS in fact.columns:
        return fact
    return fact.withColumn(SEATS, seats("plan"))


def valid_code(col: str = "major_code") -> Column:
    """A major code that is neither null nor the placeholder ``'None'``."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit("None"))


def seat_sum(name: str) -> Column:
    return F.sum(F.col(SEATS)).alias(name)
