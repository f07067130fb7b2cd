"""Joins of aggregated facts with lists, dimensions and scalar totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_against(dim: DataFrame, dim_key: str, totals: DataFrame, totals_key: str) -> DataFrame:
    """Every dimension row, with the matching totals or nulls where there are none.

    ``totals`` should already be aggregated, so both sides are small; Spark's
    size statistics (and AQE at run time) pick a broadcast when one fits.
    """
    return dim.join(totals, dim[dim_key] == totals[totals_key], "left")


def scalar_value(one_row: DataFrame, column: str) -> Column:
    """The value of ``column`` in a one-row result (a global aggregate), as a column.

    Planned as a scalar subquery: Spark computes it once and uses the value
    in every task, with no join.
    """
    return one_row.select(column).scalar()


def ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole``; null when either is null or ``whole`` is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p, w)


def restrict_to_list(totals: DataFrame, key: str, names: DataFrame, name_col: str) -> DataFrame:
    """Inner join of per-key totals with a list on exact names.

    A name listed twice matches twice, so its rows count twice; a listed name
    without totals gives no row. Joining aggregated totals instead of raw
    facts keeps the shuffle to one row per key.
    """
    listed = names.select(F.col(name_col).alias("_listed"))
    return totals.join(listed, totals[key] == listed["_listed"], "inner").drop("_listed")
