"""Grouped sums and rankings.

Every grouped operator here is an ordinary ``groupBy``: Spark combines rows
map-side (partial aggregation) before the shuffle, so a hot key sends at
most one partial row per input partition and skew does not concentrate rows
in one task. Rankings sort aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str], measure: Column | str, name: str) -> DataFrame:
    """One row per key: the sum of ``measure``; null when no row of the group has a value."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*keys).agg(F.sum(m).alias(name))


def sum_global(df: DataFrame, measure: Column | str, name: str) -> DataFrame:
    """Exactly one row: the sum over the whole input, null when empty."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.agg(F.sum(m).alias(name))


def top_k(df: DataFrame, value: str, tie_keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``; nulls last, ties by ``tie_keys`` ascending.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    partition keeps its own k best rows and only those reach the final task.
    """
    return df.orderBy(F.col(value).desc_nulls_last(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def bottom_k(df: DataFrame, value: str, tie_keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``value``; nulls first, ties by ``tie_keys`` ascending."""
    return df.orderBy(F.col(value).asc_nulls_first(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    tie_keys: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Per group, the ``k`` rows with the largest ``value`` (nulls last, ties by ``tie_keys``).

    ``row_number() <= k`` lets Spark insert a ``WindowGroupLimit`` before the
    shuffle, so every partition forwards at most k rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last(), *[F.col(c).asc() for c in tie_keys])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (``row_number() = 1``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sum_if(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; null when none has a value."""
    return F.sum(F.when(condition, value))
