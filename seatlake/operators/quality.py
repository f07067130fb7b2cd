"""Data-quality operators: value profiles, first-failing-rule reasons, conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.functions.text import PLACEHOLDER, is_padded


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: rows, nulls, ``''`` values, ``'None'`` values and padded values.

    All counts come from one aggregation over the table (one scan, one
    single-row result), which is then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == F.lit("")).alias(f"{c}__empty"),
            F.count_if(col == F.lit(PLACEHOLDER)).alias(f"{c}__none"),
            F.count_if(is_padded(col)).alias(f"{c}__padded"),
        ]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("n_null"),
                    F.col(f"{c}__empty").alias("n_empty"),
                    F.col(f"{c}__none").alias("n_none"),
                    F.col(f"{c}__padded").alias("n_padded"),
                )
                for c in columns
            ]
        )
    ).alias("p")
    return wide.select("n_rows", per_column).select(
        "p.column_name", "n_rows", "p.n_null", "p.n_empty", "p.n_none", "p.n_padded"
    )


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else null."""
    expr = None
    for name, condition in rules:
        expr = F.when(condition, F.lit(name)) if expr is None else expr.when(condition, F.lit(name))
    return expr


def value_conflicts(df: DataFrame, key: str, value: str, key_out: str, count_out: str, list_out: str) -> DataFrame:
    """Keys seen with two or more distinct values, with the values sorted in binary order.

    Distinct (key, value) pairs are formed first (map-side combined); only
    those pairs are gathered per key, so a key's list is bounded by its
    number of distinct values, never by its rows.
    """
    pairs = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).distinct()
    return (
        pairs.groupBy(F.col(key).alias(key_out))
        .agg(F.count(F.lit(1)).alias(count_out), F.array_sort(F.collect_list(value)).alias(list_out))
        .where(F.col(count_out) >= 2)
    )
