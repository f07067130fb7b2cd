"""Keys that hold a large share of a weighted column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float) -> DataFrame:
    """``key, weight_sum`` of the keys with at least ``min_share`` of all weight, exactly.

    One scan: weights are summed per key map-side, and the total is taken from
    those sums. The aggregate spills to disk, so any number of keys fits.
    """
    sums = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.sum(weight).alias("weight_sum"))
    total = sums.agg(F.sum("weight_sum").alias("total"))
    return sums.where(F.col("weight_sum") >= min_share * total.scalar()).withColumnRenamed("key", key)
