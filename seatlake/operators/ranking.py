"""Global ranks and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. :func:`running_share` instead computes a distributed prefix sum:

1. range-partition the rows on the sort keys and sort each range;
2. checkpoint that layout (with each row's range number) so every later
   branch sees the same ranges, and lineage is cut;
3. sum and count each range - one row per range - and turn those into
   offsets (rows and value before the range) with a window over that tiny
   table;
4. add each range's offsets to the running count and sum inside the range.

Only the per-range summaries (as many rows as ranges) are broadcast, and
only they pass through a window without partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlake.session import work_root


def running_share(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    cum_col: str = "cum_sum",
    total_col: str = "_grand_total",
    ranges: int | None = None,
) -> DataFrame:
    """Add a gap-free 1-based rank under ``order``, the running sum of ``value`` (nulls as 0)
    up to and including each row, and the grand total of ``value`` (null when no row has one).

    ``order`` must be a total order (end it with a unique key) so ranks are exact.
    """
    spark = df.sparkSession
    work_root(spark)
    # Without an explicit count, adaptive execution sizes the ranges to the
    # data (adjacent ranges are merged, so their order is kept).
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    laid_out = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    v = F.col(value)
    summary = laid_out.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(v).alias("_sum"), F.sum(F.coalesce(v, F.lit(0.0))).alias("_sum0")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = summary.select(
        "_range",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum0").over(before), F.lit(0.0)).alias("_sum_before"),
        F.sum("_sum").over(everything).alias(total_col),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        # One row per range: a bounded broadcast.
        laid_out.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, F.col("_rows_before") + F.row_number().over(within))
        .withColumn(cum_col, F.col("_sum_before") + F.sum(F.coalesce(v, F.lit(0.0))).over(running))
        .drop("_range", "_rows_before", "_sum_before")
    )
