"""Rows that no other row beats in several measures at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.operators.ranking import running_share


def _blocks(rank: str, levels: int) -> Column:
    """The block of a rank on every level, as ``level, block``; a block of a level holds ``2**level`` ranks."""
    def at(level: Column) -> Column:
        return F.struct(level.alias("level"), F.call_function("shiftright", F.col(rank), level).alias("block"))

    return F.transform(F.sequence(F.lit(0), F.lit(levels)), at)


def _blocks_from(rank: str, levels: int) -> Column:
    """The blocks that together hold a rank and all above it, each rank once."""
    after = F.transform(
        F.filter(_blocks(rank, levels), lambda own: own["block"] % 2 == 0),
        lambda own: F.struct(own["level"].alias("level"), (own["block"] + 1).alias("block")),
    )
    return F.concat(F.array(F.struct(F.lit(0).alias("level"), F.col(rank).alias("block"))), after)


def skyline(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The rows that no other row of the same ``by`` values beats; more is better in each of the two or more measures.

    One row beats another if it has at least as much of everything and more of
    something, so equal rows stay together. Rows that lack a measure or a ``by`` value
    take no part.

    No two rows are compared. All measures but the last are ranked, and the ranks are
    cut into blocks of doubling length. The best last measure is kept for every
    combination of blocks, and each row looks up the few combinations that together
    cover all rows with at least its ranks. With n different rows and m measures that is
    ``n * log(n) ** (m - 1)`` small rows, spread over all tasks.
    """
    *ranked, last = measures
    points = df.select(*by, *measures).distinct()
    for name in (*by, *measures):
        points = points.where(F.col(name).isNotNull())
    ranks = [f"_rank_{name}" for name in ranked]
    for name, rank in zip(ranked, ranks):
        values = running_share(points.select(name).distinct(), [F.col(name)], name, rank_col=rank)
        points = points.join(values.select(name, rank), name)
    points = points.checkpoint()
    levels = points.count().bit_length()

    own = F.struct(last, *ranks)
    held, asked = points.withColumn("_best", own), points
    for rank in ranks:
        held = held.withColumn(f"_block{rank}", F.explode(_blocks(rank, levels)))
        asked = asked.withColumn(f"_block{rank}", F.explode(_blocks_from(rank, levels)))
    keys = [*by, *(f"_block{rank}" for rank in ranks)]
    best = held.groupBy(*keys).agg(F.max("_best").alias("_best"))
    # Among rows with at least the same ranks, the largest (last measure, ranks) is the row's own unless another beats it.
    unbeaten = asked.join(best, keys).groupBy(*by, *measures, *ranks).agg(F.max("_best").alias("_best")).where(F.col("_best") == own)
    return df.join(unbeaten.select(*by, *measures), [*by, *measures], "left_semi").select(*df.columns)
