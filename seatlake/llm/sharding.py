"""Shards of near-equal size that keep equal texts together.

The atomic groups are hash buckets of the text: a fixed number of them, however
large the corpus, and all copies of a text share one. In bucket order they are
cut into contiguous runs whose largest is as small as possible: a binary search
finds the smallest shard capacity with which a greedy pass needs no more shards
than there are. A bucket above the mean (a text copied very often) gets a shard
of its own first, so that it does not loosen the capacity of the others.

Only the bucket sizes reach the driver (``BUCKETS`` numbers at most). Placing a
row is then an expression over its text, without a join or a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.tables import written

BUCKETS = 1 << 14
#: Runs of rows numbered independently inside a shard, so that no task sorts a whole shard.
CELLS = 1 << 10


@dataclass(frozen=True)
class Cuts:
    """Shard of each oversized bucket, and the first bucket of every other shard in order."""

    alone: dict[int, int]
    starts: list[int]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_bucket(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(BUCKETS)).cast("int")


def greedy_starts(ends: list[int], first: int, capacity: int, shards: int) -> list[int] | None:
    """Starts of the runs that fill ``capacity`` each from group ``first`` on; None if ``shards`` runs don't do.

    ``ends[i]`` is the total size of groups 0 to i - 1.
    """
    starts = []
    while first < len(ends) - 1:
        if len(starts) == shards:
            return None
        starts.append(first)
        first = bisect_right(ends, ends[first] + capacity) - 1
    return starts


def smallest_capacity(ends: list[int], first: int, shards: int) -> int:
    """Smallest capacity with which the groups from ``first`` on fit into ``shards`` contiguous runs."""
    largest = max((ends[i + 1] - ends[i] for i in range(first, len(ends) - 1)), default=0)
    low, high = max(largest, -(-(ends[-1] - ends[first]) // shards)), ends[-1] - ends[first]
    while low < high:
        middle = (low + high) // 2
        if greedy_starts(ends, first, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def cut_groups(sizes: list[int], shards: int) -> Cuts:
    """Contiguous minimax cuts of ordered group sizes.

    After each cut the capacity is searched again for what is left, so the
    later shards come out even and not just below the first one's capacity.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    left, total, alone = list(sizes), sum(sizes), {}
    for group in sorted(range(len(sizes)), key=lambda i: -sizes[i])[: shards - 1]:
        if sizes[group] * (shards - len(alone)) <= total:
            break
        alone[group] = len(alone)
        total -= sizes[group]
        left[group] = 0
    ends, first, starts = [0, *accumulate(left)], 0, []
    for free in range(shards - len(alone), 0, -1):
        if first >= len(left):
            break
        starts.append(first)
        found = greedy_starts(ends, first, smallest_capacity(ends, first, free), free)
        first = found[1] if len(found) > 1 else len(left)
    return Cuts(alone, starts)


def shard_of(bucket: Column, cuts: Cuts) -> Column:
    shard = F.lit(len(cuts.alone) - 1)
    for start in cuts.starts:
        shard = shard + (bucket >= start).cast("int")
    for group, own in cuts.alone.items():
        shard = F.when(bucket == group, own).otherwise(shard)
    return shard.cast("int")


def find_cuts(buckets: DataFrame, shards: int) -> Cuts:
    """Cuts for rows with ``bucket`` and ``size``."""
    sizes = [0] * BUCKETS
    for row in buckets.groupBy("bucket").agg(F.sum("size").alias("size")).collect():
        sizes[row["bucket"]] = row["size"]
    return cut_groups(sizes, shards)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard`` (0 to ``shards`` - 1; replaces a column of that name).

    Null and empty texts go together. An empty table stays empty.
    """
    bucket = text_bucket(F.col("text"))
    cuts = find_cuts(docs.select(bucket.alias("bucket"), text_size(F.col("text")).alias("size")), shards)
    return docs.withColumn("shard", shard_of(bucket, cuts))


def shard_slots(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document lies: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``, one row per row of ``docs``.

    ``slot`` counts the rows of a shard from 0 without gaps. The cuts depend on
    all sizes, so ``law`` is ``bytes`` and ``grown_shard`` is null. Repeated rows
    get a slot each; a null text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_size(F.col("text")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            text_bucket(F.col("text")).alias("bucket"),
            F.pmod(F.xxhash64("doc_id", text), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "shard-rows",
    )
    placed = rows.withColumn("shard", shard_of(F.col("bucket"), find_cuts(rows, shards)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        # At most one row per shard and cell.
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
