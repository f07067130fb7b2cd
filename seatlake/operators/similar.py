"""The most similar other sets of every set, exactly, without pairing all that share a common member.

Similarity is the size of the intersection over that of the union. Members are
ranked by how many sets hold them, rarest first.

Sets are dealt to blocks, and every two blocks meet in one task. Pairs of sets never
move: a task returns the k most similar sets that it holds for each of its sets.

1. There every set is compared with a few others that hold one of its rarest members.
   The k-th best of these is a bound: whatever ranks among the k most similar
   reaches at least that similarity.
2. A set that reaches the bound shares a member with the set's prefix, the rare
   members left when those that could be missed are taken from the end, and is neither
   much smaller nor much larger. So only the lists of rare members are read, and
   a member that every set holds is looked up only for sets without a useful bound.
3. The sets found are compared in full and ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.operators.aggregate import top_k_per_group
from seatlake.session import work_root

#: Rare members of a set through which its first comparisons are chosen.
SEED_MEMBERS = 3

#: Members that the sets of one block have together, about; a task holds two blocks.
BLOCK_MEMBERS = 1_000_000


def _prefix(size: np.ndarray, bound: float) -> np.ndarray:
    """Members of a set of ``size``, rarest first, of which any set of similarity ``bound`` shares at least one."""
    return size - np.ceil(size * bound - 1e-9).astype(np.int64) + 1


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given spans, one span after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _closest(group: pa.Table, k: int, two_blocks: bool) -> pa.Table:
    """Up to ``k`` most similar sets for each set of a block, or of two blocks, each set then with those of the other block."""
    group = group.sort_by("name")  # Positions then break ties.
    block, members = group["block"].to_numpy(), group["members"].combine_chunks()
    sizes, (numbers, codes) = np.diff(members.offsets.to_numpy()).astype(np.int64), np.unique(members.flatten().to_numpy(), return_inverse=True)
    starts, owners = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    by_member = np.argsort(codes, kind="stable")
    holder, place = owners[by_member], (np.arange(len(codes)) - starts[owners])[by_member]
    holders = np.bincount(codes)
    first, mine = np.cumsum(holders) - holders, np.zeros(len(numbers), bool)

    def sharing(i: int, n: int, bound: float) -> np.ndarray:
        """Sets that can reach ``bound`` and share one of the ``n`` rarest members of set ``i``."""
        rare = codes[starts[i] : starts[i] + min(n, sizes[i])]
        at = _spans(first[rare], holders[rare])
        near = holder[at][place[at] < _prefix(sizes, bound)[holder[at]]]
        others = np.flatnonzero(np.bincount(near, minlength=len(sizes)))
        fitting = (sizes[others] >= sizes[i] * bound - 1e-9) & (sizes[others] * bound <= sizes[i] + 1e-9)
        return others[fitting & (block[others] != block[i] if two_blocks else others != i)]

    def compared(i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members that set ``i`` has in common with each of the others, and the similarities."""
        own, lengths = codes[starts[i] : starts[i] + sizes[i]], sizes[others]
        mine[own] = True
        common = np.add.reduceat(mine[codes[_spans(starts[others], lengths)]], np.cumsum(lengths) - lengths, dtype=np.int64)
        mine[own] = False
        return common, common / (sizes[i] + lengths - common)

    found = []
    for i in range(len(sizes)):
        seeds = sharing(i, SEED_MEMBERS, 0.0)
        # Neighbours by size are the likeliest to be similar.
        seeds = seeds[np.argsort(np.abs(sizes[seeds] - sizes[i]), kind="stable")[: 2 * SEED_MEMBERS * k]]
        bound = np.sort(compared(i, seeds)[1])[-k] if len(seeds) >= k else 0.0
        others = sharing(i, _prefix(sizes[i], bound), bound)
        if len(others):
            common, similarity = compared(i, others)
            best = np.argsort(-similarity, kind="stable")[:k]
            found.append((np.full(len(best), i), others[best], common[best], similarity[best]))
    one, two, common, similarity = (np.concatenate(column) for column in zip(*found)) if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
    return pa.table({"one": group["name"].take(pa.array(one)), "two": group["name"].take(pa.array(two)), "n_common": common, "similarity": similarity})


def most_similar(rows: DataFrame, item: str, member: str, k: int, other: str = "other") -> DataFrame:
    """``item, rank, other, n_common, similarity``: up to ``k`` others that share a member, ties by name.

    ``rows`` names members of each set; nulls and repeats don't count.
    """
    work_root(rows.sparkSession)
    members = rows.where(F.col(item).isNotNull() & F.col(member).isNotNull()).select(item, member).distinct().checkpoint()
    # Numbers stand for members from here on: they are compared much faster than texts.
    held = members.groupBy(member).agg(F.count(F.lit(1)).alias("holders")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    sets = (
        members.join(held, member).groupBy(F.col(item).alias("name")).agg(F.sort_array(F.collect_list(F.struct("holders", "number"))).alias("ranked"))
        .select("name", F.col("ranked.number").alias("members")).checkpoint()
    )

    # Every two blocks are a cell, so there are about as many cells as partitions, or more if the sets are large.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.isqrt(2 * partitions), members.count() // BLOCK_MEMBERS) + 1
    block, every = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"), F.sequence(F.lit(0), F.lit(blocks - 1))
    cells = F.transform(every, lambda met: F.least(met, F.col("block")) * blocks + F.greatest(met, F.col("block")))
    met = sets.withColumn("block", block).withColumn("cell", F.explode(cells)).repartition(blocks * (blocks + 1) // 2, "cell")
    name = rows.schema[item].dataType.simpleString()

    def closest(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        low, high = divmod(key[0].as_py(), blocks)
        return _closest(group, k, low != high)

    found = met.groupBy("cell").applyInArrow(closest, f"one {name}, two {name}, n_common long, similarity double")
    ranked = top_k_per_group(found.select(F.col("one").alias(item), F.col("two").alias(other), "n_common", "similarity"), [item], "similarity", [other], k)
    return ranked.select(item, "rank", other, "n_common", "similarity")
