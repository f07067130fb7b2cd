"""Linking alike rows: comparing large groups in cells of bounded size, and connected components.

Work on a group never lands in one task as a whole: groups are cut into blocks,
every pair of blocks is a cell, and a cell returns a spanning forest of its links
instead of all pairs. Components come from forests too: each task first reduces
its own links to a forest, and rounds of contraction shrink what is left until it
fits one task. Joins of nodes sort both sides, so that no table of nodes is broadcast
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.llm.tables import written

#: Rows of a block; a cell holds two blocks at most.
BLOCK_ROWS = 1000
#: Links that one task joins at once (16 bytes each).
TASK_LINKS = 2_000_000

LINKS = "node long, hub long"


def block_cells(rows: DataFrame, key: str, order: str, weight: Column | None = None) -> DataFrame:
    """``rows`` with a long column ``cell``; any two rows of a group ``key`` meet in a cell of bounded size.

    A group of up to ``BLOCK_ROWS`` rows is one cell. A larger one is cut into
    blocks by a hash of ``order``, and each pair of blocks is a cell. With
    ``weight``, a row counts as that many. Group or partition by ``cell`` alone, so
    that the cells of one group go to different tasks. (It is a hash: cells that
    collide are compared with each other as well.)
    """
    size = F.sum(F.lit(1) if weight is None else weight)
    sizes = rows.groupBy(key).agg(F.ceil(size / BLOCK_ROWS).alias("_blocks")).where("_blocks > 1")
    block = F.coalesce(F.pmod(F.xxhash64(order), F.col("_blocks")), F.lit(0))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.coalesce("_blocks", F.lit(1)) - 1),
        lambda other: F.xxhash64(key, F.least(other, block), F.greatest(other, block)),
    )
    return rows.join(sizes, key, "left").withColumn("cell", F.explode(cells)).drop("_blocks")


def least_linked(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct nodes of the links ``one[i] - two[i]``, and the smallest node that each reaches."""
    nodes, at = np.unique(np.concatenate([one, two]), return_inverse=True)
    root, i, j = np.arange(len(nodes)), at[: len(one)], at[len(one) :]
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        i, j = i[apart], j[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same nodes as those given: one from each node to the smallest that it reaches."""

    def joined(links: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, least = least_linked(*(np.concatenate([batch[name].to_numpy() for batch in links]) for name in ("node", "hub")))
        return pa.record_batch({"node": nodes[nodes != least], "hub": least[nodes != least]})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(part) for part in held) >= TASK_LINKS:
            held = [joined(held)]
            if len(held[0]) > TASK_LINKS // 2:
                yield held.pop()
    if held:
        yield joined(held)


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches; nodes without a link have no row.

    ``links`` has the long columns ``node`` and ``hub``, in any direction, repeats
    and links of a node with itself included.

    While more links are left than one task may hold, a round replaces every node
    by the neighbour that comes first in an order drawn anew for the round. At
    least a quarter of the nodes is expected to go each time, however long the chains.
    """
    left = written(links.mapInArrow(_forest, LINKS), "links")
    replaced = []
    while left.count() > TASK_LINKS:
        turn = len(replaced)
        ends = left.unionByName(left.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
        ranked = [F.struct(F.xxhash64(name, F.lit(turn)).alias("turn"), F.col(name).alias("to")) for name in ("node", "hub")]
        step = written(ends.groupBy("node").agg(F.min(F.least(*ranked)).alias("first")).select("node", "first.to"), "linked-nodes")
        replaced.append(step)
        left = written(
            left.join(step.hint("merge"), "node").select(F.col("to").alias("one"), F.col("hub").alias("node")).join(step.hint("merge"), "node")
            .select(F.col("one").alias("node"), F.col("to").alias("hub")).where("node != hub").mapInArrow(_forest, LINKS),
            "links",
        )
    found = written(left.repartition(1).mapInArrow(_forest, LINKS), "linked").withColumnRenamed("hub", "component")
    if not replaced:
        return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    for step in reversed(replaced):
        found = step.join(found.withColumnRenamed("node", "to").hint("merge"), "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    found = written(found, "linked")
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    return found.join(least.hint("merge"), "component").select("node", F.col("least").alias("component"))
