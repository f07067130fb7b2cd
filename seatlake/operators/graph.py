"""Connected components of a bipartite graph, by iterated minimum labels.

Nodes on the left (say, major codes) are linked through shared right-hand
values (say, names). Every left node starts with its own value as label;
each round, every right value takes the smallest label among its left
nodes, and every left node takes the smallest label among its right values.
Labels only decrease, and the loop stops when a round changes none, at
which point each left node holds the smallest node of its component.

Each round is two grouped ``min`` aggregations and joins, plus a pointer
jump (every node also takes the label of its label), so long chains
collapse in a logarithmic number of rounds - all shuffles, no per-node
Python. The driver only counts changed labels. Labels are
checkpointed every round, so lineage stays one round long and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.session import work_root


def bipartite_components(edges: DataFrame, left: str, right: str, max_rounds: int | None = None) -> DataFrame:
    """``left``, ``component`` (smallest left node of its component) for every left node in ``edges``.

    Runs until no label changes; with ``max_rounds``, needing more is an error.
    """
    work_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().persist()
    try:
        labels = pairs.select("l").distinct().withColumn("label", F.col("l")).checkpoint(eager=True)
        for done in count(1):
            via_right = pairs.join(labels, "l").groupBy("r").agg(F.min("label").alias("r_label"))
            proposed = pairs.join(via_right, "r").groupBy("l").agg(F.min("r_label").alias("proposed"))
            updated = (
                labels.join(proposed, "l", "left")
                .select("l", F.least("label", F.coalesce("proposed", "label")).alias("label"))
            )
            # Pointer jumping: a label is itself a node, so take its label too.
            # Along a chain the reach doubles each round instead of growing by one.
            of_label = updated.select(F.col("l").alias("_node"), F.col("label").alias("_next"))
            updated = (
                updated.join(of_label, F.col("label") == F.col("_node"), "left")
                .select("l", F.least("label", F.coalesce("_next", "label")).alias("label"))
                .checkpoint(eager=True)
            )
            changed = updated.join(labels.withColumnRenamed("label", "old"), "l").where(
                F.col("label") != F.col("old")
            ).limit(1).count()
            labels = updated
            if changed == 0:
                break
            if done == max_rounds:
                raise RuntimeError(f"labels still changing after {max_rounds} rounds")
        return labels.select(F.col("l").alias(left), F.col("label").alias("component"))
    finally:
        pairs.unpersist()
