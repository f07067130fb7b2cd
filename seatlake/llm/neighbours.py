"""Nearest vectors by cosine, with a vantage-point tree for each shard of the vectors.

On unit vectors the cosine orders like the distance, which obeys the triangle
inequality. A tree node splits its vectors by their distance from a vantage point;
a search skips the side that cannot hold anything nearer than what it has found.
``relax`` makes it skip more: with 1 the search is exact, with larger values a
side goes unless it comes nearer by that factor.

Trees and blocks of queries have a bounded size and are stored. Every tree meets
every block of its vector length in a task of its own, where all queries of the block
walk down the tree together.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.tables import written

SHARD_ROWS = 16_384
LEAF_ROWS = 256
QUERY_ROWS = 16_384
RELAX = 1.5

FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, scaled by their largest part first so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(-1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


class VantageTree:
    """Unit vectors with their ids, ordered so that every node is a range of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, float, int]] = {}
        open_ranges = [(0, len(ids))]
        while open_ranges:
            start, end = open_ranges.pop()
            if end - start <= LEAF_ROWS:
                continue
            own = self.vectors[start:end]
            # The vector furthest from the first one sees the others at the most varied distances.
            vantage = own[(own @ own[0]).argmin()].copy()
            away = distances(own @ vantage)
            radius = float(np.median(away))
            inside = away <= radius
            middle = start + int(inside.sum())
            if middle == end:  # mostly copies of one vector
                continue
            order = np.argsort(~inside, kind="stable")
            self.ids[start:end], self.vectors[start:end] = self.ids[start:end][order], own[order]
            self.nodes[start, end] = vantage, radius, middle
            open_ranges += [(start, middle), (middle, end)]

    def search(self, found: "Nearest", relax: float) -> None:
        """Offer the vectors of this tree to ``found``."""
        self._visit(0, len(self.ids), np.arange(len(found.ids)), found, relax)

    def _visit(self, start: int, end: int, active: np.ndarray, found: "Nearest", relax: float) -> None:
        if not len(active):
            return
        if (start, end) not in self.nodes:
            found.offer(active, self.ids[start:end], self.vectors[start:end])
            return
        vantage, radius, middle = self.nodes[start, end]
        gap = distances(found.queries[active] @ vantage) - radius
        sides, inner = ((start, middle), (middle, end)), gap <= 0
        self._visit(*sides[0], active[inner], found, relax)
        self._visit(*sides[1], active[~inner], found, relax)
        left = np.abs(gap) * relax <= found.reach(active)
        self._visit(*sides[1], active[inner & left], found, relax)
        self._visit(*sides[0], active[~inner & left], found, relax)


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class Nearest:
    """The best vectors found so far for each query; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int):
        self.ids, self.queries = ids, queries
        self.found = np.full((len(ids), count), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), count), -np.inf)

    def reach(self, active: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(self.scores[active, -1]), distances(self.scores[active, -1]) + 1e-9, np.inf)

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        count = self.found.shape[1]
        for part in np.array_split(active, -(-len(active) // 512)):
            # Rounded, so that copies of a vector tie wherever they lie in the block.
            scores = np.round(self.queries[part] @ vectors.T, 12)
            scores[self.ids[part, None] == ids] = -np.inf
            kth = np.maximum(np.partition(scores, -min(count, len(ids)), 1)[:, -min(count, len(ids))], self.scores[part, -1] - 1e-11)
            for i in np.flatnonzero(scores.max(1) >= self.scores[part, -1] - 1e-11):
                row, near = part[i], np.flatnonzero((scores[i] >= kth[i]) & np.isfinite(scores[i]))
                exact = np.einsum("ij,j->i", vectors[near], self.queries[row])
                all_scores, all_ids = np.append(self.scores[row], exact), np.append(self.found[row], ids[near])
                best = np.lexsort((all_ids, -np.round(all_scores, 12)))[:count]
                self.scores[row], self.found[row] = all_scores[best], all_ids[best]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the rows that have a direction: no null, zero or non-finite vectors, none without an id."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(embedding, lambda x: x != 0)
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(vectors: DataFrame, rows: int, pack: Callable[[np.ndarray, np.ndarray], object], label: str) -> tuple[DataFrame, int]:
    """``size, part, packed`` and the number of parts: what ``pack`` makes of the ids and unit vectors of each part.

    A part holds about ``rows`` vectors of one length. The table is written to the shared folder.
    """
    usable = usable_vectors(vectors).withColumn("size", F.size("embedding"))
    parts = -(-usable.count() // rows) or 1
    part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts))

    def run(group: pa.Table) -> pa.Table:
        found = pickle.dumps(pack(group["vec_id"].to_numpy(), unit(_matrix(group["embedding"]))))
        return pa.table({"size": group["size"][:1], "part": group["part"][:1], "packed": pa.array([found], pa.binary())})

    table = usable.withColumn("part", part).groupBy("size", "part").applyInArrow(run, "size int, part long, packed binary")
    return written(table, label), parts


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, relax: float = RELAX) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors nearest to each query by cosine, itself left out.

    Fewer rows come back where there are fewer candidates. Ties go to the smaller
    ``vec_id``. Vectors without a direction, or of another length than the query,
    take no part. Repeated rows count as often as they occur.
    """
    trees, n_trees = packed(vectors, SHARD_ROWS, VantageTree, "vector-trees")
    blocks, n_blocks = packed(queries, QUERY_ROWS, lambda ids, points: (ids, points), "vector-queries")

    def search(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(tree) and len(block)):  # no vectors of this length on one side
            return FOUND.empty_table()
        ids, points = pickle.loads(block["packed"][0].as_py())
        found = Nearest(ids, points, count)
        pickle.loads(tree["packed"][0].as_py()).search(found, relax)
        told = np.isfinite(found.scores)
        return pa.table([np.repeat(ids, told.sum(1)), found.found[told], found.scores[told]], FOUND)

    def numbers(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    pair = ["size", "tree", "block"]
    found = (
        trees.withColumnRenamed("part", "tree").withColumn("block", numbers(n_blocks)).groupBy(*pair)
        .cogroup(blocks.withColumnRenamed("part", "block").withColumn("tree", numbers(n_trees)).groupBy(*pair))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
