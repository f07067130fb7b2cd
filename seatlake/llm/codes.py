"""Vectors compressed to four bytes: product codes found by equal-average search.

A vector is cut into ``PARTS`` consecutive parts, and each part is stored as the
number of the nearest of ``ENTRIES`` codebook entries for its position. Codebooks
start from the vectors with the smallest ids and move to the mean of their parts in a
few rounds over the whole table. Everything is integer arithmetic, so results
agree on every cluster.

The nearest entry is looked for outward from the part's own component sum: for k
components, two vectors whose sums are s apart have a squared distance of s*s/k at
least. Entries are sorted by sum, and the search in either direction ends where that
bound strictly exceeds the best distance, so that ties are still seen. Parts with
near sums search together, in one matrix product for each step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.llm.tables import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Parts that search together, and entries that they look at in one step to either side.
TOGETHER = 128
STEP = 16

Codebooks = list[np.ndarray]


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of ``book`` for each part, ties to the lower one, and the squared distance."""
    width, entries = parts.shape[1], len(book)
    order = np.argsort(book.sum(1), kind="stable")
    sums = book.sum(1)[order]
    largest = max((int(np.abs(side).max(initial=0)) for side in (parts, book)), default=0)
    # Matrix products of floats are much faster, and exact while every result stays below 2**53.
    number = np.float64 if 4 * width * (largest + 1) ** 2 * (entries + 1) < 1 << 53 else np.int64
    sorted_book = book[order].astype(number)
    lengths = (sorted_book * sorted_book).sum(1)

    own = parts.sum(1)
    by_sum = np.argsort(own, kind="stable")
    found = np.empty(len(parts), np.int64)
    for at in range(0, len(parts), TOGETHER):
        rows = by_sum[at : at + TOGETHER]
        mine, sum_of = parts[rows].astype(number), own[rows]
        mine_length = (mine * mine).sum(1)
        best = np.full(len(rows), np.iinfo(np.int64).max)

        def look(start: int, end: int) -> None:
            distance = mine_length[:, None] + lengths[start:end] - 2 * (mine @ sorted_book[start:end].T)
            # Distance and entry number in one value: the smallest is the nearest, then the lowest.
            np.minimum(best, (distance * entries + order[start:end]).min(1).astype(np.int64), out=best)

        def open_at(entry: int) -> bool:
            return bool(((sums[entry] - sum_of) ** 2 <= width * (best // entries)).any())

        low = int(np.searchsorted(sums, sum_of[0]))
        high = int(np.searchsorted(sums, sum_of[-1], side="right"))
        low, high = max(low - STEP, 0), min(high + STEP, entries)
        look(low, high)
        while low > 0 and open_at(low - 1):
            look(max(low - STEP, 0), low)
            low = max(low - STEP, 0)
        while high < entries and open_at(high):
            look(high, min(high + STEP, entries))
            high = min(high + STEP, entries)
        found[rows] = best
    return found % entries, found // entries


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _encode(vectors: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    codes, errors = zip(*(nearest_entries(part, book) for part, book in zip(np.array_split(vectors, PARTS, axis=1), books)))
    return np.stack(codes, axis=1), sum(errors)


def _sum_parts(books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count and componentwise sum of the parts nearest to each entry, one row per entry that a task uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, ENTRIES), np.int64)
        sums = [np.zeros(book.shape, np.int64) for book in books]
        for batch in batches:
            vectors = _matrix(batch["vector"])
            codes, _ = _encode(vectors, books)
            for i, part in enumerate(np.array_split(vectors, PARTS, axis=1)):
                np.add.at(sums[i], codes[:, i], part)
                counts[i] += np.bincount(codes[:, i], minlength=ENTRIES)
        used = np.argwhere(counts)
        yield pa.record_batch({
            "part": used[:, 0], "entry": used[:, 1], "n": counts[counts > 0],
            "sums": pa.array([sums[part][entry] for part, entry in used], pa.list_(pa.int64())),
        })

    return run


def train_codebooks(vectors: DataFrame) -> Codebooks:
    """Codebooks of ``vectors`` (``vec_id``, ``vector`` of integers), one for each part."""
    first = np.array([row.vector for row in vectors.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").collect()], np.int64)
    books = np.array_split(first, PARTS, axis=1)
    for _ in range(ROUNDS):
        width = max(book.shape[1] for book in books)
        means = (
            vectors.select("vector").mapInArrow(_sum_parts(books), "part long, entry long, n long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums"))
        )
        books = [book.copy() for book in books]
        for part, entry, n, sums in means.collect():
            books[part][entry] = [total // n for total in sums[: books[part].shape[1]]]
    return books


def codebook_digest(books: Codebooks) -> str:
    return hashlib.sha256(",".join(str(value) for book in books for value in book.ravel().tolist()).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id, label, vector`` with components as whole ``1 / SCALE`` steps, rounded down.

    Left out: vectors that are null, are empty or hold a null or a value that is not finite.
    """
    value = F.col(column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(value.isNotNull() & (F.size(value) > 0)).where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every vector that can be compressed.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between vector and code in steps of 1/1024, ``label_error`` its sum over the rows
    with the same ``label`` (null being one). Rows that repeat a ``vec_id`` each get a
    row. With fewer than 256 vectors the codebooks are shorter. Vectors of a length other than
    that of the smallest ``vec_id`` have null ``code`` and ``error``. Components
    are clipped at about 16,000 (for parts of 16), far beyond any embedding's.
    """
    whole = written(whole_vectors(vectors, column), "whole-vectors")
    first = whole.orderBy("vec_id", "vector").select(F.size("vector").alias("size")).first()
    size = first.size if first else PARTS
    # Keeps distance times entries below 2**63.
    most = isqrt((1 << 62) // (ENTRIES * -(-size // PARTS))) // 2
    fitting = whole.where(F.size("vector") == size).withColumn(
        "vector", F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(most)), F.lit(-most)))
    )
    books = train_codebooks(fitting) if first else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = _encode(_matrix(batch["vector"]), books)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "label": batch["label"],
                "code": pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string()), "error": errors,
            })

    label = whole.schema["label"].dataType.simpleString()
    coded = fitting.mapInArrow(encode, f"vec_id long, label {label}, code string, error long").unionByName(
        whole.where(F.size("vector") != size).select("vec_id", "label"), allowMissingColumns=True
    )
    coded = written(coded, "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
