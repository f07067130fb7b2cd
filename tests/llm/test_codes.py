"""Vector codes against a plain search of all entries."""

import hashlib
import math

import numpy as np
import pytest

from seatlake.llm import codes
from seatlake.llm.codes import compress_vectors, nearest_entries


def compressed(rows):
    """(vec_id, code, error, label_error, digest) of (vec_id, vector, label) rows, entry by entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = [[v[p * width : (p + 1) * width] for p in range(4)] for _, v, _ in kept]
    books = [[parts[p] for parts in cut[:256]] for p in range(4)]

    def nearest(p):
        return [min((sum((a - b) ** 2 for a, b in zip(parts[p], entry)), i) for i, entry in enumerate(books[p])) for parts in cut]

    for _ in range(4):
        for p in range(4):
            members = {}
            for (_, entry), parts in zip(nearest(p), cut):
                members.setdefault(entry, []).append(parts[p])
            for entry, near in members.items():
                books[p][entry] = [sum(column) // len(near) for column in zip(*near)]
    found = list(zip(*(nearest(p) for p in range(4))))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = [sum(distance for distance, _ in row) for row in found]
    of_label = {label: sum(e for e, (_, _, other) in zip(errors, kept) if other == label) for _, _, label in kept}
    return [(i, "".join(f"{entry:02x}" for _, entry in row), e, of_label[label], digest) for (i, _, label), row, e in zip(kept, found, errors)]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize("n", [5, 400])
def test_codes_match_a_search_of_all_entries(spark, n):
    random = np.random.default_rng(n)
    centres = random.normal(0, 0.3, (12, 16))
    rows = [(i, np.float32(centres[i % 12] + random.normal(0, 0.05, 16)).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    # Repeated vectors (ties between entries), nulls and values without a distance.
    rows += [(n + i, rows[i][1], 1) for i in range(3)]
    odd = [(900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] + [0.0] * 15, 2), (903, [float("-inf")] + [0.0] * 15, None)]
    got = [tuple(row) for row in compress_vectors(vectors(spark, rows + odd)).collect()]
    assert sorted(got) == compressed(rows + odd)


def test_search_ends_only_beyond_ties(monkeypatch):
    monkeypatch.setattr(codes, "STEP", 1)
    monkeypatch.setattr(codes, "TOGETHER", 3)
    random = np.random.default_rng(4)
    for largest in (3, 50, 1 << 23):
        book, parts = random.integers(-largest, largest, (40, 4)), random.integers(-largest, largest, (300, 4))
        distances = ((parts[:, None] - book) ** 2).sum(-1)
        found, distance = nearest_entries(parts, book)
        assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_other_lengths_and_empty_tables(spark):
    rows = [(2, [1.0] * 8, 1), (1, [0.5] * 8, 1), (3, [1.0] * 5, 1), (4, [], 1), (1, [0.5] * 8, 1)]
    got = {(row.vec_id, row.code, row.error, row.label_error) for row in compress_vectors(vectors(spark, rows)).collect()}
    assert got == {(1, "00000000", 0, 0), (2, "02020202", 0, 0), (3, None, None, 0)}
    assert compress_vectors(vectors(spark, rows).limit(0)).collect() == []
