"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles. Documents are linked
when their sets overlap by at least a given share of their union, and every
document learns the smallest id it reaches over links.

1. One pass over the texts gives each document the size and a 128-bit digest of
   its set, a MinHash sample and from it (a) the keys of its bands and (b)
   an odd sketch: a bitmap in which each sampled value flips one bit. The bits in
   which two sketches differ tell high similarities apart sharply.
2. Documents with equal sets count as one from here on, however many there are.
3. Documents that share a band are compared by sketch, and those similar enough
   are joined into families. Bands and sketch limit follow from the share: two
   documents linked by the rule share a band with a probability of 1 - ``MISSED``
   or more, and so a family.
4. Only documents of families are read again. Their whole sets are compared,
   which decides the links.

Shared bands and families are compared in cells of bounded size. A cell returns
one row per document, not its pairs. Tables with a row per document are joined by
sorting both sides: broadcasting one would gather it in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.linking import LINKS, block_cells, components
from seatlake.llm.tables import written
from seatlake.llm.words import blocks, mix, ngrams, word_hashes

WORDS = 5
#: Percent of their union that the sets of linked documents share, unless told otherwise.
SHARE = 85
#: Hash functions of a MinHash sample.
SAMPLE = 192
#: Probability that two documents of just the share have no band in common.
MISSED = 3e-7
SKETCH_BITS = 1024
#: Shingles that count as one more row when families are cut into cells.
ROW_SHINGLES = 4000
#: Documents that a task signs at once, which bounds the memory of their samples and sketches.
PIECE_ROWS = 500

_random = np.random.default_rng(85)
_FLIPS = _random.integers(0, 1 << 32, SAMPLE, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, SAMPLE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(share: int) -> int:
    """Sampled values for each band: as many as still find links at ``share`` percent."""
    for rows in range(SAMPLE, 1, -1):
        if (1 - (share / 100) ** rows) ** (SAMPLE // rows) <= MISSED:
            return rows
    return 1


def candidate_limit(share: int) -> float:
    """Similarity below which sketches rule a link out: six standard deviations of the sample below ``share`` percent."""
    return share / 100 - 6 * (share / 100 * (1 - share / 100) / SAMPLE) ** 0.5


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    least = np.full(SAMPLE, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 256):
        values = short[start : start + 256, None] ^ _FLIPS
        values *= _FACTORS
        np.minimum(least, values.min(0), out=least)
    return least


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` values; samples in rows."""
    bands = SAMPLE // rows
    parts = least[:, : bands * rows].reshape(len(least), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(31) + parts[:, :, i])
    return keys.view(np.int64)


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """Parity bitmap of each sample (rows of 64-bit words)."""
    place = mix(least.astype(np.uint64) * np.uint64(SAMPLE) + np.arange(SAMPLE, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(least))[:, None]
    flips = np.bincount((rows * SKETCH_BITS + place.astype(np.int64)).ravel(), minlength=len(least) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool).reshape(len(least), SKETCH_BITS), axis=1).view(np.uint64)


def similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch with others, from the bits in which they differ."""
    differ = np.bitwise_count(one ^ many).sum(-1, dtype=np.int64)
    apart = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9))
    return 1 - apart / (2 * SAMPLE)


def shingle_sets(texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, empty without words."""
    for start, end in blocks(texts):
        words, bounds = word_hashes(texts[start:end])
        for i in range(end - start):
            yield np.unique(ngrams(words[bounds[i] : bounds[i + 1]], WORDS))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PIECE_ROWS):
            yield batch.slice(start, PIECE_ROWS)


def _sign(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        sizes, digests, samples = [], [], []
        for shingles in shingle_sets(batch["text"].to_pylist()):
            sizes.append(len(shingles))
            digests.append(np.array([mix(shingles).sum(), np.bitwise_xor.reduce(shingles, initial=0), len(shingles)], np.uint64)[:2].tobytes())
            samples.append(min_hashes(shingles))
        least = np.stack(samples)
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "bands": pa.FixedSizeListArray.from_arrays(pa.array(band_keys(least, rows).ravel()), SAMPLE // rows).cast(pa.list_(pa.int64())),
            "sketch": pa.array([row.tobytes() for row in odd_sketches(least)], pa.binary()),
        })


def spanning_links(similar: Callable[[int, np.ndarray], np.ndarray], ids: np.ndarray) -> np.ndarray:
    """For each row of a group the smallest id it reaches over ``similar(i, others)``, which picks the similar ones."""
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if len(others):
            for met in np.unique(group[similar(i, others)]):
                group[group == met] = group[i]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def _join_by_sketch(group: pa.Table, limit: float) -> pa.Table:
    ids = group["doc_id"].to_numpy()
    sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
    least = spanning_links(lambda i, others: others[similarity(sketches[i], sketches[others]) >= limit], ids)
    return pa.table({"node": ids, "hub": least})


def _join_by_set(group: pa.Table, share: int) -> pa.Table:
    ids = group["doc_id"].to_numpy()
    sets = [np.frombuffer(b, np.uint64) for b in group["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = np.cumsum(sizes)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        # Shared shingles of one document with all others, from the lists of who has each shingle.
        own = rank[ends[i] - sizes[i] : ends[i]]
        lengths = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[at], minlength=len(ids))[others]
        return others[100 * shared >= share * (sizes[i] + sizes[others] - shared)]

    return pa.table({"node": ids, "hub": spanning_links(linked, ids)})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        found = [shingles.tobytes() for shingles in shingle_sets(batch["text"].to_pylist())]
        yield pa.record_batch({"doc_id": batch["doc_id"], "family": batch["family"], "shingles": pa.array(found, pa.binary())})


def link_near_duplicates(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``docs``.

    Documents are linked when their sets have ``share`` percent of their union in common.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included. Texts without words are linked with nothing, nor are rows without a
    ``doc_id``, which are kept with a null ``component_id``. Rows that repeat a
    ``doc_id`` are judged each by its own text.
    """
    rows, limit = band_rows(share), candidate_limit(share)
    signed = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        .mapInArrow(lambda batches: _sign(batches, rows), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"),
        "near-signatures",
    )
    full = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = written(full.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "near-sets")
    firsts = written(full.join(sets.select(F.col("first_id").alias("doc_id"), F.col("digest").alias("of")).hint("merge"), "doc_id").where("digest = of"), "near-firsts")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y")
    ).where("n > 1")
    # Bands shared by the same documents are compared once.
    compared = shared.groupBy("n", "x", "y").agg(F.min("band").alias("band")).select("band")
    met = written(banded.join(compared.hint("merge"), "band"), "near-bands").join(firsts.select("doc_id", "sketch").hint("merge"), "doc_id")
    # Links are written before they are joined: a task that does both holds two Python workers.
    alike = written(block_cells(met, "band", "doc_id").groupBy("cell").applyInArrow(lambda group: _join_by_sketch(group, limit), LINKS), "near-alike")
    families = components(alike).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).join(families.hint("merge"), "doc_id")
    members = written(whole.mapInArrow(_sets, "doc_id long, family long, shingles binary"), "near-members")
    cells = block_cells(members, "family", "doc_id", 1 + F.length("shingles") / (8 * ROW_SHINGLES))
    linked = components(written(cells.groupBy("cell").applyInArrow(lambda group: _join_by_set(group, share), LINKS), "near-links"))

    # Equal sets link documents too: an id that stands for several sets joins them.
    named = sets.join(linked.toDF("first_id", "least").hint("merge"), "first_id", "left").select(
        "digest", F.coalesce("least", "first_id").alias("least")
    )
    return signed.join(named.hint("merge"), "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("least"))).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows that repeat a kept ``doc_id`` one stays. Rows without a ``doc_id`` stay.
    """
    kept = link_near_duplicates(docs, share).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("doc.text")))
    return (
        docs.where("doc_id IS NOT NULL").select("doc_id", F.struct(*docs.columns).alias("doc"))
        .join(kept.hint("merge"), "doc_id").withColumn("turn", turn).where("turn = 1").select("doc.*").unionByName(docs.where("doc_id IS NULL"))
    )
