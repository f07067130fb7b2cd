"""Documents with nearly equal SimHash fingerprints, found by pigeonring filtering.

A fingerprint has 64 bits; two link when they differ in at most ``DIFFER`` = 3. Cut
into four segments of 16 bits that lie on a ring, two such fingerprints have a
segment from which the differences, added up segment by segment, never run ahead
of their share of the budget (3/4 a segment): none in the first, at most one in the
first two, at most two in the first three. (Were each start to break that
somewhere, the breaks would add up to more than three around the ring.)

The first two steps of the chain are what candidates are looked up by: the first
segment and the second with one bit masked, for each start and bit. That makes 64
keys of 31 bits for each distinct fingerprint, so that chance meetings stay rare in
billions of documents. The third step prunes them before the whole count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from seatlake.llm.linking import LINKS, block_cells, components, least_linked
from seatlake.llm.tables import written

WORDS = 3
SEED = 42
#: Differing bits of linked fingerprints, at most. The budgets of the chain follow from it.
DIFFER = 3
SEGMENT = 16
SEGMENTS = 64 // SEGMENT
#: Shingles hashed at a time, which bounds the memory for a very long text.
PIECE = 1 << 18

#: Lower-cases A-Z and turns tab to carriage return into spaces.
_FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACES = re.compile(rb"  +")


def fingerprint(text: bytes | None) -> int:
    """SimHash of the three-word shingles of a text, repeats included; 0 without words."""
    flat = _SPACES.sub(b" ", (text or b"").translate(_FOLD)).strip(b" ")
    if not flat:
        return 0
    spaces = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    width = min(WORDS, len(spaces) + 1)
    starts = np.concatenate([[0], spaces + 1])[: len(spaces) + 2 - width]
    ends = np.concatenate([spaces, [len(flat)]])[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):
        pairs = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = b"".join([xxh64_digest(flat[start:end], SEED) for start, end in pairs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(text.as_py()) for text in batch["text"]), np.uint64, len(batch))
        yield pa.record_batch({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})


def rotated(prints: np.ndarray, segments: int) -> np.ndarray:
    """Fingerprints turned left, so that the given segment comes first."""
    by = np.uint64(SEGMENT * segments)
    return prints << by | prints >> (np.uint64(64) - by) if by else prints


def chain_keys(prints: np.ndarray) -> np.ndarray:
    """Keys under which fingerprints meet if their chain starts well; fingerprints in rows.

    A key holds the number of the first segment and of the masked bit, then both segments.
    """
    keys = []
    for start in range(SEGMENTS):
        head = rotated(prints, start) >> np.uint64(2 * SEGMENT)
        for bit in range(SEGMENT):
            keys.append(np.uint64((start * SEGMENT + bit) << 2 * SEGMENT) | head & ~np.uint64(1 << bit))
    return np.stack(keys, axis=1).view(np.int64)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        keys = chain_keys(prints.view(np.uint64))
        yield pa.record_batch({"key": keys.ravel(), "print": np.repeat(prints, keys.shape[1])})


def alike(one: np.ndarray, two: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether fingerprints that share a key of segment ``start`` are linked.

    Few candidates pass the third step of the chain, and only these are counted in full.
    """
    by = (start * SEGMENT).astype(np.uint64)
    differ = one ^ two
    turned = differ << by | differ >> (np.uint64(64) - by) % np.uint64(64)
    linked = np.bitwise_count(turned >> np.uint64(SEGMENT)) <= 3 * DIFFER // SEGMENTS
    linked[linked] = np.bitwise_count(differ[linked]) <= DIFFER
    return linked


def _cell_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one cell; the rows come sorted by cell."""

    def links(cells: np.ndarray, keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        start = (keys >> (2 * SEGMENT)) // SEGMENT
        ones, twos = [prints[:0]], [prints[:0]]
        left = np.arange(len(cells) - 1)
        for apart in range(1, len(cells)):
            # Rows whose run is long enough to hold another row this far on.
            left = left[left + apart < len(cells)]
            left = left[cells[left] == cells[left + apart]]
            if not len(left):
                break
            found = left[alike(prints[left].view(np.uint64), prints[left + apart].view(np.uint64), start[left])]
            ones.append(prints[found])
            twos.append(prints[found + apart])
            if sum(map(len, ones)) > PIECE:
                nodes, least = least_linked(np.concatenate(ones), np.concatenate(twos))
                ones, twos = [nodes], [least]
        nodes, least = least_linked(np.concatenate(ones), np.concatenate(twos))
        return pa.record_batch({"node": nodes, "hub": least})

    held = None
    for batch in batches:
        rows = [batch[name].to_numpy() for name in ("cell", "key", "print")]
        if held:
            rows = [np.concatenate(both) for both in zip(held, rows)]
        # The last run may go on in the next batch.
        whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        if whole:
            yield links(*(column[:whole] for column in rows))
        held = [column[whole:] for column in rows]
    if held:
        yield links(*held)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``node, component`` for distinct fingerprints (column ``print``) that are linked with another one."""
    keys = prints.mapInArrow(_key_rows, "key long, print long")
    groups = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("print")).alias("x"), F.bit_xor(F.xxhash64("print", F.lit(1))).alias("y")
    ).where("n > 1")
    # Fingerprints that meet under several keys with the same start are compared once.
    compared = written(groups.groupBy(F.shiftright("key", 2 * SEGMENT + SEGMENT.bit_length() - 1).alias("start"), "n", "x", "y").agg(F.min("key").alias("key")).select("key"), "chain-keys")
    met = block_cells(keys.join(compared, "key"), "key", "print").select("cell", "key", "print")
    return components(met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_cell_links, LINKS))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in three bits or fewer. Texts without words, null ones included, have the
    fingerprint 0 and link like any other. A row without a ``doc_id`` takes part and
    gets the ``component_id`` of its group, null if no row there has an id. Rows
    that repeat a ``doc_id`` are judged each by its own text. Other columns are not read.
    """
    signed = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(_sign, "doc_id long, print long"),
        "fingerprints",
    )
    firsts = written(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = firsts.join(link_fingerprints(firsts.select("print")).withColumnRenamed("node", "print"), "print", "left")
    grouped = written(linked.select("print", "first_id", F.coalesce("component", "print").alias("component")), "fingerprint-groups")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("print", "component_id")
    return signed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
