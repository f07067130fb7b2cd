"""Language-model scores of documents by stupid backoff.

A word is scored by how often it follows the word before it; a pair that occurs
less than ``LEAST`` times in the corpus falls back to the word's own frequency,
discounted by ``BACKOFF``. A pair seen once was seen in the scored document
itself and says nothing about it.

Every word and every pair of the corpus is counted, in three steps:

1. Texts are packed into blocks of about ``BLOCK_BYTES``, each with the sorted
   hashes of its distinct words and pairs (its terms).
2. The range of hashes is cut into slots, as many as the corpus needs. A slot
   gets its part of the terms of every block, adds up their counts and returns
   the sums to the blocks.
3. Each block scores its documents with the sums of its own terms.

A term crosses the network once for a block, however often the block holds it,
and no task holds more than one slot or one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlake.llm.tables import written
from seatlake.llm.words import blocks, ngrams, word_hashes

BACKOFF = 0.4
LEAST = 2
BLOCK_BYTES = 8 << 20
#: Words of the corpus for each slot.
SLOT_WORDS = 1 << 20


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, its distinct words and where they stand."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for start, end in blocks(texts, BLOCK_BYTES):
            parts = [word_hashes(texts[start + a : start + b]) for a, b in blocks(texts[start:end])]
            words, places = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
            yield pa.record_batch({
                "doc_ids": pa.array([batch["doc_id"][start:end].to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([np.concatenate([np.diff(bounds) for _, bounds in parts])], pa.list_(pa.int64())),
                "n_words": pa.array([len(places)], pa.int64()),
                "words": pa.array([words.tobytes()], pa.binary()),
                "places": pa.array([places.astype(np.int32).tobytes()], pa.binary()),
            })


class Block:
    """Words and pairs of a packed block, each sorted by hash."""

    def __init__(self, sizes: np.ndarray, words: bytes, places: bytes):
        self.words, self.places = np.frombuffer(words, np.uint64), np.frombuffer(places, np.int32)
        self.of = np.repeat(np.arange(len(sizes)), sizes)
        #: Positions of the words that follow another one of their document.
        self.after = 1 + np.flatnonzero(self.of[1:] == self.of[:-1])
        pairs = ngrams(self.words[self.places], 2)[self.after - 1] if len(self.after) else self.words[:0]
        self.pairs, self.pair_places, self.pair_counts = np.unique(pairs, return_inverse=True, return_counts=True)

    def ranges(self, slots: int) -> dict[int, tuple[int, int, int, int]]:
        """Start and end of the words, then of the pairs, for each slot that has any."""
        half = np.uint64(32)
        words, pairs = ((terms >> half) * np.uint64(slots) >> half for terms in (self.words, self.pairs))
        used = np.union1d(words, pairs)
        edges = [np.searchsorted(of, used, side).tolist() for of in (words, pairs) for side in ("left", "right")]
        return dict(zip(used.tolist(), zip(*edges)))


def _add_up(slot: pa.Table) -> pa.Table:
    """The terms' counts summed over all blocks, for each block in the order of its terms."""
    terms = [np.frombuffer(part, np.uint64) for part in slot["terms"].to_pylist()]
    counts = np.concatenate([np.frombuffer(part, np.int32) for part in slot["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(terms), return_inverse=True)
    sums = np.bincount(place, counts).astype(np.int64)[place]
    parts = np.split(sums, np.cumsum([len(part) for part in terms])[:-1])
    return pa.table({"block": slot["block"], "slot": slot["slot"], "sums": pa.array([part.tobytes() for part in parts], pa.binary())})


def score_fluency(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score, perplexity`` of every document, one row per row of ``docs``.

    The scores are natural logarithms. Rows that repeat a ``doc_id`` or have none
    are scored each by its own text. A document without words has a ``log_score``
    of 0 and no mean.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    packed = texts.mapInArrow(_pack, "doc_ids array<long>, sizes array<long>, n_words long, words binary, places binary")
    packed = written(packed.withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    total = packed.agg(F.sum("n_words")).first()[0] or 0
    slots = -(-total // SLOT_WORDS) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The terms of every block with their counts, one row per slot."""
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row["sizes"], row["words"], row["places"])
                word_counts = np.bincount(block.places, minlength=len(block.words))
                rows = [
                    (slot, np.concatenate([block.words[a:b], block.pairs[c:d]]), np.concatenate([word_counts[a:b], block.pair_counts[c:d]]))
                    for slot, (a, b, c, d) in block.ranges(slots).items()
                ]
                yield pa.record_batch({
                    "block": pa.array([row["block"]] * len(rows), pa.int64()),
                    "slot": pa.array([slot for slot, _, _ in rows], pa.int64()),
                    "terms": pa.array([terms.tobytes() for _, terms, _ in rows], pa.binary()),
                    "counts": pa.array([counts.astype(np.int32).tobytes() for _, _, counts in rows], pa.binary()),
                })

    def score(blocks: pa.Table, slot_sums: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row["sizes"], row["words"], row["places"])
        words, pairs = np.ones(len(block.words)), np.ones(len(block.pairs))
        ranges = block.ranges(slots)
        for slot, sums in zip(slot_sums["slot"].to_pylist(), slot_sums["sums"].to_pylist()):
            a, b, c, d = ranges[slot]
            words[a:b], pairs[c:d] = np.split(np.frombuffer(sums, np.int64), [b - a])
        alone = np.log(words / max(total, 1))[block.places]
        scores, n = alone.copy(), pairs[block.pair_places]
        before = words[block.places[block.after - 1]]
        scores[block.after] = np.where(n >= LEAST, np.log(n / before), np.log(BACKOFF) + alone[block.after])
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": pa.array(row["sizes"], pa.int64()),
            "log_score": pa.array(np.bincount(block.of, scores, len(row["sizes"])).astype(np.float64)),
        })

    terms = packed.select("block", "sizes", "words", "places").mapInArrow(deal, "block long, slot long, terms binary, counts binary")
    sums = written(terms.groupBy("slot").applyInArrow(_add_up, "block long, slot long, sums binary"), "term-sums")
    scored = packed.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return (
        scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
        .withColumn("perplexity", F.exp(-F.col("mean_log_score")))
    )
