"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item that share a seed of ``SEED`` words are tiled:
the longest run of words that both still have free is marked in both, then the
next longest, down to the seed length. What share of the item's words is marked
tells whether the document holds it, also when its sentences were reordered or
words were put in between. Runs of one length are found at once by comparing
rolling hashes (Karp-Rabin).

Items are handed to the executors in blocks of bounded size and every text is
scanned whole against each block, so neither table is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlake.llm.words import BASE, LETTERS_AND_DIGITS, blocks, ngrams, powers, word_hashes

SEED = 5
#: Share of an item's words that a document must cover.
COVERAGE = 0.6
#: Bytes of benchmark text that are sent to the executors at once.
BLOCK_BYTES = 32 << 20
FOUND = "array<struct<item_id:bigint,item_words:int,covered_words:int,longest_run:int>>"

_FILTER_BITS = 22


class Runs:
    """Hashes of all runs of a given length in one word sequence."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(1 << len(words).bit_length())[: len(words)], out=self.sums[1:])
        self.shifts = powers(1 << len(words).bit_length(), pow(BASE, -1, 1 << 64))

    def of(self, length: int) -> np.ndarray:
        found = self.sums[length:] - self.sums[: len(self.sums) - length]
        return found * self.shifts[: len(found)]


def tile(text: np.ndarray, item: np.ndarray, least: int = SEED) -> tuple[int, int]:
    """Number of words of ``item`` covered by tiles in ``text``, and the length of the longest tile."""
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    text_runs, item_runs, longest = Runs(text), Runs(item), 0

    def shared(length: int) -> bool:
        """Whether both still have a common run of this length free."""
        found = []
        for runs, free in ((text_runs, free_text), (item_runs, free_item)):
            taken = np.concatenate([[0], np.cumsum(~free)])
            found.append(runs.of(length)[taken[length:] == taken[: len(taken) - length]])
        return bool(np.isin(found[1], found[0]).any())

    length = min(len(text), len(item))
    while length >= least:
        # Where a run is shared, shorter ones are too, so the longest is found by halving.
        shorter = least - 1
        while shorter < length:
            middle = (shorter + length + 1) // 2
            shorter, length = (middle, length) if shared(middle) else (shorter, middle - 1)
        if length < least:
            break
        in_text, in_item = text_runs.of(length), item_runs.of(length)
        for j in np.flatnonzero(np.isin(in_item, in_text)):
            if free_item[j : j + length].all():
                for i in np.flatnonzero(in_text == in_item[j]):
                    if free_text[i : i + length].all():
                        free_text[i : i + length] = free_item[j : j + length] = False
                        longest = max(longest, length)
                        break
        length -= 1
    return int((~free_item).sum()), longest


class Benchmark:
    """A block of items, indexed by the seeds they hold. An item shorter than a seed is a seed itself."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]]):
        self.ids = [item_id for item_id, _ in items]
        words, bounds = word_hashes([text.translate(LETTERS_AND_DIGITS) for _, text in items])
        self.words = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for width in sorted({min(SEED, len(own)) for own in self.words} - {0}):
            owners = [i for i, own in enumerate(self.words) if min(SEED, len(own)) == width]
            grams = [np.unique(ngrams(self.words[i], width)) for i in owners]
            values, of = np.concatenate(grams), np.repeat(owners, [len(g) for g in grams])
            order = np.argsort(values, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[values >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds[width] = values[order], of[order], present

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Pairs (text, item) that share a seed."""
        pairs = [np.empty((0, 2), np.int64)]
        for width, (values, owners, present) in self.seeds.items():
            if len(words) < width:
                continue
            grams = ngrams(words, width)
            at = np.flatnonzero(present[grams >> np.uint64(64 - _FILTER_BITS)])
            text = np.searchsorted(bounds, at, side="right") - 1
            inside = at + width <= bounds[text + 1]
            at, text = at[inside], text[inside]
            first, last = np.searchsorted(values, grams[at]), np.searchsorted(values, grams[at], side="right")
            counts = last - first
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            pairs.append(np.stack([np.repeat(text, counts), owners[np.repeat(first, counts) + offsets]], 1))
        return np.unique(np.concatenate(pairs), axis=0)

    def search(self, texts: Sequence[bytes | None], coverage: float) -> list[list[dict]]:
        """The items each text covers to ``coverage`` or more."""
        found: list[list[dict]] = [[] for _ in texts]
        for start, end in blocks(texts):
            words, bounds = word_hashes([(text or b"").translate(LETTERS_AND_DIGITS) for text in texts[start:end]])
            for text, item in self.candidates(words, bounds):
                own = self.words[item]
                covered, longest = tile(words[bounds[text] : bounds[text + 1]], own, min(SEED, len(own)))
                if covered >= coverage * len(own):
                    found[start + text].append({"item_id": self.ids[item], "item_words": len(own), "covered_words": covered, "longest_run": longest})
        return found


def benchmark_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """The items with a text, in blocks of about ``block_bytes``."""
    block, size = [], 0
    for row in items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        if block and size + len(row[1]) > block_bytes:
            yield Benchmark(block)
            block, size = [], 0
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
    if block:
        yield Benchmark(block)


def covered_items(benchmark: Benchmark, coverage: float = COVERAGE) -> Callable[[Column], Column]:
    """Column function from a text to the items of one block that it covers."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("item_id", pa.int64()), ("item_words", pa.int32()), ("covered_words", pa.int32()), ("longest_run", pa.int32())])
        return pa.array(benchmark.search(texts.to_pylist(), coverage), pa.list_(kind))

    return lambda text: search(F.coalesce(text, F.lit("")).cast("binary"))


def find_contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, item_words, covered_words, longest_run, coverage`` for every document that holds a benchmark item.

    Clean documents have no row. Null and empty texts hold nothing; a repeated
    row is reported each time, as is a repeated item. An item without an id is
    reported with a null ``item_id``.
    """
    parts = [
        docs.select("doc_id", F.inline(covered_items(block, coverage)(F.col("text"))))
        for block in benchmark_blocks(items)
    ]
    empty = docs.limit(0).select("doc_id", F.inline(F.lit(None).cast(FOUND)))
    return reduce(DataFrame.unionByName, parts or [empty]).withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, with or without an id."""
    for block in benchmark_blocks(items):
        docs = docs.where(F.size(covered_items(block, coverage)(F.col("text"))) == 0)
    return docs
