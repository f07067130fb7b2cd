"""Removing passages that already occur in an earlier document.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. All such strings are suffixes of the corpus cut at
``LENGTH``, far too many to sort. So only a cover of the positions is compared
first: in every string the ``GRAM`` bytes with the smallest hash are its anchor.
Equal strings have equal anchors at equal offsets, wherever they lie; that is what
a difference cover guarantees too, but this one holds a fourteenth of the positions
and neighbouring strings share their anchor.

1. Documents with equal texts count as one, the earliest; the others go whole.
   Anchors that occur in one text only rule their strings out. A block of texts
   sends at most two occurrences of an anchor to the task that decides this, so a
   passage that most documents share is spread over all tasks.
2. The strings of one anchor occurrence form a run of text. Equal runs are one
   from here on.
3. An anchor with one run needs no more. The suffixes of the others, a bucket for
   each anchor, are compared string by string.

Each document then gets the strings to remove as one bit mask for each run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.tables import StepTables, written
from seatlake.llm.words import BASE, BYTE_VALUES, blocks, mix, powers

LENGTH = 50
#: Bytes of an anchor. Longer ones are more, but fewer of them meet by chance.
GRAM = 24
#: Anchors that a string can have; at most 63, so that a run fits a bit mask.
CHOICES = LENGTH - GRAM + 1

_PLACE = np.uint64((1 << 28) - 1)
#: Bytes of a text that are looked at together; their places must fit ``_PLACE``.
PIECE = 1 << 26


def runs(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: anchor hash, text, first string and number of strings."""
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    room = 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(room)[: len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(room, pow(BASE, -1, 1 << 64))[: len(data) - GRAM + 1])
    # The place in the low bits makes the smallest value tell where it is; ties go to the left.
    least, width = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends[of])
    anchors = (least[at] & _PLACE).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    own = of[at[first]]
    return grams[anchors[first]], own, at[first] - (ends - sizes)[own], np.diff(np.append(first, len(at)))


def settled(anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which occurrences need no more proof that their anchor is in several texts, as two others here show it."""
    order = np.lexsort((keys, anchors))
    edges = np.flatnonzero(np.diff(anchors[order])) + 1
    first, last = np.append(0, edges), np.append(edges, len(order)) - 1
    inner = np.repeat(keys[order[first]] != keys[order[last]], last - first + 1)
    inner[first] = inner[last] = False
    found = np.empty(len(order), bool)
    found[order] = inner
    return found


def _emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, text_keys = batch["text"].to_pylist(), batch["text_key"].to_numpy()
        for start, end in blocks(texts):
            # Every string begins in one piece; pieces overlap by the rest of it.
            for at in range(0, max(map(len, texts[start:end]), default=0), PIECE):
                anchors, own, first, count = runs([text[at : at + PIECE + LENGTH - 1] for text in texts[start:end]])
                if not len(anchors):
                    continue
                keys = text_keys[own + start]
                yield pa.record_batch({
                    "anchor": pa.array(anchors.view(np.int64)), "text_key": pa.array(keys),
                    "apart": pa.array(keys, mask=~settled(anchors, keys)),
                    "first": pa.array((first + at).astype(np.int32)), "count": pa.array(count.astype(np.int32)),
                })


def cut(text: bytes, first: np.ndarray, masks: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text, and how many bytes and runs of bytes go; first string and bit mask of each run in it."""
    run, string = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    begun = np.zeros(len(text) + LENGTH, np.int32)
    begun[LENGTH + first[run] + string] = 1
    begun = np.cumsum(begun, dtype=np.int32)
    # A byte goes if a string began at it or at one of the bytes less than a length before.
    gone = begun[LENGTH:] > begun[:-LENGTH]
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def repeated_strings(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``doc_id, text_key, strings``: in which runs of a text, and where in them, strings repeat an earlier document.

    ``texts`` holds ``doc_id, text_key, text`` (bytes), ``firsts`` the earliest ``doc_id`` of every ``text_key``.
    """
    steps, by_anchor = StepTables(texts.sparkSession), Window.partitionBy("anchor", "apart")
    found = steps.write(
        texts.select("text_key", "text").mapInArrow(_emit_runs, "anchor long, text_key long, apart long, first int, count int")
        .withColumn("least", F.min("text_key").over(by_anchor)).withColumn("most", F.max("text_key").over(by_anchor))
        .where("apart IS NOT NULL OR least < most").drop("apart", "least", "most"),
        "repeat-anchors",
    )
    places = found.groupBy("text_key").agg(F.collect_set(F.struct("anchor", "first", "count")).alias("places")).join(firsts, "text_key")
    # The runs are cut out before they become rows, so that no row carries the whole text.
    cut_out = F.transform("places", lambda place: F.struct(
        place["anchor"].alias("anchor"), place["first"].alias("first"), place["count"].alias("count"),
        F.substring("text", place["first"] + 1, place["count"] + LENGTH - 1).alias("run"),
    ))
    described = steps.write(
        texts.join(places, ["doc_id", "text_key"]).select("doc_id", "text_key", cut_out.alias("places"))
        .select("doc_id", "text_key", F.inline("places")).withColumn("run_id", F.xxhash64("run")),
        "repeat-runs",
    )
    steps.drop("repeat-anchors")
    distinct = steps.write(
        described.groupBy("anchor", "run_id", "count").agg(F.min(F.struct("doc_id", "run")).alias("least"))
        .select("anchor", "run_id", "count", "least.*"),
        "repeat-distinct",
    )
    holders = steps.write(described.select("doc_id", "text_key", "anchor", "run_id", "first"), "repeat-holders")
    steps.drop("repeat-runs")
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    strings = distinct.join(several, "anchor").select(
        "anchor", "run_id", "doc_id",
        F.posexplode(F.transform(F.sequence(F.lit(1), "count"), lambda i: F.xxhash64(F.substring("run", i, F.lit(LENGTH))))).alias("at", "string"),
    )
    first_seen = (
        strings.withColumn("least", F.min("doc_id").over(Window.partitionBy("anchor", "string")))
        .groupBy("anchor", "run_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "least"))), lambda s: s["least"]).alias("seen"))
    )
    seen = steps.write(
        distinct.join(first_seen, ["anchor", "run_id"], "left")
        .select("anchor", "run_id", "count", "seen", F.col("doc_id").alias("earliest")),
        "repeat-seen",
    )
    steps.drop("repeat-distinct")
    power = partial(F.call_function, "shiftleft", F.lit(1).cast("long"))
    none = F.lit(0).cast("long")
    bits = F.transform("seen", lambda least, i: F.when(least < F.col("doc_id"), power(i)).otherwise(none))
    # All strings of an anchor's only run were first seen where the run was.
    mask = F.when(F.col("seen").isNotNull(), F.aggregate(bits, none, lambda a, b: a + b)).when(
        F.col("earliest") < F.col("doc_id"), power(F.col("count")) - 1
    ).otherwise(none)
    found_strings = steps.write(
        holders.join(seen, ["anchor", "run_id"])
        .select("doc_id", "text_key", "first", mask.alias("mask")).where("mask != 0")
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "mask")).alias("strings")),
        "repeat-strings",
    )
    steps.drop("repeat-holders")
    steps.drop("repeat-seen")
    return found_strings


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept_text, n_bytes, n_removed, n_spans`` with the remaining bytes of every text, one row per row of ``docs``.

    Texts count as UTF-8, null as empty. Strings never reach over the end of a
    document. Rows that share a ``doc_id`` don't remove anything from each other;
    rows without one keep their text and remove nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Equal texts are told by two independent hashes, as those that have an earlier copy go whole.
    texts = texts.withColumn("text_key", F.xxhash64("text")).withColumn("check", F.xxhash64(F.lit(1), "text"))
    known = texts.where(F.col("doc_id").isNotNull() & (F.length("text") >= LENGTH))
    keys = written(known.select("doc_id", "text_key", "check").distinct(), "repeat-keys")
    firsts = keys.groupBy("text_key", "check").agg(F.min("doc_id").alias("doc_id"))
    copies = keys.join(firsts.withColumnRenamed("doc_id", "earliest"), ["text_key", "check"]).where("earliest < doc_id").select("doc_id", "text_key")
    strings = repeated_strings(known, firsts.drop("check"))
    removed = strings.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, strings = batch["text"].to_pylist(), batch["strings"]
            ends = np.cumsum(pc.fill_null(pc.list_value_length(strings), 0).to_numpy(zero_copy_only=False))
            first, masks = (pc.struct_field(strings.flatten(), name).to_numpy() for name in ("first", "mask"))
            parts = [
                (b"", len(text), 1) if copy else cut(text, first[start:end], masks[start:end]) if end > start else (text, 0, 0)
                for text, copy, start, end in zip(texts, batch["copy"].to_pylist(), np.append(0, ends), ends)
            ]
            kept, gone, spans = zip(*parts) if parts else ((), (), ())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "kept_text": pa.array(kept, pa.binary()), "n_bytes": pa.array(map(len, texts), pa.int64()),
                "n_removed": pa.array(gone, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
            })

    return texts.join(removed, ["doc_id", "text_key"], "left").select("doc_id", "text", "copy", "strings").mapInArrow(
        run, "doc_id long, kept_text binary, n_bytes long, n_removed long, n_spans long"
    )


def repeat_digest(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: :func:`remove_repeats` with a digest in place of the text."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
