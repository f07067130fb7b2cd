"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams of its letters, weighted by
TF-IDF and normalised. Each language is described by a few centroids, found by
clustering its sample (at most ``FIT_ROWS`` documents a language), so that tables,
lists and prose of one language need not look alike. The language of the centroid
with the largest cosine wins; a text further from all of them than a chosen
distance can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlake.llm.tables import fitted
from seatlake.llm.words import LETTERS_ONLY, blocks

#: Documents of one language used for training, at most.
FIT_ROWS = 1000
FEATURES = 4096
CENTROIDS = 4
UNKNOWN = "und"


def trigram_counts(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of texts with how often each hashed trigram occurs in them, texts in rows."""
    for first, last in blocks(texts):
        for start in range(first, last, 256):
            end = min(last, start + 256)
            parts = [b" " + (text or b"").translate(LETTERS_ONLY) + b" " for text in texts[start:end]]
            data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
            codes = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
            codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)
            rows = np.repeat(np.arange(end - start), [len(part) for part in parts])
            # Trigrams of spaces alone, and those across two texts, say nothing.
            told = ((data[:-2] != 32) | (data[1:-1] != 32) | (data[2:] != 32)) & (rows[:-2] == rows[2:])
            found = np.bincount(rows[:-2][told] * FEATURES + codes[told], minlength=(end - start) * FEATURES)
            yield start, end, found.reshape(-1, FEATURES).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def cluster(vectors: np.ndarray, count: int, seed: int = 3, steps: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means on their cosine, each started far from the others."""
    picked = [int(np.random.default_rng(seed).integers(len(vectors)))]
    while len(picked) < min(count, len(vectors)):
        picked.append(int((vectors @ vectors[picked].T).max(1).argmin()))
    centroids = vectors[picked]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.stack([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


@dataclass
class LanguageModel:
    weights: np.ndarray
    centroids: np.ndarray
    langs: list[str]

    def predict(self, texts: Sequence[bytes | None], least: float) -> tuple[list[str], np.ndarray]:
        """Language and cosine of each text; ``UNKNOWN`` and 0 below the cosine ``least`` or without a trained language."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if self.langs:
            for start, end, counts in trigram_counts(texts):
                near = unit(np.sqrt(counts) * self.weights) @ self.centroids.T
                best = near.argmax(1)
                for i in range(end - start):
                    if near[i, best[i]] >= least:
                        names[start + i], scores[start + i] = self.langs[best[i]], min(max(near[i, best[i]], 0.0), 1.0)
        return names, scores


def fit_sample(sample: pa.Table) -> LanguageModel:
    """Fit to rows of ``doc_id, text, lang``."""
    if not len(sample):
        return LanguageModel(np.ones(FEATURES, np.float32), np.empty((0, FEATURES), np.float32), [])
    sample = sample.sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    counts = np.concatenate([counts for _, _, counts in trigram_counts(sample["text"].to_pylist())])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors, langs = unit(np.sqrt(counts) * weights), np.array(sample["lang"].to_pylist())
    parts = {str(lang): cluster(vectors[langs == lang], CENTROIDS) for lang in np.unique(langs)}
    return LanguageModel(weights, np.concatenate(list(parts.values())), [lang for lang, part in parts.items() for _ in part])


def fit_languages(docs: DataFrame, rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from documents with a text and a ``lang``: ``rows`` of each language at most, picked by a hash of their id."""
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.withColumn("_turn", turn).where(F.col("_turn") <= rows).select("doc_id", "lang").distinct()
    texts = docs.select("doc_id", F.col("lang").alias("_lang"), F.col("text").cast("binary").alias("text"))
    return fitted(
        # A bounded number of rows for each language.
        texts.join(F.broadcast(picked), "doc_id").where("lang = _lang AND text IS NOT NULL").select("doc_id", "text", "lang"), fit_sample
    )


def predict_languages(docs: DataFrame, model: LanguageModel, least: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    Texts that are null or have no letters, and those nearer than ``least`` to no
    centroid, are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist(), least)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_found", predict(F.coalesce("text", F.lit("")).cast("binary")))
        .withColumn("lang_pred", F.when(lettered, F.col("_found.lang")).otherwise(UNKNOWN))
        .withColumn("score", F.when(lettered, F.col("_found.score")).otherwise(0.0))
        .drop("_found")
    )


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document.

    A fifth of the documents, picked by a checksum of their id, is held out of training.
    Repeated rows each get their result, the same for equal texts.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
