"""Corpus jobs: functions of ``(spark, tables_dir)`` that run one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlake.llm.codes import compress_vectors
from seatlake.llm.decontamination import find_contaminated
from seatlake.llm.divergence import source_divergence
from seatlake.llm.fluency import score_fluency
from seatlake.llm.language import document_languages
from seatlake.llm.mixing import mix_sizes
from seatlake.llm.neardup import link_near_duplicates
from seatlake.llm.neighbours import nearest_vectors
from seatlake.llm.personal_data import find_personal_data
from seatlake.llm.repeats import repeat_digest
from seatlake.llm.sharding import shard_slots
from seatlake.llm.simhash import simhash_groups
from seatlake.llm.toxicity import score_documents
from seatlake.sources.tables import read_table


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, 16 shards of near-equal bytes."""
    return shard_slots(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    return mix_sizes(read_table(spark, tables_dir, "documents")).drop("copies", "source")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return document_languages(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with positions."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_fluency(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeat_digest(read_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of nearly equal fingerprints."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding compressed to a four-byte code, with its error."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
