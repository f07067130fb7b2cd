"""From raw documents to training shards.

Five stages, each a function of ``(spark, docs, tables_dir)``: toxic documents
go, one document of each group of near duplicates stays, documents that hold
benchmark items go, the sources are mixed to their target weights (a document is
left out or repeated), and the mix is dealt into shards of near-equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlake.llm.decontamination import drop_contaminated
from seatlake.llm.mixing import mix_documents
from seatlake.llm.neardup import drop_near_duplicates
from seatlake.llm.sharding import shard_documents
from seatlake.llm.tables import written
from seatlake.llm.toxicity import fit_toxicity, reject_toxic
from seatlake.sources.tables import read_table

#: Percent of five-word shingles in common from which only one of two documents stays in the mix.
NEAR_SHARE = 80


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return reject_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, NEAR_SHARE)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded training mix of the ``documents`` table: its columns and ``shard``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
