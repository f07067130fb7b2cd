"""Shared pieces of the corpus operators: written intermediate tables and text measures."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.session import run_folder

Model = TypeVar("Model")

#: Lets Spark delete the shuffle files of a query as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The characters that separate words: space and tab to carriage return.
SPACES = " \t\n\x0b\f\r"


def _store(df: DataFrame, label: str) -> str:
    spark = df.sparkSession
    path, before = run_folder(spark, label), spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the cluster's shared checkpoint folder and read it again.

    Cuts the lineage, so that a lost executor costs only the tasks it ran, and
    lets several later steps read one result. The shuffle files behind it are
    of no more use then and are deleted, so that a job of many steps needs the
    disk of its largest step only.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_store(df, label))


class StepTables:
    """Written tables of one job that can be dropped when no later step reads them."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, {}

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """As :func:`written`; ``label`` names the table within the job."""
        if label in self._paths:
            raise ValueError(f"{label} is written already")
        self._paths[label] = _store(df, label)
        return self._spark.read.schema(df.schema).parquet(self._paths[label])

    def drop(self, label: str) -> None:
        """Delete a table that this object wrote. Only when all that was made of it is written itself."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(label))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a model to a sample of bounded size in one task, so that the sample never reaches the driver."""
    schema = sample.limit(0).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit(table))], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    # Spark runs no task over a sample that it knows to be empty.
    return pickle.loads(found[0]) if found else fit(schema.empty_table())
