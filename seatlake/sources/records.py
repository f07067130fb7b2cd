"""A record table updated by key, without overwriting what it holds.

Records lie in buckets, a hash of their key. An upsert writes the buckets that
its batch touches to a new folder and then adds one small file to the table's
``manifest``, which says where each of these buckets is from now on. That file is
the switch: an upsert stopped before it has changed nothing and can be repeated,
and readers see all of an upsert or none of it.

One upsert may run at a time. Folders that the manifest no longer names keep the
earlier states; whoever owns the table decides when to clear them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.operators.dedupe import bucket_of, merge_latest

BUCKET = "_bucket"
_MANIFEST = f"{BUCKET} int, version long, folder string"


def _write_buckets(df: DataFrame, path: str, key: str, buckets: int, dealt: bool) -> str:
    """Write ``df`` to a new folder of the table and return the folder's name.

    Rows are gathered by bucket first, unless they are ``dealt`` by it, so that a
    bucket gets few files; large buckets are split over several tasks.
    """
    folder = uuid.uuid4().hex
    rows = df.withColumn(BUCKET, bucket_of(key, buckets))
    rows = rows if dealt else rows.hint("rebalance", F.col(BUCKET))
    rows.write.partitionBy(BUCKET).parquet(os.path.join(path, "data", folder))
    return folder


def _switch(spark: SparkSession, path: str, folder: str, touched: set[int], version: int) -> None:
    """Make ``folder`` the place of the ``touched`` buckets, in one new manifest file."""
    rows = [(bucket, version, folder) for bucket in sorted(touched)]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(os.path.join(path, "manifest"))


def _places(spark: SparkSession, path: str) -> dict[int, tuple[int, str]]:
    """Version and folder of every bucket; at most one entry per bucket."""
    entries = spark.read.schema(_MANIFEST).parquet(os.path.join(path, "manifest"))
    newest = entries.groupBy(BUCKET).agg(F.max(F.struct("version", "folder")).alias("newest")).collect()
    return {row[BUCKET]: (row["newest"]["version"], row["newest"]["folder"]) for row in newest}


def _read_buckets(spark: SparkSession, path: str, places: dict[int, tuple[int, str]]) -> DataFrame:
    schema = spark.read.parquet(os.path.join(path, "schema")).schema
    if not places:
        return spark.createDataFrame([], schema)
    folders = [os.path.join(path, "data", folder, f"{BUCKET}={bucket}") for bucket, (_, folder) in sorted(places.items())]
    return spark.read.schema(schema).parquet(*folders)


def _touched(df: DataFrame, key: str, buckets: int) -> set[int]:
    return {row[0] for row in df.select(bucket_of(key, buckets)).distinct().collect()}


def write_records(df: DataFrame, path: str, key: str, buckets: int, dealt: bool = False) -> None:
    """Create the record table at the new path ``path`` with ``buckets`` buckets; ``df`` may be empty.

    Later upserts must use the same number of buckets. About 1 to 10 GB a bucket
    keep both the files and the work of small upserts in bounds. Rows that are ``dealt``
    by bucket, as the latest versions can be, are written where they are.
    """
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.parquet(os.path.join(path, "schema"))
    folder = _write_buckets(df, path, key, buckets, dealt)
    stored = spark.read.schema(f"{BUCKET} int").parquet(os.path.join(path, "data", folder))
    _switch(spark, path, folder, {row[0] for row in stored.distinct().collect()}, 0)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records as of the last finished upsert."""
    return _read_buckets(spark, path, _places(spark, path))


def upsert_records(
    spark: SparkSession, batch: DataFrame, path: str, key: str, version: str, buckets: int
) -> DataFrame:
    """Merge ``batch`` into the record table by ``key``; newer ``version`` wins.

    New keys are inserted, older or equal versions change nothing, and
    merging the same batch again leaves the table as it is. Rows without a key
    are left out.
    """
    places, keyed = _places(spark, path), batch.where(F.col(key).isNotNull())
    touched = _touched(keyed, key, buckets)
    if touched:
        stored = _read_buckets(spark, path, {bucket: place for bucket, place in places.items() if bucket in touched})
        folder = _write_buckets(merge_latest(stored, keyed, key, version, buckets), path, key, buckets, dealt=True)
        _switch(spark, path, folder, touched, 1 + max((place[0] for place in places.values()), default=0))
    return read_records(spark, path)
