"""Exact repeats and record versions.

Rows are compared on every column with nulls equal (``distinct`` semantics).
Versions of a record share a key and differ in their collection time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partitions over which whole rows are dealt when the session's setting is low, so that a task holds few of them.
WIDE_PARTITIONS = 192


def wide_partitions(spark: SparkSession) -> int:
    """Partitions for whole rows: more than the session's setting if that is low, as it suits narrow sums."""
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(setting, min(16 * setting, WIDE_PARTITIONS))


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key, from 0."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def exact_distinct(df: DataFrame) -> DataFrame:
    """Each distinct row once.

    Rows are dealt by all their columns first. A task then holds the distinct rows
    of one small partition, not those of all the files that it reads. All copies of
    a row meet in one task.
    """
    return df.repartition(wide_partitions(df.sparkSession), *df.columns).distinct()


def latest_versions(df: DataFrame, key: str, version: str, buckets: int = 1) -> DataFrame:
    """Per non-null ``key``, the distinct rows carrying its greatest ``version``.

    The newest version per key comes from a map-side combined ``max``. Whole rows
    move once: they are dealt by (key, version), matched with the newest versions
    and freed of copies where they are. So a key with very many rows is spread over
    tasks by its versions. Each task holds rows of one of ``buckets`` (:func:`bucket_of`) only.
    """
    pieces = -(-wide_partitions(df.sparkSession) // buckets)

    def dealt(rows: DataFrame, key: str, version: str, piece: str) -> DataFrame:
        place = bucket_of(key, buckets) * pieces + F.pmod(F.xxhash64(version, key), F.lit(pieces)).cast("int")
        return rows.withColumn(piece, place).repartitionById(buckets * pieces, F.col(piece))

    known = df.where(F.col(key).isNotNull())
    newest = known.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_newest"))
    rows, newest = dealt(known, key, version, "_piece"), dealt(newest, "_key", "_newest", "_place")
    same = (F.col("_piece") == F.col("_place")) & (F.col(key) == F.col("_key")) & (F.col(version) == F.col("_newest"))
    # A key has one newest version, so an inner join repeats no row; Spark would move a semi join below the dealing.
    return rows.join(newest.hint("shuffle_hash"), same).select(*df.columns, "_piece").distinct().drop("_piece")


def merge_latest(stored: DataFrame, batch: DataFrame, key: str, version: str, buckets: int = 1) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by ``key``: newer versions replace older ones.

    The latest versions of stored and batch rows together: keys only in the
    stored table keep their rows, new keys are inserted, and an older or
    equal version in the batch changes nothing, so merging the same batch
    twice gives the same table. Rows are dealt by bucket as in :func:`latest_versions`.
    """
    return latest_versions(stored.unionByName(batch), key, version, buckets)


def row_repeat_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row with ``_copies``, its number of occurrences."""
    cols = list(columns or df.columns)
    return df.repartition(wide_partitions(df.sparkSession), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
