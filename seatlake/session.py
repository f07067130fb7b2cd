"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "seatlake",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session for local runs and tests.

    On a cluster, size ``spark.sql.shuffle.partitions`` to the data (about
    128-256 MB per partition after the scan); AQE then coalesces small
    partitions and splits skewed ones at run time. Streaming state lives in
    RocksDB, so large duplicate-removal state spills to local disk instead
    of filling executor memory. ``checkpoint_dir`` must be a folder every
    executor can reach.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, streaming checkpoints and lineage cuts of this library go
    below it. Only when the setting is absent (a local session) is a fresh
    temporary folder taken and recorded, so that later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatlake-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def scale_conf(
    input_bytes: int, partition_bytes: int = 256 * 1024 * 1024, max_partitions: int = 100_000
) -> dict[str, str]:
    """SQL settings sized for a fact of ``input_bytes`` on disk.

    Scans split into ``partition_bytes`` pieces; shuffles start with one
    partition per ``partition_bytes`` of input (at least 200) and adaptive
    execution coalesces them after the map-side aggregation has shrunk the
    data, and splits any partition five times larger than the median
    (a hot province or university after a join).
    """
    shuffle = max(200, min(max_partitions, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def apply_scale_conf(spark: SparkSession, input_bytes: int) -> None:
    """Set :func:`scale_conf` on a running session (all are runtime SQL settings)."""
    for key, value in scale_conf(input_bytes).items():
        spark.conf.set(key, value)
