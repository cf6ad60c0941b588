"""Spark session settings suited to the jobs in this package."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "martlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    On a cluster leave ``master`` unset so the launcher decides; the settings here only
    switch on Spark features that every job relies on: AQE partition coalescing toward
    128 MB shuffle partitions (set ``spark.sql.shuffle.partitions`` generously and let AQE
    coalesce), skew-join splitting for hot sellers, products and customers, UTC session
    time, and the RocksDB state store so streaming join and de-duplication state is kept
    off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming progress under it. When the session
    has none (a local run or a test), a fresh private folder is created and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="martlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    import uuid

    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def kept_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """The folder where every run over the same exports keeps ``name``.

    It lies under ``spark.martlake.warehouse`` if that is set, else under the shared folder
    that ``spark.checkpoint.dir`` names.
    """
    import hashlib

    root = spark.conf.get("spark.martlake.warehouse", None) or spark.conf.get("spark.checkpoint.dir", None)
    exports = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(root or checkpoint_root(spark), "martlake", exports, name)


def written(df, partition_by: str | None = None):
    """``df`` written once under the checkpoint root as compressed Parquet, and read again.

    A checkpoint stores every value of every row at full width. For wide rows this takes a fraction
    of its space, and later steps read only the columns, and with ``partition_by`` the parts, they need.
    """
    path = scratch_path(df.sparkSession, "rows")
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Checkpoint ``df`` into the checkpoint folder (reliable; survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
