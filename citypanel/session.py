"""Session settings and shared storage locations.

Jobs never invent machine-local folders. Tables and files they write go under
the session's warehouse directory (``spark.sql.warehouse.dir``), which a
cluster points at shared storage; lineage is cut with reliable checkpoints in
``spark.checkpoint.dir``. When a session has no checkpoint directory (a local
test session), one is set under the warehouse directory.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Sub-folder of the warehouse that holds everything these jobs write.
STORAGE_FOLDER = "citypanel"
#: Whether Spark deletes a query's shuffle files when the query ends, not when the driver collects its garbage.
FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "citypanel",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins from runtime sizes (small shuffled sides become
    broadcasts, skewed partitions are split), and the UI stays off. Streaming
    state lives in RocksDB, so exact deduplication and per-key totals are
    kept on local disk instead of the executors' heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse directory as a URI or path, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Root folder for the files and tables these jobs write."""
    return f"{warehouse_dir(spark)}/{STORAGE_FOLDER}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set under the warehouse if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{storage_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint directory and read again.

    It cuts the lineage like ``checkpoint()`` but is columnar and compressed. Every call writes a
    new folder, which stays until the checkpoint directory is cleaned. The shuffle files of the write
    go at once, so a job of many steps takes the disk of its largest step and not of all together.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREES_SHUFFLES, "false")
    spark.conf.set(FREES_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREES_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def safe_name(text: str) -> str:
    """A folder-safe token for a path or name."""
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text).strip("_") or "x"
