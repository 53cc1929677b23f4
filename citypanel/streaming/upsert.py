"""Keyed upserts into a stored table from streaming micro-batches.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
totals of the keys that changed. ``KeyedUpsert`` merges those rows into a
table: rows of the current version whose key was updated are replaced, the
rest are kept, and the result is written as a new version before the table
name moves to it (``replace_table``). Because update rows carry totals, not
increments, replaying a micro-batch after a failure writes the same table
again: the sink is idempotent, and together with the query's checkpoint a
restarted stream neither loses nor double-counts rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from citypanel.session import safe_name, storage_root
from citypanel.sources.files import open_table, replace_table, stored_path


class KeyedUpsert:
    """``foreachBatch`` sink that upserts rows into table ``table`` by ``keys`` (NULL keys match NULL)."""

    def __init__(self, table: str, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if stored_path(spark, self.table) is None:
                replace_table(updates, self.table)
                return
            current = open_table(spark, self.table)
            same_key = reduce(lambda a, b: a & b, [current[k].eqNullSafe(updates[k]) for k in self.keys])
            kept = current.join(updates, same_key, "left_anti")
            replace_table(kept.unionByName(updates.select(*current.columns)), self.table)
        finally:
            updates.unpersist()


def read_parquet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """An append-only stream over a Parquet table.

    Each micro-batch rewrites the keyed result table once, so by default one takes all new files;
    ``files_per_batch`` splits it for tables whose new files are too many at once.
    A table stored as a folder is streamed as the folder; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(path.rstrip("/").rsplit("/", 1)[0])
    return reader.parquet(path)


def stream_checkpoint(spark: SparkSession, query: str, source: str) -> str:
    """Checkpoint folder of one streaming query over one source, the same in every process.

    It lies beside the stored tables, so that progress and results are kept or lost together.
    """
    return f"{storage_root(spark)}/streams/{safe_name(query)}/{safe_name(source)}"


def source_table(table: str, source: str) -> str:
    """Name of the result table of a stream over one source."""
    return f"{table}_{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def run_available(stream: DataFrame, sink: KeyedUpsert, checkpoint: str, name: str) -> None:
    """Process everything available now (in micro-batches), then stop; failures raise.

    A checkpoint whose result table is gone is an error: going on would lose what it counted.
    """
    spark = stream.sparkSession
    commits = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    if commits.getFileSystem(spark._jsc.hadoopConfiguration()).exists(commits) and stored_path(spark, sink.table) is None:
        raise RuntimeError(f"{checkpoint} has progress, but there is no stored table {sink.table}")
    query = (stream.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")
