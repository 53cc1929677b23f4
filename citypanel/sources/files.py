"""File sources and sinks: headed CSV, Parquet exports and replaced tables.

* ``csv_scan`` / ``csv_sink`` read and write headed, comma-separated text that
  keeps quotes, commas, newlines, edge spaces and accents intact.
* ``replace_table`` writes a new version of a table beside the old one and only
  then points the catalog name at it, so a failed write never leaves partial
  output under the table's name. ``drop_replaced_versions`` deletes old versions.
* ``parquet_export`` writes a whole export folder, optionally partitioned.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citypanel.session import safe_name, storage_root

# Writer and reader options for text that must survive a round trip unchanged:
# doubled quotes inside quoted values, no trimming of edge spaces.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multiline: bool = True, infer: bool = True) -> DataFrame:
    """Read headed CSV.

    With a schema, columns bind by position and the header line is skipped, so a
    byte-order mark before the first name cannot rename a column. Without one,
    types are inferred, or all columns are text without ``infer``. ``multiline`` allows quoted newlines; it reads each file
    in one task, so turn it off for large files known to have none.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS).option("multiLine", str(bool(multiline)).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    else:
        reader = reader.option("inferSchema", str(bool(infer)).lower())
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, skip_empty: bool = False, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as headed CSV to a folder, replacing all earlier output whatever the session's overwrite mode.

    With ``skip_empty`` nothing is written for an empty result. Returns whether
    a file was written; write failures raise.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**_CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return True


def parquet_export(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> str:
    """Export ``df`` as a Parquet folder, replacing the whole folder whatever the session's overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def new_version_path(spark: SparkSession, kind: str, name: str, root: str | None = None) -> str:
    """A fresh, never-used folder for one version of a named output."""
    base = root or storage_root(spark)
    token = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:12]}"
    return f"{base}/{kind}/{safe_name(name)}/{token}"


#: Version folders written by this process, by the table's folder, oldest first.
_WRITTEN: dict[str, list[str]] = defaultdict(list)


def replace_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Create or replace catalog entry ``name`` with the rows of ``df``.

    The rows go to a new version folder first. The catalog entry is a view of the newest version and moves to it
    in one step, only after the write has committed, also when columns change. A failure therefore keeps the
    previous version readable and leaves no partial output under the name. Returns the stored table.
    """
    spark = df.sparkSession
    path = new_version_path(spark, "tables", name, root)
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    _WRITTEN[path.rsplit("/", 1)[0]].append(path)
    return spark.table(name)


def drop_replaced_versions(spark: SparkSession, name: str, root: str | None = None) -> int:
    """Delete the versions of a table that this process wrote and has replaced; returns how many.

    The newest version always stays, whoever wrote it, and so do all versions of other processes. Call it when
    nothing reads an older version any more.
    """
    newest = stored_path(spark, name, root)
    versions = _WRITTEN[f"{root or storage_root(spark)}/tables/{safe_name(name)}"]
    old = [path for path in versions[:-1] if newest and path.rsplit("/", 1)[1] != newest.rsplit("/", 1)[1]]
    for path in old:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        versions.remove(path)
    return len(old)


def stored_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the newest complete version of a stored table, or null if there is none.

    Version folders are named by time and a version counts once its write has committed, so another
    process finds the same table without a shared catalog.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root or storage_root(spark)}/tables/{safe_name(name)}/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((str(f.getPath().getParent()) for f in found or ()), default=None)


def open_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest complete version of a stored table, also in a session that did not write it."""
    path = stored_path(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"no stored table {name}")
    return spark.read.parquet(path)
