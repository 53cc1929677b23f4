"""Access to the raw input tables.

Each raw table is a Parquet dataset ``<source_dir>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan, so a job that
needs two columns of the incidents table reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw tables of the waste service, in dependency order of the pipeline.
RAW_TABLES = (
    "parishes",
    "census_cells",
    "incidents",
    "weather_hourly",
    "recycling_points",
    "collection_circuits",
    "container_installations",
    "map_elements",
    "feature_pages",
    "api_responses",
)


# Updates to raw tables, published after them.
UPDATE_TABLES = ("incident_changes",)


def raw_path(source_dir: str, name: str) -> str:
    """Location of a raw table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table as a lazy DataFrame."""
    return spark.read.parquet(raw_path(source_dir, name))


def with_table_order(df: DataFrame, name: str = "_row_order") -> DataFrame:
    """Add the row's position in table order as a sortable struct.

    Table order is file path, then row index inside the file, both read from
    the file source's hidden ``_metadata`` column. It does not depend on how
    Spark packs files into tasks. ``df`` must come straight from a file scan.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


class RawTables:
    """Named access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES or name in UPDATE_TABLES:
            return read_raw(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)
