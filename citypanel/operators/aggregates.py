"""Aggregations.

Every aggregate here is decomposable, so Spark runs a partial aggregate
before the shuffle: a hot key (one parish holding a tenth of the incidents)
is combined map-side and ships one row per task, not one per incident.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypanel.functions.text import normalize_key


def census_totals(cells: DataFrame, code: str = "geocod", value: str = "valor",
                  output: str = "populacao_total") -> DataFrame:
    """Sum of the (already filtered) cells per area code as INT; all-NULL gives NULL."""
    return cells.groupBy(code).agg(F.sum(value).cast("int").alias(output))


def capacity_by_area(df: DataFrame, key: str, capacity: str,
                     count_name: str = "num_ecopontos_cml",
                     capacity_name: str = "capacidade_total_litros") -> DataFrame:
    """Row count and total capacity per key, NULL capacity counted as 0."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.coalesce(F.col(capacity).cast("long"), F.lit(0).cast("long"))).alias(capacity_name),
    )


def daily_incidents(df: DataFrame, ts: str, key: str, flags: Mapping[str, str] | None = None,
                    date_name: str = "data_ref", count_name: str = "total_queixas") -> DataFrame:
    """Per day and key: row count and the sum of each 0/1 flag column.

    ``flags`` maps each flag column to its output name. Rows without a time
    form a NULL day, which no calendar day matches.
    """
    flags = flags or {}
    return df.groupBy(F.to_date(F.col(ts)).alias(date_name), F.col(key)).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.sum(F.col(src)).cast("long").alias(out) for src, out in flags.items()],
    )


def daily_readings(df: DataFrame, date: str, place: str, level: str, amount: str,
                   key_name: str = "concelho_norm") -> DataFrame:
    """Per day and normalized place: mean and maximum level, total amount.

    NULL readings are ignored; a group with only NULLs gives NULL. Readings
    are first reduced per day and place name as written, so the name key is
    computed once per day and spelling instead of once per reading; the
    partial sums and counts then combine exactly into the keyed totals.
    """
    per_name = df.groupBy(date, place).agg(
        F.sum(level).alias("_level_sum"),
        F.count(level).alias("_level_n"),
        F.max(level).alias("_level_max"),
        F.sum(amount).alias("_amount"))
    return per_name.groupBy(F.col(date).alias(date), normalize_key(place).alias(key_name)).agg(
        F.try_divide(F.sum("_level_sum"), F.sum("_level_n")).alias("temp_media"),
        F.max("_level_max").alias("temp_max"),
        F.sum("_amount").alias("precipitacao_total_mm"),
    )


def distinct_lookup(df: DataFrame, key: str, label: str, order: str) -> DataFrame:
    """One label per key: the label of the last distinct (key, label) pair.

    Pairs are ordered by their first appearance (minimum of ``order``), so the
    result is a two-step aggregation and never collects a key's rows.
    """
    pairs = df.groupBy(key, label).agg(F.min(order).alias("_first_seen"))
    return pairs.groupBy(key).agg(F.max_by(F.col(label), F.col("_first_seen")).alias(label))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _stored_count(spark: SparkSession, name: str) -> int | None:
    try:
        return spark.table(name).count()
    except Exception:
        return None


def row_count_audit(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Row count per stored table; a table that cannot be read is reported with NULL.

    Each count is its own small Spark job over the stored files; they are
    submitted concurrently. The report is one number per table.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        counts = list(pool.map(lambda name: _stored_count(spark, name), names))
    return spark.createDataFrame(list(zip(names, counts)), ROW_COUNT_SCHEMA)


# Rows that a task gets at a time where its memory grows with them.
PART_ROWS = 500_000


def in_parts(df: DataFrame, *keys: str, rows: int = PART_ROWS) -> DataFrame:
    """``df`` dealt out to tasks of about ``rows`` rows each, by ``keys`` or else evenly; a small table as it is.

    What a task gathers before a shuffle then stays small, however large the files and the blocks in them are.
    """
    parts = -(-df.count() // rows)
    return df.repartition(parts, *(keys or [F.monotonically_increasing_id()])) if parts > 1 else df
