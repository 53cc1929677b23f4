"""Daily complaint counts kept up to date from a stream of incident rows.

Incident files are read as an append-only stream in arrival order, typed like
the silver incidents, and counted per day and parish key in a stateful aggregation. There is no watermark: a late row
updates its earlier day and nothing is dropped for lateness; the state holds
one small row per (day, parish key), which the calendar bounds. Results are
upserted into a table keyed by day and parish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.plans.silver import incident_fact
from citypanel.sources.files import open_table
from citypanel.sources.tables import raw_path
from citypanel.streaming.upsert import KeyedUpsert, read_parquet_stream, run_available, source_table, stream_checkpoint

DAILY_COUNTS_TABLE = "stream_incident_daily_counts"
DAILY_COUNTS_KEYS = ("data_ref", "freguesia_join_key")


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Per day and parish key: complaints, collection requests and pest complaints."""
    typed = incident_fact(incidents).filter(F.col("data_ocorrencia").isNotNull())
    return typed.groupBy(F.to_date("data_ocorrencia").alias("data_ref"), "freguesia_join_key").agg(
        F.count(F.lit(1)).alias("total_queixas"),
        F.sum("is_pedido_recolha").cast("long").alias("total_pedidos_recolha"),
        F.sum("is_pragas").cast("long").alias("total_queixas_pragas"))


def stream_daily_counts(spark: SparkSession, path: str, table: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Bring ``table`` up to date with every incident file under ``path``; returns the table.

    Unless named, the table belongs to this source alone.

    Restarting after a stop resumes from the checkpoint: files already
    processed are not read again and the upsert is idempotent.
    """
    table = table or source_table(DAILY_COUNTS_TABLE, path)
    stream = read_parquet_stream(spark, path)
    run_available(daily_counts(stream), KeyedUpsert(table, DAILY_COUNTS_KEYS),
                  checkpoint or stream_checkpoint(spark, table, path), table)
    return open_table(spark, table)


def incident_stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_daily_counts(spark, raw_path(source_dir, "incidents"))
