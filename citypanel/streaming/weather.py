"""Daily weather per municipality from a stream of hourly readings, ignoring repeats.

Readings are deduplicated on (municipality, hour) across the whole stream
with streaming deduplication (its state holds one key per seen hour, which the
hourly grain bounds), then aggregated per day and normalized municipality and
upserted into a table keyed by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.functions.text import normalize_key
from citypanel.sources.files import open_table
from citypanel.sources.tables import raw_path
from citypanel.streaming.upsert import KeyedUpsert, read_parquet_stream, run_available, source_table, stream_checkpoint

DAILY_WEATHER_TABLE = "stream_weather_daily"
DAILY_WEATHER_KEYS = ("data_referencia", "concelho_norm")


def daily_weather(readings: DataFrame) -> DataFrame:
    """Per day and normalized municipality: readings, mean and maximum temperature, total rain."""
    unique = readings.dropDuplicates(["concelho", "datetime"])
    return unique.groupBy(F.to_date("datetime").alias("data_referencia"),
                          normalize_key("concelho").alias("concelho_norm")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperatura_c").alias("temp_media"),
        F.max("temperatura_c").alias("temp_max"),
        F.sum("chuva_mm").alias("precipitacao_total_mm"))


def stream_daily_weather(spark: SparkSession, path: str, table: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Bring ``table`` up to date with every reading file under ``path``; returns the table.

    Unless named, the table belongs to this source alone."""
    table = table or source_table(DAILY_WEATHER_TABLE, path)
    stream = read_parquet_stream(spark, path)
    run_available(daily_weather(stream), KeyedUpsert(table, DAILY_WEATHER_KEYS),
                  checkpoint or stream_checkpoint(spark, table, path), table)
    return open_table(spark, table)


def weather_stream_dedup_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_daily_weather(spark, raw_path(source_dir, "weather_hourly"))
