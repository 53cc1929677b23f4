"""Streaming jobs: final results equal the batch answer, restarts neither lose nor double-count."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from citypanel.plans.weather import weather_daily_summary_df
from citypanel.streaming.incidents import daily_counts, incident_stream_daily_counts, stream_daily_counts
from citypanel.streaming.weather import stream_daily_weather, weather_stream_dedup_daily
from tests.helpers import rows_of


def _split_file(src: str, folder: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` consecutive parquet files (stored order kept)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_incident_counts_survive_restart(spark, sf001, tmp_path):
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split_file(f"{sf001}/incidents.parquet", str(staging), 3)
    checkpoint = str(tmp_path / "checkpoint")
    os.rename(files[0], landing / "part-000.parquet")
    stream_daily_counts(spark, str(landing), "t_stream_counts", checkpoint)
    for f in files[1:]:
        os.rename(f, landing / os.path.basename(f))
    stream_daily_counts(spark, str(landing), "t_stream_counts", checkpoint)
    again = stream_daily_counts(spark, str(landing), "t_stream_counts", checkpoint)
    batch = daily_counts(spark.read.parquet(f"{sf001}/incidents.parquet"))
    _same(again, batch)


def test_weather_stream_drops_repeated_readings(spark, odd_dir, tmp_path):
    landing = tmp_path / "weather"
    landing.mkdir()
    src = f"{odd_dir}/weather_hourly.parquet"
    _split_file(src, str(landing), 2)
    table = pq.read_table(src)
    # A third file that repeats the first rows again, arriving late.
    pq.write_table(table.slice(0, 500), str(landing / "part-repeat.parquet"))
    got = stream_daily_weather(spark, str(landing), "t_stream_weather", str(tmp_path / "ckpt"))
    unique = spark.read.parquet(src).dropDuplicates(["concelho", "datetime"])
    want = weather_daily_summary_df(unique.selectExpr("to_date(datetime) AS data_referencia", "*"))
    _same(got.drop("readings"), want)


def test_weather_stream_over_raw_table(spark, sf001):
    got = weather_stream_dedup_daily(spark, sf001)
    unique = spark.read.parquet(f"{sf001}/weather_hourly.parquet").dropDuplicates(["concelho", "datetime"])
    counts = unique.groupBy("concelho", "datetime").count()
    assert counts.filter("count > 1").count() == 0
    assert got.agg({"readings": "sum"}).collect()[0][0] == unique.count()
