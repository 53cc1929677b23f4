"""Small tables worked out by hand: the silver dimensions, the panel, exports and the geocoder."""

from __future__ import annotations

import datetime as dt
import json
import subprocess
import sys
import textwrap

from citypanel.plans import bronze
from citypanel.sources.files import open_table, parquet_export, replace_table, stored_path

CENSUS = "geocod string, dim_3 string, dim_3_t string, dim_4 string, dim_5 string, valor long, ano_referencia string"


def test_export_replaces_old_partitions_in_dynamic_mode(spark, tmp_path):
    path = str(tmp_path / "export")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        parquet_export(spark.createDataFrame([(1, 1), (2, 2)], "v int, mes int"), path, ("mes",))
        parquet_export(spark.createDataFrame([(3, 3)], "v int, mes int"), path, ("mes",))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 3)]


def test_bronze_partitions_of_an_earlier_run_go_in_dynamic_mode(spark):
    schema = "v int, indicator string"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        bronze.write_bronze(spark.createDataFrame([(1, "a"), (2, "b")], schema), "t_parts", schema, partition_by=("indicator",))
        back = bronze.write_bronze(spark.createDataFrame([(3, "c")], schema), "t_parts", schema, partition_by=("indicator",))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in back.collect()] == [(3, "c")]


def test_geocoder_keeps_an_answer_that_a_refusal_follows(spark, tmp_path):
    hit = json.dumps([{"lat": "38.7", "lon": "-9.1"}])
    spark.createDataFrame(
        [("geocoder", "Lisboa", dt.datetime(2025, 1, 1), 200, hit), ("geocoder", "Lisboa", dt.datetime(2025, 1, 2), 429, "slow")],
        "source string, request_key string, fetched_at timestamp_ntz, status int, payload string",
    ).write.parquet(str(tmp_path / "api_responses.parquet"))
    rows = bronze.bronze_geocode(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and {38.7, -9.1} <= set(rows[0])


def test_stored_tables_open_in_another_process(spark):
    replace_table(spark.range(3), "t_first_process")
    replace_table(spark.range(5), "t_first_process")
    assert open_table(spark, "t_first_process").count() == 5
    assert stored_path(spark, "t_no_such_table") is None
    code = f"""
        from citypanel.session import build_session
        from citypanel.sources.files import open_table
        spark = build_session("local[1]", conf={{"spark.sql.warehouse.dir": {spark.conf.get("spark.sql.warehouse.dir")!r}}})
        print("rows", open_table(spark, "t_first_process").count())
    """
    said = subprocess.run([sys.executable, "-c", textwrap.dedent(code)], capture_output=True, text=True, timeout=120)
    assert "rows 5" in said.stdout, said.stderr[-2000:]
