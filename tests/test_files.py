"""CSV round trips, table replacement and Parquet exports."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from citypanel.plans import bronze
from citypanel.sources.files import csv_scan, csv_sink, drop_replaced_versions, open_table, replace_table, stored_path
from tests.helpers import rows_of


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_path):
    # Made-up values covering quotes, commas, newlines, padding, accents, NULL and empty text.
    rows = [(1, 'Rua "A", 5', "  padded  ", 1.5), (2, "line1\nline2", "São João", None), (3, None, "", -0.0),
            (4, ",", '""', 1e-300)]
    df = spark.createDataFrame(rows, "id long, a string, b string, v double")
    path = str(tmp_path / "csv")
    csv_sink(df, path)
    back = {r.id: r for r in csv_scan(spark, path, df.schema).collect()}
    for rid, a, b, v in rows:
        assert back[rid].a == a
        assert back[rid].b == b or (b == "" and back[rid].b is None)
        assert back[rid].v == v


def test_csv_scan_ignores_byte_order_mark(spark, tmp_path):
    path = tmp_path / "bom.csv"
    path.write_bytes("﻿code,name\n1,Ajuda\n".encode("utf-8"))
    back = csv_scan(spark, str(path), "code string, name string").collect()
    assert [tuple(r) for r in back] == [("1", "Ajuda")]
    assert csv_scan(spark, str(path), "code string, name string").columns == ["code", "name"]


def _empty_as_null(counter):
    return {tuple(None if v == "" else v for v in key): n for key, n in counter.items()}


def test_recycling_points_roundtrip(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        original = spark.read.parquet(f"{folder}/recycling_points.parquet")
        back = bronze.bronze_csv_roundtrip(spark, folder)
        cols = original.columns
        a = rows_of(original.toPandas(), cols)
        b = rows_of(back.toPandas(), cols)
        assert _empty_as_null(a) == _empty_as_null(b)


def test_replace_table_keeps_old_version_on_failure(spark):
    replace_table(spark.range(3), "t_replace")
    bad = spark.range(5).select((F.col("id") / F.when(F.col("id") < 4, 1).otherwise(0)).cast("int").alias("id"))
    with pytest.raises(Exception):
        replace_table(bad.select(F.assert_true(F.col("id") < 4).alias("x"), "id"), "t_replace")
    assert spark.table("t_replace").count() == 3
    replace_table(spark.range(7), "t_replace")
    assert spark.table("t_replace").count() == 7


def test_replaced_columns_never_leave_the_name_undefined(spark):
    replace_table(spark.range(3), "t_columns")
    stop, missing = threading.Event(), []

    def read() -> None:
        while not stop.is_set():
            try:
                spark.table("t_columns").schema
            except Exception as error:
                missing.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for width in range(5):
        replace_table(spark.range(4).select(*(F.lit(width).alias(f"c{i}") for i in range(width + 1))), "t_columns")
    stop.set()
    reader.join()
    assert not missing and spark.table("t_columns").columns == ["c0", "c1", "c2", "c3", "c4"]


def test_dropping_replaced_versions_keeps_the_newest(spark):
    assert drop_replaced_versions(spark, "t_versions") == 0
    for rows in (1, 2, 3):
        replace_table(spark.range(rows), "t_versions")
    newest = stored_path(spark, "t_versions")
    assert drop_replaced_versions(spark, "t_versions") == 2
    assert drop_replaced_versions(spark, "t_versions") == 0
    assert stored_path(spark, "t_versions") == newest
    assert open_table(spark, "t_versions").count() == spark.table("t_versions").count() == 3
