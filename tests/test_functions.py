"""Edge cases of the column expressions: keys, times, flags, categories, ratios, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citypanel.functions.dates import parse_local_timestamp, week_start, weekday_name, weekend_flag
from citypanel.functions.text import normalize_key, strip_accents, trim_lower
from citypanel.operators.cleaning import history_end, truthy_first_present
from citypanel.operators.panel import calendar_dim, guarded_ratio


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_normalize_key_edge_cases(spark):
    values = ["  São JOÃO ", "  São JOÃO ", "2ª", None, " Résa de Baixo", "ÇOMI", "Łódź ß ø", ""]
    got = _one(spark, [(v,) for v in values], "s string", normalize_key("s"))
    assert got == ["sao joao", "sao joao", "2ª", None, "resa de baixo", "comi", "łodz ß ø", ""]


def test_normalize_key_is_idempotent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/incidents.parquet").select(normalize_key("Freguesia").alias("k"))
    assert df.filter(normalize_key("k") != F.col("k")).count() == 0


def test_strip_accents_keeps_letters_without_decomposition(spark):
    assert _one(spark, [("ªºßøłœ",)], "s string", strip_accents("s")) == ["ªºßøłœ"]


def test_trim_lower_keeps_accents(spark):
    assert _one(spark, [("  SÁBADO 13:45 ",)], "s string", trim_lower("s")) == ["sábado 13:45"]


def test_parse_local_timestamp_layouts(spark):
    values = ["2025-06-27 00:50:17", "2025-07-15", "2025-07-15T08:30", "13-10-2025", "31-02-2025", "n/d", "",
              None, "2025-13-01"]
    got = _one(spark, [(v,) for v in values], "s string", parse_local_timestamp("s"))
    assert got == [dt.datetime(2025, 6, 27, 0, 50, 17), dt.datetime(2025, 7, 15), dt.datetime(2025, 7, 15, 8, 30),
                   dt.datetime(2025, 10, 13), None, None, None, None, None]


def test_parse_local_timestamp_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
        got = _one(spark, [("2025-03-30 01:30:00",)], "s string", parse_local_timestamp("s"))
        assert got == [dt.datetime(2025, 3, 30, 1, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_truthy_first_present(spark):
    rows = [("no", "yes"), (None, "YES"), ("only", None), (None, None), ("True", "no"), ("1", None)]
    got = _one(spark, rows, "a string, b string", truthy_first_present(["a", "b"]))
    assert got == [False, True, False, False, True, True]


def test_guarded_ratio(spark):
    got = _one(spark, [(1000, 8), (1000, 0), (1000, None)], "n int, d long", guarded_ratio("n", "d"))
    assert got == [125.0, None, None]


def test_calendar_half_open(spark):
    cal = calendar_dim(spark, dt.date(2023, 1, 1), dt.date(2025, 12, 31)).orderBy("data_referencia").collect()
    assert len(cal) == 1095
    assert cal[0].data_referencia == dt.date(2023, 1, 1) and cal[0].dia_semana == "Sunday"
    assert cal[0].is_fim_de_semana == 1 and cal[-1].data_referencia == dt.date(2025, 12, 30)


def test_weekday_and_week_start(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 7),), (dt.date(2025, 6, 9),)], "d date")
    got = df.select(weekday_name("d"), weekend_flag("d"), week_start("d")).collect()
    assert [tuple(r) for r in got] == [("Saturday", 1, dt.date(2025, 6, 2)), ("Monday", 0, dt.date(2025, 6, 9))]


def test_history_end():
    assert history_end(2025, dt.date(2025, 12, 16)) == dt.date(2025, 12, 15)
    assert history_end(2025, dt.date(2026, 2, 1)) == dt.date(2025, 12, 31)
