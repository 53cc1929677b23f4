"""Stored-response decoding: every payload shape and failure the bronze jobs must handle.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from citypanel.plans import bronze
from citypanel.sources.payloads import (
    complete_pages,
    first_coordinates,
    flatten_features,
    layer_completeness,
    pick_resource,
    unnest_indicator,
    zip_series,
)

PAGE_SCHEMA = "service string, layer int, offset bigint, fetched_at timestamp, status int, payload string"
API_SCHEMA = "source string, request_key string, fetched_at timestamp, status int, payload string"
T0 = dt.datetime(2025, 12, 16, 8, 0)


def _page(n, start=0, extra=None):
    feats = []
    for i in range(n):
        feat = {"attributes": {"OBJECTID": start + i + 1, "COD_SIG": str(1000 + start + i), "x": 1.0}}
        if i % 2 == 0:
            feat["geometry"] = {"x": -1041935.042594, "y": 4619615.3332}
        feats.append(feat)
    body = {"features": feats}
    body.update(extra or {})
    return json.dumps(body)


def _pages(spark, rows):
    return spark.createDataFrame([(s, l, o, T0, st, p) for s, l, o, st, p in rows], PAGE_SCHEMA)


def test_pages_full_short_full_keeps_first_two(spark):
    pages = _pages(spark, [("a", 0, 0, 200, _page(1000)), ("a", 0, 1000, 200, _page(5, 1000)),
                           ("a", 0, 2000, 200, _page(1000, 2000))])
    rows = flatten_features(complete_pages(pages, 0), bronze.POINT_FIELDS)
    assert rows.count() == 1005
    report = layer_completeness(pages).collect()[0]
    assert (report.pages, report.kept_pages, report.usable, report.features) == (3, 2, True, 1005)


def test_full_page_then_error_discards_the_service(spark):
    pages = _pages(spark, [("a", 0, 0, 200, _page(1000)), ("a", 0, 1000, 200, '{"error": {"code": 500}}'),
                           ("b", 0, 0, 200, _page(3)), ("c", 0, 0, 500, "<html>down</html>"),
                           ("d", 0, 0, None, None), ("e", 0, 1000, 200, _page(2))])
    got = {r.service for r in flatten_features(complete_pages(pages, 0), bronze.POINT_FIELDS).collect()}
    assert got == {"b"}
    usable = {r.service: r.usable for r in layer_completeness(pages).collect()}
    assert usable == {"a": False, "b": True, "c": False, "d": False, "e": False}


def test_gap_repeat_or_off_grid_page_discards_the_service(spark):
    pages = _pages(spark, [
        ("gap", 0, 0, 200, _page(1000)), ("gap", 0, 2000, 200, _page(4, 2000)),
        ("twice", 0, 0, 200, _page(1000)), ("twice", 0, 0, 200, _page(1000)),
        ("twice", 0, 1000, 200, _page(3, 1000)),
        ("grid", 0, 0, 200, _page(1000)), ("grid", 0, 500, 200, _page(1000, 500)),
        ("grid", 0, 1500, 200, _page(2, 1500)),
        ("fine", 0, 1000, 200, _page(7, 1000)), ("fine", 0, 0, 200, _page(1000))])
    report = {r.service: (r.pages, r.kept_pages, r.usable, r.features) for r in layer_completeness(pages).collect()}
    assert report == {"gap": (2, 2, False, 0), "twice": (3, 3, False, 0), "grid": (3, 3, False, 0),
                      "fine": (2, 2, True, 1007)}
    got = {r.service for r in flatten_features(complete_pages(pages, 0), bronze.POINT_FIELDS).collect()}
    assert got == {"fine"}


def test_geometry_replaces_attributes_and_numbers_keep_value(spark):
    pages = _pages(spark, [("a", 0, 0, 200, _page(2))])
    rows = {r.OBJECTID: r for r in flatten_features(complete_pages(pages, 0), bronze.POINT_FIELDS).collect()}
    assert rows[1].x == -1041935.042594 and rows[1].y == 4619615.3332
    assert rows[2].x == 1.0 and rows[2].y is None
    assert rows[1].COD_SIG == "1000"


def test_indicator_shapes(spark):
    rec = {"geocod": "100001", "dim_3": "T", "dim_3_t": "HM", "dim_4": "T", "dim_5": "T", "valor": "70743"}
    by_year = json.dumps([{"IndicadorCod": "1", "Dados": {"2021": [rec, rec], "2011": [dict(rec, valor="2.5")]}}])
    listed = json.dumps([{"IndicadorCod": "2", "Dados": [rec]}])
    bare = json.dumps([rec])
    rows = [("1", "r", by_year), ("2", "r", listed), ("3", "r", bare), ("4", "r", '{"erro": 1}'), ("5", "r", None)]
    df = spark.createDataFrame(rows, "indicator string, region string, payload string")
    got = sorted((r.indicator, r.ano_referencia, r.valor) for r in unnest_indicator(df).collect())
    assert got == [("1", "2011", 2), ("1", "2021", 70743), ("1", "2021", 70743), ("2", None, 70743),
                   ("3", None, 70743)]


def test_weather_series_shapes(spark):
    good = {"hourly": {"time": ["2025-12-14T23:00", "2025-12-15T23:00", "2025-12-16T00:00"],
                       "temperature_2m": [10.5, None, 9.0], "rain": [0.0, 0.2, 0.0],
                       "wind_speed_10m": [3.0, 4.0, 5.0], "relative_humidity_2m": [80, 81, 82]}}
    ragged = {"hourly": dict(good["hourly"], rain=[0.0])}
    missing = {"hourly": {k: v for k, v in good["hourly"].items() if k != "rain"}}
    rows = [("meteo", "A|2025-Q4", T0, 200, json.dumps(good)), ("meteo", "B|2025-Q4", T0, 200, json.dumps(ragged)),
            ("meteo", "C|2025-Q4", T0, 200, json.dumps(missing)), ("meteo", "D|2025-Q4", T0, 200, "{}"),
            ("meteo", "E|2025-Q4", T0, 429, json.dumps(good)), ("meteo", "F|2025-Q4", T0, None, None)]
    out = bronze.weather_from_responses(spark.createDataFrame(rows, API_SCHEMA)).collect()
    assert [(r.concelho, r.datetime, r.temperatura_c, r.umidade_relativa) for r in out] == [
        ("A", dt.datetime(2025, 12, 14, 23), 10.5, 80), ("A", dt.datetime(2025, 12, 15, 23), None, 81)]
    assert zip_series is not None


def test_geography_from_responses(spark):
    rows = [
        ("municipios", "d", T0, 200, json.dumps({"municipios": [
            "Alfa", {"codigoine": "2"}, {"nome": "Beta", "codigoine": "3"}, {"nome": "Gama", "codigoine": ""},
            {"nome": "Delta"}, {"nome": "Eps", "ine": "6"}, "Zeta", "Eta"]})),
        ("municipio", "Alfa", T0, 200, json.dumps({"nome": "Alfa", "ine": "1"})),
        ("municipio", "Gama", T0, 404, json.dumps({"erro": "x"})),
        ("municipio", "Delta", T0, None, None),
        ("municipio", "Zeta", T0, 200, json.dumps({"nome": "Zeta"})),
        ("freguesias", "Alfa", T0, 200, json.dumps(["P1", "P2"])),
        ("freguesias", "Beta", T0, 200, json.dumps({"freguesias": ["Q1"]})),
        ("freguesias", "Gama", T0, 200, json.dumps({"results": ["R1"]})),
        ("freguesias", "Delta", T0, 200, json.dumps([])),
        ("freguesias", "Eps", T0, 404, json.dumps({"erro": "x"})),
        ("freguesias", "Zeta", T0, None, None),
        ("freguesias", "Eta", T0, 200, json.dumps({"nome": "Eta", "freguesias": []})),
    ]
    got = sorted(tuple(r) for r in bronze.geography_from_responses(spark.createDataFrame(rows, API_SCHEMA)).collect())
    assert got == sorted([
        ("1", "LISBOA", "ALFA", "P1"), ("1", "LISBOA", "ALFA", "P2"), ("3", "LISBOA", "BETA", "Q1"),
        ("", "LISBOA", "GAMA", "R1"), ("N/A", "LISBOA", "DELTA", "N/A"), ("6", "LISBOA", "EPS", "N/A"),
        ("N/A", "LISBOA", "ETA", "N/A")])


def test_pick_resource(spark):
    def cat(success, formats):
        return json.dumps({"success": success, "result": {"resources": [
            {"name": f"r{i}", "format": f, "url": f"u{i}"} for i, f in enumerate(formats)]}})
    rows = [("catalogo", "a", T0, 200, cat(True, ["CSV", "XLSX", "xls"])), ("catalogo", "b", T0, 200, cat(True, ["pdf"])),
            ("catalogo", "c", T0, 200, cat(False, ["xlsx"])), ("catalogo", "d", T0, 200, cat(True, ["json", "Csv"])),
            ("catalogo", "e", T0, 200, "not json")]
    got = {r.dataset: (r.name, r.format) for r in pick_resource(spark.createDataFrame(rows, API_SCHEMA)).collect()}
    assert got == {"a": ("r1", "XLSX"), "d": ("r1", "Csv")}


def test_first_coordinates(spark):
    rows = [("geocoder", "a", T0, 200, '[{"lat": "38.7", "lon": "-9.1"}, {"lat": "1", "lon": "1"}]'),
            ("geocoder", "b", T0, 200, "[]"), ("geocoder", "c", T0, 200, '[{"lat": "0", "lon": "0"}]'),
            ("geocoder", "d", T0, 200, '[{"lat": "x", "lon": "-9"}]'), ("geocoder", "e", T0, 200, '[{"lat": 39.1, "lon": -8.9}]')]
    got = {r.place: (r.latitude, r.longitude) for r in first_coordinates(spark.createDataFrame(rows, API_SCHEMA)).collect()}
    assert got == {"a": (38.7, -9.1), "e": (39.1, -8.9)}


def test_bronze_jobs_run_on_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        usable = layer_completeness(spark.read.parquet(f"{folder}/feature_pages.parquet")).filter("layer = 0")
        assert bronze.bronze_points_from_pages(spark, folder).count() == sum(r.features for r in usable.collect())
        assert bronze.bronze_census_indicator(spark, folder).count() > 0
        assert bronze.bronze_weather_series(spark, folder).count() > 0
        assert bronze.bronze_geography(spark, folder).count() > 0


def test_sql_normalize_key_matches_column_function(spark, sf001):
    from pyspark.sql import functions as F

    from citypanel.functions.sql import register_sql_functions
    from citypanel.functions.text import normalize_key
    register_sql_functions(spark)
    assert spark.sql("SELECT normalize_key('  São JOÃO ') AS k").first().k == "sao joao"
    inc = spark.read.parquet(f"{sf001}/incidents.parquet")
    both = inc.select(normalize_key("Freguesia").alias("a"), F.expr("normalize_key(Freguesia)").alias("b"))
    assert both.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
