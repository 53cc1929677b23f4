"""Landed responses to the panel, the incident export and reports, by small rows worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from citypanel.plans import bronze, complaints, infrastructure, landing, quality
from citypanel.sources.files import csv_sink, open_table
from citypanel.sources.payloads import widen_tags
from citypanel.sources.tables import RawTables
from tests.helpers import duckdb_for

API = "source string, request_key string, fetched_at timestamp_ntz, status int, payload string"
PAGES = "service string, layer int, offset bigint, fetched_at timestamp_ntz, status int, payload string"
NOON = dt.datetime(2025, 12, 16, 12)


def test_incident_export_in_any_order_keeps_text(spark, tmp_path):
    rows = [("2025-06-01", "a,b", 'say "x"\nnext', "0110", 38.123456789012345, -9.1, "  São "), ("x", None, "", "1", None, None, None)]
    incidents = spark.createDataFrame(rows, bronze.INCIDENT_SCHEMA)
    csv_sink(incidents.select(*reversed(incidents.columns)).coalesce(1), str(tmp_path / "plain"))
    text = next((tmp_path / "plain").glob("part-*.csv")).read_bytes()
    (tmp_path / "export.csv").write_bytes(b"\xef\xbb\xbf" + text)
    got = bronze.incidents_from_export(spark, str(tmp_path / "export.csv")).collect()
    assert {tuple(r) for r in got} == {rows[0], ("x", None, None, "1", None, None, None)}
    (tmp_path / "broken.csv").write_text("dt_registo,area\n1,2\n")
    with pytest.raises(Exception):
        bronze.incidents_from_export(spark, str(tmp_path / "broken.csv"))
    assert open_table(spark, "bronze_ocorrencias").count() == 2


def test_panel_from_landed_responses(spark, tmp_path):
    cells = [{"geocod": "110600", "dim_3": "T", "dim_3_t": "HM", "dim_4": "T", "dim_5": "T", "valor": "900"}]
    hours = {"hourly": {"time": ["2025-06-02T10:00"], "temperature_2m": [20.0], "rain": [1.5], "wind_speed_10m": [1.0],
                        "relative_humidity_2m": [50]}}
    spark.createDataFrame([
        ("municipios", "d", NOON, 200, json.dumps({"municipios": [{"nome": "Lisboa", "codigoine": "110600"}]})),
        ("freguesias", "Lisboa", NOON, 200, json.dumps(["São Brás"])),
        ("indicador", "0013560|r", NOON, 200, json.dumps([{"Dados": {"2021": cells}}])),
        ("indicador", "0000001|r", NOON, 200, json.dumps([{"Dados": {"2021": cells}}])),
        ("meteo", "Lisboa|2025-Q2", NOON, 200, json.dumps(hours))], API).write.parquet(str(tmp_path / "api_responses.parquet"))
    point = {"attributes": {"OBJECTID": 1, "COD_SIG": "A", "FRE_AB": "São Brás"}, "geometry": {"x": 1.0, "y": 2.0}}
    box = {"attributes": {"OBJECTID": 5, "COD_SIG": "A", "CONTENTOR_TOTAL_LITROS": 300}}
    spark.createDataFrame([("s", layer, 0, NOON, 200, json.dumps({"features": [f]})) for layer, f in ((0, point), (2, box))],
                          PAGES).write.parquet(str(tmp_path / "feature_pages.parquet"))
    spark.createDataFrame([(1, "node", 38.7, -9.1, '{"amenity": "recycling"}')],
                          "osm_id long, type string, lat double, lon double, tags string").write.parquet(
        str(tmp_path / "map_elements.parquet"))
    spark.createDataFrame([("2025-06-02 10:00:00", "a", "Recolha", "1106001", None, None, " SÃO BRÁS")],
                          bronze.INCIDENT_SCHEMA).write.parquet(str(tmp_path / "incidents.parquet"))
    panel = landing.panel_from_landing(spark, str(tmp_path))
    assert panel.count() == 1095
    day = panel.filter("data_referencia = DATE'2025-06-02'").first()
    assert (day.concelho, day.populacao_residente_distrito, day.num_ecopontos, day.capacidade_instalada_litros,
            day.total_queixas_diarias, day.queixas_recolha, day.temp_media) == ("LISBOA", 900, 1, 300, 1, 1, 20.0)


def test_circuits_are_read_from_pages(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        got = bronze.bronze_circuits_from_pages(spark, folder)
        ok = duckdb_for(folder).execute("""
            SELECT count(*) FROM (SELECT unnest(json_extract(payload, '$.features[*]')) FROM feature_pages
            WHERE layer = 2 AND status = 200 AND service IN (SELECT service FROM done))""".replace(
            "SELECT service FROM done", ",".join(f"'{r.service}'" for r in quality.feature_layer_completeness(
                spark, folder).filter("layer = 2 AND usable").collect()) or "NULL")).fetchone()[0]
        assert got.count() == ok


def test_payloads_are_read_at_most_twice(spark, sf001):
    raw = RawTables(spark, sf001)
    for rows, scans in ((bronze.points_from_pages(raw.feature_pages), 2), (bronze.census_cells_from_responses(raw.api_responses), 1)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= scans


def test_tag_columns_do_not_clash(spark):
    nodes = spark.createDataFrame([(1, 1.0, 2.0, {"ref": "a", "Ref": "b", "osm_id": "9"})],
                                  "osm_id long, lat double, lon double, tag_map map<string,string>")
    row = widen_tags(nodes, ["ref"]).first()
    assert (row.osm_id, row.ref, json.loads(row.tags)["Ref"]) == (1, "a", "b")
    for keys in (["osm_id"], ["ref", "Ref"]):
        with pytest.raises(ValueError, match=keys[-1]):
            widen_tags(nodes, keys)


def test_incident_resource_is_chosen_and_stored(spark, tmp_path):
    resources = [{"name": n, "format": f, "url": f"https://example.org/{n}"} for n, f in (("a", "CSV"), ("b", "XLSX"), ("c", "xls"))]
    spark.createDataFrame([
        ("catalogo", "reports", NOON, 200, json.dumps({"success": True, "result": {"resources": resources}})),
        ("catalogo", "empty", NOON, 200, json.dumps({"success": False, "result": None}))],
        API).write.parquet(str(tmp_path / "api_responses.parquet"))
    want = [("reports", "b", "XLSX", "https://example.org/b")]
    assert [tuple(r) for r in bronze.bronze_incident_resource(spark, str(tmp_path)).collect()] == want
    assert [tuple(r) for r in open_table(spark, "bronze_recurso_ocorrencias").collect()] == want


def test_profile_counts_every_column(spark, odd_dir):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count)
           for r in quality.data_quality_profile(spark, odd_dir).collect()}
    con = duckdb_for(odd_dir)
    for table, column in got:
        want = con.execute(f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchone()
        assert got[table, column] == want, (table, column)


def test_refetch_list(spark):
    good = json.dumps(["P"])
    responses = spark.createDataFrame([
        ("freguesias", "A", NOON, 429, "slow"), ("freguesias", "A", NOON, None, None), ("freguesias", "B", NOON, 429, None),
        ("freguesias", "B", NOON, 200, good), ("municipio", "C", NOON, 200, '{"codigoine": ""}'),
        ("municipio", "D", NOON, 200, '{"ine": "1"}'), ("municipios", "d", NOON, 200, '{"municipios": [{"x": 1}]}'),
        ("municipios", "e", NOON, 200, '{"municipios": ["E"]}'), ("catalogo", "f", NOON, 200, '{"success": false}'),
        ("geocoder", "g", NOON, 200, "[]"), ("geocoder", "h", NOON, 200, '[{"lat": "1", "lon": "2"}]'),
        ("meteo", "i|q", NOON, 200, "{}"), ("indicador", "j|r", NOON, 200, "[]")], API)
    pages = spark.createDataFrame([("s", 0, 0, NOON, 200, '{"features": []}'), ("s", 0, 1000, NOON, 200, '{"error": 1}')], PAGES)
    got = {(r.source, r.request_key): (r.attempts, r.throttled) for r in quality.refetch_list_df(responses, pages).collect()}
    assert got == {("freguesias", "A"): (2, 1), ("municipio", "C"): (1, 0), ("municipios", "d"): (1, 0),
                   ("catalogo", "f"): (1, 0), ("geocoder", "g"): (1, 0), ("meteo", "i|q"): (1, 0),
                   ("indicador", "j|r"): (1, 0), ("features", "s|0|1000"): (1, 0)}


def test_incident_municipality(spark):
    parishes = spark.createDataFrame([("110600", "Alfa"), ("110700", "alfa "), ("110700", "Beta"), ("N/A", "Gama")],
                                     "codigoine string, freguesia string")
    rows = [("1", "ALFA", "110700123"), ("2", "Alfa", None), ("3", "Beta", None), ("4", "Beta", "110600"), ("5", None, "110600"),
            ("6", "Gama", None), ("6", "Gama", None)]
    incidents = spark.createDataFrame([(i, "t", s, f) for i, f, s in rows],
                                      "dt_registo string, tipo string, Subseccao string, Freguesia string")
    got = sorted((r.dt_registo, r.outcome, r.codigoine) for r in complaints.incident_municipality_df(incidents, parishes).collect())
    assert got == [("1", "matched", "110700"), ("2", "ambiguous", None), ("3", "matched", "110700"), ("4", "none", None),
                   ("5", "none", None), ("6", "none", None), ("6", "none", None)]


def test_collection_weekdays(spark):
    rules = {"2ª feira a sábado, a partir das 12:15": [1, 2, 3, 4, 5, 6], "3ª e 6ª feira": [2, 5], "Diariamente, 8:00": list(range(1, 8)),
             "Sábado a 2ªfeira": [1, 6, 7], "2ªfeira a 4ª e DOMINGO": [1, 2, 3, 7], "feriados": []}
    frame = spark.createDataFrame([(r,) for r in rules], "rule string")
    got = {r.rule: r.days for r in frame.select("rule", infrastructure.collection_weekdays(F.col("rule")).alias("days")).collect()}
    assert got == rules


def test_weekday_plan_and_capacity_trend(spark):
    points = spark.createDataFrame([("A", "São"), ("A", "SAO"), ("B", "Outra")], "COD_SIG string, FRE_AB string")
    boxes = spark.createDataFrame([("A", "Vidro", 10.0, "2ª e 3ª"), ("Z", "Vidro", None, None)],
                                  "COD_SIG string, CIRCUITO_RESIDUO string, CONTENTOR_TOTAL_LITROS double, CIRCUITO_REGRA string")
    plan = {tuple(r) for r in infrastructure.weekday_collection_plan_df(boxes, points).collect()}
    assert plan == {(1, "sao", "Vidro", 2, 20.0), (2, "sao", "Vidro", 2, 20.0), (None, None, "Vidro", 1, 0.0)}
    day = dt.datetime
    placed = spark.createDataFrame(
        [("B", 100.5, day(2020, 1, 1), day(2023, 3, 31)), ("B", 50.0, day(2023, 2, 28), None),
         ("B", 9.0, day(2023, 2, 1), day(2023, 2, 1)), ("Z", 9.0, day(2020, 1, 1), None)],
        "COD_SIG string, CONTENTOR_TOTAL_LITROS double, DATA_INSTALACAO timestamp_ntz, DATA_REMOCAO timestamp_ntz")
    trend = {(r[0], r[1]): tuple(r)[2:] for r in infrastructure.parish_capacity_trend_df(placed, points).collect()}
    assert len(trend) == 2 * 36
    assert [trend["outra", m] for m in ("2023-01", "2023-02", "2023-03", "2025-12")] == [
        (1, 100, 0), (2, 150, 50), (1, 50, -100), (1, 50, 0)]
    assert trend["sao", "2024-01"] == (0, 0, 0)
