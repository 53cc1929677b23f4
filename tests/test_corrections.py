"""Corrections applied to stored days, against the panel built anew from corrected incidents."""

from __future__ import annotations

from collections import Counter

import pytest
from citypanel.plans.corrections import StoredPanel, corrected_reports
from tests.helpers import rows_of


def _rows(df) -> Counter:
    return rows_of(df.toPandas(), df.columns)


def test_corrected_reports_as_multisets(spark):
    # Made-up reports: one twice, one with NULLs, withdrawals that match nothing or come too often.
    reports = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", 3.0)], "tipo string, v double")
    changes = spark.createDataFrame(
        [("retirar", "a", 1.0), ("retirar", "b", None), ("retirar", "b", None), ("acrescentar", "c", 3.0), ("retirar", "x", 1.0),
         ("acrescentar", "x", 1.0), ("acrescentar", "new", None)], "ACAO string, tipo string, v double")
    got = Counter(tuple(r) for r in corrected_reports(reports, changes).collect())
    assert got == {("a", 1.0): 1, ("c", 3.0): 2, ("new", None): 1}


def test_a_day_without_reports_left(spark, tmp_path):
    # Made-up reports: the only one of a day is withdrawn.
    columns = ("dt_registo string, area string, tipo string, Subseccao string, Latitude_Subseccao double, "
               "Longitude_Subseccao double, Freguesia string")
    rows = [(day, "a", "x", "s", 1.0, 1.0, "f") for day in ("2025-06-01", "2025-06-02", "n/d")]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "incidents.parquet"))
    empty = {"parishes": "codigoine string, distrito string, concelho string, freguesia string",
             "census_cells": "geocod string, dim_3 string, dim_3_t string, dim_4 string, dim_5 string, valor long, ano_referencia string",
             "weather_hourly": "datetime timestamp_ntz, concelho string, temperatura_c double, chuva_mm double, vento_kmh double, umidade_relativa int",
             "recycling_points": "OBJECTID long, COD_SIG string, TPRS_DESC string, TOP_MOD_1 string, FRE_AB string, x double, y double",
             "collection_circuits": "COD_SIG string, CONTENTOR_TOTAL_LITROS double, CONTENTOR_RESIDUO string"}
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    stored = StoredPanel(spark, str(tmp_path))
    stored.build()
    withdrawn = spark.createDataFrame([("retirar", *rows[0]), ("retirar", *rows[2])], "ACAO string, " + columns)
    assert stored.correct(withdrawn).count() == 0
    assert [r.dt_registo for r in stored.incidents().collect()] == ["2025-06-02"]
