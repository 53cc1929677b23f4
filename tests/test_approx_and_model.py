"""Approximate reports against exact answers, and the model against its baseline."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from citypanel.plans import complaints, model
from tests.helpers import duckdb_for


def _key(col):
    return f"lower(strip_accents(regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')))"


def test_approx_distinct_subsections_within_tolerance(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        exact = dict(duckdb_for(folder).execute(
            f"SELECT {_key('Freguesia')} AS k, COUNT(DISTINCT Subseccao) FROM incidents WHERE tipo IS NOT NULL GROUP BY 1"
        ).fetchall())
        got = {r.freguesia_join_key: r.approx_subsections
               for r in complaints.approx_distinct_subsections(spark, folder).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            if n < 100:
                assert got[k] == n, (k, n, got[k])
            else:
                assert abs(got[k] - n) <= 0.05 * n, (k, n, got[k])


def test_approx_daily_quantiles_within_rank_tolerance(spark, sf001):
    con = duckdb_for(sf001)
    series = con.execute(f"""
        WITH g AS (SELECT DISTINCT {_key('p.freguesia')} AS k FROM parishes p
                   JOIN (SELECT DISTINCT geocod FROM census_cells WHERE (dim_3 = 'T' OR dim_3_t = 'HM')
                         AND dim_4 = 'T' AND dim_5 = 'T') c ON p.codigoine = c.geocod),
             d AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-12-16', INTERVAL 1 DAY)),
             i AS (SELECT CAST(coalesce(try_strptime(dt_registo, '%Y-%m-%d %H:%M:%S'), try_strptime(dt_registo, '%Y-%m-%d'),
                        try_strptime(dt_registo, '%Y-%m-%dT%H:%M'), try_strptime(dt_registo, '%d-%m-%Y')) AS DATE) AS d,
                        {_key('Freguesia')} AS k FROM incidents WHERE tipo IS NOT NULL)
        SELECT g.k, d.d, (SELECT COUNT(*) FROM i WHERE i.k = g.k AND i.d = d.d) AS n FROM g CROSS JOIN d
    """).fetchall()
    by_key = {}
    for k, _, n in series:
        by_key.setdefault(k, []).append(n)
    got = {r.freguesia_norm: r for r in complaints.approx_daily_complaint_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_key)
    for k, values in by_key.items():
        values.sort()
        assert len(values) == 198
        for q, value in ((0.5, got[k].p50), (0.9, got[k].p90)):
            rank = math.ceil(q * len(values))
            allowed = {values[j - 1] for j in range(max(1, rank - 2), min(len(values), rank + 2) + 1)}
            assert value in allowed, (k, q, value, allowed)


def test_model_beats_parish_mean(spark, sf001):
    predictions = model.complaint_count_model(spark, sf001)
    report = spark.table("complaint_model_report").collect()[0]
    assert report.test_mae <= report.baseline_mae
    assert predictions.filter("predicted < 0").count() == 0
    assert predictions.filter("data_referencia <= DATE'2025-11-15' OR data_referencia > DATE'2025-12-15'").count() == 0
    keys = predictions.select("data_referencia", "concelho", "freguesia")
    assert keys.distinct().count() == keys.count()


def test_rain_correlation_of_a_place_without_complaints_is_null(spark):
    days = [dt.date(2025, 6, day) for day in range(1, 6)]
    geography = spark.createDataFrame([("Wet", "wet"), ("Calm", "calm")], "concelho string, freguesia_norm string")
    reports = [("wet", dt.datetime(2025, 6, day), 0, 0) for day in range(1, 6) for _ in range(day)]
    incidents = spark.createDataFrame(reports, "freguesia_join_key string, data_ocorrencia timestamp_ntz, is_pedido_recolha int, is_pragas int")
    weather = spark.createDataFrame([(day, place, 10.0, float(i)) for i, day in enumerate(days) for place in ("Wet", "Calm")],
                                    "data_referencia date, concelho string, temperatura_c double, chuva_mm double")
    got = {r.concelho: (r.days, r.r) for r in complaints.rain_complaint_correlation_df(geography, incidents, weather).collect()}
    assert got == {"Wet": (5, pytest.approx(1.0)), "Calm": (5, None)}
