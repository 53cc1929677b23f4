"""Places near each other, filled gaps and cases, against brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from citypanel.plans import complaints, weather

MEAN_RADIUS, MERCATOR_RADIUS = 6371008.8, 6378137.0
PLACES = "{0}_lat double, {0}_lon double"


def _metres(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * MEAN_RADIUS * math.asin(math.sqrt(min(h, 1.0)))


def _somewhere(rng):
    return (round(rng.uniform(38.70, 38.73), 3), round(rng.uniform(-9.16, -9.12), 3))


INCIDENTS = ("dt_registo string, area string, tipo string, Subseccao string, Latitude_Subseccao double, "
             "Longitude_Subseccao double, Freguesia string")


def _mercator(lat, lon):
    return (MERCATOR_RADIUS * math.radians(lon), MERCATOR_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))


def test_weather_gaps_are_filled_when_short(spark):
    start = dt.datetime(2025, 1, 1)
    series = [None, 1.0, None, None, None, 5.0, None, None, None, None, 9.0, 9.0, None]
    rows = [("Sé", start + dt.timedelta(hours=h), v, 1.0, None, h) for h, v in enumerate(series) if h != 3]
    rows += [rows[1], ("Sé", start + dt.timedelta(hours=3, minutes=5), 99.0, 9.0, 9.0, 9), ("Sé", start - dt.timedelta(hours=1), 0.0, 0.0, 0.0, 0)]
    table = spark.createDataFrame(rows, "concelho string, datetime timestamp_ntz, temperatura_c double, chuva_mm double, "
                                        "vento_kmh double, umidade_relativa int")
    got = weather.weather_hours_filled_df(table, start, start + dt.timedelta(hours=12)).orderBy("datetime").collect()
    assert [r.temperatura_c for r in got] == [None, 1.0, 2.0, 3.0, 4.0, 5.0, None, None, None, None, 9.0, 9.0, None]
    assert [r.umidade_relativa for r in got] == list(map(float, range(13)))
    assert [r.estimated for r in got] == [0, 0, 1, 3, 1] + [0] * 8
    assert {r.vento_kmh for r in got} == {None}


def test_cases_end_after_a_long_pause(spark):
    rows = [("2025-06-01", "a", "Pragas", "S1"), ("08-06-2025", "a", " PRÁGAS", "S1"), ("2025-06-08 10:00:00", "b", "pragas", "S1"),
            ("2025-06-16", "a", "pragas", "S1"), ("2025-06-16", "a", "pragas", "S1"), ("2025-06-16", "a", "pragas", "S2"),
            ("n/d", "a", "pragas", "S1"), ("2025-06-01", "a", None, "S1"), ("2025-06-01", "a", "pragas", None)]
    table = spark.createDataFrame(rows, "dt_registo string, area string, tipo string, Subseccao string").withColumns(
        {"Latitude_Subseccao": F.lit(1.0), "Longitude_Subseccao": F.lit(1.0), "Freguesia": F.lit("x")})
    got = {(r.Subseccao, r.type_key, r.first_date.day, r.last_date.day, r.reports) for r in complaints.incident_cases_df(table).collect()}
    assert got == {("S1", "pragas", 1, 8, 3), ("S1", "pragas", 16, 16, 1), ("S2", "pragas", 16, 16, 1)}
