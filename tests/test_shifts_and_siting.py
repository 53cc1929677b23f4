"""Level shifts and new sites against exhaustive and plain greedy searches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from citypanel.plans.shifts import complaint_level_shifts_df, level_segments
from citypanel.plans.siting import best_site, greedy_sites, unserved_demand
from tests.test_proximity import _metres


def _every_cut(days: int, shortest: int, start: int = 0):
    yield [(start, days)]
    for end in range(start + shortest, days - shortest + 1):
        for rest in _every_cut(days, shortest, end):
            yield [(start, end), *rest]


def _cost(counts, cut) -> float:
    total = 2 * math.log(len(counts)) * (len(cut) - 1)
    for start, end in cut:
        held = sum(counts[start:end])
        total -= 2 * held * math.log(held / (end - start)) if held else 0
    return round(total, 7)


def test_level_segments_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(60):
        levels = [rng.choice([0, 1, 4, 30]) for _ in range(3)]
        counts = [max(0, levels[day // 5] + rng.randrange(-1, 2)) for day in range(14)]
        best = min(_every_cut(14, 3), key=lambda cut: (_cost(counts, cut), len(cut), [start for start, _ in cut]))
        assert level_segments(np.array(counts), 3) == best
    assert level_segments(np.zeros(198, dtype=int)) == [(0, 198)] and level_segments(np.array([5])) == [(0, 1)]


def test_shifts_per_parish(spark):
    start = dt.datetime(2025, 6, 1)
    rows = [("busy", start + dt.timedelta(days=day)) for day in range(198) for _ in range(2 if day < 100 else 9)]
    rows += [("other", start), ("busy", start - dt.timedelta(days=1)), ("busy", None), (None, start)]
    incidents = spark.createDataFrame(rows, "freguesia_join_key string, data_ocorrencia timestamp_ntz")
    parishes = spark.createDataFrame([("busy",), ("busy",), ("quiet",)], "freguesia_norm string")
    got = sorted((r.freguesia_norm, r.first_day, r.last_day, r.complaints, r.daily_mean)
                 for r in complaint_level_shifts_df(parishes, incidents).collect())
    first, last, cut = start.date(), dt.date(2025, 12, 15), start.date() + dt.timedelta(days=100)
    assert got == [("busy", first, cut - dt.timedelta(days=1), 200, 2.0), ("busy", cut, last, 882, 9.0), ("quiet", first, last, 0, 0.0)]


@pytest.mark.parametrize("sites", [5, 500])
def test_sites_equal_a_plain_greedy_search(spark, sites):
    rng = random.Random(2)
    demand = {(round(rng.uniform(38.70, 38.72), 4), round(rng.uniform(-9.15, -9.13), 4)): rng.randrange(1, 4) for _ in range(250)}
    near = {a: [b for b in demand if _metres(*a, *b) <= 200] for a in demand}
    left, want, covered, total = dict(demand), [], 0, sum(demand.values())
    while left and len(want) < sites:
        gain = {a: sum(left.get(b, 0) for b in near[a]) for a in demand}
        site = min(demand, key=lambda a: (-gain[a], a))
        covered += gain[site]
        want.append((len(want) + 1, *site, gain[site], round(covered / total, 9)))
        for b in near[site]:
            left.pop(b, None)
    table = spark.createDataFrame([(*place, weight) for place, weight in demand.items()], "latitude double, longitude double, weight long")
    got = [(r.rank, r.latitude, r.longitude, r.complaints, round(r.covered_share, 9)) for r in greedy_sites(table, sites).collect()]
    assert sorted(got) == want
    assert greedy_sites(table.limit(0), sites).count() == 0


def test_a_crowded_place_is_summed_up_not_paired():
    rng = np.random.default_rng(3)
    spots = 300_000  # 90 billion pairs
    tile = pd.DataFrame({"latitude": 38.7 + rng.uniform(0, 2e-4, spots), "longitude": -9.1 + rng.uniform(0, 2e-4, spots), "weight": 2, "inside": True})
    far = pd.DataFrame({"latitude": [38.71], "longitude": [-9.1], "weight": [5], "inside": [True]})
    least = tile.sort_values(["latitude", "longitude"]).iloc[0]
    assert best_site(pd.concat([tile, far]), 200.0) == (2 * spots, least["latitude"], least["longitude"])
    assert best_site(far.assign(inside=False), 200.0) is None and best_site(far.assign(weight=0), 200.0) is None


def test_demand_near_an_official_point_is_served(spark):
    rows = [("Contentor cheio", 38.7, -9.1), ("Contentor cheio", 38.7, -9.1), ("Ecoponto", 38.7017, -9.1), ("Contentor", 38.702, -9.1),
            ("Contentor", 0.0, 0.0), ("Contentor", None, -9.1), ("Ruido", 38.8, -9.1)]
    incidents = spark.createDataFrame(rows, "tipo string, latitude double, longitude double")
    x, y = (6378137.0 * v for v in (math.radians(-9.1), math.log(math.tan(math.pi / 4 + math.radians(38.7037) / 2))))
    points = spark.createDataFrame([(1, x, y), (2, x, y), (3, None, None)], "OBJECTID long, x double, y double")
    assert sorted(tuple(r) for r in unserved_demand(incidents, points).collect()) == [(38.7, -9.1, 2), (38.7017, -9.1, 1)]
