"""Clusters of pest reports against a plain search of every zone. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from citypanel.plans.outbreaks import pest_outbreaks_df, shuffled, strongest_zones

INCIDENT = "dt_registo string, tipo string, Freguesia string, Latitude_Subseccao double, Longitude_Subseccao double, extra int"


def _plain_search(cells, counts) -> list[tuple]:
    days, total, found = len(counts[0]), sum(map(sum, counts)), []
    for size, length in itertools.product((1, 2, 3), range(1, 8)):
        for first, lat, lon in itertools.product(range(days - length + 1), range(-3, 7), range(-3, 7)):
            inside = [row for (a, b), row in zip(cells, counts) if lat <= a < lat + size and lon <= b < lon + size]
            c = sum(sum(row[first : first + length]) for row in inside)
            e = sum(map(sum, inside)) * sum(sum(row[first : first + length]) for row in counts) / total
            if c > e:
                score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
                found.append((-round(score, 7), size, length, first, lat, lon, c))
    found.sort()
    chosen = []
    for zone in found:
        _, size, length, first, lat, lon, _ = zone
        if len(chosen) < 10 and all(lat >= a + s or a >= lat + size or lon >= b + s or b >= lon + size
                                    or first >= f + n or f >= first + length for _, s, n, f, a, b, _ in chosen):
            chosen.append(zone)
    return chosen


def test_strongest_zones_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(6):
        cells = rng.sample(list(itertools.product(range(5), range(5))), 7)
        counts = [[rng.choice([0, 0, 1, 2]) for _ in range(9)] for _ in cells]
        counts[0][4] += 6
        got = [(-round(score, 7), size, days, first, lat, lon, c)
               for lat, lon, size, first, days, c, _, score in strongest_zones(np.array(cells), np.array(counts))]
        assert got == _plain_search(cells, counts)


def test_shuffling_keeps_the_totals_of_cells_and_days():
    counts = np.random.default_rng(2).integers(0, 5, (6, 8))
    other = shuffled(counts, np.random.default_rng(3))
    assert (other.sum(axis=0) == counts.sum(axis=0)).all() and (other.sum(axis=1) == counts.sum(axis=1)).all()
    assert (other != counts).any()


def test_a_planted_outbreak_is_beyond_chance_and_the_rest_is_not(spark):
    rng = random.Random(4)
    start = dt.date(2025, 6, 1)
    rows = [(f"{start + dt.timedelta(days=rng.randrange(198))} 10:00:00", "Pragas - ratos", "Arroios",
             38.7 + rng.random() / 10, -9.2 + rng.random() / 10, i) for i in range(400)]
    rows += [(f"2025-08-{day} 11:00:00", "Pragas - ratos", "Arroios", 38.751, -9.131, i) for day in (11, 12) for i in range(12)]
    rows += [rows[-1]] * 30  # copies of one report
    rows += [("2025-08-11 10:00:00", "Pragas - ratos", None, 0.0, 0.0, i) for i in range(50)]
    rows += [("2025-08-11 10:00:00", "Pragas - ratos", None, None, -9.1, 1), (None, None, None, None, None, None)]
    incidents = spark.createDataFrame(rows, INCIDENT)
    found = pest_outbreaks_df(incidents, shuffles=99).orderBy("rank").collect()
    first = found[0]
    assert (first.cell_lat, first.cell_lon, first.size) == (1937, -457, 1)
    assert (first.first_day, first.last_day) == (dt.date(2025, 8, 11), dt.date(2025, 8, 12))
    assert 24 <= first.cases <= 26 and first.p_value == 0.01
    assert len(found) == 10 and found[-1].p_value > 0.05
    assert pest_outbreaks_df(incidents.limit(0)).count() == 0
