"""Where and when pest reports pile up beyond chance.

Spark counts the reports per grid cell and day. What is left is small whatever the number of reports: one count per
occupied cell of the district and day of the period. A scan statistic searches all squares of cells and spans of days
in it, and tasks repeat the search on tables with shuffled dates to tell how often chance alone scores as high.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.plans.complaints import INCIDENT_PERIOD_END, INCIDENT_PERIOD_START
from citypanel.plans.silver import incident_fact
from citypanel.sources.tables import RawTables

# Cells per degree, cells along the side of the largest square, and days of the longest span.
CELLS_PER_DEGREE = 50
LARGEST_SQUARE = 3
LONGEST_SPAN = 7
# Outbreaks reported at most, and tables with shuffled dates that they are compared with.
OUTBREAKS = 10
SHUFFLES = 999
OUTBREAK_SCHEMA = ("rank int, cell_lat int, cell_lon int, size int, first_day date, last_day date, cases bigint, "
                   "expected double, score double, p_value double")


class Squares:
    """All squares of up to ``LARGEST_SQUARE`` cells a side that hold an occupied cell."""

    def __init__(self, cells: np.ndarray):
        found = []
        for size in range(1, LARGEST_SQUARE + 1):
            for north in range(size):
                for east in range(size):
                    found.append(np.column_stack([np.full(len(cells), size), cells - [north, east], np.arange(len(cells))]))
        members = np.concatenate(found)
        members = members[np.lexsort(members.T[::-1])]
        self.cell = members[:, 3]
        # One row (size, cell_lat, cell_lon) per square, and where its cells start in ``cell``.
        self.corners, self.starts = np.unique(members[:, :3], axis=0, return_index=True)

    def zones(self, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per span of days, the zones with more cases than expected: ``days, square, first day, cases, expected, score``.

        ``counts`` has a row per occupied cell and a column per day.
        """
        everything = counts.sum()
        until = np.pad(np.add.reduceat(counts[self.cell], self.starts, axis=0).cumsum(axis=1), ((0, 0), (1, 0)))
        all_until = np.pad(counts.sum(axis=0).cumsum(), (1, 0))
        for days in range(1, min(LONGEST_SPAN, counts.shape[1]) + 1):
            cases = until[:, days:] - until[:, :-days]
            expected = until[:, -1:] * ((all_until[days:] - all_until[:-days]) / everything)
            square, first = np.nonzero(cases > expected)
            c, e = cases[square, first].astype(float), expected[square, first]
            others = everything - c
            score = c * np.log(c / e) + others * np.log(np.where(others > 0, others, 1) / np.where(others > 0, everything - e, 1))
            yield days, square, first, c, e, score


def strongest_zones(cells: np.ndarray, counts: np.ndarray, most: int = OUTBREAKS) -> list[tuple]:
    """The zones of highest score, none sharing a cell and day with a higher one.

    Each is ``(cell_lat, cell_lon, size, first day, days, cases, expected, score)``. Among equal scores (to 9 digits)
    the smaller square wins, then fewer days, the earlier first day and the smaller cell.
    """
    squares, parts = Squares(cells), []
    for days, square, first, c, e, score in squares.zones(counts):
        parts.append(np.column_stack([squares.corners[square], np.full(len(c), days), first, c, e, score]))
    size, lat, lon, days, first, c, e, score = np.concatenate(parts).T
    left, chosen = np.ones(len(score), dtype=bool), []
    while left.any() and len(chosen) < most:
        top = score[left].max()
        near = np.flatnonzero(left & (score >= top - 1e-9 * max(1.0, abs(top))))
        at = near[np.lexsort((lon[near], lat[near], first[near], days[near], size[near]))[0]]
        chosen.append((int(lat[at]), int(lon[at]), int(size[at]), int(first[at]), int(days[at]), int(c[at]), float(e[at]),
                       float(score[at])))
        apart = np.zeros(len(score), dtype=bool)
        for start, length in ((lat, size), (lon, size), (first, days)):
            apart |= (start >= start[at] + length[at]) | (start + length <= start[at])
        left &= apart
    return chosen


def shuffled(counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``counts`` after shuffling the dates among the cases: every cell and every day keeps its total.

    Drawn cell by cell from what is left of each day, so the work depends on cells and days, not on cases.
    """
    days, out = counts.sum(axis=0), np.empty_like(counts)
    for cell, cases in enumerate(counts.sum(axis=1)):
        out[cell] = rng.multivariate_hypergeometric(days, cases, method="marginals")
        days = days - out[cell]
    return out


def pest_outbreaks_df(incidents: DataFrame, start: dt.date = INCIDENT_PERIOD_START, end: dt.date = INCIDENT_PERIOD_END,
                      shuffles: int = SHUFFLES) -> DataFrame:
    """The strongest outbreaks among the pest reports of ``start`` to ``end``, at most ``OUTBREAKS``.

    Exact copies of a report count once; reports without a place are left out. ``p_value`` is the share of tables with
    shuffled dates (the given one included) whose best zone scores as high; it holds for up to a billion reports.
    """
    spark, day = incidents.sparkSession, F.to_date("data_ocorrencia")
    cube = (incident_fact(incidents.distinct())
            .filter((F.col("is_pragas") == 1) & day.between(F.lit(start), F.lit(end)) & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
            .groupBy(F.floor(F.col("latitude") * CELLS_PER_DEGREE).alias("lat"),
                     F.floor(F.col("longitude") * CELLS_PER_DEGREE).alias("lon"), F.datediff(day, F.lit(start)).alias("day"))
            .count().toPandas())
    if cube.empty:
        return spark.createDataFrame([], OUTBREAK_SCHEMA)
    cells, cell = np.unique(cube[["lat", "lon"]].to_numpy(dtype=np.int64), axis=0, return_inverse=True)
    counts = np.zeros((len(cells), (end - start).days + 1), dtype=np.int64)
    counts[cell.ravel(), cube["day"]] = cube["count"]
    zones = strongest_zones(cells, counts)
    shared = spark.sparkContext.broadcast((cells, counts))

    def best_by_chance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, counts = shared.value
        squares = Squares(cells)
        for batch in batches:
            best = [max((score.max() for *_, score in squares.zones(shuffled(counts, np.random.default_rng(seed))) if len(score)),
                        default=0.0) for seed in batch["id"]]
            yield pd.DataFrame({"best": best})

    tasks = max(spark.sparkContext.defaultParallelism, 1)
    chance = spark.range(0, shuffles, 1, tasks).mapInPandas(best_by_chance, "best double")
    reached = chance.agg(*(F.count_if(F.col("best") >= zone[-1] * (1 - 1e-9)).alias(f"z{i}") for i, zone in enumerate(zones))
                         ).first() if zones else ()
    rows = [(rank, lat, lon, size, start + dt.timedelta(days=first), start + dt.timedelta(days=first + days - 1), cases,
             expected, score, (1 + hits) / (1 + shuffles))
            for rank, ((lat, lon, size, first, days, cases, expected, score), hits) in enumerate(zip(zones, reached), 1)]
    return spark.createDataFrame(rows, OUTBREAK_SCHEMA)


def pest_outbreaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and when pest control is needed: clusters of pest reports that chance does not explain."""
    return pest_outbreaks_df(RawTables(spark, source_dir).incidents)
