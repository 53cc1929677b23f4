"""Days on which a parish's complaints settled at a new level.

Spark counts the complaints and gathers one short series per parish, as long as the incident period. The best
cut of a series into segments of constant level is then found exactly by dynamic programming over its days.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.plans.complaints import INCIDENT_PERIOD_END, INCIDENT_PERIOD_START, daily_key_counts
from citypanel.plans.silver import geography_dim, incident_fact
from citypanel.sources.tables import RawTables

# Days that a level lasts at least.
SHORTEST_LEVEL = 7


def level_segments(counts: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[tuple[int, int]]:
    """The best cut of a series of counts into segments ``(start, end)`` of at least ``shortest`` days, ends excluded.

    A segment of ``m`` days with ``s`` complaints costs ``-2 s ln(s / m)``, which is twice its negative log-likelihood
    under a constant Poisson rate up to terms that all cuts share. Every further segment costs ``2 ln(days)``. Among
    equal cuts (to 9 digits) the one with fewer segments wins, then the one that is cut earlier.
    """
    days = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    penalty = 2 * math.log(max(days, 1))
    costs, cuts = np.full(days + 1, np.inf), {0: ()}
    costs[0] = -penalty
    for end in range(shortest, days + 1):
        starts = np.arange(end - shortest + 1)
        total, length = sums[end] - sums[starts], end - starts
        levels = -2 * total * np.log(np.where(total > 0, total, length) / length)
        found = costs[starts] + levels + penalty
        costs[end] = found.min()
        if np.isfinite(costs[end]):
            near = np.flatnonzero(found <= costs[end] + 1e-9 * max(1.0, abs(costs[end])))
            cuts[end] = min((cuts[int(s)] + (int(s),) for s in near), key=lambda cut: (len(cut), cut))
    bounds = [*cuts.get(days, (0,)), days]
    return list(zip(bounds, bounds[1:]))


def complaint_level_shifts_df(geography: DataFrame, incidents: DataFrame, start: dt.date = INCIDENT_PERIOD_START,
                              end: dt.date = INCIDENT_PERIOD_END) -> DataFrame:
    """Per parish key the segments of ``start`` to ``end`` in which its complaints kept one level.

    One row per segment with its first and last day, its complaints and their daily mean. A parish without
    complaints has one segment.
    """
    counts = daily_key_counts(incidents, start, end + dt.timedelta(days=1)).groupBy("freguesia_join_key").agg(
        F.collect_list(F.struct(F.datediff("day", F.lit(start)).alias("at"), "complaints")).alias("days"))
    keys = geography.select("freguesia_norm").distinct()
    series = keys.join(counts, F.col("freguesia_norm") == F.col("freguesia_join_key"), "left").select("freguesia_norm", "days")
    length = (end - start).days + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for parish, days in zip(batch["freguesia_norm"], batch["days"]):
                counts = np.zeros(length, dtype=np.int64)
                for day in days if days is not None else ():
                    counts[day["at"]] = day["complaints"]
                for first, after in level_segments(counts):
                    total = int(counts[first:after].sum())
                    rows.append((parish, start + dt.timedelta(days=first), start + dt.timedelta(days=after - 1), total,
                                 total / (after - first)))
            yield pd.DataFrame(rows, columns=["freguesia_norm", "first_day", "last_day", "complaints", "daily_mean"])

    return series.mapInPandas(cut, "freguesia_norm string, first_day date, last_day date, complaints bigint, daily_mean double")


def complaint_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and when service got lastingly better or worse, as levels of complaints per parish."""
    raw = RawTables(spark, source_dir)
    return complaint_level_shifts_df(geography_dim(raw.parishes, raw.census_cells), incident_fact(raw.incidents))
