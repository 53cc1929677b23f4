"""Where to place the next recycling points, by the complaints that no official point is near.

Sites are chosen greedily: always the one that covers most of what is left. Complaints are dealt out to tiles, and
each tile finds its best site, so pairs of complaints are never listed. A choice only changes the tiles around it. So
each round chooses the best site of every tile whose neighbours have none better; the greedy order is then the order
of the sites' gains.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypanel.functions.geo import MEAN_EARTH_RADIUS_M
from citypanel.functions.text import contains_any
from citypanel.operators.spatial import AXES, MEASURED_AT_ONCE, on_sphere, sphere_points, without_targets
from citypanel.plans.complaints import CONTAINER_KEYWORDS
from citypanel.plans.silver import incident_fact
from citypanel.plans.spatial import located_incidents, official_targets
from citypanel.session import stored
from citypanel.sources.tables import RawTables

# Complaints this near to a point are served by it.
SERVED_METRES = 200.0
SITES = 50
# Tiles are so many times as wide as a site reaches; two sites that share complaints lie in neighbouring tiles.
TILE_REACHES = 4
# Within a tile, complaints are summed up in cells of this part of a site's reach.
CELLS_PER_REACH = 10
# Tiles around a tile, itself included.
AROUND = 27
TILE = [f"c{a}" for a in AXES]
BEST = "cx long, cy long, cz long, gain long, latitude double, longitude double"


def unserved_demand(incidents: DataFrame, points: DataFrame, metres: float = SERVED_METRES) -> DataFrame:
    """Positions of container complaints without an official point within ``metres``: ``latitude, longitude, weight``."""
    demand = located_incidents(incidents.filter(contains_any("tipo", CONTAINER_KEYWORDS))).groupBy("latitude", "longitude").agg(
        F.count("*").alias("weight"))
    spots = demand.withColumnsRenamed({"latitude": "q_lat", "longitude": "q_lon"})
    return without_targets(spots, official_targets(points), metres).select(
        F.col("q_lat").alias("latitude"), F.col("q_lon").alias("longitude"), "weight")


def _metres_between(lat: np.ndarray, lon: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distances, a row for each of the first positions."""
    a, b = np.radians(lat)[:, None], np.radians(lats)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(lons) - np.radians(lon)[:, None]) / 2) ** 2
    return 2 * MEAN_EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0)))


def best_site(tile: pd.DataFrame, metres: float) -> tuple[int, float, float] | None:
    """The site ``(gain, latitude, longitude)`` of a tile that covers most weight; None if nothing is left to cover.

    ``tile`` has positions with ``latitude, longitude, weight`` and whether they are ``inside``, as sites, or only
    near enough to be covered. Cells of positions bound the gains of the sites in a cell. Sites are measured cell
    by cell, the most promising first, until no other cell can hold a better one.
    """
    reach = 2 * math.sin(metres / (2 * MEAN_EARTH_RADIUS_M))
    spots = sphere_points(tile["latitude"], tile["longitude"])
    _, cell = np.unique(np.floor(spots / (reach / CELLS_PER_REACH)).astype(np.int64), axis=1, return_inverse=True)
    order = np.argsort(cell, kind="stable")
    lat, lon, weight, inside = (tile[c].to_numpy()[order] for c in ("latitude", "longitude", "weight", "inside"))
    starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    ends = np.append(starts[1:], len(order))
    low, high = (f.reduceat(spots[:, order], starts, axis=1) for f in (np.minimum, np.maximum))
    held = np.add.reduceat(weight, starts)

    def reached(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which cells lie wholly, and which at least partly, within reach of all or some places in ``cells``."""
        near = far = 0.0
        for a, b in zip(low, high, strict=True):
            near = near + np.maximum(np.maximum(a - b[cells, None], a[cells, None] - b), 0.0) ** 2
            far = far + np.maximum(b - a[cells, None], b[cells, None] - a) ** 2
        return np.sqrt(far) < reach * (1 - 1e-6), np.sqrt(near) <= reach * (1 + 1e-6)

    sited = np.flatnonzero(np.logical_or.reduceat(inside, starts))
    rows = max(1, MEASURED_AT_ONCE // len(starts))
    most = np.concatenate([np.zeros(0, dtype=np.int64), *(reached(sited[i : i + rows])[1] @ held for i in range(0, len(sited), rows))])
    best = None
    for place in np.argsort(-most, kind="stable"):
        if most[place] == 0 or best and most[place] < -best[0]:
            break
        sure, maybe = (found[0] for found in reached(sited[place : place + 1]))
        edge = np.flatnonzero(np.repeat(maybe & ~sure, ends - starts))
        sites = starts[sited[place]] + np.flatnonzero(inside[starts[sited[place]] : ends[sited[place]]])
        rows = max(1, MEASURED_AT_ONCE // max(len(edge), 1))
        for part in (sites[i : i + rows] for i in range(0, len(sites), rows)):
            gains = held[sure].sum() + (_metres_between(lat[part], lon[part], lat[edge], lon[edge]) <= metres) @ weight[edge]
            first = np.lexsort((lon[part], lat[part], -gains))[0]
            found = (-int(gains[first]), float(lat[part][first]), float(lon[part][first]))
            best = min(best or found, found)
    return (-best[0], *best[1:]) if best and best[0] else None


def _best_sites(tiles: DataFrame, chosen: list[tuple[int, float, float]], metres: float) -> DataFrame:
    """The best site of every tile once the ``chosen`` sites are there."""
    lat, lon = (np.array([site[i] for site in chosen]) for i in (1, 2))

    def find(tile: pd.DataFrame) -> pd.DataFrame:
        covered = np.zeros(len(tile), dtype=bool)
        for site in range(len(lat)):
            covered |= _metres_between(lat[site : site + 1], lon[site : site + 1], tile["latitude"].to_numpy(), tile["longitude"].to_numpy())[0] <= metres
        found = best_site(tile.assign(weight=tile["weight"].where(~covered, 0)), metres)
        return pd.DataFrame([(*tile[TILE].iloc[0], *found)] if found else [], columns=[*TILE, "gain", "latitude", "longitude"])

    # A tile takes long for its few bytes, so tiles are dealt to as many tasks as a large shuffle.
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(tasks, *TILE).groupBy(*TILE).applyInPandas(find, BEST)


def greedy_sites(demand: DataFrame, sites: int = SITES, metres: float = SERVED_METRES) -> DataFrame:
    """Up to ``sites`` positions of ``demand`` in greedy order: ``rank, latitude, longitude, complaints, covered_share``.

    ``complaints`` is the weight within ``metres`` that no site before covers. Ties go to the smaller latitude, then
    to the smaller longitude.
    """
    spark = demand.sparkSession
    demand = stored(demand, "demand")
    total = demand.agg(F.sum("weight")).first()[0] or 0
    reach = 2 * math.sin(metres / (2 * MEAN_EARTH_RADIUS_M)) * (1 + 1e-6)
    side = TILE_REACHES * reach
    tiles = on_sphere(demand, "latitude", "longitude")
    for a in AXES:
        tiles = tiles.withColumn(f"c{a}", F.explode(F.array_distinct(F.array(
            *(F.floor((F.col(a) + step) / side).cast("long") for step in (-reach, 0.0, reach))))))
    inside = F.lit(True)
    for a in AXES:
        inside &= F.floor(F.col(a) / side) == F.col(f"c{a}")
    tiles = tiles.select(*TILE, "latitude", "longitude", "weight", inside.alias("inside"))

    # A site changes the tiles around it only. So of this many tiles, one at least is as it was when the last site is chosen,
    # and no tile that comes after all of them at first can have a site among those chosen.
    first = stored(_best_sites(tiles, [], metres).orderBy(F.desc("gain"), "latitude", "longitude").limit(AROUND * sites), "best")
    tiles = stored(tiles.join(F.broadcast(first.select(*TILE)), TILE, "left_semi"), "tiles")
    best = {tuple(r[c] for c in TILE): (-r["gain"], r["latitude"], r["longitude"]) for r in first.collect()}
    chosen: list[tuple[int, float, float]] = []
    while best:
        changed = set()
        for tile, site in sorted(best.items(), key=lambda item: item[1]):
            # Gains only fall, so what comes after the last site needed is out for good.
            if len(chosen) >= sites and site > sorted(chosen)[sites - 1]:
                break
            around = {tuple(np.add(tile, step).tolist()) for step in product((-1, 0, 1), repeat=3)}
            if all(best.get(other, site) >= site for other in around):
                chosen.append(site)
                changed |= around & best.keys()
        if not changed:
            break
        touched = spark.createDataFrame(sorted(changed), ", ".join(f"{c} long" for c in TILE))
        anew = _best_sites(tiles.join(F.broadcast(touched), TILE, "left_semi"), chosen, metres).collect()  # a row per tile
        best = {tile: site for tile, site in best.items() if tile not in changed}
        best |= {tuple(r[c] for c in TILE): (-r["gain"], r["latitude"], r["longitude"]) for r in anew}
    schema = "complaints long, latitude double, longitude double"
    rows = spark.createDataFrame([(-less, lat, lon) for less, lat, lon in sorted(chosen)[:sites]], schema)
    place = Window.orderBy(F.desc("complaints"), "latitude", "longitude")
    return rows.select(F.row_number().over(place).alias("rank"), "latitude", "longitude", "complaints",
                       (F.sum("complaints").over(place.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(total)).alias("covered_share"))


def next_recycling_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next fifty recycling points that serve the most container complaints without a point nearby."""
    raw = RawTables(spark, source_dir)
    return greedy_sites(unserved_demand(incident_fact(raw.incidents), raw.recycling_points))
