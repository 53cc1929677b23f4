"""Spatial jobs against brute-force answers over all pairs (small tables only)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from citypanel.operators.components import connected_components

R_MERC = 6378137.0
R_MEAN = 6371008.8


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R_MEAN * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def _targets(con):
    rows = con.execute("SELECT OBJECTID, x, y FROM recycling_points WHERE x IS NOT NULL AND y IS NOT NULL").fetchall()
    return [(oid, math.degrees(2 * math.atan(math.exp(y / R_MERC))) - 90.0, math.degrees(x / R_MERC))
            for oid, x, y in rows]


def _brute_nearest(lat, lon, targets):
    best = None
    for oid, tlat, tlon in targets:
        d = _haversine(lat, lon, tlat, tlon)
        if best is None or (d, oid) < best:
            best = (d, oid)
    return best


def _brute_clusters(points, link):
    parent = {p[0]: p[0] for p in points}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, (a, xa, ya) in enumerate(points):
        for b, xb, yb in points[i + 1:]:
            if math.hypot(xa - xb, ya - yb) <= link:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in points:
        groups.setdefault(find(p[0]), []).append(p[0])
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_connected_components_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "src long, dst long")
    nodes = spark.range(201).select(F.col("id"))
    labels = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {0} and len(labels) == 201
