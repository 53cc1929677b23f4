"""Approximate nearest neighbours by a neighbour graph.

``neighbour_graph`` runs NN-descent: neighbours of a neighbour are likely neighbours, so every round
brings together, per node, the vectors linked to it, compares them with each other and keeps what is
nearer than the neighbours known so far, until hardly any link changes. It starts from blocks of
vectors that point into about the same direction. ``nearest`` then searches the graph greedily, all queries at once: each step
looks at the links of the nearest nodes found so far, until none of them is new.

Equal vectors are one node, so that a vector that is repeated very often costs no more than another.
Distances are Euclidean, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypanel.llm.storage import stored

#: Links per node.
LINKS = 20
#: Random rotations for the first links, and how many vectors next to each other in their order are compared.
ROTATIONS = 16
BLOCK = 2048
#: Neighbours of neighbours are compared until a round changes no more than this share of the links.
SETTLED = 0.01
#: So many of the nearest nodes found are followed in a search.
BEAM = 96


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Left out are null ids, and vectors that are null, empty or zero, that hold a null or non-finite
    component or whose length is not the usual one.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                       & F.exists("vector", lambda x: x != 0))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (usual.n if usual else 0))


def _nearest_rows(rows: DataFrame, by: str, order: list, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= most).drop("_place")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances between two small sets of vectors."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _first_links(nodes: DataFrame) -> DataFrame:
    """Links within blocks of nodes that point into about the same direction, for a few random rotations.

    Nodes are sorted by the three axes that they are nearest to, so vectors close together often meet.
    """

    @F.pandas_udf("array<double>")
    def axes(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        data = np.stack(vectors.to_numpy()).astype(float)
        size, codes = data.shape[1], []
        for turn in range(ROTATIONS):
            turned = data @ np.linalg.qr(np.random.default_rng(turn).normal(size=(size, size)))[0]
            top = np.argsort(-np.abs(turned), axis=1)[:, :3]
            signed = 2 * top + (np.take_along_axis(turned, top, axis=1) > 0)
            codes.append(signed @ (2.0 * size) ** np.arange(signed.shape[1])[::-1])
        return pd.Series(list(np.stack(codes, axis=1)))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("turn"):
                for first in range(0, len(same), BLOCK):
                    part = same.iloc[first : first + BLOCK]
                    ids, data = part["node"].to_numpy(), np.stack(part["vector"].to_numpy()).astype(np.float32)
                    yield _links(ids, ids, _distances(data, data), LINKS)

    placed = nodes.select("node", "vector", F.posexplode(axes("vector")).alias("turn", "at"))
    parts = max(1, nodes.count() * ROTATIONS // (2 * BLOCK))
    ordered = placed.repartitionByRange(parts, "turn", "at").sortWithinPartitions("turn", "at")
    return ordered.select("node", "vector", "turn").mapInPandas(link, "src bigint, dst bigint, distance double")


def _links(sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, most: int,
           below: np.ndarray | None = None) -> pd.DataFrame:
    """The ``most`` nearest other targets of every source, nearer than ``below`` if that is given."""
    distances = np.where(sources[:, None] == targets[None, :], np.inf, distances)
    most = min(most, len(targets))
    near = np.argpartition(distances, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(distances, near, axis=1)
    row, column = np.nonzero(found < (np.inf if below is None else below[:, None]))
    return pd.DataFrame({"src": sources[row], "dst": targets[near[row, column]], "distance": found[row, column]})


def _both_ways(links: DataFrame) -> DataFrame:
    """Links and their reverses, the nearest ``2 * LINKS`` of every node."""
    reverse = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "distance")
    both = (links.select("src", "dst", "distance").unionByName(reverse).groupBy("src", "dst")
            .agg(F.min("distance").alias("distance")))
    return _nearest_rows(both, "src", ["distance", "dst"], 2 * LINKS)


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links ``(src, dst, distance)`` from every node to ``LINKS`` near ones; ``nodes`` has ``node, vector``.

    ``fresh`` marks the links that the last round found. Every round only brings links nearer, so the
    rounds come to an end.
    """
    def nearest_links(found: DataFrame) -> DataFrame:
        once = found.groupBy("src", "dst").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        return stored(_nearest_rows(once, "src", ["distance", "dst"], LINKS), "links")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for near in batch["near"]:
                ids = np.array([n["dst"] for n in near])
                data = np.array([n["vector"] for n in near], dtype=float)
                yield _links(ids, ids, _distances(data, data), LINKS, np.array([n["farthest"] for n in near]))

    links = nearest_links(_first_links(nodes).withColumn("fresh", F.lit(True)))
    changed = total = links.count()
    while changed > SETTLED * total:
        known = links.groupBy("src").agg(F.max("distance").alias("farthest"))
        described = nodes.join(known, nodes["node"] == known["src"]).select(F.col("node").alias("dst"), "vector", "farthest")
        around = (_both_ways(links).join(described, "dst").groupBy("src")
                  .agg(F.collect_list(F.struct("dst", "vector", "farthest")).alias("near")))
        nearer = around.select("near").mapInPandas(compare, "src bigint, dst bigint, distance double")
        links = nearest_links(links.withColumn("fresh", F.lit(False)).unionByName(nearer.withColumn("fresh", F.lit(True))))
        changed = links.filter("fresh").count()
    return links


def nearest(vectors: DataFrame, is_query: Column, most: int = 10, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``most`` nearest rows found for each query: ``query_id, rank`` (from 1), ``vec_id, score``.

    ``is_query`` is a condition on the column ``vec_id``. A query's own row is no answer; ties go to the
    smaller id. Rows that cannot be compared take no part (see ``usable_vectors``), and of rows that
    repeat an id and its vector one does.
    """
    rows = stored(usable_vectors(vectors, vec_id, vector).dropDuplicates(), "vectors")
    # No answer needs more of the rows with one vector than these.
    members = stored(_nearest_rows(rows, "vector", ["vec_id"], most + 1).groupBy("vector")
                     .agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("members")),
                     "nodes")
    nodes = members.select("node", "vector")
    graph = stored(_both_ways(neighbour_graph(nodes)).select("src", "dst"), "graph")
    asked = stored(rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
                   .join(nodes, F.col("asked") == F.col("vector")).select("query_id", "asked", "node"), "asked")

    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        gap = np.stack(a.to_numpy()).astype(float) - np.stack(b.to_numpy()).astype(float)
        return pd.Series(np.sqrt((gap * gap).sum(axis=1)))

    found = asked.select("query_id", "node", F.lit(0.0).alias("score"), F.lit(False).alias("followed"))
    while True:
        ahead = _nearest_rows(found, "query_id", ["score", "node"], BEAM).filter("not followed")
        ahead = stored(ahead.select("query_id", "node"), "ahead")
        if ahead.isEmpty():
            break
        known = found.join(ahead.withColumn("_now", F.lit(True)), ["query_id", "node"], "left").select(
            "query_id", "node", "score", (F.col("followed") | F.col("_now").isNotNull()).alias("followed"))
        reached = (ahead.join(graph, F.col("node") == F.col("src")).select("query_id", F.col("dst").alias("node"))
                   .distinct().join(found.select("query_id", "node"), ["query_id", "node"], "left_anti"))
        scored = (reached.join(nodes, "node").join(asked.select("query_id", "asked"), "query_id")
                  .select("query_id", "node", distance("asked", "vector").alias("score"), F.lit(False).alias("followed")))
        found = stored(known.unionByName(scored), "found")
    answers = (found.join(members.select("node", F.explode("members").alias("vec_id")), "node")
               .filter("vec_id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).cast("int")
    return (answers.withColumn("rank", rank).filter(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
