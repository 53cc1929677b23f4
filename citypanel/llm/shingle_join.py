"""Documents that share most of their word shingles, linked into groups by an exact Jaccard join.

Two texts with a Jaccard similarity of at least t share at least t times the larger set. So, with all
sets sorted alike, their prefixes of ``n - ceil(t * n) + m`` shingles share at least ``m``: a longer
prefix asks for more shared shingles. The join uses this twice.

1. Every set's prefix in hash order, lengthened by a tenth of the set. Only texts whose prefix
   holds enough shingles that occur elsewhere can have a partner; most texts end here.
2. The rest are sorted with rare shingles first. A text whose prefix meets many others (the estimated
   cost is the sum of its shingles' frequencies) gets a longer one, up to ``MOST_MATCHES`` matches.

Large groups are never expanded into all their pairs. Equal sets are one node. Each shingle's texts are
first compared with a hub, the one with the fewest shingles of its own; texts linked to it are connected
already. Only texts that are left over meet the others of their shingles, and only those that their
unshared shingles allow to be similar. Every link that connects different groups is found this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypanel.llm.shingles import shingle_sequence
from citypanel.llm.storage import map_slices, stored, with_ids
from citypanel.operators.components import connected_components

#: One more shared shingle is asked for per so many shingles of a set.
SHINGLES_PER_MATCH = 10
#: The most shared shingles that the second prefix asks for.
MOST_MATCHES = 2


def _needed(size: Column, percent: int) -> Column:
    """The least overlap of a set of ``size`` with a similar one."""
    return F.floor((size * percent + 99) / 100)


def _sketches(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: its set's size, a hash that names the set, and the first shingles in hash order."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingle_sequence(text, width)) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_id": [_set_id(s) for s in sets],
                "prefix": [s[: len(s) - -(-len(s) * percent // 100) + 1 + len(s) // SHINGLES_PER_MATCH] for s in sets]})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, sketch, f"doc_id {kind}, n_shingles bigint, set_id bigint, prefix array<bigint>")


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a sorted set."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _sets(rows: DataFrame, width: int) -> DataFrame:
    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingle_sequence(text, width)) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [_set_id(s) for s in sets], "shingles": sets})

    return map_slices(rows.select("text"), shingle, "set_id bigint, shingles array<bigint>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("_a")), "src")
            .join(sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("_b")), "dst"))
    common = F.size(F.array_intersect("_a", "_b"))
    sizes = both.select("src", "dst", common.alias("common"), (F.size("_a") + F.size("_b")).alias("sizes"))
    return sizes.filter(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("src", "dst")


def _candidates(sketches: DataFrame, percent: int) -> DataFrame:
    """Sets whose hash-order prefix holds enough shingles of other sets: ``set_id``, ``doc_id`` of one text."""
    ids = (sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id")
           .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.count("*").alias("copies")))
    shingles = sketches.filter("doc_id is not null").select("set_id", F.explode("prefix").alias("shingle"))
    holders = Window.partitionBy("shingle")
    shared = (shingles.select("set_id", F.min("set_id").over(holders).alias("least"), F.max("set_id").over(holders).alias("most"))
              .filter("least < most").groupBy("set_id").agg(F.count("*").alias("matches")))
    # A partner may be smaller, down to the needed overlap, and its prefix then asks for fewer matches.
    least = 1 + F.floor(_needed(F.col("size"), percent) / SHINGLES_PER_MATCH)
    return ids.join(shared, "set_id").filter(F.col("matches") >= least * F.col("copies")).select("set_id", "doc_id")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Rare-first prefixes: ``set_id, size, most`` (a partner's largest size), ``matches, short, place, shingle``."""
    shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared = (shingles.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).filter("sets > 1").groupBy("set_id")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared")))
    known = shared.join(sets.select("set_id", F.size("shingles").alias("size")), "set_id")
    common = F.size("shared")
    # Shingles that no other set has come first in this order and use up their part of the prefix.
    length = F.col("size") - _needed(F.col("size"), percent) + 1 - (F.col("size") - common)
    sized = known.withColumn("length", length.cast("int")).filter("length > 0")
    cost = F.aggregate(F.slice("shared", 1, F.col("length")), F.lit(0).cast("long"), lambda s, x: s + x["sets"])
    matches = F.least(F.lit(MOST_MATCHES), 1 + F.floor(F.log2(1 + cost / F.col("size")))).cast("int")
    most = F.floor(common * (100 / percent + 1) - F.col("size") + 1e-6)
    # With a partner of its own size or larger, more must be shared and a shorter prefix will do.
    overlap = F.floor((F.col("size") * 2 * percent + 99 + percent) / (100 + percent))
    short = common - overlap + F.col("matches")
    return (sized.withColumn("matches", matches)
            .select("set_id", "size", most.alias("most"), "matches", short.alias("short"),
                    F.posexplode(F.slice("shared", 1, F.col("length") + F.col("matches") - 1)["shingle"])
                    .alias("place", "shingle")))


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4,
                      percent: int = 85) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Rows link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` in
    100 or more; ``component_id`` is the smallest id that links reach. Texts that are null or have no
    words link with nothing. Rows with a null id link with nothing and have a null component. Repeated
    rows give repeated results. Other columns are not read.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(_sketches(rows, width, percent), "sketches")
    candidates = stored(_candidates(sketches, percent), "candidates")
    sets = _sets(with_ids(rows, candidates), width).join(candidates.select("set_id"), "set_id", "left_semi")
    sets = stored(sets.dropDuplicates(["set_id"]), "sets")
    prefixes = stored(_prefixes(sets, percent), "prefixes")

    hubs = prefixes.groupBy("shingle").agg(F.min(F.struct(F.col("size") - F.col("most"), "set_id")).alias("hub"),
                                           F.min("size").alias("smallest"))
    hubs = hubs.select("shingle", F.col("hub.set_id").alias("hub"), "smallest")
    near_hubs = (prefixes.join(hubs, "shingle").filter("set_id != hub")
                 .select(F.col("set_id").alias("src"), F.col("hub").alias("dst")).distinct())
    links = stored(_similar(near_hubs, sets, percent), "links")
    groups = connected_components(sets.select("set_id"), links, "set_id")

    grouped = stored(prefixes.join(groups, "set_id"), "grouped")
    places = hubs.join(groups.select(F.col("set_id").alias("hub"), F.col("component").alias("hub_component")), "hub")
    left_over = (grouped.join(places, "shingle").filter("component != hub_component and most >= smallest")
                 .filter("size > smallest or place < short").select("set_id").distinct())
    a, b = grouped.join(left_over, "set_id", "left_semi").alias("a"), grouped.alias("b")
    allowed = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
               & (F.col("b.size") <= F.col("a.most")) & (F.col("a.size") <= F.col("b.most"))
               & ((F.col("a.size") > F.col("b.size")) | (F.col("a.place") < F.col("a.short")))
               & ((F.col("b.size") > F.col("a.size")) | (F.col("b.place") < F.col("b.short"))))
    more = (a.join(b, allowed).groupBy(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst"))
            .agg(F.count("*").alias("shared"), F.min(F.least("a.matches", "b.matches")).alias("asked"))
            .filter("shared >= asked").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")))
    bridges = stored(_similar(more.distinct(), sets, percent), "bridges")
    if not bridges.isEmpty():
        groups = connected_components(sets.select("set_id"), links.unionByName(bridges), "set_id")

    smallest = (groups.join(candidates, "set_id").groupBy("component").agg(F.min("doc_id").alias("linked"))
                .join(groups, "component").select("set_id", "linked"))
    alone = sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("same"))
    names = alone.join(smallest, "set_id", "left").select("set_id", F.coalesce("linked", "same").alias("name"))
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("name"))
                       .otherwise(F.col("doc_id")))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id")))
