"""Passages that occur in several documents, exactly or nearly.

A text is a sequence of five-word shingles. Two stretches of ``MIN_WORDS`` words or more that are similar
have a run of 20 shingles or more in common: every edit costs five shingles, so edits lie far apart. Of
the runs of ``ANCHOR`` shingles that start at ``SPACING`` consecutive places, the one with the least hash
is an anchor. So every run of 20 shingles holds an anchor, wherever it stands, and similar passages share one.

Documents with the same anchor are compared with the first that has it, not with each other, so a passage
in a third of all documents costs one comparison per document.

That document may hold only a piece of the passage. Anchors outside the passages found so are looked up
again, among all documents that have them. There the shingles near the anchor decide who is compared: if
two stretches are similar, then one of the rarest shingles of each is common. Documents with the same
shingles near an anchor count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypanel.llm.shingles import shingle_sequence
from citypanel.llm.storage import SLICE_ROWS, map_slices, stored, with_ids

WIDTH = 5
MIN_WORDS = 50
MIN_SHINGLES = MIN_WORDS - WIDTH + 1
SIMILARITY = 0.8
HASHES = 4
#: Shingles of an anchor, and the anchors that start at so many consecutive places hold the least of them.
ANCHOR, SPACING = 10, 11
#: Texts are compared up to so many shingles from an anchor that they share.
REACH = 2 * MIN_SHINGLES
#: Shingles in which two similar stretches of ``MIN_SHINGLES`` may differ.
SPARED = int((1 - SIMILARITY) * MIN_SHINGLES + 1e-9)
HELD = ["doc_id", "place", "last"]
COMPARED = ["doc_id", "other_id", "start", "other_start", "words", "other_words"]
#: Shingles of a run that shows where two stretches may agree.
RUN = 8

_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def hashed(shingles: np.ndarray, function: int) -> np.ndarray:
    """The shingles under one of the hash functions."""
    mixed = (shingles.view(np.uint64) ^ _SEEDS[function]) * _SEEDS[(function + 1) % HASHES]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(32))


def run_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive shingles, in order; none if there are fewer."""
    runs = len(shingles) - length + 1
    if runs < 1:
        return np.zeros(0, dtype=np.int64)
    mixed, factor = np.zeros(runs, dtype=np.uint64), 1
    for place in range(length):
        factor = factor * int(_SEEDS[0]) % 2**64
        mixed += shingles.view(np.uint64)[place : place + runs] * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _least_within(keys: np.ndarray, length: int) -> np.ndarray:
    """The least key of every ``length`` consecutive ones, by their first place."""
    found, width = keys, 1
    while width < length:
        step = min(width, length - width)
        found = np.minimum(found[:-step], found[step:])
        width += step
    return found


def _extent(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many places after each of ``places`` have larger keys without a break, up to ``REACH``."""
    tables = [np.concatenate([keys, np.zeros(2 * REACH, dtype=np.uint64)])]
    while 2 ** len(tables) <= REACH:
        half = 2 ** (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    own, at = keys[places], places + 1
    for level in reversed(range(len(tables))):
        at = np.where(tables[level][at] > own, at + 2**level, at)
    return np.minimum(at - places - 1, REACH)


def compact_windows(hashes: np.ndarray, least: int = MIN_SHINGLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left, c, right`` of the Cartesian tree's nodes that span ``least`` places or more, ends included.

    These nodes are the places that are least within some ``least`` consecutive ones. A window ends ``REACH``
    places from ``c`` at most. No window crosses a 0, so one call can take many texts with zeros between them. Among
    equal hashes, chance bits from their places decide; so a repetitive text has few windows.
    """
    if len(hashes) < least:
        return (np.zeros(0, dtype=np.int64),) * 3
    chance = np.arange(len(hashes), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
    keys = np.where(hashes == 0, np.uint64(0), (hashes & ~np.uint64(0xFFFFF)) | chance | np.uint64(1))
    minima = _least_within(keys, least)
    # The largest minimum of the stretches that hold a place is its own key only if it is least in one of them.
    edge = np.zeros(least - 1, dtype=np.uint64)
    largest = ~_least_within(~np.concatenate([edge, minima, edge]), least)
    roots = np.flatnonzero((largest == keys) & (keys > 0))
    before = _extent(keys[::-1], len(keys) - 1 - roots)
    return roots - before, roots, roots + _extent(keys, roots)


def _anchors(rows: DataFrame) -> DataFrame:
    """Anchors of every text: ``anchor, doc_id`` and the first and ``last`` place where it starts there."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text if len(text) >= MIN_SHINGLES else text[:0] for text in (shingle_sequence(t, WIDTH) for t in batch["text"])]
            starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
            apart = np.zeros(1, dtype=np.int64)
            shingles = np.concatenate([apart[:0], *(part for text in texts for part in (text, apart))])
            gaps = np.cumsum(np.concatenate([apart, shingles == 0]))
            runs = np.where(gaps[ANCHOR:] > gaps[:-ANCHOR], np.uint64(0), hashed(run_hashes(shingles, ANCHOR), 0))
            _, places, _ = compact_windows(runs, SPACING)
            text = np.searchsorted(starts, places, side="right") - 1
            found = pd.DataFrame({"anchor": runs[places].view(np.int64), "text": text, "place": places - starts[text]})
            found = found.groupby(["anchor", "text"], as_index=False).agg(place=("place", "min"), last=("place", "max"))
            yield found.assign(doc_id=batch["doc_id"].to_numpy()[found["text"]])[["anchor", "doc_id", "place", "last"]]

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, find, f"anchor bigint, doc_id {kind}, place int, last int")


def _diagonals(a: np.ndarray, b: np.ndarray) -> dict[int, np.ndarray]:
    """Where runs of ``a`` start that ``b`` holds ``diagonal`` places further on, for the most frequent diagonal first.

    Stretches that are similar enough share a run of ``2 * RUN`` shingles, so every ``RUN``-th start is sure to
    meet it. All occurrences count.
    """
    if min(len(a), len(b)) < RUN:
        return {}
    starts = np.arange(0, len(a) - RUN + 1, RUN)
    runs = run_hashes(b, RUN)
    order = np.argsort(runs, kind="stable")
    wanted = run_hashes(a, RUN)[starts]
    first, last = (np.searchsorted(runs[order], wanted, side) for side in ("left", "right"))
    times = last - first
    here = np.repeat(starts, times)
    there = order[np.arange(len(here)) + np.repeat(first - np.cumsum(times) + times, times)]
    diagonals, group, votes = np.unique(there - here, return_inverse=True, return_counts=True)
    members = np.split(here[np.argsort(group, kind="stable")], np.cumsum(votes)[:-1])
    return {int(diagonals[k]): members[k] for k in np.argsort(-votes, kind="stable")} if len(here) else {}


def common_passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Stretches of shingles that two sequences have in common: ``(start, end, other start, other end, similarity)``.

    Runs that both hold give the diagonals (place there minus place here) along which they may agree. Along
    each, a shingle that occurs several times is matched where it lies nearest to the diagonal, and the span
    of all common shingles is split at its widest gap until the two sides are similar enough.
    """
    diagonals = _diagonals(a, b)
    if not diagonals:
        return []
    order = np.argsort(b, kind="stable")
    ordered = b[order]
    first, last = np.searchsorted(ordered, a), np.searchsorted(ordered, a, "right")
    # Shingles as ranks, so that one number holds a shingle and a place and the nearest place is a binary search.
    wide = 2 * (len(a) + len(b)) + 1
    keys = np.searchsorted(ordered, ordered) * wide + order
    found, free = [], [(0, len(a))]
    for diagonal, starts in diagonals.items():
        rest = []
        for begin, stop in free:
            if not ((starts >= begin) & (starts < stop)).any():
                rest.append((begin, stop))
                continue
            at = begin + np.flatnonzero(first[begin:stop] < last[begin:stop])
            aim = np.clip(at + diagonal, 0, len(b))
            after = np.searchsorted(keys, first[at] * wide + aim)
            above = order[np.minimum(after, last[at] - 1)]
            below = order[np.maximum(after - 1, first[at])]
            there = np.where(np.abs(above - aim) <= np.abs(below - aim), above, below)
            for passage in sorted(_similar_stretches(a, b, at, there)):
                found.append(passage)
                rest.append((begin, passage[0]))
                begin = passage[1]
            rest.append((begin, stop))
        free = [(begin, stop) for begin, stop in rest if stop - begin >= MIN_SHINGLES]
    return sorted(found)


def _similar_stretches(a: np.ndarray, b: np.ndarray, at: np.ndarray, there: np.ndarray) -> list[tuple]:
    """The stretches of ``common_passages`` for shingles ``at`` places of ``a`` that are matched ``there`` in ``b``."""
    found, todo = [], [(0, len(at))]
    while todo:
        low, high = todo.pop()
        if high - low < 2 or at[high - 1] - at[low] + 1 < MIN_SHINGLES:
            continue
        start, end = int(at[low]), int(at[high - 1]) + 1
        other, other_end = int(there[low:high].min()), int(there[low:high].max()) + 1
        one, two = np.unique(a[start:end]), np.unique(b[other:other_end])
        common = len(np.intersect1d(one, two, assume_unique=True))
        similarity = common / (len(one) + len(two) - common)
        if similarity >= SIMILARITY:
            found.append((start, end, other, other_end, similarity))
            continue
        gaps = np.maximum(np.diff(at[low:high]), np.abs(np.diff(there[low:high])))
        cut = low + int(gaps.argmax()) + 1
        todo += [(low, cut), (cut, high)]
    return found


def _slices(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """``ranges`` of ``(doc_id, start, end)`` in shingles with the ``words`` that lie there."""
    wanted = ranges.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ((doc, text.encode("utf-8", "replace").lower().split(), spans)
                     for doc, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]))
            found = ((doc, s["start"], s["end"], b" ".join(words[s["start"] : s["end"] + WIDTH - 1]).decode())
                     for doc, words, spans in texts for s in spans)
            for part in batched(found, SLICE_ROWS):
                yield pd.DataFrame(part, columns=["doc_id", "start", "end", "words"])

    # One row per id: texts are only shuffled if a passage lies in them.
    both = rows.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "spans")
    return map_slices(both, cut, f"doc_id {kind}, start int, end int, words string")


def _compared(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Passages that the documents of ``pairs`` have in common around the anchors that they share, in shingles.

    ``pairs`` has ``doc_id, place, last`` and ``other_id, other_place, other_last``, a row per shared anchor.
    """
    pairs = stored(pairs.groupBy("doc_id", "other_id").agg(
        F.greatest(F.min("place") - REACH, F.lit(0)).alias("start"), (F.max("last") + ANCHOR + REACH).alias("end"),
        F.greatest(F.min("other_place") - REACH, F.lit(0)).alias("other_start"),
        (F.max("other_last") + ANCHOR + REACH).alias("other_end")), "pairs")
    # Both joins use the same shuffle of texts, which holds only those to compare.
    texts = with_ids(rows, pairs.select("doc_id").union(pairs.select("other_id")))
    here = _slices(pairs.select("doc_id", "start", "end"), texts)
    there = _slices(pairs.select(F.col("other_id").alias("doc_id"), F.col("other_start").alias("start"),
                                 F.col("other_end").alias("end")), texts)
    there = there.toDF("other_id", "other_start", "other_end", "other_words")
    both = pairs.join(here, ["doc_id", "start", "end"]).join(there, ["other_id", "other_start", "other_end"])

    names = ["doc_id", "other_id", "start", "end", "other_start", "other_end", "similarity"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, other, at, other_at, a, b in zip(*(batch[c] for c in COMPARED)):
                for start, end, other_start, other_end, similarity in common_passages(
                        shingle_sequence(a, WIDTH), shingle_sequence(b, WIDTH)):
                    found.append((doc, other, at + start, at + end, other_at + other_start, other_at + other_end, similarity))
            yield pd.DataFrame(found, columns=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    # Comparing takes long for its few bytes, so it is dealt to as many tasks as a large shuffle.
    both = both.select(*COMPARED).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return stored(map_slices(both, compare,
                             f"doc_id {kind}, other_id {kind}, start int, end int, other_start int, other_end int, "
                             "similarity double"), "passages")


def _most_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many of ``MIN_SHINGLES`` consecutive shingles of ``a`` occur in ``b``, at most."""
    ordered = np.sort(b)
    common = ordered[np.minimum(np.searchsorted(ordered, a), len(b) - 1)] == a
    sums = np.concatenate([[0], np.cumsum(common)])
    return int((sums[MIN_SHINGLES:] - sums[:-MIN_SHINGLES]).max()) if len(a) > MIN_SHINGLES else int(sums[-1])


def _near_anchors(later: DataFrame, held: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents of ``later`` with smaller ids in ``held`` that may be similar around an anchor: ``anchor, doc_id, other_id``.

    Of ``MIN_SHINGLES`` shingles in a row, similar stretches differ in ``SPARED`` at most. So of the ``SPARED + 1``
    that the fewest holders of the anchor have near it, one is common.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    wanted = held.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place", "last")).alias("anchors"))

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ((doc, shingle_sequence(text, WIDTH), anchors)
                     for doc, text, anchors in zip(batch["doc_id"], batch["text"], batch["anchors"]))
            found = ((a["anchor"], doc, shingles[max(0, a["place"] + ANCHOR - MIN_SHINGLES) : a["last"] + MIN_SHINGLES])
                     for doc, shingles, anchors in texts for a in anchors)
            for part in batched(found, SLICE_ROWS):
                yield pd.DataFrame(part, columns=["anchor", "doc_id", "near"])

    texts = with_ids(rows, held).join(wanted, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "anchors")
    near = map_slices(texts, around, f"anchor bigint, doc_id {kind}, near array<bigint>")
    near = stored(near.withColumn("context", F.xxhash64("near")), "near")
    # Copies are one context, which the smallest id stands for.
    contexts = stored(near.groupBy("anchor", "context").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("copies"), F.first("near").alias("near")), "contexts")
    each = contexts.select("anchor", "context", "copies", F.size("near").alias("size"), F.posexplode("near").alias("at", "shingle"))
    holders = each.groupBy("anchor", "shingle").agg(F.sum("copies").alias("holders")).filter("holders > 1")
    known = (each.join(holders, ["anchor", "shingle"]).groupBy("anchor", "context", "size")
             .agg(F.collect_list(F.struct("at", "holders", "shingle")).alias("known")))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = []
            for size, known in zip(batch["size"], batch["known"]):
                at, holders, shingles = (np.array([k[c] for k in known], dtype=np.int64) for c in ("at", "holders", "shingle"))
                count, shingle = np.ones(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
                count[at], shingle[at] = holders, shingles
                places = np.lexsort((shingle, count))
                order = np.empty(size, dtype=np.int64)
                order[places] = np.arange(size)
                stretches = np.lib.stride_tricks.sliding_window_view(order, min(MIN_SHINGLES, size))
                least = places[np.unique(np.sort(stretches, axis=1)[:, : SPARED + 1])]
                keys.append(np.unique(shingle[least[count[least] > 1]]))
            found = batch[["anchor", "context"]].loc[batch.index.repeat([len(k) for k in keys])]
            yield found.assign(shingle=np.concatenate([np.zeros(0, dtype=np.int64), *keys]))

    keys = stored(map_slices(known, rarest, "anchor bigint, context bigint, shingle bigint"), "keys")
    mine = near.join(later.select("anchor", "doc_id"), ["anchor", "doc_id"], "left_semi").select("anchor", "context", "doc_id")
    pairs = (mine.select("anchor", "context").distinct().join(keys, ["anchor", "context"])
             .join(keys.withColumnRenamed("context", "other"), ["anchor", "shingle"]).select("anchor", "context", "other").distinct())
    theirs = contexts.select("anchor", F.col("context").alias("other"), "other_id", F.col("near").alias("other_near"))
    both = pairs.join(contexts.select("anchor", "context", "near"), ["anchor", "context"]).join(theirs, ["anchor", "other"])
    enough = F.size(F.array_intersect("near", "other_near")) >= MIN_SHINGLES - SPARED

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [_most_common(a, b) >= MIN_SHINGLES - SPARED and _most_common(b, a) >= MIN_SHINGLES - SPARED
                    for a, b in zip(batch["near"], batch["other_near"])]
            yield batch.loc[kept, ["anchor", "context", "other_id"]]

    both = both.filter(enough).select("anchor", "context", "other_id", "near", "other_near")
    return (map_slices(both, alike, f"anchor bigint, context bigint, other_id {kind}").join(mine, ["anchor", "context"])
            .filter("other_id < doc_id").select("anchor", "doc_id", "other_id"))


def _unexplained(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose anchor does not lie in a passage of ``found``."""
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    inside = F.exists("spans", lambda s: (s["start"] <= F.col("place")) & (s["end"] >= F.col("last") + ANCHOR))
    return shared.join(spans, "doc_id", "left").filter(~F.coalesce(inside, F.lit(False))).drop("spans")


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that an earlier document holds too.

    One row per passage: ``doc_id, start, end`` and, for the document with the smallest id that shares
    it, ``other_id, other_start, other_end``, in words from 0, ends exclusive; ``similarity`` is that of
    their shingle sets. Null or short texts and rows with a null id have no passages; of rows that
    repeat an id one is used. Columns other than the named ones are not read.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null and text is not null")
    # Dealt out once, for the first holders and for the join with them.
    anchors = _anchors(rows).repartition("anchor")
    firsts = anchors.groupBy("anchor").agg(F.min(F.struct("doc_id", "place", "last")).alias("first"),
                                           F.max("doc_id").alias("latest"), F.count("*").alias("holders"))
    shared = stored(anchors.join(firsts.filter("first.doc_id != latest").drop("latest"), "anchor"), "shared")
    first = [F.col(f"first.{c}").alias(f"other_{c.removeprefix('doc_')}") for c in HELD]
    later = shared.filter("doc_id != first.doc_id")
    found = _compared(later.select(*HELD, *first), rows)

    # Where the first holder has only a piece of a passage, another may have the whole.
    later = stored(_unexplained(later.filter("holders > 2"), found).select("anchor", *HELD), "later")
    held = shared.select("anchor", *HELD).join(later.select("anchor").distinct(), "anchor", "left_semi")
    others = held.toDF("anchor", "other_id", "other_place", "other_last")
    pairs = _near_anchors(later, held, rows).join(later, ["anchor", "doc_id"]).join(others, ["anchor", "other_id"])
    pairs = pairs.join(found.select("doc_id", "other_id").distinct(), ["doc_id", "other_id"], "left_anti")
    found = found.unionByName(_compared(pairs, rows))
    last_words = WIDTH - 1
    return found.select(
        "doc_id", "start", (F.col("end") + last_words).alias("end"), "other_id", "other_start",
        (F.col("other_end") + last_words).alias("other_end"), "similarity")
