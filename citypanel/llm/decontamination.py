"""Benchmark items that occur in documents, whole or slightly edited.

Pigeonhole matching: an item that occurs with at most ``k`` edits, cut into ``k + 1`` pieces, has
at least one piece that occurs unchanged. An Aho-Corasick pass finds the pieces in every text; each
hit fixes where the whole item would lie, and Myers' bit-parallel algorithm measures the item's edit
distance to the best-fitting stretch there.

Texts and items are compared in lower case with white space reduced to single blanks. The budget is
one edit per ``CHARS_PER_EDIT`` characters of an item. Items shorter than ``MIN_CHARS`` must occur word for
word. Of these, items of fewer than ``MIN_WORDS`` words, null and empty ones are too short to tell a leak
from ordinary wording, and match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypanel.llm.storage import map_slices

CHARS_PER_EDIT = 20
MIN_CHARS = 40
MIN_WORDS = 4
#: Characters of items whose pieces one pass over the documents looks for; more items take more passes.
BLOCK_CHARS = 8_000_000


def normalized(text: str | None) -> str:
    """Lower case with single blanks; null is empty."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length that cover ``item``, with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def best_distance(item: str, text: str, masks: dict[str, int] | None = None) -> int:
    """The least edit distance between ``item`` and any stretch of ``text`` (Myers, 1999)."""
    masks = masks if masks is not None else character_masks(item)
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance, best = every, 0, size, size
    for char in text:
        equal = masks.get(char, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (~(diagonal | plus) & every)
        down = plus & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            best = min(best, distance)
        up = (up << 1) & every
        down = (down << 1) & every
        plus = down | (~(vertical | up) & every)
        minus = up & vertical
    return best


def character_masks(item: str) -> dict[str, int]:
    """For each character of ``item``, the bits of the places where it stands."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


def _matcher(items: list[tuple]):
    """A function from a text to the ``(item number, distance)`` of the items that it holds."""
    import ahocorasick

    texts = [text for _, text in items]
    budgets = [len(text) // CHARS_PER_EDIT if len(text) >= MIN_CHARS else 0 for text in texts]
    found: dict[str, list[tuple[int, int]]] = {}
    for number, text in enumerate(texts):
        for start, piece in pieces(text, budgets[number]):
            found.setdefault(piece, []).append((number, start))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    masks: dict[int, dict[str, int]] = {}

    def match(text: str) -> dict[int, int]:
        best: dict[int, int] = {}
        looked: set[tuple[int, int]] = set()
        for last, (width, places) in automaton.iter(text):
            for number, offset in places:
                item, budget = texts[number], budgets[number]
                start = last - width + 1 - offset
                if best.get(number, 1) == 0 or (number, start) in looked:
                    continue
                if len(item) < MIN_CHARS:
                    # The item is its only piece, so it stands here; it must not begin or end within a word.
                    if not (text[max(start - 1, 0) : start].isalnum() or text[last + 1 : last + 2].isalnum()):
                        best[number] = 0
                    continue
                if text.startswith(item, max(start, 0)):
                    best[number] = 0
                    continue
                looked.add((number, start))
                if number not in masks:
                    masks[number] = character_masks(item)
                window = text[max(0, start - budget) : start + len(item) + 2 * budget]
                distance = best_distance(item, window, masks[number])
                if distance <= budget:
                    best[number] = min(distance, best.get(number, distance))
        return best

    return match


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits``.

    Repeated rows give repeated results; columns other than the named ones are not read. The items
    are a query set: they go to the tasks in blocks of bounded size, one pass over the documents each.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).filter("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    result_type = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " \
                  f"item_id {items.schema['item_id'].dataType.simpleString()}, edits int"
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        kept = [(r.item_id, t) for r in part
                if len(t := normalized(r.text)) >= MIN_CHARS or t.count(" ") >= MIN_WORDS - 1]
        if kept:
            found.append(map_slices(rows, _searcher(spark.sparkContext.broadcast(kept)), result_type))
    if not found:
        return spark.createDataFrame([], result_type)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _searcher(items):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        match = _matcher(items.value)
        for batch in batches:
            out = [(doc, items.value[number][0], edits) for doc, text in zip(batch["doc_id"], batch["text"])
                   for number, edits in sorted(match(normalized(text)).items())]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "edits"])

    return search
