"""Packing tokenized documents into training sequences of a fixed length.

``token_pieces`` tokenizes texts and cuts what is longer than a sequence; ``packed`` assigns every
piece a place so that few sequences are needed. Only the histogram of piece lengths, which has at
most one row per possible length, reaches the driver: there a configuration linear program (how many
sequences of which mix of lengths) is solved by multiplicative weights, each step pricing the mixes
with a knapsack dynamic program, and rounded to whole sequences. The pieces then find their places in
the plan by their rank among the pieces of their length, which needs no sort of the corpus.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from citypanel.llm.storage import map_slices, stored

#: How a byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+""")
#: A run of blanks too long for the pattern's look-ahead, but for its last blank, which may belong to the next word.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANKS = re.compile(f"(?<!{_BLANK}){_BLANK}{{50000,}}(?={_BLANK})")
END_OF_TEXT = "<|endoftext|>"
#: The id that ends every document.
END_ID = 0
#: Steps of the multiplicative-weights solver.
STEPS = 16


@functools.cache
def byte_vocabulary(path: str):
    """The encoder of a byte-level vocabulary given as ranks, one base64 token and its rank per line.

    The marker ``<|endoftext|>`` has the id after the last rank.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def document_ids(text: str | None, vocabulary: str) -> np.ndarray:
    """Token ids of one document with the closing ``END_ID``; a null text is empty.

    A text is cut after very long runs of blanks, where the pattern splits it anyway.
    """
    encoder, text = byte_vocabulary(vocabulary), text or ""
    cuts = [0, *(run.end() for run in LONG_BLANKS.finditer(text)), len(text)]
    ids = [encoder.encode(text[start:end], allowed_special="all") for start, end in itertools.pairwise(cuts)]
    return np.array([*itertools.chain.from_iterable(ids), END_ID], dtype="<u4")


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, doc_id: str = "doc_id", text: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32`` (and ``ids``).

    Only documents longer than ``capacity`` are cut; their first piece takes what does not fill a
    whole sequence. ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit
    numbers. ``vocabulary`` is the path of a rank file that every executor can read.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, " \
              "ids_crc32 bigint" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, body in zip(batch["doc_id"], batch["text"]):
                ids = document_ids(body, vocabulary)
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : start + capacity] if piece else ids[:first]
                    out.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()))
                               + ((part.astype(np.int32),) if keep_ids else ()))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    return map_slices(rows, cut, columns)


def _priced(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over lengths 1 to ``capacity``: the best value for every room, and the length to take first."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        totals = values[1 : room + 1] + best[room - 1 :: -1][:room]
        top = int(totals.argmax())
        best[room], take[room] = totals[top], top + 1
        if best[room - 1] >= best[room]:
            best[room], take[room] = best[room - 1], -1  # leave one token of room empty
    return best, take


def _mixes(take: np.ndarray, lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """For every length, the best mix of a sequence that holds a piece of it."""
    found = []
    for length in lengths:
        mix, room = [int(length)], capacity - int(length)
        while room > 0:
            if take[room] > 0:
                mix.append(int(take[room]))
                room -= int(take[room])
            else:
                room -= 1
        found.append(tuple(sorted(mix, reverse=True)))
    return found


def solve_mixes(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """A fractional solution of the configuration program: how many sequences of each mix to make.

    Multiplicative weights: a length that the mixes so far serve less than the others gains value,
    and the knapsack prices the next mixes by these values.
    """
    lengths = np.flatnonzero(counts)
    served, use = np.zeros(capacity + 1), {}
    for _ in range(STEPS):
        lag = served[lengths] / counts[lengths]
        values = np.full(capacity + 1, -np.inf)
        # A token's worth is its length, raised for lengths that lag behind.
        values[lengths] = lengths * np.exp(-0.05 * (lag - lag.mean()) / max(lag.std(), 1e-9)) if lag.any() else lengths
        _, take = _priced(values, capacity)
        for length, mix in zip(lengths, _mixes(take, lengths, capacity)):
            amount = counts[length] / mix.count(length)
            use[mix] = use.get(mix, 0.0) + amount
            for part in mix:
                served[part] += amount
    # Scaled so that no length is served more often than it occurs.
    return {mix: amount / max(served[part] / counts[part] for part in mix) for mix, amount in use.items()}


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Whole sequences for all pieces of a histogram of lengths: ``(lengths in order, how many)``.

    The fractional solution is rounded down to whole sequences; what remains goes, longest first,
    to the sequence with the least room that still takes it.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    if left.any():
        carried = 0.0
        mixes = solve_mixes(left.astype(float), capacity)
        for mix, amount in sorted(mixes.items(), key=lambda item: (sum(item[0]) < capacity, -item[1], item[0])):
            if sum(mix) < capacity:
                break
            carried += amount
            whole = min(int(carried), *(int(left[part]) // mix.count(part) for part in set(mix)))
            if whole:
                carried -= whole
                plan.append((mix, whole))
                for part in mix:
                    left[part] -= whole
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts; sequences with the same content are handled together."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    open_rooms = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(left)[::-1]:
        length, count = int(length), int(left[length])
        while count:
            fits = length + int(open_rooms[length:].argmax()) if open_rooms[length:].any() else 0
            if fits:
                mix, many = rooms[fits].pop()
                open_rooms[fits] = bool(rooms[fits])
                used = min(many, count)
                if many > used:
                    rooms[fits].append((mix, many - used))
                    open_rooms[fits] = True
                new, room, count = mix + (length,), fits - length, count - used
            else:
                each = capacity // length
                used, per = (count // each, each) if count >= each else (1, count)
                new, room, count = (length,) * per, capacity - length * per, count - used * per
            rooms.setdefault(room, []).append((new, used))
            open_rooms[room] = room > 0
    return [group for groups in rooms.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which ranks among its pieces go to which sequences and offsets."""
    rows, taken, sequence = [], {}, 0
    for mix, many in plan:
        offset = 0
        for length in sorted(set(mix), reverse=True):
            per = mix.count(length)
            first = taken.get(length, 0)
            rows.append((length, first, sequence, per, offset))
            taken[length] = first + per * many
            offset += per * length
        sequence += many
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "per", "offset"]).sort_values(["length", "first"])


def packed(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of ``capacity`` tokens.

    Sequences are filled without gaps from offset 0. Every row is one piece, repeated rows too;
    lengths must lie between 1 and ``capacity``. Columns of the two new names are replaced.
    """
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    schema = StructType([*pieces.select(kept).schema, StructField("_part", IntegerType()),
                         StructField("_slot", LongType())])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch[length].to_numpy(dtype=np.int64)
            slots = batch.groupby(length).cumcount().to_numpy() + seen[sizes]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield batch.assign(_part=part, _slot=slots)

    numbered = stored(map_slices(pieces.select(kept), number, schema), "pieces")
    counts = numbered.groupBy(F.col("_part").alias("_p"), F.col(length).alias("_l")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_l").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    histogram = {int(r[0]): int(r[1]) for r in numbered.groupBy(length).count().collect()}
    places = _places(pack_histogram(histogram, capacity)).astype("int64")
    # At most a few mixes per length and solver step, whatever the size of the corpus.
    table = pieces.sparkSession.sparkContext.broadcast({name: places[name].to_numpy() for name in places.columns})

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        t = table.value
        sizes, ranks = size.to_numpy(dtype=np.int64), rank.to_numpy(dtype=np.int64)
        row = np.searchsorted((t["length"] << 48) + t["first"], (sizes << 48) + ranks, side="right") - 1
        within = ranks - t["first"][row]
        return pd.DataFrame({"sequence_id": t["sequence"][row] + within // t["per"][row],
                             "offset": t["offset"][row] + within % t["per"][row] * sizes})

    ranked = numbered.join(bases, (F.col("_part") == F.col("_p")) & (F.col(length) == F.col("_l")))
    return (ranked.withColumn("_place", place(F.col(length), F.col("_base") + F.col("_slot")))
            .select(*kept, "_place.sequence_id", "_place.offset"))
