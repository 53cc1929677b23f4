"""Phrases of two or three words that occur together far more often than their parts would by chance.

A phrase is at most as frequent as its parts. So words are counted first, then pairs of frequent words, then triples
of two frequent pairs. Tables of ``2 ** FILTER_BITS`` bits tell the tasks which parts are frequent; parts
that they let through by chance cost time but change no result.

Pairs and triples are counted as in a HAT-trie: phrases of word ids lie in hash containers under a
shallow trie, and a container that grows too large bursts into a node with smaller ones. A task that
holds too many phrases spills them subtree by subtree, as sorted runs. Spark merges the runs by phrase. Between
tasks, a word goes by its 64-bit hash; the table of frequent words leads back to its letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypanel.llm.storage import stored
from citypanel.llm.word_counts import MOST_WORDS, sliced

#: Phrases that a task holds before it spills them.
MOST_PHRASES = 600_000
#: Phrases in one container before it bursts.
BURST = 16_384
#: Bits of a word's id in a packed phrase, and of the part of an id that a node of the trie branches by.
ID_BITS, NODE_BITS = 21, 6
FILTER_BITS = 26
UNKNOWN_LANGUAGE = "und"
PARTS = ("first", "second", "third")

#: A-Z become a-z; marks that end a piece, ``,;:!?`` and line ends, become points, which no word holds.
_MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 9 * b".")
BREAK = b"."


def tokens(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case, with ``BREAK`` where a piece ends."""
    return (text or "").encode("utf-8", "replace").translate(_MARKS).replace(BREAK, b" . ").split()


class PhraseTrie:
    """Counts of phrases packed into 64 bits, the first word's id lowest."""

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.held = 0
        self._root: dict = {}

    def add(self, phrases: np.ndarray) -> None:
        """Count one more occurrence of each phrase."""
        self._add(self._root, phrases, 0)

    def _add(self, node: dict, phrases: np.ndarray, shift: int) -> None:
        branches = ((phrases >> shift) & ((1 << NODE_BITS) - 1)).astype(np.uint8)
        order = np.argsort(branches, kind="stable")
        present, starts = np.unique(branches[order], return_index=True)
        for branch, part in zip(present.tolist(), np.split(phrases[order], starts[1:])):
            below = node.get(branch)
            if type(below) is dict:
                self._add(below, part, shift + NODE_BITS)
                continue
            if below is None:
                below = node[branch] = Counter()
            before = len(below)
            below.update(part.tolist())
            self.held += len(below) - before
            if len(below) > self.burst and shift + NODE_BITS < 63:
                node[branch] = self._burst(below, shift + NODE_BITS)

    @staticmethod
    def _burst(container: Counter, shift: int) -> dict:
        node: dict = defaultdict(Counter)
        for phrase, count in container.items():
            node[(phrase >> shift) & ((1 << NODE_BITS) - 1)][phrase] = count
        return dict(node)

    def spill(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every container's phrases in order, with their counts; empties the trie."""
        todo, self._root, self.held = [self._root], {}, 0
        while todo:
            below = todo.pop()
            if type(below) is dict:
                todo += below.values()
                continue
            phrases = np.fromiter(below, dtype=np.int64, count=len(below))
            counts = np.fromiter(below.values(), dtype=np.int64, count=len(below))
            order = np.argsort(phrases)
            yield phrases[order], counts[order]


class _Ids(dict):
    """Ids of the words of one language in one task, given as words appear; ``hashes`` has the hash of every id."""

    def __init__(self, language: str, hashes: list[int]):
        super().__init__({BREAK: 0})
        self.hashes, self.seed = hashes, xxhash.xxh64_intdigest(language.encode("utf-8", "replace"), seed=42)

    def __missing__(self, word: bytes) -> int:
        self[word] = at = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word, seed=self.seed))
        return at


def _word_hash() -> Column:
    """The hash of a word of a language, as in ``_Ids``."""
    return F.xxhash64("lang", "word")


def _pair_hash(one: Column, two: Column) -> Column:
    """The hash of two hashes, as in ``_pair_hashes``."""
    return F.shiftleft(one, 17).bitwiseOR(F.shiftrightunsigned(one, 47)).bitwiseXOR(two)


def _pair_hashes(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return ((one << np.uint64(17)) | (one >> np.uint64(47))) ^ two


def _filter(hashes: DataFrame) -> np.ndarray:
    """The bits of all values of the column ``hash``; of fixed size, whatever their number."""
    at = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1), at.bitwiseAND(F.lit(7)).cast("int"))
    found = (hashes.groupBy(F.shiftright(at, 3).cast("int").alias("byte")).agg(F.bit_or(bit).alias("bits"))).toArrow()
    held = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    held[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return held


def _passes(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return ((held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _words(rows: DataFrame) -> DataFrame:
    """``lang, word, n`` of every word; the empty word stands for all words of a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = defaultdict(Counter)

        def spill() -> Iterator[pd.DataFrame]:
            for lang, words in held.items():
                words.pop(BREAK, None)
                words[b""] = sum(words.values())
                yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in words], "n": list(words.values())})
            held.clear()

        for part in sliced(batches):
            for lang, text in zip(part["lang"], part["text"]):
                held[lang].update(tokens(text))
            if sum(map(len, held.values())) >= MOST_WORDS:
                yield from spill()
        yield from spill()

    return (rows.mapInPandas(count, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _phrases(rows: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """Counts ``n`` of phrases of ``size`` words, whose hashes are in the first columns of ``PARTS``.

    The filter ``frequent`` tells which words may be in a pair, or which pairs in a triple.
    """
    columns = PARTS[:size]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, hashes, languages = PhraseTrie(), [0], {}

        def spill() -> Iterator[pd.DataFrame]:
            known = np.array(hashes, dtype=np.uint64).view(np.int64)
            for phrases, counts in trie.spill():
                ids = [(phrases >> (ID_BITS * place)) & ((1 << ID_BITS) - 1) for place in range(size)]
                yield pd.DataFrame({**{c: known[i] for c, i in zip(columns, ids)}, "n": counts})

        for part in sliced(batches, 200):
            found = [np.zeros(1, dtype=np.int64)]
            for lang, text in zip(part["lang"], part["text"]):
                if lang not in languages:
                    languages[lang] = _Ids(lang, hashes)
                words = [*tokens(text), BREAK]
                found.append(np.fromiter(map(languages[lang].__getitem__, words), dtype=np.int64, count=len(words)))
            ids = np.concatenate(found)
            known = np.array(hashes, dtype=np.uint64)[ids]
            if size == 2:
                kept = _passes(frequent, known) & (ids > 0)
            else:
                kept = _passes(frequent, _pair_hashes(known[:-1], known[1:])) & (ids[:-1] > 0) & (ids[1:] > 0)
            at = np.flatnonzero(kept[:-1] & kept[1:])
            trie.add(sum(ids[at + place] << (ID_BITS * place) for place in range(size)))
            if trie.held >= MOST_PHRASES or len(hashes) >= MOST_PHRASES:
                yield from spill()
                hashes, languages = [0], {}
        yield from spill()

    return (rows.mapInPandas(count, "".join(f"{c} bigint, " for c in columns) + "n bigint")
            .groupBy(*columns).agg(F.sum("n").alias("n")))


def _score(together: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * together ** 2 / (left * right))``, exactly."""
    a, b, c = (count.cast("decimal(15,0)") for count in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, most: int = 2000,
                 absorbed_percent: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases have two or three words within one piece of a text and occur ``least`` times or more (``a``). Cut
    into a left and a right part, which occur ``l`` and ``r`` times, a phrase scores
    ``floor(1000000 * a * a / (l * r))``; its weakest cut counts, the first among equals. A pair of words is
    left out if a longer phrase of ``least`` occurrences holds it and has ``absorbed_percent`` of its occurrences.
    ``n`` counts all words of the language. Ties go to the more frequent, then to the first phrase in byte
    order. A null language is ``und``; null texts are empty. Repeated rows count each time. Other columns are not read.
    """
    rows = documents.select(F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    frequent = F.col("n") >= least
    counts = stored(_words(rows).filter(frequent | (F.col("word") == "")), "words")
    words = counts.filter(frequent & (F.col("word") != "")).withColumn("hash", _word_hash())
    pairs = stored(_phrases(rows, 2, _filter(words)).filter(frequent), "pairs")
    pair_filter = _filter(pairs.select(_pair_hash(F.col("first"), F.col("second")).alias("hash")))
    triples = stored(_phrases(rows, 3, pair_filter).filter(frequent), "triples")

    def word(place: str, count: str) -> DataFrame:
        return words.select(F.col("hash").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(count))

    longer = (triples.select("first", "second", "n")
              .unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "n"))
              .groupBy("first", "second").agg(F.max("n").alias("longer")))
    two = (pairs.withColumnRenamed("n", "a").join(longer, ["first", "second"], "left")
           .filter(F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed_percent, F.lit(True)))
           .join(words.select("lang", F.col("hash").alias("first"), F.col("word").alias("first_word"), F.col("n").alias("l")),
                 "first").join(word("second", "r"), "second")
           .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", "l", "r",
                   _score(F.col("a"), F.col("l"), F.col("r")).alias("score")))
    three = (triples.withColumnRenamed("n", "a")
             .join(pairs.toDF("second", "third", "r1"), ["second", "third"])
             .join(pairs.toDF("first", "second", "l2"), ["first", "second"])
             .join(words.select("lang", F.col("hash").alias("first"), F.col("word").alias("first_word"),
                                F.col("n").alias("l1")), "first")
             .join(word("second", "middle"), "second").join(word("third", "r2"), "third")
             .withColumns({f"s{cut}": _score(F.col("a"), F.col(f"l{cut}"), F.col(f"r{cut}")) for cut in (1, 2)}))
    l, r, score = (F.when(F.col("s1") <= F.col("s2"), F.col(f"{c}1")).otherwise(F.col(f"{c}2")) for c in "lrs")
    three = three.select("lang", F.concat_ws(" ", *(f"{p}_word" for p in PARTS)).alias("phrase"), "a",
                         l.alias("l"), r.alias("r"), score.alias("score"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = two.unionByName(three).withColumn("rank", place.cast("long")).filter(F.col("rank") <= most)
    totals = counts.filter("word = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
