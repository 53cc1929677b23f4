"""Spelling variants: words one edit apart, each led to the far more frequent form it was probably meant to be.

Reduced-alphabet generation: letters are hashed to ``SYMBOLS`` symbols. Words that differ by one edit are
then equal or differ by one edit in symbols too. The one-edit neighbourhood of a reduced word is small,
so it is generated whole and joined with the reduced vocabulary; what meets is verified on the original
words. Each edit is generated from one of its two ends: a deletion from the longer word, a replacement
from the word with the lower symbol.

Reduced words are handled as polynomial hashes of their symbols, so an edit is a few operations whatever
the word's length. Words whose hashes are equal by chance are told apart by the verification.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypanel.llm.storage import stored
from citypanel.llm.word_counts import word_counts

SYMBOLS = 8
#: A form must be so many times as frequent as the word that it replaces.
DOMINANCE = 5
#: Neighbours that are made at a time.
SLICE_CODES = 500_000

_WORDS = re.compile("[A-Za-z\u00c0-\u00ff]+")

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def words(text: str | None) -> Counter:
    """The runs of Latin letters in a text, A-Z in lower case, with their uses."""
    return Counter(_WORDS.findall((text or "").encode("utf-8", "replace").lower().decode("utf-8")))


def vocabulary(documents: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: words of ``letters`` or more that occur ``least`` times or more in all documents."""
    rows = documents.select(F.col(text).alias("text"))
    return common_words(word_counts(rows, lambda part: map(words, part["text"])), letters, least)


def common_words(counts: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """The counts of words of ``letters`` or more that occur ``least`` times or more."""
    return counts.filter((F.length("word") >= letters) & (F.col("n") >= least))


def reduced(letters: np.ndarray) -> np.ndarray:
    """The symbols, from 1, of letters given as code points."""
    return (letters * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(length, _BASE, dtype=np.uint64))])


def reduced_codes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of equal length, one a row of code points: their reduced hashes, and those of their neighbours.

    Neighbours that a word has twice, such as by deleting either of two equal letters, are 0 but once.
    """
    symbols, count = reduced(words), words.shape[1]
    powers = _powers(count)
    terms = symbols * powers[:-1]
    ends = np.cumsum(terms, axis=1)
    own = ends[:, -1:]
    deleted = (ends - terms) + (own - ends) * _INVERSE
    replaced = [np.where(symbols + np.uint64(step) <= SYMBOLS, own + np.uint64(step) * powers[:-1], np.uint64(0))
                for step in range(1, SYMBOLS)]
    # Deleting either of two equal neighbouring symbols gives the same word.
    deleted[:, 1:][symbols[:, 1:] == symbols[:, :-1]] = 0
    return own[:, 0], np.concatenate([deleted, *replaced], axis=1)


def _codes(counts: DataFrame, neighbours: bool) -> DataFrame:
    """``code, word, n`` with the reduced hash of every word or, with ``neighbours``, of each of its neighbours."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                rows = max(1, SLICE_CODES // (length * SYMBOLS))
                for start in range(0, len(group), rows):
                    part = group.iloc[start : start + rows]
                    letters = np.frombuffer("".join(part["word"]).encode("utf-32-le"), dtype=np.uint32)
                    own, near = reduced_codes(letters.reshape(len(part), length).astype(np.uint64))
                    if not neighbours:
                        yield part.assign(code=own.view(np.int64))
                        continue
                    word, place = np.nonzero(near)
                    yield part.iloc[word].assign(code=near[word, place].view(np.int64))

    return counts.select("word", "n").mapInPandas(find, "word string, n bigint, code bigint")


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one letter inserted, deleted or replaced: ``word, n, near, near_n``.

    ``counts`` has distinct, non-empty words in ``word``, and ``n``. Every pair comes in both directions.
    """
    own = stored(_codes(counts, neighbours=False), "reduced")
    # A vocabulary is small on disk and large in memory, so no join here may send one through the driver.
    other = own.select("code", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge")
    apart = _codes(counts, neighbours=True).join(other, "code")
    alike = own.join(other, "code").filter("word < near")
    pairs = apart.unionByName(alike).filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    pairs = stored(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form: where its chain of forms ends.

    A form is more frequent than its word by ``DOMINANCE``, so chains are short and have no circles. Each
    round doubles the stretch that is jumped over.
    """
    jumps = stored(forms.select("word", F.col("form").alias("root")), "jumps")
    while True:
        ahead = jumps.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        jumps = stored(jumps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "jumps")
        moved = not jumps.filter("moved").isEmpty()
        jumps = jumps.drop("moved")
        if not moved:
            return jumps


def spelling_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Per word its probable form: ``word, form, root, n, n_near, form_n``.

    ``counts`` has ``word`` and its number of occurrences ``n``; rows with a null or empty word or a null
    count are left out, and rows that repeat a word are added up. The form is the most frequent word one
    edit away, the first in code-point order among equals, if it occurs ``dominance`` times as often; else
    it and ``form_n`` are null. ``root`` is where forms of forms end, the word itself if it has no form.
    """
    known = stored(counts.filter("word != '' and n is not null").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    best = near_words(known).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    known = known.join(best.hint("merge"), "word", "left")
    meant = -F.col("best.less") >= F.col("n") * dominance
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(meant, F.col("best.form")).alias("form"),
                                F.when(meant, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(known.filter("form is not null"))
    return known.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
