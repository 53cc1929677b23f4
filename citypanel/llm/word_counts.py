"""Exact word counts over all documents, gathered in each task before they are shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words that a task holds before it hands their counts on.
MOST_WORDS = 200_000
#: Rows that are worked on at a time.
SLICE_ROWS = 500


def sliced(batches: Iterator[pd.DataFrame], rows: int = SLICE_ROWS) -> Iterator[pd.DataFrame]:
    """The batches cut into slices of ``rows``, so that what is made of them stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows].reset_index(drop=True)


def word_counts(rows: DataFrame, words: Callable[[pd.DataFrame], Iterable], kind: str = "string") -> DataFrame:
    """``word, n``: all words of ``rows``, counted.

    ``words`` gives, for a slice of ``rows``, the words of each row as a list or as a counter. They are of
    type ``kind``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for part in sliced(batches):
            for found in words(part):
                held.update(found)
                if len(held) >= MOST_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return rows.mapInPandas(count, f"word {kind}, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
