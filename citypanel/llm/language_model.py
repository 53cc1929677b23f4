"""A hidden Markov language model: fitted by Baum-Welch, it gives the exact probability of every text.

Each place of a text has a latent state; a state chooses the next state and a symbol. Every one of the
``SYMBOLS`` most frequent words is a symbol. The other words share ``CLASSES`` symbols by their first
and last letters, and a class chooses among its words by their counts. So every word of the corpus
counts, while what the states have learned stays small enough to send to all executors.

Fitting: each pass reads all training texts, in segments of ``SEGMENT`` words. Tasks compute the
expected uses of states and symbols by forward and backward recursion, Spark sums them by symbol, and
the sums are the next parameters. Scoring runs the scaled forward recursion over whole texts.

The counts of the ``COMMON_WORDS`` most frequent words are sent to the executors; the other words of each
text are joined with the table of all counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypanel.llm.storage import stored
from citypanel.llm.word_counts import sliced, word_counts

STATES = 8
SYMBOLS = 32_768
CLASSES = 16_384
COMMON_WORDS = 262_144
PASSES = 5
SEGMENT = 256
#: Texts or segments whose recursions run side by side.
TOGETHER = 1024
#: Uses that every state is given beforehand, spread over the symbols by their frequency.
PRIOR = 2_000.0
#: Stands for the end of a text; no word holds white space.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z in lower case, then ``END``. Only ASCII white space parts words."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_class(word: bytes) -> int:
    """The class of a word without a symbol of its own, by its first two and last three bytes."""
    return zlib.crc32(word[:2] + word[-3:]) % CLASSES


def _class_column(word: str) -> Column:
    return (F.crc32(F.concat(F.substring(word, 1, 2), F.substring(word, -3, 3))) % CLASSES).cast("int")


@dataclass(frozen=True)
class States:
    """``start``, ``moves`` from state to state, and ``emits``: the probability of each symbol in each state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def first(frequency: np.ndarray, states: int = STATES) -> States:
        """States that stay as they are and use the symbols a little differently, so that they can part."""
        noise = np.random.default_rng(1).normal(size=(len(frequency), states))
        emits = frequency[:, None] * np.exp(0.5 * noise)
        moves = np.full((states, states), 0.05 / max(1, states - 1)) + (0.95 - 0.05 / max(1, states - 1)) * np.eye(states)
        return States(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each sequence of symbols, by the scaled forward recursion."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        found = np.zeros(len(texts))
        for at in range(0, len(order), TOGETHER):
            group = order[at : at + TOGETHER]
            sizes = np.array([len(texts[i]) for i in group])
            symbols, starts = np.concatenate([texts[i] for i in group]), np.cumsum(sizes) - sizes
            logs, alpha = np.zeros(len(group)), self.start
            for place, running in enumerate(_running(sizes)):
                before = alpha if place == 0 else alpha[:running] @ self.moves
                alpha = before * self.emits[symbols[starts[:running] + place]]
                scale = alpha.sum(1)
                alpha /= scale[:, None]
                logs[:running] += np.log10(scale)
            found[group] = logs
        return found

    def expected_uses(self, segments: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, moves, and uses of each symbol by each state, over segments, longest first."""
        sizes = np.array([len(s) for s in segments])
        start, forth = self.start.astype(np.float32), self.moves.astype(np.float32)
        symbols, active = np.zeros((sizes[0], len(sizes)), dtype=np.int32), _running(sizes)
        for column, segment in enumerate(segments):
            symbols[: len(segment), column] = segment
        emitted = self.emits.astype(np.float32)[symbols]
        alpha, scales = np.zeros_like(emitted), np.ones(symbols.shape, dtype=np.float32)
        for place, running in enumerate(active):
            before = start if place == 0 else alpha[place - 1, :running] @ forth
            now = before * emitted[place, :running]
            scales[place, :running] = now.sum(1)
            alpha[place, :running] = now / scales[place, :running, None]
        beta, moves = np.ones_like(alpha[0]), np.zeros(self.moves.shape)
        for place in range(len(active) - 1, 0, -1):
            running = active[place]
            ahead = emitted[place, :running] * beta[:running] / scales[place, :running, None]
            moves += alpha[place - 1, :running].T @ ahead
            alpha[place, :running] *= beta[:running]
            beta[:running] = ahead @ forth.T
        alpha[0] *= beta
        filled = np.arange(len(active))[:, None] < sizes
        used, weights = symbols[filled], alpha[filled]
        uses = np.stack([np.bincount(used, w, minlength=len(self.emits)) for w in weights.T], axis=1)
        return alpha[0].sum(0), moves * self.moves, uses


def _running(sizes: np.ndarray) -> list[int]:
    """For each place, how many of the sequences, longest first, reach it."""
    return np.searchsorted(-sizes, -np.arange(sizes[0]), side="left").tolist()


@dataclass(frozen=True)
class Vocabulary:
    """Training counts: ``words`` and ``counts`` of the common words, most frequent first, and totals of all.

    ``class_tokens`` and ``class_words`` sum up the words without a symbol of their own.
    """

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def base(self, count: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their training counts alone."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def tables(self) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, np.ndarray]:
        """Place of each common word and, by place: its symbol, its base score, and its score within its class."""
        own = np.arange(len(self.words)) < SYMBOLS
        classes = np.array([0 if has else word_class(w) for w, has in zip(self.words, own)], dtype=np.int64)
        within = np.log10((self.counts + 0.5) / (self.class_tokens[classes] + 0.5 * (self.class_words[classes] + 1)))
        return ({w: i for i, w in enumerate(self.words)}, np.where(own, np.arange(len(own)), SYMBOLS + classes),
                self.base(self.counts), np.where(own, 0.0, within))

    def frequency(self) -> np.ndarray:
        """The smoothed share of every symbol in the training texts."""
        own = np.zeros(SYMBOLS)
        own[: min(SYMBOLS, len(self.counts))] = self.counts[:SYMBOLS]
        shares = np.concatenate([own, self.class_tokens]) + 0.5
        return shares / shares.sum()


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Reads the bounded part of the word counts: common words, totals, and sums per class."""
    by_count = (counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(COMMON_WORDS)
                .toArrow().to_pandas().sort_values("n", ascending=False))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # All words that occur as often as the least count that at most COMMON_WORDS words reach.
    reached = by_count["n"][by_count["words"].cumsum() <= COMMON_WORDS]
    common = counts.filter(F.col("n") >= (int(reached.min()) if len(reached) else 2**62)).toArrow().to_pandas()
    common = common.sort_values(["n", "word"], ascending=[False, True], kind="stable")
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    classes = counts.groupBy(_class_column("word").alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
    class_tokens[classes["class"].to_numpy(dtype=int)] = classes["n"]
    class_words[classes["class"].to_numpy(dtype=int)] = classes["words"]
    own = np.array([word_class(w) for w in common["word"][:SYMBOLS]], dtype=int)
    np.subtract.at(class_tokens, own, common["n"].to_numpy(dtype=float)[:SYMBOLS])
    np.subtract.at(class_words, own, 1)
    return Vocabulary(common["word"].tolist(), common["n"].to_numpy(dtype=float), int(totals[0]), int(totals[1]),
                      class_tokens, class_words)


def _encoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row its symbols, what the common words give, and the words that are not common, with their uses."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, symbols, base, within = vocabulary.tables()
        symbols, base, within = (np.append(table, 0) for table in (symbols, base, within))
        row_id = TaskContext.get().partitionId() << 40
        for part in sliced(batches):
            texts = [tokens(text) for text in part["text"]]
            words = [word for text in texts for word in text]
            ends = np.cumsum([len(text) for text in texts])
            starts = ends - [len(text) for text in texts]
            at = np.fromiter(map(places.get, words, repeat(-1)), dtype=np.int64, count=len(words))
            new = np.flatnonzero(at < 0)
            sequence = symbols[at].astype(np.int32)
            sequence[new] = [SYMBOLS + word_class(words[i]) for i in new]
            bounds = np.searchsorted(new, [starts, ends]).T
            rare = [Counter(words[i] for i in new[low:high]) for low, high in bounds]
            yield pd.DataFrame({
                "row_id": np.arange(row_id, row_id + len(part)), "doc_id": part["doc_id"], "held_out": part["held_out"],
                "symbols": [sequence[start:end].tobytes() for start, end in zip(starts, ends)],
                "known": np.add.reduceat(at >= 0, starts, dtype=np.int64), "base": np.add.reduceat(base[at], starts),
                "within": np.add.reduceat(within[at], starts), "rare": [list(r) for r in rare],
                "uses": [list(r.values()) for r in rare]})
            row_id += len(part)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"row_id bigint, doc_id {kind}, held_out boolean, symbols binary, known bigint, "
                                    "base double, within double, rare array<binary>, uses array<bigint>")


def _sequence(symbols: bytes) -> np.ndarray:
    return np.frombuffer(symbols, dtype=np.int32)


def fitted_states(texts: DataFrame, frequency: np.ndarray, passes: int = PASSES, states: int = STATES) -> States:
    """States fitted to the column ``symbols`` of ``texts`` by ``passes`` of Baum-Welch over all rows."""
    model = States.first(frequency, states)
    names = [f"s{k}" for k in range(states)]
    size = len(frequency)

    for _ in range(passes):
        def count(batches: Iterator[pd.DataFrame], model: States = model) -> Iterator[pd.DataFrame]:
            # Rows of the sums: one per symbol, then one per state for its moves, then one for the first states.
            sums = np.zeros((size + states + 1, states))
            for part in sliced(batches, 2_000):
                sequences = [_sequence(s) for s in part["symbols"]]
                segments = sorted((s[i : i + SEGMENT] for s in sequences for i in range(0, len(s), SEGMENT)),
                                  key=len, reverse=True)
                for at in range(0, len(segments), TOGETHER):
                    start, moves, uses = model.expected_uses(segments[at : at + TOGETHER])
                    sums[:size] += uses
                    sums[size : size + states] += moves
                    sums[-1] += start
            used = np.flatnonzero(sums.any(1))
            yield pd.DataFrame(sums[used], columns=names).assign(symbol=used)

        rows = texts.select("symbols").mapInPandas(count, ", ".join(f"{n} double" for n in names) + ", symbol bigint")
        found = rows.groupBy("symbol").agg(*(F.sum(n).alias(n) for n in names)).toArrow().to_pandas()
        sums = np.zeros((size + states + 1, states))
        sums[found["symbol"].to_numpy(dtype=int)] = found[names]
        emits = sums[:size] + PRIOR * frequency[:, None]
        moves, start = sums[size : size + states] + 1.0, sums[-1] + 1.0
        model = States(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    return model


def text_likelihoods(documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                     passes: int = PASSES) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not ``held_out``.

    Per row of ``documents``: ``doc_id``, ``held_out``, ``n_tokens`` (the end of the text included),
    ``n_known`` (tokens that occur in training texts), ``train_tokens`` (all of these), ``base_score`` (by
    word counts alone) and ``score`` (by the hidden Markov model). Null texts count as empty ones, which
    have their end as only token; a null ``held_out`` is false. Repeated rows give repeated results. Other
    columns are not read.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.col(text).alias("text"))
    counts = stored(word_counts(rows.filter(~F.col("held_out")).select("text"),
                                lambda part: map(tokens, part["text"]), "binary"), "word-counts")
    vocabulary = _vocabulary(counts)
    encoded = stored(_encoded(rows, vocabulary), "encoded")
    model = fitted_states(encoded.filter(~F.col("held_out")), vocabulary.frequency(), passes)

    @F.pandas_udf("double")
    def forward(symbols: pd.Series) -> pd.Series:
        return pd.Series(model.forward([_sequence(s) for s in symbols]), dtype=float)

    spark = documents.sparkSession
    classes = spark.createDataFrame(pd.DataFrame({  # CLASSES rows
        "class": np.arange(CLASSES, dtype=np.int32),
        "all": vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1)}))
    rare = (encoded.select("row_id", F.explode(F.arrays_zip("rare", "uses")).alias("r"))
            .select("row_id", F.col("r.rare").alias("word"), F.col("r.uses").alias("uses"))
            .join(counts, "word", "left").withColumns({"n": F.coalesce("n", F.lit(0)), "class": _class_column("word")})
            .join(F.broadcast(classes), "class"))
    total = float(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    sums = rare.groupBy("row_id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("uses")).otherwise(0)).alias("more_known"),
        F.sum(F.col("uses") * F.log10((F.col("n") + 0.5) / total)).alias("more_base"),
        F.sum(F.col("uses") * F.log10((F.col("n") + 0.5) / F.col("all"))).alias("more_within"))
    scored = encoded.select("row_id", "doc_id", "held_out", (F.octet_length("symbols") / 4).cast("long").alias("n_tokens"),
                            "known", "base", "within", forward("symbols").alias("forward"))
    zero = F.lit(0)
    return scored.join(sums, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("forward") + F.col("within") + F.coalesce("more_within", zero)).alias("score"))
