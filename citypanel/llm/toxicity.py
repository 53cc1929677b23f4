"""A toxicity score for texts: a linear classifier on character n-grams, learned from labelled texts.

Features are the character n-grams that a lower-cased text holds, hashed to buckets. Each is scaled by
its naive Bayes log-count ratio: how much more common it is in toxic than in other texts. A logistic
regression on the scaled features gives the weights (Wang and Manning, 2012). Only the text is an input.

The model is fitted on a sample of about ``MAX_LABELLED`` labelled rows, chosen by a hash of their id.
Texts stay on the executors: the driver gets bucket counts, and then the selected features per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypanel.llm.storage import map_slices, per_text, stored

#: About so many labelled rows are used to fit the classifier.
MAX_LABELLED = 20_000
ORDERS = (4, 5, 6)
BUCKET_BITS = 18
#: Features with the strongest evidence that the classifier keeps.
FEATURES = 2048
#: Tasks over the training sample; each returns two counts per bucket.
SAMPLE_TASKS = 8


def ngram_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of the character n-grams (in UTF-8 bytes) of one text; null is empty."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    data = data * np.uint32(0x9E3779B1) ^ (data << np.uint32(7))
    found = [np.zeros(0, dtype=np.uint32)]
    code = data
    for order in range(2, max(ORDERS) + 1):
        if len(code) < 2:
            break
        code = code[:-1] * np.uint32(0x01000193) + data[order - 1 :]
        if order in ORDERS:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    buckets = np.concatenate(found)
    # Each bucket keeps its last place only, which is much faster than sorting.
    places = np.arange(len(buckets), dtype=np.int32)
    last = np.empty(1 << BUCKET_BITS, dtype=np.int32)
    last[buckets] = places
    return buckets[last[buckets] == places]


@dataclass(frozen=True)
class Classifier:
    """Weights by bucket (zero where unused) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.weights[ngram_buckets(text)].sum() + self.intercept, -30, 30))))


def _fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                  steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on a sparse matrix with a slight L2 penalty, by accelerated gradient steps.

    The rarer class weighs more, by the square root of the ratio of the class sizes.
    """
    size, toxic = len(labels), labels.sum()
    importance = np.where(labels == 1, np.sqrt((size - toxic) / toxic), 1.0)
    importance /= importance.mean()
    norms = np.bincount(rows, values**2, minlength=size)
    rate = 4 / (4 * (norms * importance).mean() + 1)
    weights, bias = np.zeros(width), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * ahead[columns], minlength=size) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance
        gradient = (np.bincount(columns, values * error[rows], minlength=width) + ahead) / size
        new, new_bias = ahead - rate * gradient, ahead_bias - rate * error.mean()
        pull = (step - 1) / (step + 2)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def labelled_sample(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                    limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``limit`` labelled documents, all if there are fewer.

    Labels that are null, and ids that carry both labels, are left out.
    """
    known = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
             .groupBy("_id").agg(F.min("_label").alias("label"), F.max("_label").alias("_high"))
             .filter("label = _high").drop("_high"))
    share = min(1.0, limit / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("text"))
    # The sample's ids are bounded by ``limit``.
    return texts.join(F.broadcast(sample), F.col("_doc") == F.col("_id")).select("text", "label")


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", limit: int = MAX_LABELLED) -> Classifier:
    """A classifier fitted on the labelled documents.

    Without labelled rows of both classes every text gets the smoothed share of toxic labels.
    """
    sample = stored(labelled_sample(documents, labels, doc_id, text, label, limit).repartition(SAMPLE_TASKS), "labelled")
    width = 1 << BUCKET_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = np.zeros((2, width), dtype=np.int32), [0, 0]
        for batch in batches:
            for body, toxic in zip(batch["text"], batch["label"]):
                held[int(toxic > 0), ngram_buckets(body)] += 1
                rows[int(toxic > 0)] += 1
        yield pd.DataFrame({"clean": [rows[0]], "toxic": [rows[1]], "held": [held.tobytes()]})

    counts = map_slices(sample, count, "clean bigint, toxic bigint, held binary").toPandas()
    held = sum((np.frombuffer(h, dtype=np.int32).reshape(2, width).astype(float) for h in counts["held"]),
               np.zeros((2, width)))
    clean, toxic = int(counts["clean"].sum()), int(counts["toxic"].sum())
    if not clean or not toxic:
        return Classifier(np.zeros(width), float(np.log((toxic + 1) / (clean + 1))))
    shares = (held + 0.5) / (np.array([[clean], [toxic]]) + 1)
    ratios = np.log(shares[1] / shares[0])
    # Evidence: the log-likelihood ratio of a bucket against the hypothesis that both classes hold it alike.
    common = (held.sum(0) + 0.5) / (clean + toxic + 1)
    evidence = sum(h * np.log(s / common) + (n - h) * np.log((1 - s).clip(1e-9) / (1 - common).clip(1e-9))
                   for h, s, n in zip(held, shares, (clean, toxic)))
    chosen = np.sort(np.argsort(-evidence, kind="stable")[:FEATURES])
    place = np.full(width, -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen), dtype=np.int32)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [place[ngram_buckets(body)] for body in batch["text"]]
            yield pd.DataFrame({"label": (batch["label"] > 0).astype(int),
                                "features": [f[f >= 0].tobytes() for f in found]})

    data = map_slices(sample, features, "label int, features binary").toPandas()
    found = [np.frombuffer(f, dtype=np.int32) for f in data["features"]]
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.concatenate(found)
    scale = ratios[chosen]
    fitted, intercept = _fit_logistic(rows, columns, scale[columns], data["label"].to_numpy(dtype=float), len(chosen))
    weights = np.zeros(width)
    weights[chosen] = fitted * scale
    return Classifier(weights, intercept)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """Column with the toxicity of a text column, from 0 to 1; null texts score as empty ones."""

    return per_text(classifier.score, "double", F.coalesce(text, F.lit("")))
