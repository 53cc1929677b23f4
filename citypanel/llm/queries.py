"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every job takes ``(spark, source_dir)``; ``source_dir`` holds ``documents``, ``benchmark``, ``labels``,
``conversations`` and ``embeddings`` as Parquet tables. Vocabulary files are found in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.llm.collocations import collocations
from citypanel.llm.decontamination import benchmark_matches
from citypanel.llm.language_model import text_likelihoods
from citypanel.llm.neighbours import nearest
from citypanel.llm.packing import packed, token_pieces
from citypanel.llm.passages import repeated_passages
from citypanel.llm.personal_data import personal_data
from citypanel.llm.secret_scan import secrets
from citypanel.llm.shingle_join import similar_documents
from citypanel.llm.toxicity import fit_toxicity, toxicity
from citypanel.sources.tables import read_raw

SEQUENCE_TOKENS = 2048


def byte_vocabulary_path() -> str:
    """The byte-level vocabulary of 50,000 merges."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(documents: DataFrame, spans: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: spans of each of ``kinds``, a digest of these, and all spans as text."""
    found = documents.select("doc_id", spans.alias("found"))

    def of_kind(*wanted: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*wanted))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_joined(of_kind(*kinds)), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in every document, as counts and code-point spans."""
    return _span_report(read_raw(spark, source_dir, "documents"), secrets(F.col("text")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses, card, phone and account numbers in every document, as counts and code-point spans."""
    return _span_report(read_raw(spark, source_dir, "documents"), personal_data(F.col("text")),
                        ("email", "ip", "card", "phone"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or slightly edited, with the number of edits."""
    return benchmark_matches(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    pieces = token_pieces(read_raw(spark, source_dir, "documents"), byte_vocabulary_path(), SEQUENCE_TOKENS)
    return packed(pieces, SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; the fifth of ids held out never trains the classifier."""
    documents, labels = (read_raw(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = fit_toxicity(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more on four-word shingles."""
    return similar_documents(read_raw(spark, source_dir, "documents"))


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier document."""
    return repeated_passages(read_raw(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by graph search over all."""
    return nearest(read_raw(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model; the fifth of ids held out never trains it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return text_likelihoods(read_raw(spark, source_dir, "documents"), held_out)


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(read_raw(spark, source_dir, "documents"))
