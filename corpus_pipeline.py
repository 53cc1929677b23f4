"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the stage before kept. The first
four return the columns of ``docs``; the last returns the packed pieces. ``source_dir`` holds the
tables ``documents``, ``labels`` and ``benchmark``.

Rows with a null id are kept by the stages that compare documents; null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.llm.decontamination import benchmark_matches
from citypanel.llm.packing import packed, token_pieces
from citypanel.llm.personal_data import redacted
from citypanel.llm.queries import SEQUENCE_TOKENS, byte_vocabulary_path
from citypanel.llm.shingle_join import similar_documents
from citypanel.llm.storage import stored
from citypanel.llm.toxicity import fit_toxicity, toxicity
from citypanel.sources.tables import read_raw


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones finds toxic."""
    classifier = fit_toxicity(docs, read_raw(spark, source_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), classifier) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group similar by 0.8 or more on five-word shingles.

    Of rows that repeat an id and its text, one stays.
    """
    groups = similar_documents(docs, width=5, percent=80)
    kept = _without(docs, groups.filter("doc_id != component_id").select("doc_id"))
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    if repeated.isEmpty():  # the usual case needs no second look at the texts
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark, whole or slightly edited."""
    return _without(docs, benchmark_matches(docs, read_raw(spark, source_dir, "benchmark")).select("doc_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders and bring ``n_chars`` up to date."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packed(token_pieces(docs, byte_vocabulary_path(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    dropped = stored(ids.distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what a stage returns is written before the next reads it."""
    docs = read_raw(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
