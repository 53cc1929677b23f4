"""The pipeline from documents to training sequences, stage by stage. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ("river stone cloud lamp green walks seven paper window garden bridge letter market winter singing table "
         "silver morning harbour ladder copper basket village thunder orange pencil").split()
ITEM = "Which of the seven bridges over the old river was built before the great fire of the harbour"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: clean texts, toxic ones, a near copy, a repeated row, a benchmark leak and odd rows."""
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("corpus")
    clean = [" ".join(rng.choices(WORDS, k=60)) for _ in range(300)]
    toxic = [" ".join([*rng.choices(WORDS, k=30), "grumblehead", *rng.choices(WORDS, k=30)]) for _ in range(100)]
    rows = [(i, text) for i, text in enumerate(clean + toxic)]
    rows += [(1000, clean[0] + " indeed"), (1001, f"{clean[1][:150]} {ITEM.replace('great', 'grat')} {clean[2][:150]}"),
             (1002, f"write to ann.lee@mail.example or {clean[3][:200]}"), (1003, None), (1004, ""), (5, clean[5]),
             (1005, "long " + " ".join(rng.choices(WORDS, k=30_000)))]
    documents = spark.createDataFrame([(i, text, len(text or ""), None) for i, text in rows],
                                      "doc_id long, text string, n_chars long, component_id string")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return documents, str(folder)


def _ids(table) -> list[int]:
    return sorted(r.doc_id for r in table.select("doc_id").collect())


def test_toxic_documents_go_and_clean_ones_stay(spark, corpus):
    documents, folder = corpus
    kept = corpus_pipeline.drop_toxic(spark, documents, folder)
    assert kept.columns == documents.columns
    assert _ids(kept) == sorted([*range(300), 5, *range(1000, 1006)])


def test_one_near_duplicate_stays(spark, corpus):
    documents, folder = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, folder)
    assert kept.columns == documents.columns
    assert _ids(kept) == [*range(400), *range(1001, 1006)]


def test_benchmark_leaks_go(spark, corpus):
    documents, folder = corpus
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents, folder)
    assert kept.columns == documents.columns
    assert _ids(kept) == [i for i in _ids(documents) if i != 1001]


def test_personal_data_is_replaced(spark, corpus):
    documents, folder = corpus
    clean = corpus_pipeline.redact_personal_data(spark, documents, folder)
    assert clean.columns == documents.columns and clean.count() == documents.count()
    row = clean.filter("doc_id = 1002").first()
    assert row.text.startswith("write to <email> or ") and row.n_chars == len(row.text)
    assert clean.filter("doc_id = 1003").first().text is None


def test_packing_keeps_every_document(spark, corpus):
    documents, folder = corpus
    pieces = corpus_pipeline.pack_sequences(spark, documents, folder)
    assert set(_ids(pieces)) == set(_ids(documents))
    fill = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.filter("n > 2048 OR n != end").count() == 0


def test_all_stages_together_and_over_an_empty_table(spark, corpus, tmp_path):
    documents, folder = corpus
    assert set(_ids(corpus_pipeline.run(spark, folder))) == {*range(300), *range(1002, 1006)}
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
