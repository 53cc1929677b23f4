"""Large tables are dealt out to tasks before these gather rows. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from citypanel.operators.aggregates import in_parts
from citypanel.plans import quality


def test_large_tables_are_dealt_out_evenly_and_small_ones_left_alone(spark):
    table = spark.range(0, 10_000, 1, 1)
    for dealt in (in_parts(table, rows=1000), in_parts(table, "id", rows=1000)):
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 10_000 and len(sizes) >= 9 and max(sizes) < 2500
    assert in_parts(table) is table


def test_profile_of_a_table_in_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PROFILED_ROWS", 10)
    rows = [(i % 7, None if i % 4 == 0 else "x" * (i % 5) * 30) for i in range(100)]
    table = spark.createDataFrame(rows, "number long, words string")
    got = {tuple(r) for r in quality.profile_table(table, "made").collect()}
    assert got == {("made", "number", 100, 0, 7), ("made", "words", 100, 25, 5)}
