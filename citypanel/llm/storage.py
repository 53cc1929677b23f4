"""Intermediate tables that survive lost executors, Python steps in bounded memory, and texts picked by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citypanel.session import stored


__all__ = ["map_slices", "per_text", "stored", "with_ids"]

#: Rows that a Python function gets at a time.
SLICE_ROWS = 500
#: Bits that tell which ids may be wanted, and those in one row of their table: 4 MB for any number of ids.
ID_BITS, ROW_BITS = 2**25, 2**15


def map_slices(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: str | StructType) -> DataFrame:
    """``rows.mapInPandas(function, schema)``, but on slices of ``SLICE_ROWS`` rows.

    Only one slice's texts are Python objects at a time, so a worker stays small whatever the session's batch
    size. Whole numbers with nulls among them stay exact.
    """
    kinds = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(start, SLICE_ROWS).to_pandas(integer_object_nulls=True)
                  for batch in batches for start in range(0, batch.num_rows, SLICE_ROWS))
        for found in function(slices):
            yield pa.RecordBatch.from_pandas(found, schema=kinds, preserve_index=False)
        pa.default_memory_pool().release_unused()  # idle workers would keep it beside the next stage's

    return rows.mapInArrow(work, schema)


def per_text(function: Callable[[str | None], object], kind: str, text: Column) -> Column:
    """A column with ``function`` of every text, which is a Python object only while it is worked on."""
    arrow_kind = to_arrow_schema(StructType.fromDDL(f"found {kind}")).field("found").type

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        found = pa.array((function(value.as_py()) for value in texts), type=arrow_kind)
        pa.default_memory_pool().release_unused()
        return found

    return find(text)


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, and a few others, without a shuffle of ``rows``.

    Every id sets one of ``ID_BITS`` bits. With more ids more other rows stay, but no row of ``ids`` is lost.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    row, bit = F.floor(place / ROW_BITS), place % ROW_BITS
    bits = ids.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    both = rows.filter("doc_id is not null").withColumn("_row", row).join(F.broadcast(bits), "_row")
    return both.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)
