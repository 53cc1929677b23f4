"""Token counts of documents in flat token files.

A flat file is a run of fixed-width token ids, document after document, each closed by a separator id;
there is no index. The files are cut into blocks of bounded size, whatever their length. Every task
searches its blocks for the separator with one vectorized comparison. A document that began in an
earlier block gets its start from a prefix scan over the blocks' last separators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypanel.llm.storage import stored

BLOCK_BYTES = 8 << 20


def _read(path: str, start: int, size: int) -> bytes:
    """A range of a file in any store that Arrow can open."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def token_documents(spark: SparkSession, path: str, separator: int, token_type: str = "<u2",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in the flat token files below ``path``: ``file, start, tokens, closed``.

    ``start`` is the document's first token in its file; ``tokens`` does not count the separator. What
    follows a file's last separator is one more document that is not ``closed``. Empty files have none.
    ``token_type`` is a NumPy type. Files whose names start with ``_`` or ``.`` are skipped.
    """
    width = np.dtype(token_type).itemsize
    step = max(width, block_bytes // width * width)
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                                 F.lit(step).cast("long"))).alias("at"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, length, at in zip(batch["path"], batch["length"], batch["at"]):
                tokens = np.frombuffer(_read(name, int(at), min(step, int(length - at))), dtype=token_type)
                ends = np.flatnonzero(tokens == separator)
                open_end = at + step >= length and (not len(ends) or ends[-1] != len(tokens) - 1)
                closed = np.ones(len(ends) + open_end, dtype=bool)
                if open_end:
                    ends, closed[-1] = np.append(ends, len(tokens)), False
                ends = ends + at // width
                before = pd.array([pd.NA, *ends[:-1]] if len(ends) else [], dtype="Int64")
                yield pd.DataFrame({"file": name, "block": at, "before": before, "end": ends, "closed": closed})

    spread = blocks.repartition("path", "at")
    ends = stored(spread.mapInPandas(scan, "file string, block bigint, before bigint, end bigint, closed boolean"), "ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("file", "block").agg(F.max("end").alias("last")).select(
        "file", "block", F.max("last").over(earlier).alias("carried"))
    start = F.coalesce("before", "carried", F.lit(-1)) + 1
    return (ends.join(carried, ["file", "block"])
            .select("file", start.alias("start"), (F.col("end") - start).alias("tokens"), "closed"))
