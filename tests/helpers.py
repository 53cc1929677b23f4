"""Comparison helpers: DuckDB over the raw tables, and row normalization."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os

import duckdb
import pandas as pd


def cell(value, digits: int = 9):
    """A comparable rendering of one value: NULLs equal, floats rounded, dates as text."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        if value.is_integer() and abs(value) < 1e15:
            return int(value)
        return float(f"{value:.{digits}g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        if value.hour == value.minute == value.second == value.microsecond == 0:
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> collections.Counter:
    out = collections.Counter()
    for row in pdf[cols].astype(object).itertuples(index=False, name=None):
        out[tuple(cell(v) for v in row)] += 1
    return out


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def assert_same_rows(spark_df, sql: str, folder: str, con=None) -> None:
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    got = spark_df.toPandas()
    con = con or duckdb_for(folder)
    want = con.execute(sql).fetchdf()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    a, b = rows_of(got, cols), rows_of(want, cols)
    if a != b:
        only_got = list((a - b).items())[:5]
        only_want = list((b - a).items())[:5]
        raise AssertionError(f"rows differ; only spark: {only_got}; only duckdb: {only_want}")
