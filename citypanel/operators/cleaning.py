"""Projection, filtering and classification steps.

All steps are narrow (no shuffle): they compile into the scan's whole-stage
code-generated pipeline, and filters on raw columns are pushed into the
Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citypanel.functions.text import contains_any


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` exactly the columns of ``schema``, in its order.

    Missing columns are added as typed NULLs; present ones are cast. Column
    names with ``:`` or ``.`` are quoted.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def require_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any required column; empty text is kept."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def is_total_cell(sex_code: str = "dim_3", sex_label: str = "dim_3_t",
                  other_dims: Sequence[str] = ("dim_4", "dim_5"), total: str = "T",
                  total_label: str = "HM") -> Column:
    """Predicate of a census cube's total cell.

    The sex dimension is total when its code is ``T`` or its label is ``HM``
    (some areas code the total as ``0``); every other dimension must be ``T``.
    """
    cond = (F.col(sex_code) == F.lit(total)) | (F.col(sex_label) == F.lit(total_label))
    for d in other_dims:
        cond = cond & (F.col(d) == F.lit(total))
    return F.coalesce(cond, F.lit(False))


def total_rows(df: DataFrame, year: str | None = None, **kwargs) -> DataFrame:
    """Keep a census cube's total cells, optionally of one reference year."""
    cond = is_total_cell(**kwargs)
    if year is not None:
        cond = cond & (F.col("ano_referencia") == F.lit(year))
    return df.filter(cond)


def tag_value(tags: Column | str, key: str) -> Column:
    """Value of one tag in a ``map<string,string>`` column, NULL when absent."""
    return F.try_element_at(_c(tags), F.lit(key))


def filter_by_tag(elements: DataFrame, kind: str | None, tags: Mapping[str, str],
                  type_col: str = "type", tags_col: str = "tags") -> DataFrame:
    """Keep elements of one kind whose tags hold exactly the given values."""
    cond = F.lit(True) if kind is None else (F.col(type_col) == F.lit(kind))
    for key, value in tags.items():
        cond = cond & (tag_value(tags_col, key) == F.lit(value))
    return elements.filter(F.coalesce(cond, F.lit(False)))


def history_end(end_year: int, today: dt.date) -> dt.date:
    """Last day of a history window: 31 December, or yesterday for the current year or later."""
    if end_year >= today.year:
        return today - dt.timedelta(days=1)
    return dt.date(end_year, 12, 31)


def keyword_flags(df: DataFrame, text: str, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one 0/1 column per flag: 1 when the text holds any of its substrings.

    Matching ignores case but not accents; NULL text gives 0.
    """
    return df.withColumns({
        name: F.when(contains_any(text, needles), F.lit(1)).otherwise(F.lit(0))
        for name, needles in flags.items()
    })


def first_match(rules: Sequence[tuple[str, Sequence[tuple[str, Sequence[str]]]]], default: str) -> Column:
    """Label of the first rule that holds.

    A rule is ``(label, [(column, substrings), ...])`` and holds when any listed
    column contains any of its substrings (case-insensitive, accent-sensitive).
    """
    expr = None
    for label, tests in rules:
        cond = None
        for column, needles in tests:
            term = contains_any(column, needles)
            cond = term if cond is None else cond | term
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Text values read as true for a yes/no tag.
TRUTHY_VALUES = ("yes", "true", "1")


def truthy_first_present(cols: Sequence[str]) -> Column:
    """True when the first non-NULL of ``cols`` is yes, true or 1 in any case; never NULL."""
    first = F.coalesce(*[F.col(f"`{c}`").cast("string") for c in cols], F.lit("no"))
    return F.lower(first).isin(*TRUTHY_VALUES)


def truthy_fallback(df: DataFrame, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one boolean per flag from the first present column of its list."""
    return df.withColumns({name: truthy_first_present(cols) for name, cols in flags.items()})


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame | None:
    """Append batches by column name; missing columns become NULL, duplicates stay."""
    out = None
    for df in dfs:
        if df is None:
            continue
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
