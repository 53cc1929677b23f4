"""The dense day-by-entity panel and its parts.

The spine (every day x every entity) is generated, not joined: each entity
row explodes its own day sequence. To spread that work, the day range is cut
into chunks first and the (entity, chunk) rows are repartitioned, so the bulk
of the spine is produced in parallel tasks. Facts are aggregated to the
spine's grain before they are joined, which also removes key skew from the
joins. Undated attributes are joined to the entities before the explosion.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.functions.dates import weekday_name, weekend_flag

# Days per chunk when generating a spine; chunks are the unit of parallelism.
SPINE_CHUNK_DAYS = 32


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def calendar_dim(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                 date_col: str = "data_referencia") -> DataFrame:
    """One row per day in [start, end), end excluded.

    Columns: the date, full weekday name, month, year and a Saturday/Sunday flag.
    """
    start, end = _as_date(start), _as_date(end)
    days = max((end - start).days, 0)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(day.alias(date_col))
            .select(F.col(date_col), weekday_name(date_col).alias("dia_semana"),
                    F.month(date_col).alias("mes"), F.year(date_col).alias("ano"),
                    weekend_flag(date_col).alias("is_fim_de_semana")))


def _shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(int(value), 1)
    except ValueError:
        return 200


def dense_spine(entities: DataFrame, start: dt.date | str, end: dt.date | str,
                date_col: str = "data_referencia", partitions: int | None = None) -> DataFrame:
    """Every entity row on every day of [start, end); repeated entity rows stay repeated.

    The day range is split into chunks of ``SPINE_CHUNK_DAYS``; (row, chunk)
    pairs are spread over ``partitions`` tasks (default: the session's shuffle
    partitions) and each task generates its chunks' days.
    """
    start, end = _as_date(start), _as_date(end)
    days = (end - start).days
    if days <= 0:
        return entities.withColumn(date_col, F.lit(None).cast("date")).limit(0)
    n_chunks = (days + SPINE_CHUNK_DAYS - 1) // SPINE_CHUNK_DAYS
    parts = partitions or _shuffle_partitions(entities.sparkSession)
    chunk_first = F.col("_chunk") * F.lit(SPINE_CHUNK_DAYS)
    chunk_last = F.least(chunk_first + F.lit(SPINE_CHUNK_DAYS - 1), F.lit(days - 1))
    return (entities
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))))
            .repartition(parts)
            .withColumn("_offset", F.explode(F.sequence(chunk_first, chunk_last)))
            .withColumn(date_col, F.date_add(F.lit(start), F.col("_offset")))
            .drop("_chunk", "_offset"))


def attach_totals(dim: DataFrame, totals: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Dimension rows whose key has a total, with the total's columns (codes compared as text)."""
    cond = dim[left_key].cast("string") == totals[right_key].cast("string")
    return dim.join(totals, cond, "inner").drop(totals[right_key])


def attach_daily(spine: DataFrame, facts: DataFrame, spine_date: str, spine_key: str,
                 fact_date: str, fact_key: str) -> DataFrame:
    """Left join of daily facts (one row per day and key) onto the spine."""
    return spine.join(facts, (spine[spine_date] == facts[fact_date]) & (spine[spine_key] == facts[fact_key]), "left")


def attach_static(entities: DataFrame, attrs: DataFrame, entity_key: str, attr_key: str) -> DataFrame:
    """Left join of undated attributes (one row per key) onto entities, before the spine is made."""
    return entities.join(attrs, entities[entity_key] == attrs[attr_key], "left").drop(attrs[attr_key])


def attach_parent_daily(spine: DataFrame, context: DataFrame, spine_date: str, parent_key: str,
                        context_date: str, context_key: str) -> DataFrame:
    """Left join of a parent's daily context (weather per municipality) by date and parent key."""
    c = context.withColumnRenamed(context_date, "_ctx_day")
    return spine.join(c, (spine[spine_date] == c["_ctx_day"]) & (spine[parent_key] == c[context_key]),
                      "left").drop("_ctx_day")


def with_day_attributes(df: DataFrame, date_col: str = "data_referencia") -> DataFrame:
    """Add the calendar's weekday name and weekend flag to a dated row."""
    return df.withColumns({"dia_semana": weekday_name(date_col), "is_fim_de_semana": weekend_flag(date_col)})


def fill_measures(df: DataFrame, cols: Sequence[str], value: int = 0) -> DataFrame:
    """Replace NULL in the named measure columns after outer joins."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in cols})


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as FLOAT when the divisor is positive, else NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, (n.cast("float") / d.cast("float")).cast("float")).otherwise(F.lit(None).cast("float"))


def panel_order(date_col: str = "data_referencia", name_col: str = "freguesia") -> list[Column]:
    """Date descending, then name ascending in binary order with NULLs last."""
    return [F.col(date_col).desc_nulls_last(), F.col(name_col).asc_nulls_last()]


def order_panel(df: DataFrame, date_col: str = "data_referencia", name_col: str = "freguesia") -> DataFrame:
    """Sort the panel for storage (a range-partitioned global sort)."""
    return df.orderBy(*panel_order(date_col, name_col))


def preview_active(df: DataFrame, measure: str, n: int = 5, date_col: str = "data_referencia",
                   name_col: str = "freguesia") -> DataFrame:
    """First ``n`` rows in panel order with a positive measure (planned as a top-k)."""
    return df.filter(F.col(measure) > 0).orderBy(*panel_order(date_col, name_col)).limit(n)
