"""Data-quality jobs over the raw tables: profiles, duplicates, quarantine, failures.

All of them are single-pass aggregations. Duplicate detection groups on the
whole row with a map-side partial aggregate, so even a group of copies that
holds a third of the table is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypanel.functions.dates import parse_local_timestamp
from citypanel.functions.text import strip_edge_spaces
from citypanel.operators.aggregates import in_parts
from citypanel.operators.cleaning import union_batches
from citypanel.plans.gold import CALENDAR_END, CALENDAR_START
from citypanel.sources.files import replace_table
from citypanel.plans.bronze import WEATHER_END_YEAR, WEATHER_START_YEAR, WEATHER_TODAY
from citypanel.sources.payloads import (
    HOURLY_TYPE,
    STRING_MAP,
    child_items,
    code_from,
    complete_series,
    hit_coordinates,
    indicator_records,
    layer_completeness,
    page_features,
    parent_items,
    parent_name,
    series_bounds,
    usable_place,
)
from citypanel.sources.tables import RAW_TABLES, RawTables

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
])


# Rows that a task gathers distinct values of, in every column at once.
PROFILED_ROWS = 250_000


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per column of one table, in one scan."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    for c in texts:  # whole payloads are not shuffled
        df = df.withColumn(c, F.when(F.length(f"`{c}`") > 64, F.sha2(f"`{c}`", 256)).otherwise(F.col(f"`{c}`")))
    df = in_parts(df, rows=PROFILED_ROWS)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count(F.when(col.isNull(), F.lit(1))).alias(f"_n{i}"))
        aggs.append(F.countDistinct(col).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                        F.col(f"_d{i}").alias("distinct_count")) for i, c in enumerate(df.columns)]
    long = wide.select(F.col("_rows"), F.explode(F.array(*entries)).alias("_e"))
    return long.select(F.lit(table_name).alias("table_name"), F.col("_e.column_name").alias("column_name"),
                       F.col("_rows").cast("long").alias("row_count"),
                       F.col("_e.null_count").cast("long").alias("null_count"),
                       F.col("_e.distinct_count").cast("long").alias("distinct_count"))


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return union_batches(profile_table(raw.table(name), name) for name in RAW_TABLES)


INCIDENT_COLUMNS = ("dt_registo", "area", "tipo", "Subseccao", "Latitude_Subseccao", "Longitude_Subseccao",
                    "Freguesia")


def incident_exact_dedup_df(incidents: DataFrame) -> DataFrame:
    """Distinct incident rows (NULL equal to NULL) with how many copies each had."""
    return incidents.groupBy(*INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def incident_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_exact_dedup_df(RawTables(spark, source_dir).incidents)


def quarantine_reason(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """The first reason a raw incident cannot enter the panel, else ``ok``."""
    ts = parse_local_timestamp("dt_registo")
    day = F.to_date(ts)
    parish = strip_edge_spaces("Freguesia")
    return (F.when(F.col("tipo").isNull(), F.lit("no_type"))
            .when(ts.isNull(), F.lit("bad_time"))
            .when((day < F.lit(start)) | (day >= F.lit(end)), F.lit("outside_calendar"))
            .when(F.col("Freguesia").isNull() | (parish == ""), F.lit("no_parish"))
            .otherwise(F.lit("ok")))


def classify_incidents(incidents: DataFrame) -> DataFrame:
    """Raw incidents with their quarantine reason."""
    return incidents.withColumn("reason", quarantine_reason())


def incident_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store clean incidents and quarantined ones (with reason); report rows per reason."""
    classified = classify_incidents(RawTables(spark, source_dir).incidents)
    clean = replace_table(classified.filter(F.col("reason") == "ok").drop("reason"), "incidents_clean")
    held = replace_table(classified.filter(F.col("reason") != "ok"), "incidents_quarantine")
    counts = held.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
    ok = clean.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("ok").alias("reason"), "row_count")
    return counts.unionByName(ok.filter(F.col("row_count") > 0))


def response_outcome(status: str = "status"):
    """Outcome class of a stored response by HTTP status."""
    s = F.col(status)
    return (F.when(s.isNull(), F.lit("raised"))
            .when(s == 200, F.lit("ok"))
            .when(s.between(400, 499), F.lit("client_error"))
            .when(s.between(500, 599), F.lit("server_error"))
            .otherwise(F.lit("other")))


def landing_failure_report_df(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored responses per source and outcome (feature pages count as source ``features``)."""
    rows = responses.select("source", "status").unionByName(pages.select(F.lit("features").alias("source"), "status"))
    return rows.groupBy("source", response_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("responses"))


def landing_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return landing_failure_report_df(raw.api_responses, raw.feature_pages)


def feature_layer_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service and layer: stored and kept pages, usability and features."""
    return layer_completeness(RawTables(spark, source_dir).feature_pages)


def refetch_list_df(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests without any usable response, with their attempts, for the next fetch to repeat."""
    payload = F.col("payload")
    ok = F.coalesce((F.col("status") == 200) & usable_payload(F.col("source"), payload), F.lit(False))
    fetched = responses.select("source", "request_key", "status", "fetched_at", ok.alias("ok"))
    key = F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("service", "layer", "offset")))
    page_ok = F.coalesce(F.col("status") == 200, F.lit(False)) & page_features(payload).isNotNull()
    paged = pages.select(F.lit("features").alias("source"), key.alias("request_key"), "status", "fetched_at", page_ok.alias("ok"))
    return (fetched.unionByName(paged).groupBy("source", "request_key")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("status") == 429, 1)).alias("throttled"),
                 F.max("fetched_at").alias("last_fetched_at"), F.max("ok").alias("_ok"))
            .filter(~F.col("_ok")).drop("_ok"))


def refetch_list(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return refetch_list_df(raw.api_responses, raw.feature_pages)


def usable_payload(source: Column, payload: Column) -> Column:
    """Whether a stored answer holds what its source's bronze job reads from it."""
    doc = F.from_json(payload, HOURLY_TYPE)
    window = series_bounds(WEATHER_START_YEAR, WEATHER_END_YEAR, WEATHER_TODAY)
    hours = F.exists(doc["hourly"]["time"], lambda t: parse_local_timestamp(t).between(*window))
    return (F.when(source == "municipios", F.exists(parent_items(payload), lambda item: F.coalesce(parent_name(item) != "", F.lit(False))))
            .when(source == "municipio", code_from(F.from_json(payload, STRING_MAP)) != "")
            .when(source == "freguesias", F.size(child_items(payload)) > 0)
            .when(source == "catalogo", F.get_json_object(payload, "$.success") == "true")
            .when(source == "indicador", F.size(indicator_records(payload)) > 0)
            .when(source == "geocoder", usable_place(*hit_coordinates(payload)))
            .when(source == "meteo", complete_series(doc) & hours)
            .otherwise(F.lit(True)))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables as views, for the tests.
# ---------------------------------------------------------------------------

INCIDENT_EXACT_DEDUP_SQL = """
SELECT dt_registo, area, tipo, Subseccao, Latitude_Subseccao, Longitude_Subseccao, Freguesia, COUNT(*) AS copies
FROM incidents GROUP BY ALL
"""


def _quarantine_sql() -> str:
    from citypanel.plans.silver import DUCKDB_EDGE_SPACE, INCIDENT_TIME_SQL
    return f"""
WITH r AS (
  SELECT CASE WHEN tipo IS NULL THEN 'no_type'
              WHEN {INCIDENT_TIME_SQL} IS NULL THEN 'bad_time'
              WHEN CAST({INCIDENT_TIME_SQL} AS DATE) < DATE '2023-01-01'
                OR CAST({INCIDENT_TIME_SQL} AS DATE) > DATE '2025-12-30' THEN 'outside_calendar'
              WHEN Freguesia IS NULL OR regexp_replace(Freguesia, {DUCKDB_EDGE_SPACE}, '', 'g') = '' THEN 'no_parish'
              ELSE 'ok' END AS reason
  FROM incidents)
SELECT reason, COUNT(*) AS row_count FROM r GROUP BY 1
"""


INCIDENT_QUARANTINE_SQL = _quarantine_sql()

LANDING_FAILURE_REPORT_SQL = """
WITH r AS (SELECT source, status FROM api_responses UNION ALL SELECT 'features', status FROM feature_pages)
SELECT source,
       CASE WHEN status IS NULL THEN 'raised' WHEN status = 200 THEN 'ok'
            WHEN status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome,
       COUNT(*) AS responses
FROM r GROUP BY 1, 2
"""
