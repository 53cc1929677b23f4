"""Weather reports over the hourly readings.

The hourly series is bounded per municipality (one reading per hour), so the
per-municipality windows of the gap report sort at most one series each;
daily and monthly summaries are plain partial aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypanel.functions.dates import month_label
from citypanel.functions.text import normalize_key
from citypanel.operators.aggregates import daily_readings
from citypanel.plans.silver import weather_fact
from citypanel.sources.tables import RawTables

# Span the hourly series must cover, both ends included.
SERIES_FIRST_HOUR = dt.datetime(2023, 1, 1, 0, 0)
SERIES_LAST_HOUR = dt.datetime(2025, 12, 15, 23, 0)


def weather_daily_summary_df(weather: DataFrame) -> DataFrame:
    """Daily mean and maximum temperature and total rain per normalized municipality."""
    return daily_readings(weather, "data_referencia", "concelho", "temperatura_c", "chuva_mm")


def weather_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_daily_summary_df(weather_fact(RawTables(spark, source_dir).weather_hourly))


def weather_monthly_climate_df(weather_raw: DataFrame) -> DataFrame:
    """Monthly climate per normalized municipality from one reading per (municipality, hour).

    Days are summed first so that rainy days (daily rain above 0) and monthly
    totals come from the same daily rows.
    """
    readings = weather_raw.dropDuplicates(["concelho", "datetime"])
    daily = readings.groupBy(normalize_key("concelho").alias("concelho_norm"),
                             F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperatura_c").alias("t_sum"),
        F.count("temperatura_c").alias("t_n"),
        F.sum("chuva_mm").alias("rain"))
    return daily.groupBy("concelho_norm", month_label("day").alias("month")).agg(
        F.sum("n").cast("long").alias("readings"),
        (F.sum("t_sum") / F.sum("t_n")).alias("temp_mean"),
        F.sum("rain").alias("rain_total"),
        F.count(F.when(F.col("rain") > 0, F.lit(1))).alias("rainy_days"))


def weather_monthly_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_monthly_climate_df(RawTables(spark, source_dir).weather_hourly)


def weather_gap_report_df(weather_raw: DataFrame, first: dt.datetime = SERIES_FIRST_HOUR,
                          last: dt.datetime = SERIES_LAST_HOUR) -> DataFrame:
    """Per municipality: rows, distinct and missing hours, repeated rows and the longest gap."""
    expected = int((last - first).total_seconds() // 3600) + 1
    first_lit = F.lit(first).cast("timestamp_ntz")
    last_lit = F.lit(last).cast("timestamp_ntz")
    per_muni = weather_raw.groupBy("concelho").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("datetime").alias("_distinct_all"))
    hours = (weather_raw.select("concelho", "datetime")
             .filter(F.col("datetime").between(first_lit, last_lit)).distinct()
             .withColumn("_idx", F.expr(f"timestampdiff(HOUR, TIMESTAMP_NTZ'{first:%Y-%m-%d %H:%M:%S}', datetime)")))
    w = Window.partitionBy("concelho").orderBy("_idx")
    gaps = hours.withColumn("_gap", F.col("_idx") - F.coalesce(F.lag("_idx").over(w), F.lit(-1)) - 1)
    span = gaps.groupBy("concelho").agg(
        F.count(F.lit(1)).alias("distinct_hours"),
        F.max("_gap").alias("_inner_gap"),
        F.max("_idx").alias("_last_idx"))
    out = per_muni.join(span, "concelho", "left")
    distinct_hours = F.coalesce(F.col("distinct_hours"), F.lit(0)).cast("long")
    trailing = F.lit(expected - 1) - F.col("_last_idx")
    longest = F.when(F.col("_last_idx").isNull(), F.lit(expected)) \
        .otherwise(F.greatest(F.col("_inner_gap"), trailing))
    return out.select("concelho", F.col("rows").cast("long"), distinct_hours.alias("distinct_hours"),
                      (F.lit(expected) - distinct_hours).cast("long").alias("missing_hours"),
                      (F.col("rows") - F.col("_distinct_all")).cast("long").alias("duplicate_rows"),
                      longest.cast("long").alias("longest_gap_hours"))


def weather_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_gap_report_df(RawTables(spark, source_dir).weather_hourly)


MEASURES = ("temperatura_c", "chuva_mm", "vento_kmh", "umidade_relativa")
# The longest gap that is estimated, in hours.
LONGEST_GAP = 3


def weather_hours_filled_df(readings: DataFrame, start: dt.datetime = SERIES_FIRST_HOUR, end: dt.datetime = SERIES_LAST_HOUR,
                            longest: int = LONGEST_GAP) -> DataFrame:
    """Every hour of ``start`` to ``end`` per municipality as spelled, with short gaps estimated.

    Each measure is treated by itself. A gap of at most ``longest`` hours with a reading on both sides lies on the
    straight line between them; longer gaps and gaps at an end stay NULL. ``estimated`` counts the measures
    filled in. Repeated hours count once; readings off the full hour or outside the span are ignored.
    """
    first, last = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    hours = readings.select("concelho").distinct().withColumn(
        "datetime", F.explode(F.sequence(first, last, F.expr("interval 1 hour"))))
    known = readings.groupBy("concelho", "datetime").agg(*(F.max(m).cast("double").alias(m) for m in MEASURES))
    # Only readings at most this many rows away can bound a gap that is short enough.
    series = Window.partitionBy("concelho").orderBy("datetime")
    before, after = series.rowsBetween(-longest, -1), series.rowsBetween(1, longest)
    rows = hours.join(known, ["concelho", "datetime"], "left").withColumn("_at", F.row_number().over(series))
    filled = []
    for measure in MEASURES:
        reading = F.when(F.col(measure).isNotNull(), F.struct("_at", measure))
        rows = rows.withColumns({f"_a_{measure}": F.last(reading, ignorenulls=True).over(before),
                                 f"_b_{measure}": F.first(reading, ignorenulls=True).over(after)})
        a, b = F.col(f"_a_{measure}"), F.col(f"_b_{measure}")
        width = b["_at"] - a["_at"]
        line = a[measure] + (b[measure] - a[measure]) * (F.col("_at") - a["_at"]) / width
        filled.append(F.coalesce(F.col(measure), F.when(width <= longest + 1, line)).alias(f"_f_{measure}"))
    rows = rows.select("concelho", "datetime", *MEASURES, *filled)
    estimated = sum((F.col(m).isNull() & F.col(f"_f_{m}").isNotNull()).cast("int") for m in MEASURES)
    return rows.select("concelho", "datetime", *(F.col(f"_f_{m}").alias(m) for m in MEASURES), estimated.alias("estimated"))


def weather_hours_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """A complete hourly weather series per municipality: short gaps estimated, long ones left open."""
    return weather_hours_filled_df(RawTables(spark, source_dir).weather_hourly)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables as views, for the tests.
# ---------------------------------------------------------------------------

def _key(column: str) -> str:
    from citypanel.plans.silver import duckdb_key
    return duckdb_key(column)


WEATHER_DAILY_SUMMARY_SQL = f"""
SELECT CAST(datetime AS DATE) AS data_referencia, {_key('concelho')} AS concelho_norm,
       AVG(temperatura_c) AS temp_media, MAX(temperatura_c) AS temp_max, SUM(chuva_mm) AS precipitacao_total_mm
FROM weather_hourly GROUP BY 1, 2
"""

WEATHER_MONTHLY_CLIMATE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (concelho, datetime) * FROM weather_hourly),
d AS (SELECT {_key('concelho')} AS cn, CAST(datetime AS DATE) AS day, COUNT(*) AS n,
             SUM(temperatura_c) AS ts, COUNT(temperatura_c) AS tn, SUM(chuva_mm) AS rain
      FROM r GROUP BY 1, 2)
SELECT cn AS concelho_norm, strftime(day, '%Y-%m') AS month, SUM(n) AS readings, SUM(ts) / SUM(tn) AS temp_mean,
       SUM(rain) AS rain_total, COUNT(*) FILTER (WHERE rain > 0) AS rainy_days
FROM d GROUP BY 1, 2
"""

WEATHER_GAP_REPORT_SQL = """
WITH m AS (SELECT concelho, COUNT(*) AS rows, COUNT(DISTINCT datetime) AS da FROM weather_hourly GROUP BY 1),
h AS (SELECT DISTINCT concelho, datetime FROM weather_hourly
      WHERE datetime BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-12-15 23:00:00'),
i AS (SELECT concelho, date_diff('hour', TIMESTAMP '2023-01-01 00:00:00', datetime) AS idx FROM h),
g AS (SELECT concelho, idx, idx - COALESCE(LAG(idx) OVER (PARTITION BY concelho ORDER BY idx), -1) - 1 AS gap FROM i),
s AS (SELECT concelho, COUNT(*) AS dh, MAX(gap) AS ig, MAX(idx) AS li FROM g GROUP BY 1)
SELECT m.concelho, m.rows, COALESCE(s.dh, 0) AS distinct_hours, 25920 - COALESCE(s.dh, 0) AS missing_hours,
       m.rows - m.da AS duplicate_rows,
       CASE WHEN s.li IS NULL THEN 25920 ELSE greatest(s.ig, 25919 - s.li) END AS longest_gap_hours
FROM m LEFT JOIN s USING (concelho)
"""
