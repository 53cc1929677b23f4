"""Complaint reports built on the silver incidents and geography.

Every report aggregates incidents to (key, day) or (key, month) before any
join or window, so a parish holding a large share of the incidents becomes one
pre-aggregated row per task before the shuffle. Dense per-parish series
(rolling totals, spikes, quantiles) are generated per key and windowed inside
one key's partition, whose size is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypanel.functions.dates import month_label, parse_local_timestamp, week_start
from citypanel.functions.text import contains_any, normalize_key
from citypanel.operators.aggregates import capacity_by_area, daily_readings, in_parts
from citypanel.operators.panel import dense_spine
from citypanel.plans.gold import CALENDAR_END, CALENDAR_START, daily_panel, panel_from_raw
from citypanel.plans.silver import asset_dim, geography_dim, incident_fact, weather_fact
from citypanel.sources.tables import RawTables

# The period the incident export covers, inclusive.
INCIDENT_PERIOD_START = dt.date(2025, 6, 1)
INCIDENT_PERIOD_END = dt.date(2025, 12, 15)

# Incident-type keywords of container complaints.
CONTAINER_KEYWORDS = ("contentor", "ecoponto")


def _silver(raw: RawTables):
    return geography_dim(raw.parishes, raw.census_cells), incident_fact(raw.incidents)


def _day_after(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=1)


def parish_keys(geography: DataFrame) -> DataFrame:
    """Distinct parish keys of the geography dimension."""
    return geography.select("freguesia_norm").distinct()


def daily_key_counts(incidents: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Incident rows per (day, parish key), optionally for days in [start, end)."""
    dated = incidents.select(F.to_date("data_ocorrencia").alias("day"), "freguesia_join_key")
    if start is not None:
        dated = dated.filter(F.col("day") >= F.lit(start))
    if end is not None:
        dated = dated.filter(F.col("day") < F.lit(end))
    return dated.groupBy("day", "freguesia_join_key").agg(F.count(F.lit(1)).alias("complaints"))


def dense_key_series(keys: DataFrame, counts: DataFrame, start: dt.date, end: dt.date,
                     key: str = "freguesia_norm") -> DataFrame:
    """Daily counts for every key and every day of [start, end), zero-filled."""
    spine = dense_spine(keys.select(key), start, end, "day")
    c = counts.withColumnRenamed("day", "_c_day")
    return (spine.join(c, (spine["day"] == c["_c_day"]) & (spine[key] == c["freguesia_join_key"]), "left")
            .select(key, "day", F.coalesce(F.col("complaints"), F.lit(0).cast("long")).alias("complaints")))


# ---------------------------------------------------------------------------
# Monthly and weekly counts.
# ---------------------------------------------------------------------------

def complaints_per_parish_month_df(incidents: DataFrame) -> DataFrame:
    """Monthly complaints and collection/pest complaints per normalized parish."""
    rows = incidents.filter(F.col("data_ocorrencia").isNotNull() & F.col("freguesia_join_key").isNotNull())
    return rows.groupBy("freguesia_join_key", month_label("data_ocorrencia").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.sum("is_pedido_recolha").cast("long").alias("recolha"),
        F.sum("is_pragas").cast("long").alias("pragas"),
    )


def complaints_per_parish_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints_per_parish_month_df(incident_fact(RawTables(spark, source_dir).incidents))


def complaints_per_1000_residents_df(geography: DataFrame, incidents: DataFrame) -> DataFrame:
    """Monthly complaints per thousand residents of each municipality code.

    A parish name shared by two municipalities counts for both.
    """
    munis = geography.groupBy("codigoine").agg(F.min("concelho").alias("concelho"),
                                               F.max("populacao_residente_distrito").alias("populacao"))
    keys = geography.select("codigoine", "freguesia_norm").distinct()
    monthly = (incidents.filter(F.col("data_ocorrencia").isNotNull())
               .groupBy("freguesia_join_key", month_label("data_ocorrencia").alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    per_code = (keys.join(monthly, keys["freguesia_norm"] == monthly["freguesia_join_key"], "inner")
                .groupBy("codigoine", "month").agg(F.sum("n").cast("long").alias("complaints")))
    out = per_code.join(munis, "codigoine", "inner")
    rate = F.when(F.col("populacao").isNull() | (F.col("populacao") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("complaints") * F.lit(1000.0) / F.col("populacao"))
    return out.select("codigoine", "concelho", "month", "complaints", F.col("populacao").cast("int"),
                      rate.alias("rate_per_1000"))


def complaints_per_1000_residents(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints_per_1000_residents_df(*_silver(RawTables(spark, source_dir)))


def complaints_by_type_month_df(incidents: DataFrame) -> DataFrame:
    """Monthly counts per incident type, with case, accent and spacing variants merged."""
    rows = incidents.filter(F.col("data_ocorrencia").isNotNull())
    return rows.groupBy(normalize_key("tipo").alias("type_key"), month_label("data_ocorrencia").alias("month")) \
        .agg(F.count(F.lit(1)).alias("complaints"))


def complaints_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints_by_type_month_df(incident_fact(RawTables(spark, source_dir).incidents))


def complaints_per_subsection_month_df(incidents_raw: DataFrame) -> DataFrame:
    """Monthly complaints per statistical subsection and the distinct incident types there."""
    rows = (incidents_raw.filter(F.col("tipo").isNotNull() & F.col("Subseccao").isNotNull())
            .select("Subseccao", parse_local_timestamp("dt_registo").alias("ts"),
                    normalize_key("tipo").alias("type_key"))
            .filter(F.col("ts").isNotNull()))
    return rows.groupBy("Subseccao", month_label("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.countDistinct("type_key").alias("type_keys"),
    )


def complaints_per_subsection_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints_per_subsection_month_df(RawTables(spark, source_dir).incidents)


def top_parishes_weekly_df(incidents: DataFrame, n: int = 10) -> DataFrame:
    """Per week (Monday start), the ``n`` parish keys with most complaints."""
    rows = incidents.filter(F.col("data_ocorrencia").isNotNull() & F.col("freguesia_join_key").isNotNull())
    weekly = rows.groupBy(week_start("data_ocorrencia").alias("week_start"), "freguesia_join_key") \
        .agg(F.count(F.lit(1)).alias("complaints"))
    w = Window.partitionBy("week_start").orderBy(F.col("complaints").desc(), F.col("freguesia_join_key").asc())
    return (weekly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("week_start", F.col("rank").cast("int"), "freguesia_join_key", "complaints"))


def top_parishes_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_parishes_weekly_df(incident_fact(RawTables(spark, source_dir).incidents))


# ---------------------------------------------------------------------------
# Dense daily series per parish.
# ---------------------------------------------------------------------------

def rolling_7day_complaints_df(geography: DataFrame, incidents: DataFrame,
                               start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Trailing seven-day complaint totals for every parish key and calendar day.

    The series starts six days before the calendar so that early calendar
    days include earlier incidents; the window then runs over a dense series.
    """
    lead_in = start - dt.timedelta(days=6)
    series = dense_key_series(parish_keys(geography), daily_key_counts(incidents, lead_in, end), lead_in, end)
    w = Window.partitionBy("freguesia_norm").orderBy("day").rowsBetween(-6, 0)
    rolled = series.withColumn("complaints_7d", F.sum("complaints").over(w))
    return (rolled.filter(F.col("day") >= F.lit(start))
            .select(F.col("day").alias("data_referencia"), "freguesia_norm",
                    F.col("complaints_7d").cast("long"), (F.col("complaints_7d") / F.lit(7.0)).alias("avg_7d")))


def rolling_7day_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_complaints_df(*_silver(RawTables(spark, source_dir)))


def complaint_spike_days_df(geography: DataFrame, incidents: DataFrame,
                            start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                            baseline_days: int = 28, min_complaints: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Parish-days far above the parish's previous four weeks.

    Flags days with at least ``min_complaints`` and more than mean + 3 standard
    deviations (population) of the previous ``baseline_days`` calendar days.
    """
    series = dense_key_series(parish_keys(geography), daily_key_counts(incidents, start, end), start, end)
    w = Window.partitionBy("freguesia_norm").orderBy("day").rowsBetween(-baseline_days, -1)
    stats = series.select(
        "freguesia_norm", "day", "complaints",
        F.avg("complaints").over(w).alias("baseline_mean"),
        F.stddev_pop("complaints").over(w).alias("baseline_stddev"),
    )
    first_scored = start + dt.timedelta(days=baseline_days)
    return (stats.filter((F.col("day") >= F.lit(first_scored)) & (F.col("complaints") >= min_complaints)
                         & (F.col("complaints") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev")))
            .select(F.col("day").alias("data_referencia"), "freguesia_norm", F.col("complaints").cast("long"),
                    "baseline_mean", "baseline_stddev"))


def complaint_spike_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaint_spike_days_df(*_silver(RawTables(spark, source_dir)))


def approx_daily_complaint_quantiles_df(geography: DataFrame, incidents: DataFrame,
                                        start: dt.date = INCIDENT_PERIOD_START,
                                        end: dt.date = INCIDENT_PERIOD_END, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily complaints per parish key.

    Zero days count. ``percentile_approx`` keeps a mergeable quantile summary
    per key, so no key's series is ever collected in one place.
    """
    end_excl = _day_after(end)
    series = dense_key_series(parish_keys(geography), daily_key_counts(incidents, start, end_excl), start, end_excl)
    q = F.percentile_approx(F.col("complaints").cast("double"), [0.5, 0.9], accuracy)
    return series.groupBy("freguesia_norm").agg(q.alias("_q")).select(
        "freguesia_norm", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


def approx_daily_complaint_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_complaint_quantiles_df(*_silver(RawTables(spark, source_dir)))


# ---------------------------------------------------------------------------
# Sketches and heavy hitters.
# ---------------------------------------------------------------------------

# log2 of the HLL sketch's register count: relative standard error 0.8%.
HLL_LG_CONFIG_K = 14


def approx_distinct_subsections_df(incidents_raw: DataFrame, lg_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct subsections per parish key, from mergeable HLL sketches.

    Small groups stay in the sketch's exact list mode; large ones are within a
    few tenths of a percent.
    """
    rows = incidents_raw.filter(F.col("tipo").isNotNull())
    return rows.groupBy(normalize_key("Freguesia").alias("freguesia_join_key")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("Subseccao"), lg_k)).cast("long").alias("approx_subsections"))


def approx_distinct_subsections(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_subsections_df(RawTables(spark, source_dir).incidents)


def approx_top_incident_types_df(incidents: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Incident types holding at least ``min_share`` of all typed incidents.

    Counts are combined map-side per type key; the total is a scalar subquery,
    so no all-rows window or driver round trip is needed.
    """
    keyed = incidents.select(normalize_key("tipo").alias("type_key"))
    total = incidents.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("type_key").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.filter(F.col("approx_count") >= F.lit(min_share) * total)


def approx_top_incident_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_incident_types_df(incident_fact(RawTables(spark, source_dir).incidents))


def incident_type_catalog_df(incidents: DataFrame) -> DataFrame:
    """Normalized incident types with their spellings, counts, dates and keyword-flag hits.

    Shows where the accent-sensitive keyword rules split one type (a spelling
    without accents is not flagged as pests), to review the rules.
    """
    return incidents.groupBy(normalize_key("tipo").alias("type_key")).agg(
        F.countDistinct("tipo").alias("spellings"),
        F.count(F.lit(1)).alias("incidents"),
        F.min(F.to_date("data_ocorrencia")).alias("first_date"),
        F.max(F.to_date("data_ocorrencia")).alias("last_date"),
        F.sum("is_pedido_recolha").cast("long").alias("recolha_rows"),
        F.sum("is_pragas").cast("long").alias("pragas_rows"))


def incident_type_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_type_catalog_df(incident_fact(RawTables(spark, source_dir).incidents))


# ---------------------------------------------------------------------------
# Reports over the panel or several facts.
# ---------------------------------------------------------------------------

def weekend_effect_df(panel: DataFrame) -> DataFrame:
    """Average daily complaints per parish row on weekends and weekdays, per municipality."""
    weekend = F.col("is_fim_de_semana") == 1
    agg = panel.groupBy("concelho").agg(
        F.avg(F.when(weekend, F.col("total_queixas_diarias"))).alias("weekend_avg"),
        F.avg(F.when(~weekend, F.col("total_queixas_diarias"))).alias("weekday_avg"),
    )
    ratio = F.when(F.col("weekday_avg").isNull() | (F.col("weekday_avg") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("weekend_avg") / F.col("weekday_avg"))
    return agg.select("concelho", "weekend_avg", "weekday_avg", ratio.alias("ratio"))


def weekend_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return weekend_effect_df(panel_from_raw(raw, INCIDENT_PERIOD_START, _day_after(INCIDENT_PERIOD_END)))


def rain_complaint_correlation_df(geography: DataFrame, incidents: DataFrame, weather: DataFrame,
                                  start: dt.date = INCIDENT_PERIOD_START,
                                  end: dt.date = INCIDENT_PERIOD_END) -> DataFrame:
    """Per municipality: Pearson correlation of daily rain and daily complaints.

    Days are those of the period with at least one weather reading for the
    municipality; complaints count incidents of its distinct parish keys.
    """
    end_excl = _day_after(end)
    munis = geography.select("concelho", normalize_key("concelho").alias("concelho_norm")).distinct()
    keys = geography.select("concelho", "freguesia_norm").distinct()
    counts = daily_key_counts(incidents, start, end_excl)
    muni_counts = (keys.join(counts, keys["freguesia_norm"] == counts["freguesia_join_key"], "inner")
                   .groupBy("concelho", "day").agg(F.sum("complaints").alias("y")))
    rain = daily_readings(weather.filter(F.col("data_referencia").between(F.lit(start), F.lit(end))),
                          "data_referencia", "concelho", "temperatura_c", "chuva_mm")
    days = (munis.join(rain, "concelho_norm", "inner")
            .select("concelho", F.col("data_referencia").alias("day"),
                    F.coalesce(F.col("precipitacao_total_mm"), F.lit(0.0)).alias("x")))
    pairs = (days.join(muni_counts, ["concelho", "day"], "left")
             .withColumn("y", F.coalesce(F.col("y"), F.lit(0)).cast("double")))
    stats = pairs.groupBy("concelho").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    # ``corr`` itself fails in ANSI mode where rain or complaints are the same every day.
    r = F.when(F.col("days") >= 3, F.try_divide("_cov", F.sqrt("_vx") * F.sqrt("_vy")))
    return (munis.select("concelho").distinct().join(stats, "concelho", "left")
            .select("concelho", F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"),
                    r.cast("double").alias("r")))


def rain_complaint_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    geo, inc = _silver(raw)
    return rain_complaint_correlation_df(geo, inc, weather_fact(raw.weather_hourly))


def capacity_vs_complaints_df(geography: DataFrame, incidents: DataFrame, assets: DataFrame,
                              start: dt.date = INCIDENT_PERIOD_START, end: dt.date = INCIDENT_PERIOD_END) -> DataFrame:
    """Installed capacity against container complaints per parish key over the period."""
    keys = parish_keys(geography)
    cap = capacity_by_area(assets, "freguesia_join_key", "capacidade_litros")
    day = F.to_date("data_ocorrencia")
    complaints = (incidents.filter(day.between(F.lit(start), F.lit(end)) & contains_any("tipo", CONTAINER_KEYWORDS))
                  .groupBy("freguesia_join_key").agg(F.count(F.lit(1)).alias("complaints")))
    out = (keys.join(cap, keys["freguesia_norm"] == cap["freguesia_join_key"], "left").drop("freguesia_join_key")
           .join(complaints, keys["freguesia_norm"] == complaints["freguesia_join_key"], "left"))
    capacity = F.coalesce(F.col("capacidade_total_litros"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("complaints"), F.lit(0)).cast("long")
    return out.select("freguesia_norm", capacity.alias("capacity_litros"), n.alias("complaints"),
                      F.when(capacity == 0, F.lit(None).cast("double"))
                      .otherwise(n * F.lit(1000.0) / capacity).alias("per_1000_litres"))


def capacity_vs_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    geo, inc = _silver(raw)
    return capacity_vs_complaints_df(geo, inc, asset_dim(raw.recycling_points, raw.collection_circuits))


def panel_rollup_municipality_month_df(panel: DataFrame) -> DataFrame:
    """Monthly complaint totals with subtotals per municipality and a grand total (ROLLUP)."""
    rolled = (panel.withColumn("month", month_label("data_referencia"))
              .rollup("concelho", "month")
              .agg(F.sum("total_queixas_diarias").cast("long").alias("complaints"),
                   F.sum("queixas_recolha").cast("long").alias("recolha"),
                   F.sum("queixas_pragas").cast("long").alias("pragas"),
                   F.grouping_id("concelho", "month").alias("_gid")))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "municipality").otherwise("total")
    return rolled.select(level.alias("level"), "concelho", "month", "complaints", "recolha", "pragas")


def panel_rollup_municipality_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_rollup_municipality_month_df(panel_from_raw(RawTables(spark, source_dir)))


def incident_weather_at_hour_df(geography: DataFrame, incidents: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Each dated incident with its municipality's weather reading at the incident's hour.

    An incident gets one row per distinct municipality whose parishes carry its
    key (NULL municipality when none). Readings are joined on the normalized
    municipality and the hour; copies of a reading are collapsed first.
    """
    munis = geography.select(F.col("freguesia_norm").alias("_key"), "concelho").distinct()
    readings = (weather_raw.groupBy(normalize_key("concelho").alias("_w_concelho"), F.col("datetime").alias("_hour"))
                .agg(F.min(F.struct("temperatura_c", "chuva_mm", "vento_kmh", "umidade_relativa")).alias("_r")))
    dated = incidents.filter(F.col("data_ocorrencia").isNotNull()).select(
        "data_ocorrencia", "tipo", "freguesia_join_key",
        F.date_trunc("hour", "data_ocorrencia").cast("timestamp_ntz").alias("_inc_hour"))
    with_muni = dated.join(munis, dated["freguesia_join_key"] == munis["_key"], "left")
    out = with_muni.join(readings, (normalize_key(with_muni["concelho"]) == readings["_w_concelho"])
                         & (with_muni["_inc_hour"] == readings["_hour"]), "left")
    return out.select("data_ocorrencia", "tipo", "freguesia_join_key", "concelho",
                      F.col("_r.temperatura_c").alias("temperatura_c"), F.col("_r.chuva_mm").alias("chuva_mm"),
                      F.col("_r.vento_kmh").alias("vento_kmh"), F.col("_r.umidade_relativa").alias("umidade_relativa"))


def incident_weather_at_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    geo, inc = _silver(raw)
    return incident_weather_at_hour_df(geo, inc, raw.weather_hourly)


def with_municipality(incidents: DataFrame, parishes: DataFrame) -> DataFrame:
    """The raw incidents with their ``parish_key`` and the code of their municipality, where name and subsection settle it.

    A parish name may occur in several municipalities; a subsection code begins with that of its
    municipality. ``outcome`` is ``matched``, ``ambiguous`` or ``none``. Both lookups have one row per
    key, so no incident is lost or doubled.
    """
    areas = parishes.select("codigoine", normalize_key("freguesia").alias("_name")).filter(
        ~F.col("codigoine").eqNullSafe("N/A") & ~parishes["freguesia"].eqNullSafe("N/A")).distinct()
    by_name = areas.groupBy("_name").agg(F.count(F.lit(1)).alias("_areas"), F.max("codigoine").alias("_only"))
    by_code = areas.select(F.col("_name").alias("_name2"), F.col("codigoine").alias("_code"))
    rows = incidents.withColumn("parish_key", normalize_key("Freguesia"))
    found = (rows.join(by_name, F.col("parish_key") == F.col("_name"), "left")
             .join(by_code, (F.col("parish_key") == F.col("_name2")) & (F.substring("Subseccao", 1, 6) == F.col("_code")), "left"))
    candidates = F.when(F.col("Subseccao").isNull(), F.coalesce("_areas", F.lit(0))).otherwise(
        F.col("_code").isNotNull().cast("long"))
    code = F.when(candidates == 1, F.when(F.col("Subseccao").isNull(), F.col("_only")).otherwise(F.col("_code")))
    return found.select(*rows.columns, code.alias("codigoine"), F.when(candidates == 0, "none").when(
        candidates == 1, "matched").otherwise("ambiguous").alias("outcome"))


def incident_municipality_df(incidents: DataFrame, parishes: DataFrame) -> DataFrame:
    """Every incident with the code of its municipality and how it was found (see ``with_municipality``)."""
    return with_municipality(incidents, parishes).select("dt_registo", "tipo", "Subseccao", "Freguesia", "codigoine", "outcome")


def incident_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return incident_municipality_df(raw.incidents, raw.parishes)


def incident_cases_df(incidents: DataFrame, pause_days: int = 7) -> DataFrame:
    """Reports of the same kind from the same subsection, grouped into cases.

    A report made more than ``pause_days`` after the one before it starts a new case. Exact copies of a report count
    once. Reports are summed per day first, so a series has a row per day at most.
    """
    days = (in_parts(incidents).distinct().filter(F.col("tipo").isNotNull() & F.col("Subseccao").isNotNull())
            .select("Subseccao", normalize_key("tipo").alias("type_key"), F.to_date(parse_local_timestamp("dt_registo")).alias("day"))
            .filter(F.col("day").isNotNull()).groupBy("Subseccao", "type_key", "day").agg(F.count("*").alias("reports")))
    series = Window.partitionBy("Subseccao", "type_key").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(series)) > pause_days, F.lit(True))
    numbered = days.withColumn("_starts", starts.cast("int")).withColumn("_case", F.sum("_starts").over(series))
    return numbered.groupBy("Subseccao", "type_key", "_case").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("reports").alias("reports")).drop("_case")


def incident_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group repeated reports of the same problem, to count problems instead of reports."""
    return incident_cases_df(RawTables(spark, source_dir).incidents)


__all__ = [
    "incident_cases",
    "incident_municipality",
    "approx_daily_complaint_quantiles", "approx_distinct_subsections", "approx_top_incident_types",
    "capacity_vs_complaints", "complaint_spike_days", "complaints_by_type_month",
    "complaints_per_1000_residents", "complaints_per_parish_month", "complaints_per_subsection_month",
    "daily_panel", "incident_weather_at_hour", "panel_rollup_municipality_month", "rain_complaint_correlation",
    "rolling_7day_complaints", "top_parishes_weekly", "weekend_effect",
]


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, for the tests: raw and stored tables are views under their names.
# ---------------------------------------------------------------------------

def _ctes() -> str:
    """The parishes and facts as stored."""
    return f"g AS (SELECT * FROM silver_dim_geografia), {_facts()}"


def _facts() -> str:
    from citypanel.plans.silver import SILVER_WEATHER_SQL
    return f"s AS (SELECT * FROM silver_fact_ocorrencias), met AS ({SILVER_WEATHER_SQL})"


def _key(column: str) -> str:
    from citypanel.plans.silver import duckdb_key
    return duckdb_key(column)


COMPLAINTS_PER_PARISH_MONTH_SQL = f"""
WITH {_facts()}
SELECT freguesia_join_key, strftime(data_ocorrencia, '%Y-%m') AS month, COUNT(*) AS complaints,
       SUM(is_pedido_recolha) AS recolha, SUM(is_pragas) AS pragas
FROM s WHERE data_ocorrencia IS NOT NULL AND freguesia_join_key IS NOT NULL
GROUP BY 1, 2
"""

COMPLAINTS_PER_1000_RESIDENTS_SQL = f"""
WITH {_ctes()},
m AS (SELECT codigoine, MIN(concelho) AS concelho, MAX(populacao_residente_distrito) AS pop FROM g GROUP BY 1),
k AS (SELECT DISTINCT codigoine, freguesia_norm FROM g),
c AS (SELECT k.codigoine, strftime(s.data_ocorrencia, '%Y-%m') AS month, COUNT(*) AS n
      FROM k JOIN s ON s.freguesia_join_key = k.freguesia_norm
      WHERE s.data_ocorrencia IS NOT NULL GROUP BY 1, 2)
SELECT c.codigoine, m.concelho, c.month, c.n AS complaints, m.pop AS populacao,
       CASE WHEN m.pop IS NULL OR m.pop = 0 THEN NULL ELSE c.n * 1000.0 / m.pop END AS rate_per_1000
FROM c JOIN m USING (codigoine)
"""

COMPLAINTS_BY_TYPE_MONTH_SQL = f"""
WITH {_facts()}
SELECT {_key('tipo')} AS type_key, strftime(data_ocorrencia, '%Y-%m') AS month, COUNT(*) AS complaints
FROM s WHERE data_ocorrencia IS NOT NULL GROUP BY 1, 2
"""


def _subsection_sql() -> str:
    from citypanel.plans.silver import INCIDENT_TIME_SQL
    return f"""
SELECT Subseccao, strftime({INCIDENT_TIME_SQL}, '%Y-%m') AS month, COUNT(*) AS complaints,
       COUNT(DISTINCT {_key('tipo')}) AS type_keys
FROM incidents
WHERE tipo IS NOT NULL AND Subseccao IS NOT NULL AND {INCIDENT_TIME_SQL} IS NOT NULL
GROUP BY 1, 2
"""


COMPLAINTS_PER_SUBSECTION_MONTH_SQL = _subsection_sql()

TOP_PARISHES_WEEKLY_SQL = f"""
WITH {_facts()},
w AS (SELECT CAST(date_trunc('week', data_ocorrencia) AS DATE) AS week_start, freguesia_join_key,
             COUNT(*) AS complaints
      FROM s WHERE data_ocorrencia IS NOT NULL AND freguesia_join_key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY complaints DESC, freguesia_join_key ASC) AS rank
      FROM w)
SELECT week_start, CAST(rank AS INTEGER) AS rank, freguesia_join_key, complaints FROM r WHERE rank <= 10
"""

_CALENDAR_DAYS = "SELECT CAST(range AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)"

ROLLING_7DAY_COMPLAINTS_SQL = f"""
WITH {_ctes()},
keys AS (SELECT DISTINCT freguesia_norm FROM g),
cal AS ({_CALENDAR_DAYS}),
daily AS (SELECT CAST(data_ocorrencia AS DATE) AS d, freguesia_join_key AS k, COUNT(*) AS n
          FROM s WHERE data_ocorrencia IS NOT NULL GROUP BY 1, 2)
SELECT cal.d AS data_referencia, keys.freguesia_norm, COALESCE(SUM(daily.n), 0) AS complaints_7d,
       COALESCE(SUM(daily.n), 0) / 7.0 AS avg_7d
FROM cal CROSS JOIN keys
LEFT JOIN daily ON daily.k = keys.freguesia_norm AND daily.d BETWEEN cal.d - 6 AND cal.d
GROUP BY 1, 2
"""

COMPLAINT_SPIKE_DAYS_SQL = f"""
WITH {_ctes()},
keys AS (SELECT DISTINCT freguesia_norm FROM g),
cal AS ({_CALENDAR_DAYS}),
daily AS (SELECT CAST(data_ocorrencia AS DATE) AS d, freguesia_join_key AS k, COUNT(*) AS n
          FROM s WHERE data_ocorrencia IS NOT NULL GROUP BY 1, 2),
series AS (SELECT cal.d, keys.freguesia_norm, COALESCE(daily.n, 0) AS c
           FROM cal CROSS JOIN keys LEFT JOIN daily ON daily.d = cal.d AND daily.k = keys.freguesia_norm),
st AS (SELECT d, freguesia_norm, c,
              AVG(c) OVER w AS baseline_mean, STDDEV_POP(c) OVER w AS baseline_stddev
       FROM series WINDOW w AS (PARTITION BY freguesia_norm ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT d AS data_referencia, freguesia_norm, c AS complaints, baseline_mean, baseline_stddev
FROM st WHERE d >= DATE '2023-01-29' AND c >= 5 AND c > baseline_mean + 3 * baseline_stddev
"""

APPROX_TOP_INCIDENT_TYPES_SQL = f"""
WITH {_facts()},
c AS (SELECT {_key('tipo')} AS type_key, COUNT(*) AS approx_count FROM s GROUP BY 1)
SELECT type_key, approx_count FROM c WHERE approx_count >= 0.01 * (SELECT COUNT(*) FROM s)
"""


def _panel_period_sql() -> str:
    return ("SELECT * FROM gold_fact_analise_diaria "
            "WHERE data_referencia BETWEEN DATE '2025-06-01' AND DATE '2025-12-15'")


WEEKEND_EFFECT_SQL = f"""
WITH p AS ({_panel_period_sql()}),
a AS (SELECT concelho,
             AVG(CASE WHEN is_fim_de_semana = 1 THEN total_queixas_diarias END) AS weekend_avg,
             AVG(CASE WHEN is_fim_de_semana <> 1 THEN total_queixas_diarias END) AS weekday_avg
      FROM p GROUP BY 1)
SELECT concelho, weekend_avg, weekday_avg,
       CASE WHEN weekday_avg IS NULL OR weekday_avg = 0 THEN NULL ELSE weekend_avg / weekday_avg END AS ratio
FROM a
"""

RAIN_COMPLAINT_CORRELATION_SQL = f"""
WITH {_ctes()},
munis AS (SELECT DISTINCT concelho, {_key('concelho')} AS cn FROM g),
keys AS (SELECT DISTINCT concelho, freguesia_norm FROM g),
rain AS (SELECT data_referencia AS d, {_key('concelho')} AS cn, SUM(chuva_mm) AS r FROM met
         WHERE data_referencia BETWEEN DATE '2025-06-01' AND DATE '2025-12-15' GROUP BY 1, 2),
cnt AS (SELECT CAST(data_ocorrencia AS DATE) AS d, freguesia_join_key AS k, COUNT(*) AS n FROM s
        WHERE CAST(data_ocorrencia AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-12-15' GROUP BY 1, 2),
mc AS (SELECT keys.concelho, cnt.d, SUM(cnt.n) AS y FROM keys JOIN cnt ON cnt.k = keys.freguesia_norm GROUP BY 1, 2),
pairs AS (SELECT munis.concelho, rain.d, COALESCE(rain.r, 0) AS x, COALESCE(mc.y, 0) AS y
          FROM munis JOIN rain ON rain.cn = munis.cn
          LEFT JOIN mc ON mc.concelho = munis.concelho AND mc.d = rain.d),
st AS (SELECT concelho, COUNT(*) AS days, CORR(x, y) AS r, VAR_POP(x) AS vx, VAR_POP(y) AS vy
       FROM pairs GROUP BY 1)
SELECT mu.concelho, COALESCE(st.days, 0) AS days,
       CASE WHEN st.days >= 3 AND st.vx > 0 AND st.vy > 0 THEN st.r END AS r
FROM (SELECT DISTINCT concelho FROM munis) mu LEFT JOIN st USING (concelho)
"""


def _capacity_sql() -> str:
    return f"""
WITH {_ctes()}, pts AS (SELECT * FROM silver_dim_ecopontos_cml),
keys AS (SELECT DISTINCT freguesia_norm FROM g),
cap AS (SELECT freguesia_join_key, SUM(COALESCE(capacidade_litros, 0)) AS c FROM pts GROUP BY 1),
cmp AS (SELECT freguesia_join_key, COUNT(*) AS n FROM s
        WHERE CAST(data_ocorrencia AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-12-15'
          AND (tipo ILIKE '%contentor%' OR tipo ILIKE '%ecoponto%') GROUP BY 1)
SELECT keys.freguesia_norm, COALESCE(cap.c, 0) AS capacity_litros, COALESCE(cmp.n, 0) AS complaints,
       CASE WHEN COALESCE(cap.c, 0) = 0 THEN NULL ELSE COALESCE(cmp.n, 0) * 1000.0 / cap.c END AS per_1000_litres
FROM keys LEFT JOIN cap ON cap.freguesia_join_key = keys.freguesia_norm
LEFT JOIN cmp ON cmp.freguesia_join_key = keys.freguesia_norm
"""


CAPACITY_VS_COMPLAINTS_SQL = _capacity_sql()


def _rollup_sql() -> str:
    return f"""
WITH p AS (SELECT * FROM gold_fact_analise_diaria)
SELECT CASE GROUPING(concelho, month) WHEN 0 THEN 'month' WHEN 1 THEN 'municipality' ELSE 'total' END AS level,
       concelho, month, SUM(total_queixas_diarias) AS complaints, SUM(queixas_recolha) AS recolha,
       SUM(queixas_pragas) AS pragas
FROM (SELECT *, strftime(data_referencia, '%Y-%m') AS month FROM p) q
GROUP BY ROLLUP (concelho, month)
"""


PANEL_ROLLUP_MUNICIPALITY_MONTH_SQL = _rollup_sql()

INCIDENT_WEATHER_AT_HOUR_SQL = f"""
WITH {_ctes()},
mu AS (SELECT DISTINCT freguesia_norm, concelho FROM g),
w AS (SELECT {_key('concelho')} AS cn, datetime AS h, MIN(temperatura_c) AS temperatura_c, MIN(chuva_mm) AS chuva_mm,
             MIN(vento_kmh) AS vento_kmh, MIN(umidade_relativa) AS umidade_relativa
      FROM weather_hourly GROUP BY 1, 2),
i AS (SELECT s.data_ocorrencia, s.tipo, s.freguesia_join_key, mu.concelho
      FROM s LEFT JOIN mu ON mu.freguesia_norm = s.freguesia_join_key WHERE s.data_ocorrencia IS NOT NULL)
SELECT i.data_ocorrencia, i.tipo, i.freguesia_join_key, i.concelho,
       w.temperatura_c, w.chuva_mm, w.vento_kmh, w.umidade_relativa
FROM i LEFT JOIN w ON w.cn = {_key('i.concelho')} AND w.h = date_trunc('hour', i.data_ocorrencia)
"""

INCIDENT_TYPE_CATALOG_SQL = f"""
WITH {_facts()}
SELECT {_key('tipo')} AS type_key, COUNT(DISTINCT tipo) AS spellings, COUNT(*) AS incidents,
       MIN(CAST(data_ocorrencia AS DATE)) AS first_date, MAX(CAST(data_ocorrencia AS DATE)) AS last_date,
       SUM(is_pedido_recolha) AS recolha_rows, SUM(is_pragas) AS pragas_rows
FROM s GROUP BY 1
"""
