"""Recycling-infrastructure reports: points, containers, circuits and name keys.

Container-side aggregates are computed per point code before they meet the
points, so a code shared by many containers never multiplies rows in a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypanel.functions.text import normalize_key, strip_accents, trim_lower
from citypanel.operators.aggregates import capacity_by_area
from citypanel.plans.silver import asset_dim, geography_dim, incident_fact, parse_tags, schedule_category
from citypanel.sources.tables import RawTables

# Waste streams of containers, as output column and exact stream label.
WASTE_STREAMS = (
    ("embalagens", "Embalagens"),
    ("papel", "Papel e Cartão"),
    ("vidro", "Vidro"),
    ("indiferenciado", "Indiferenciado"),
    ("organicos", "Orgânicos"),
)

# Collection frequency phrases: "diário" (daily) is 7 collections per week,
# "N vez/vezes/semana" is N, "quinzenal" (fortnightly) is 0.5.
DAILY_WORD = "diário"
TIMES_PER_WEEK = r"^(\d+) vez(es)?/semana$"
FORTNIGHTLY_WORD = "quinzenal"


def capacity_per_resident_df(geography: DataFrame, assets: DataFrame) -> DataFrame:
    """Installed litres and point rows per parish, with litres per resident of the municipality."""
    parishes = geography.select("codigoine", "freguesia", "freguesia_norm",
                                F.col("populacao_residente_distrito").alias("populacao")).distinct()
    cap = capacity_by_area(assets, "freguesia_join_key", "capacidade_litros", "num_rows", "capacity_litros")
    out = parishes.join(cap, parishes["freguesia_norm"] == cap["freguesia_join_key"], "left")
    litres = F.coalesce(F.col("capacity_litros"), F.lit(0)).cast("long")
    per_head = F.when(F.col("populacao").isNull() | (F.col("populacao") == 0), F.lit(None).cast("double")) \
        .otherwise(litres.cast("double") / F.col("populacao"))
    return out.select("codigoine", "freguesia", F.coalesce(F.col("num_rows"), F.lit(0)).cast("long").alias("num_rows"),
                      litres.alias("capacity_litros"), F.col("populacao").cast("int"),
                      per_head.alias("litros_por_habitante"))


def capacity_per_resident(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return capacity_per_resident_df(geography_dim(raw.parishes, raw.census_cells),
                                    asset_dim(raw.recycling_points, raw.collection_circuits))


def containers_by_waste_stream_df(assets: DataFrame) -> DataFrame:
    """Container capacity per parish key pivoted into one column per waste stream."""
    rows = assets.filter(F.col("tipo_residuo_contentor").isNotNull()).select(
        "freguesia_join_key", "tipo_residuo_contentor",
        F.coalesce(F.col("capacidade_litros"), F.lit(0)).cast("long").alias("litres"))
    labels = [label for _, label in WASTE_STREAMS]
    pivoted = rows.groupBy("freguesia_join_key").pivot("tipo_residuo_contentor", labels).agg(F.sum("litres"))
    return pivoted.select("freguesia_join_key", *[
        F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(name) for name, label in WASTE_STREAMS])


def containers_by_waste_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return containers_by_waste_stream_df(asset_dim(raw.recycling_points, raw.collection_circuits))


def collections_per_week(periodicity):
    """Collections per week read from a frequency phrase; NULL when not understood."""
    text = trim_lower(periodicity)
    n = F.regexp_extract(text, TIMES_PER_WEEK, 1)
    return (F.when(text.contains(DAILY_WORD), F.lit(7.0))
            .when(text.rlike(TIMES_PER_WEEK), n.cast("double"))
            .when(text == F.lit(FORTNIGHTLY_WORD), F.lit(0.5))
            .otherwise(F.lit(None).cast("double")))


def circuit_weekly_frequency_df(circuits: DataFrame) -> DataFrame:
    """Each container's collection frequency as collections per week, with its schedule category."""
    return circuits.select("OBJECTID", "COD_SIG", schedule_category().alias("periodicidade_categoria"),
                           collections_per_week(F.col("CIRCUITO_PERIODICIDADE")).alias("collections_per_week"))


def circuit_weekly_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return circuit_weekly_frequency_df(RawTables(spark, source_dir).collection_circuits)


def point_service_level_df(points: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per recycling point: containers, installed litres and the best weekly frequency."""
    per_code = circuits.groupBy(F.col("COD_SIG").alias("_code")).agg(
        F.count(F.lit(1)).alias("containers"),
        F.sum("CONTENTOR_TOTAL_LITROS").alias("litres"),
        F.max(collections_per_week(F.col("CIRCUITO_PERIODICIDADE"))).alias("max_collections_per_week"))
    out = points.select("OBJECTID", "COD_SIG").join(per_code, F.col("COD_SIG") == F.col("_code"), "left")
    return out.select("OBJECTID", "COD_SIG",
                      F.coalesce(F.col("containers"), F.lit(0)).cast("long").alias("containers"),
                      F.coalesce(F.col("litres"), F.lit(0.0)).alias("litres"),
                      "max_collections_per_week")


def point_service_level(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return point_service_level_df(raw.recycling_points, raw.collection_circuits)


def circuit_workload_df(circuits: DataFrame) -> DataFrame:
    """Per collection circuit: containers, points served, installed and weekly collected litres.

    ``weekly_litres`` adds each container's litres times its collections per
    week; containers whose frequency text is not understood are left out of
    it and counted in ``unscheduled_containers``. ``stream_mismatches``
    counts containers whose waste stream differs from the circuit's (names
    compared as keys), a sign of a container on the wrong round. One grouped
    aggregate with map-side combining, so a circuit holding a third of all
    containers is reduced before the shuffle.
    """
    freq = collections_per_week(F.col("CIRCUITO_PERIODICIDADE"))
    litres = F.col("CONTENTOR_TOTAL_LITROS")
    circuit_stream, container_stream = normalize_key("CIRCUITO_RESIDUO"), normalize_key("CONTENTOR_RESIDUO")
    agg = circuits.groupBy(F.col("CIRCUITO_CODIGO").alias("circuit_code")).agg(
        F.count(F.lit(1)).alias("containers"),
        F.countDistinct("COD_SIG").alias("points"),
        F.sum(litres).alias("_installed"),
        F.sum(litres * freq).alias("_weekly"),
        F.count(F.when(freq.isNull(), F.lit(1))).alias("unscheduled_containers"),
        F.min("CIRCUITO_HORA_INICIO").alias("first_start"),
        F.count(F.when(circuit_stream != container_stream, F.lit(1))).alias("stream_mismatches"))
    return agg.select("circuit_code", F.col("containers").cast("long"), F.col("points").cast("long"),
                      F.coalesce(F.col("_installed"), F.lit(0.0)).alias("installed_litres"),
                      F.coalesce(F.col("_weekly"), F.lit(0.0)).alias("weekly_litres"),
                      F.col("unscheduled_containers").cast("long"), "first_start",
                      F.col("stream_mismatches").cast("long"))


def circuit_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return circuit_workload_df(RawTables(spark, source_dir).collection_circuits)


def orphan_containers_df(circuits: DataFrame, points: DataFrame) -> DataFrame:
    """Containers whose point code matches no recycling point (NULL codes included)."""
    codes = points.select(F.col("COD_SIG").alias("_code"))
    return (circuits.join(codes, circuits["COD_SIG"] == codes["_code"], "left_anti")
            .select("OBJECTID", "COD_SIG", "CIRCUITO_CODIGO", "CONTENTOR_TOTAL_LITROS"))


def orphan_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return orphan_containers_df(raw.collection_circuits, raw.recycling_points)


def points_without_containers_df(points: DataFrame, circuits: DataFrame) -> DataFrame:
    """Recycling points that no container refers to."""
    codes = circuits.select(F.col("COD_SIG").alias("_code"))
    return (points.join(codes, points["COD_SIG"] == codes["_code"], "left_anti")
            .select("OBJECTID", "COD_SIG", "TPRS_DESC", "FRE_AB"))


def points_without_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return points_without_containers_df(raw.recycling_points, raw.collection_circuits)


def points_per_parish_type_df(points: DataFrame) -> DataFrame:
    """Recycling points per normalized parish name and point type."""
    return points.groupBy(normalize_key("FRE_AB").alias("freguesia_join_key"), "TPRS_AB") \
        .agg(F.count(F.lit(1)).alias("points"))


def points_per_parish_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return points_per_parish_type_df(RawTables(spark, source_dir).recycling_points)


def parish_key_match_audit_df(geography: DataFrame, incidents: DataFrame, points: DataFrame) -> DataFrame:
    """Which normalized parish names of incidents and points find a parish in the geography."""
    keys = geography.select(F.col("freguesia_norm").alias("_geo_key")).distinct()
    rows = (incidents.select(F.lit("incidents").alias("source"), normalize_key("freguesia").alias("join_key"))
            .unionByName(points.select(F.lit("points").alias("source"), normalize_key("FRE_AB").alias("join_key"))))
    counted = rows.groupBy("source", "join_key").agg(F.count(F.lit(1)).alias("rows"))
    out = counted.join(keys, counted["join_key"] == keys["_geo_key"], "left")
    return out.select("source", "join_key", "rows", F.col("_geo_key").isNotNull().alias("matched"))


def parish_key_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return parish_key_match_audit_df(geography_dim(raw.parishes, raw.census_cells), incident_fact(raw.incidents),
                                     raw.recycling_points)


def osm_tag_key_inventory_df(elements: DataFrame) -> DataFrame:
    """Every tag key used on map elements, with element and recycling-node counts."""
    parsed = elements.select("type", parse_tags().alias("tag_map"))
    is_recycling_node = (F.col("type") == "node") & \
        F.coalesce(F.try_element_at("tag_map", F.lit("amenity")) == "recycling", F.lit(False))
    keyed = parsed.select(is_recycling_node.alias("_recycling"), F.explode(F.map_keys("tag_map")).alias("tag_key"))
    return keyed.groupBy("tag_key").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(F.col("_recycling").cast("long")).alias("recycling_nodes"))


def osm_tag_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return osm_tag_key_inventory_df(RawTables(spark, source_dir).map_elements)


# Weekdays in a schedule's text, from Monday, as written without accents and in lower case.
WEEKDAYS = ("2ª", "3ª", "4ª", "5ª", "6ª", "sabado", "domingo")
EVERY_DAY = "diariamente"


def collection_weekdays(rule: Column) -> Column:
    """Weekdays (1 Monday to 7 Sunday) that a schedule's text names, as a sorted array.

    ``A a B`` stands for every day from A to B, past Sunday if need be.
    """
    text = strip_accents(F.lower(rule))
    day = "|".join(WEEKDAYS)
    number = F.create_map(*(F.lit(x) for pair in zip(WEEKDAYS, range(1, 8)) for x in pair))

    def numbers(pattern: str, group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda name: number[name])

    span = rf"({day})(?:[\s-]*feira)?\s+a\s+(?=({day}))"
    spans = F.zip_with(numbers(span, 1), numbers(span, 2), lambda first, last: F.transform(
        F.sequence(first, F.when(last < first, last + 7).otherwise(last)), lambda d: (d - 1) % 7 + 1))
    named = F.array_sort(F.array_distinct(F.concat(numbers(f"({day})", 1), F.flatten(spans))))
    return F.when(text.contains(EVERY_DAY), F.sequence(F.lit(1), F.lit(7))).otherwise(named)


def _point_parishes(points: DataFrame) -> DataFrame:
    return points.select("COD_SIG", normalize_key("FRE_AB").alias("freguesia_join_key"))


def weekday_collection_plan_df(circuits: DataFrame, points: DataFrame) -> DataFrame:
    """Containers and litres to empty per weekday, parish and waste stream.

    Containers without a readable weekday stand under a NULL one. They are added up per point before
    the join, and count once for every point that has their code.
    """
    days = collection_weekdays(F.col("CIRCUITO_REGRA"))
    per_point = (circuits.select("COD_SIG", F.col("CIRCUITO_RESIDUO").alias("residuo"), "CONTENTOR_TOTAL_LITROS",
                                 F.explode_outer(days).alias("weekday"))
                 .groupBy("COD_SIG", "residuo", "weekday")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("CONTENTOR_TOTAL_LITROS", F.lit(0.0))).alias("_litros")))
    return (per_point.join(_point_parishes(points), "COD_SIG", "left").groupBy("weekday", "freguesia_join_key", "residuo")
            .agg(F.sum("_n").alias("contentores"), F.sum("_litros").alias("litros")))


def weekday_collection_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return weekday_collection_plan_df(raw.collection_circuits, raw.recycling_points)


TREND_START = dt.date(2023, 1, 1)
TREND_END = dt.date(2025, 12, 1)


def parish_capacity_trend_df(installations: DataFrame, points: DataFrame, first: dt.date = TREND_START,
                             last: dt.date = TREND_END) -> DataFrame:
    """Containers and litres in place at the end of each month per parish, and the change in litres.

    Every installation adds to the month it was placed in and takes away from the month of its removal;
    running totals of these changes give the months' ends.
    """
    placed, removed = F.to_date("DATA_INSTALACAO"), F.to_date("DATA_REMOCAO")
    litres = F.coalesce(F.bround("CONTENTOR_TOTAL_LITROS", 0), F.lit(0.0)).cast("long")
    real = installations.filter(placed.isNotNull() & (removed.isNull() | (removed > placed)))
    changes = real.select("COD_SIG", F.explode(F.array(
        F.struct(placed.alias("day"), F.lit(1).alias("n"), litres.alias("l")),
        F.struct(removed.alias("day"), F.lit(-1).alias("n"), (-litres).alias("l")))).alias("c"))
    before = F.lit(first) - F.expr("INTERVAL 1 MONTH")
    month = F.greatest(F.trunc("c.day", "month"), before.cast("date"))
    monthly = (changes.filter(F.col("c.day").isNotNull()).groupBy("COD_SIG", month.alias("_month"))
               .agg(F.sum("c.n").alias("n"), F.sum("c.l").alias("l")).filter(F.col("_month") <= F.lit(last)))
    parishes = _point_parishes(points)
    months = F.explode(F.sequence(before.cast("date"), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    spine = parishes.select("freguesia_join_key").distinct().select(
        "freguesia_join_key", months.alias("_month"), F.lit(0).alias("n"), F.lit(0).alias("l"))
    changed = monthly.join(parishes, "COD_SIG").select("freguesia_join_key", "_month", "n", "l").unionByName(spine)
    so_far = Window.partitionBy("freguesia_join_key").orderBy("_month")
    totals = changed.groupBy("freguesia_join_key", "_month").agg(F.sum("n").alias("n"), F.sum("l").alias("l"))
    return totals.select(
        "freguesia_join_key", "_month", F.sum("n").over(so_far).alias("contentores"),
        F.sum("l").over(so_far).alias("capacidade_litros"), F.col("l").alias("variacao_litros"),
    ).filter(F.col("_month") >= F.lit(first)).select(
        "freguesia_join_key", F.date_format("_month", "yyyy-MM").alias("month"), "contentores", "capacidade_litros",
        "variacao_litros")


def parish_capacity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return parish_capacity_trend_df(raw.container_installations, raw.recycling_points)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, for the tests: raw and stored tables are views under their names.
# ---------------------------------------------------------------------------

def _sql_parts():
    from citypanel.plans.silver import duckdb_key
    return "SELECT * FROM silver_fact_ocorrencias", duckdb_key


_INC, _key = _sql_parts()

CAPACITY_PER_RESIDENT_SQL = f"""
WITH g AS (SELECT * FROM silver_dim_geografia), pts AS (SELECT * FROM silver_dim_ecopontos_cml),
par AS (SELECT DISTINCT codigoine, freguesia, freguesia_norm, populacao_residente_distrito AS pop FROM g),
cap AS (SELECT freguesia_join_key, COUNT(*) AS n, SUM(COALESCE(capacidade_litros, 0)) AS c FROM pts GROUP BY 1)
SELECT par.codigoine, par.freguesia, COALESCE(cap.n, 0) AS num_rows, COALESCE(cap.c, 0) AS capacity_litros,
       par.pop AS populacao,
       CASE WHEN par.pop IS NULL OR par.pop = 0 THEN NULL ELSE COALESCE(cap.c, 0) * 1.0 / par.pop END
           AS litros_por_habitante
FROM par LEFT JOIN cap ON cap.freguesia_join_key = par.freguesia_norm
"""

CONTAINERS_BY_WASTE_STREAM_SQL = f"""
WITH pts AS (SELECT * FROM silver_dim_ecopontos_cml)
SELECT freguesia_join_key,
       SUM(CASE WHEN tipo_residuo_contentor = 'Embalagens' THEN COALESCE(capacidade_litros, 0) ELSE 0 END) AS embalagens,
       SUM(CASE WHEN tipo_residuo_contentor = 'Papel e Cartão' THEN COALESCE(capacidade_litros, 0) ELSE 0 END) AS papel,
       SUM(CASE WHEN tipo_residuo_contentor = 'Vidro' THEN COALESCE(capacidade_litros, 0) ELSE 0 END) AS vidro,
       SUM(CASE WHEN tipo_residuo_contentor = 'Indiferenciado' THEN COALESCE(capacidade_litros, 0) ELSE 0 END)
           AS indiferenciado,
       SUM(CASE WHEN tipo_residuo_contentor = 'Orgânicos' THEN COALESCE(capacidade_litros, 0) ELSE 0 END) AS organicos
FROM pts WHERE tipo_residuo_contentor IS NOT NULL GROUP BY 1
"""

_FREQ_SQL = """CASE
  WHEN lower(trim(CIRCUITO_PERIODICIDADE)) LIKE '%diário%' THEN 7.0
  WHEN regexp_matches(lower(trim(CIRCUITO_PERIODICIDADE)), '^(\\d+) vez(es)?/semana$')
       THEN CAST(regexp_extract(lower(trim(CIRCUITO_PERIODICIDADE)), '^(\\d+) vez(es)?/semana$', 1) AS DOUBLE)
  WHEN lower(trim(CIRCUITO_PERIODICIDADE)) = 'quinzenal' THEN 0.5
END"""

CIRCUIT_WEEKLY_FREQUENCY_SQL = f"""
SELECT OBJECTID, COD_SIG,
       CASE WHEN CIRCUITO_PERIODICIDADE ILIKE '%diário%' THEN 'Diario'
            WHEN CIRCUITO_REGRA ILIKE '%2ª%' THEN 'Dias Uteis'
            WHEN CIRCUITO_REGRA ILIKE '%domingo%' OR CIRCUITO_REGRA ILIKE '%sábado%' THEN 'Fim de Semana'
            ELSE 'Outros' END AS periodicidade_categoria,
       {_FREQ_SQL} AS collections_per_week
FROM collection_circuits
"""

POINT_SERVICE_LEVEL_SQL = f"""
WITH c AS (SELECT COD_SIG, COUNT(*) AS n, SUM(CONTENTOR_TOTAL_LITROS) AS l, MAX({_FREQ_SQL}) AS f
           FROM collection_circuits GROUP BY 1)
SELECT p.OBJECTID, p.COD_SIG, COALESCE(c.n, 0) AS containers, COALESCE(c.l, 0) AS litres,
       c.f AS max_collections_per_week
FROM recycling_points p LEFT JOIN c ON c.COD_SIG = p.COD_SIG
"""

CIRCUIT_WORKLOAD_SQL = f"""
WITH c AS (SELECT *, {_FREQ_SQL} AS f FROM collection_circuits)
SELECT CIRCUITO_CODIGO AS circuit_code, COUNT(*) AS containers, COUNT(DISTINCT COD_SIG) AS points,
       COALESCE(SUM(CONTENTOR_TOTAL_LITROS), 0) AS installed_litres,
       COALESCE(SUM(CONTENTOR_TOTAL_LITROS * f), 0) AS weekly_litres,
       COUNT(*) FILTER (WHERE f IS NULL) AS unscheduled_containers,
       MIN(CIRCUITO_HORA_INICIO) AS first_start,
       COUNT(*) FILTER (WHERE {_key('CIRCUITO_RESIDUO')} <> {_key('CONTENTOR_RESIDUO')}) AS stream_mismatches
FROM c GROUP BY 1
"""

ORPHAN_CONTAINERS_SQL = """
SELECT OBJECTID, COD_SIG, CIRCUITO_CODIGO, CONTENTOR_TOTAL_LITROS FROM collection_circuits c
WHERE NOT EXISTS (SELECT 1 FROM recycling_points p WHERE p.COD_SIG = c.COD_SIG)
"""

POINTS_WITHOUT_CONTAINERS_SQL = """
SELECT OBJECTID, COD_SIG, TPRS_DESC, FRE_AB FROM recycling_points p
WHERE NOT EXISTS (SELECT 1 FROM collection_circuits c WHERE c.COD_SIG = p.COD_SIG)
"""

POINTS_PER_PARISH_TYPE_SQL = f"""
SELECT {_key('FRE_AB')} AS freguesia_join_key, TPRS_AB, COUNT(*) AS points FROM recycling_points GROUP BY 1, 2
"""

PARISH_KEY_MATCH_AUDIT_SQL = f"""
WITH g AS (SELECT * FROM silver_dim_geografia), s AS ({_INC}),
k AS (SELECT DISTINCT freguesia_norm FROM g),
r AS (SELECT 'incidents' AS source, {_key('freguesia')} AS join_key FROM s
      UNION ALL SELECT 'points', {_key('FRE_AB')} FROM recycling_points),
c AS (SELECT source, join_key, COUNT(*) AS rows FROM r GROUP BY 1, 2)
SELECT c.source, c.join_key, c.rows, (k.freguesia_norm IS NOT NULL) AS matched
FROM c LEFT JOIN k ON k.freguesia_norm = c.join_key
"""

OSM_TAG_KEY_INVENTORY_SQL = """
WITH t AS (SELECT type, TRY_CAST(tags AS JSON) AS j FROM map_elements),
k AS (SELECT type, j, unnest(json_keys(j)) AS tag_key FROM t WHERE json_type(j) = 'OBJECT')
SELECT tag_key, COUNT(*) AS elements,
       SUM(CASE WHEN type = 'node' AND j->>'amenity' = 'recycling' THEN 1 ELSE 0 END) AS recycling_nodes
FROM k GROUP BY 1
"""
