"""Bronze layer: stored API responses flattened into headed CSV tables.

Each job decodes one kind of landing row on the executors (see
``citypanel.sources.payloads``), writes the rows as a headed CSV folder under
``<storage root>/bronze/<name>`` (replacing the previous output) and returns
the folder read back with the declared schema. Failed requests are skipped,
never fatal; write failures raise. Decoded rows are checkpointed, so that the
test for emptiness and the write do not parse the payloads twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypanel.session import checkpoint_dir, storage_root
from citypanel.sources.files import csv_scan, csv_sink, replace_table
from citypanel.operators.cleaning import filter_by_tag
from citypanel.plans.silver import MAP_NODE_TAGS, parse_tags
from citypanel.sources.payloads import (
    backfill_code,
    complete_pages,
    expand_children,
    first_coordinates,
    flatten_features,
    latest_responses,
    parse_parents,
    pick_resource,
    series_window,
    unnest_indicator,
    widen_tags,
    zip_series,
)
from citypanel.sources.tables import RawTables

# Layers of the paged feature service.
POINTS_LAYER = 0
CIRCUITS_LAYER = 2

POINT_FIELDS = {
    "OBJECTID": "bigint", "COD_SIG": "string", "IDTIPO": "int", "TPRS_DESC": "string", "FRE_AB": "string",
    "TOP_MOD_1": "string", "PRSL_LOCAL": "string", "SE_ANNO_CAD_DATA": "string", "TPRS_AB": "string",
    "GlobalID": "string", "x": "double", "y": "double",
}
CIRCUIT_FIELDS = {
    "OBJECTID": "bigint", "COD_SIG": "string", "CIRCUITO_CODIGO": "string", "CIRCUITO_RESIDUO": "string",
    "CIRCUITO_REGRA": "string", "CIRCUITO_PERIODICIDADE": "string", "CIRCUITO_HORA_INICIO": "string",
    "CONTENTOR_RESIDUO": "string", "CONTENTOR_TOTAL_LITROS": "double",
}

# History window of the weather archive: from 2023 through 2025, bounded by
# yesterday when the end year is current.
WEATHER_START_YEAR = 2023
WEATHER_END_YEAR = 2025
WEATHER_TODAY = dt.date(2025, 12, 16)

# District of the parish list.
DISTRICT = "LISBOA"

CENSUS_SCHEMA = ("indicator string, region string, geocod string, dim_3 string, dim_3_t string, dim_4 string, "
                 "dim_5 string, valor bigint, ano_referencia string")
WEATHER_SCHEMA = ("datetime timestamp_ntz, temperatura_c double, chuva_mm double, vento_kmh double, "
                  "umidade_relativa int, concelho string")
# Columns of the incident export.
INCIDENT_FIELDS = {
    "dt_registo": "string", "area": "string", "tipo": "string", "Subseccao": "string", "Latitude_Subseccao": "double",
    "Longitude_Subseccao": "double", "Freguesia": "string",
}
INCIDENT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in INCIDENT_FIELDS.items())
GEOGRAPHY_SCHEMA = "codigoine string, distrito string, concelho string, freguesia string"


def _schema(fields: dict[str, str], prefix: str = "service string") -> str:
    return ", ".join([prefix] + [f"`{k}` {v}" for k, v in fields.items()])


def bronze_path(spark: SparkSession, name: str) -> str:
    """Folder of one bronze table."""
    return f"{storage_root(spark)}/bronze/{name}"


def write_bronze(df: DataFrame, name: str, schema: str, skip_empty: bool = True,
                 partition_by: tuple[str, ...] = (), multiline: bool = True) -> DataFrame:
    """Write a bronze CSV folder and return it read back (empty when nothing was written).

    Without ``multiline`` large files are read in parts; no value may then hold a line break.
    """
    spark = df.sparkSession
    path = bronze_path(spark, name)
    checkpoint_dir(spark)
    df = df.checkpoint()
    if skip_empty and df.isEmpty():
        return spark.createDataFrame([], schema)
    csv_sink(df, path, partition_by=partition_by)
    fields = T.StructType.fromDDL(schema).fields
    # Partition columns are read from the folders' names, after those in the files.
    stored = [f for f in fields if f.name not in partition_by] + [f for f in fields if f.name in partition_by]
    return csv_scan(spark, path, T.StructType(stored), multiline).select(*(F.col(f"`{f.name}`") for f in fields))


# ---------------------------------------------------------------------------
# Builders (lazy DataFrames) and jobs.
# ---------------------------------------------------------------------------

def points_from_pages(pages: DataFrame) -> DataFrame:
    """Recycling points of completely fetched services, one row per feature."""
    return flatten_features(complete_pages(pages, POINTS_LAYER), POINT_FIELDS)


def circuits_from_pages(pages: DataFrame) -> DataFrame:
    """Containers of completely fetched services, one row per feature."""
    return flatten_features(complete_pages(pages, CIRCUITS_LAYER), CIRCUIT_FIELDS)


def bronze_points_from_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = points_from_pages(RawTables(spark, source_dir).feature_pages)
    return write_bronze(rows, "ecopontos_cml", _schema(POINT_FIELDS))


def bronze_circuits_from_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = circuits_from_pages(RawTables(spark, source_dir).feature_pages)
    return write_bronze(rows, "circuitos_recolha", _schema(CIRCUIT_FIELDS))


def census_cells_from_responses(responses: DataFrame) -> DataFrame:
    """Cube cells of all successful census-indicator responses, appended by column name."""
    ok = responses.filter((F.col("source") == "indicador") & (F.col("status") == 200))
    keyed = ok.select(F.split_part("request_key", F.lit("|"), F.lit(1)).alias("indicator"),
                      F.split_part("request_key", F.lit("|"), F.lit(2)).alias("region"), "payload")
    return unnest_indicator(keyed)


def bronze_census_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census cells, written as one CSV folder per indicator."""
    rows = census_cells_from_responses(RawTables(spark, source_dir).api_responses)
    return write_bronze(rows, "censo_indicadores", CENSUS_SCHEMA, partition_by=("indicator",), multiline=False)


def weather_from_responses(responses: DataFrame, start_year: int = WEATHER_START_YEAR,
                           end_year: int = WEATHER_END_YEAR, today: dt.date = WEATHER_TODAY) -> DataFrame:
    """Hourly weather rows of all successful responses within the history window."""
    ok = responses.filter((F.col("source") == "meteo") & (F.col("status") == 200))
    keyed = ok.select(F.split_part("request_key", F.lit("|"), F.lit(1)).alias("concelho"), "payload")
    return series_window(zip_series(keyed), "datetime", start_year, end_year, today)


def bronze_weather_series(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = weather_from_responses(RawTables(spark, source_dir).api_responses)
    return write_bronze(rows, "open_meteo", WEATHER_SCHEMA, multiline=False)


def geography_from_responses(responses: DataFrame, district: str = DISTRICT) -> DataFrame:
    """The district's parish list from municipality-list, detail and parish-list responses."""
    lists = responses.filter((F.col("source") == "municipios") & (F.col("status") == 200))
    parents = backfill_code(parse_parents(lists), latest_responses(responses, "municipio"))
    rows = expand_children(parents, latest_responses(responses, "freguesias"), district)
    return rows.select("codigoine", "distrito", "concelho", "freguesia")


def bronze_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = geography_from_responses(RawTables(spark, source_dir).api_responses)
    return write_bronze(rows, "geoapi_distrito", GEOGRAPHY_SCHEMA)


def bronze_incident_resource(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per open-data package: the resource to download for incident reports."""
    catalog = RawTables(spark, source_dir).api_responses.filter(F.col("source") == "catalogo")
    return replace_table(pick_resource(catalog), "bronze_recurso_ocorrencias")


def incidents_from_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a downloaded incident export, headed CSV, into the stored bronze incident table.

    Columns are found by name, in any order, after a byte-order mark or not. Text stays as exported and
    empty text is NULL. An export that lacks a column or holds an unreadable row or number raises, and
    the stored table stays as it was.
    """
    schema = csv_scan(spark, path, infer=False).schema
    read = csv_scan(spark, path, schema)
    named = read.toDF(*(name.lstrip("\ufeff") for name in read.columns))
    return replace_table(named.select(*(F.col(name).cast(kind) for name, kind in INCIDENT_FIELDS.items())),
                         "bronze_ocorrencias")


def bronze_geocode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per place: numeric coordinates of the first hit in its latest successful geocoder response."""
    answered = RawTables(spark, source_dir).api_responses.filter(F.col("status") == 200)
    return replace_table(first_coordinates(latest_responses(answered, "geocoder")), "bronze_geocoder")


def map_nodes(elements: DataFrame) -> DataFrame:
    """Recycling nodes of the map, with the tags that the silver table needs as columns."""
    nodes = filter_by_tag(elements.select("osm_id", "type", "lat", "lon", parse_tags().alias("tag_map")),
                          "node", {"amenity": "recycling"}, tags_col="tag_map")
    return widen_tags(nodes, MAP_NODE_TAGS)


def bronze_map_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The widened recycling-node table, written as headed CSV and read back."""
    rows = map_nodes(RawTables(spark, source_dir).map_elements)
    schema = ", ".join(["osm_id bigint", "lat double", "lon double"]
                       + [f"`{c}` string" for c in rows.columns[3:]])
    return write_bronze(rows, "osm_ecopontos", schema)


def bronze_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recycling points written as headed CSV and read back with the same types."""
    points = RawTables(spark, source_dir).recycling_points
    path = bronze_path(spark, "ecopontos_roundtrip")
    csv_sink(points, path)
    return csv_scan(spark, path, points.schema)
