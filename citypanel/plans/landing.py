"""From stored responses to the daily panel, each stage reading only what the one before stored.

Bronze decodes the landed responses, the map elements and the incident export into CSV files. Silver
builds its six tables from these files alone, and gold opens the stored silver tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.plans import bronze, silver
from citypanel.plans.gold import store_gold
from citypanel.sources.tables import RawTables

# Census indicator that gives the population: residents by level of education.
POPULATION_INDICATOR = "0013560"

BRONZE_FILES = {
    "parishes": bronze.bronze_geography,
    "census_cells": bronze.bronze_census_indicator,
    "weather": bronze.bronze_weather_series,
    "points": bronze.bronze_points_from_pages,
    "circuits": bronze.bronze_circuits_from_pages,
    "map_nodes": bronze.bronze_map_nodes,
}


def bronze_files(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Write every bronze file and return them as read back, by what they hold."""
    with ThreadPoolExecutor(max_workers=len(BRONZE_FILES)) as pool:
        written = {name: pool.submit(job, spark, source_dir) for name, job in BRONZE_FILES.items()}
        files = {name: job.result() for name, job in written.items()}
    incidents = RawTables(spark, source_dir).incidents.select(*bronze.INCIDENT_FIELDS)
    return files | {"incidents": bronze.write_bronze(incidents, "ocorrencias", bronze.INCIDENT_SCHEMA)}


def silver_from_bronze(files: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six silver tables, by name, from bronze files."""
    census = files["census_cells"].filter(F.col("indicator") == POPULATION_INDICATOR)
    return silver.silver_tables(files["parishes"], census, files["incidents"], files["points"], files["circuits"],
                                files["weather"], silver.community_asset_dim_from_wide(files["map_nodes"]))


def panel_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze, silver and gold on landed responses; returns the stored panel."""
    errors = silver.store_tables(silver_from_bronze(bronze_files(spark, source_dir)))
    for name, error in errors.items():
        raise RuntimeError(f"silver table {name} failed") from error
    return store_gold(spark)
