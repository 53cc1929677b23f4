"""The daily full refresh: bronze files, then silver tables, then the gold calendar and panel.

Stages run in dependency order and each one only starts when the previous one
succeeded; a failure raises and stops the stages after it. Every table is
written as a new version and swapped in only after its write committed
(``replace_table``), and every stage is a deterministic function of the raw
tables, so a rerun after a stop at any point rebuilds identical tables and the
same report. The last step exports the panel as Parquet for reporting tools.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from citypanel.operators.aggregates import row_count_audit
from citypanel.plans import bronze
from citypanel.plans.gold import store_gold
from citypanel.plans.silver import SILVER_TABLES, store_silver

GOLD_TABLES = ("gold_dim_calendario", "gold_fact_analise_diaria")

# Bronze jobs of the refresh, in the order they run.
BRONZE_JOBS = (
    bronze.bronze_points_from_pages,
    bronze.bronze_circuits_from_pages,
    bronze.bronze_census_indicator,
    bronze.bronze_weather_series,
    bronze.bronze_geography,
    bronze.bronze_map_nodes,
    bronze.bronze_geocode,
    bronze.bronze_incident_resource,
)


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages did not run."""


def run_bronze(spark: SparkSession, source_dir: str) -> None:
    """Run the bronze jobs concurrently (they are independent); any failure fails the stage."""
    with ThreadPoolExecutor(max_workers=len(BRONZE_JOBS)) as pool:
        for future in [pool.submit(job, spark, source_dir) for job in BRONZE_JOBS]:
            future.result()


def run_silver(spark: SparkSession, source_dir: str) -> None:
    """Store the six silver tables (written concurrently); any failure fails the stage."""
    errors = store_silver(spark, source_dir)
    if errors:
        name, error = next(iter(errors.items()))
        raise RuntimeError(f"silver table {name} failed") from error


def run_gold(spark: SparkSession, source_dir: str) -> None:
    """Calendar and panel from the silver tables this run stored, then the Parquet export."""
    store_gold(spark)


STAGES = (("bronze", run_bronze), ("silver", run_silver), ("gold", run_gold))


def daily_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze, silver and gold; report the row count of every silver and gold table."""
    for stage, run in STAGES:
        try:
            run(spark, source_dir)
        except Exception as exc:
            raise StageFailed(f"stage {stage} failed; later stages did not run") from exc
    return row_count_audit(spark, SILVER_TABLES + GOLD_TABLES)
