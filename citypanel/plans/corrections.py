"""Corrections to the incident export, applied to the stored incidents and the stored panel.

Only the days that corrections concern are computed and written anew. They are stored beside the tables as
exported, whose files stay as they are, and take the place of these days when the tables are read. They are always
worked out from the original export and all corrections so far. A repeated run, also after a stop half-way,
therefore stores the same days again and applies no correction twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.functions.dates import parse_local_timestamp
from citypanel.functions.text import normalize_key
from citypanel.plans.bronze import INCIDENT_FIELDS
from citypanel.plans.gold import CALENDAR_END, CALENDAR_START, daily_panel
from citypanel.plans.silver import asset_dim, geography_dim, incident_fact, weather_fact
from citypanel.session import checkpoint_dir, stored
from citypanel.sources.files import open_table, replace_table, stored_path
from citypanel.sources.tables import RawTables
from citypanel.streaming.upsert import source_table

# Day of a stored report and of a panel row.
REPORT_DAY, PANEL_DAY = "dia_registo", "data_referencia"
COUNTS = {"total": "total_queixas_diarias", "recolha": "queixas_recolha", "pragas": "queixas_pragas"}


def corrected_reports(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """The reports with all corrections: each as often as it was, plus its additions, minus its withdrawals.

    Reports have no identifier; they are the same if all columns are equal, NULL to NULL. A report is never there
    less than 0 times, whatever the order of the corrections.
    """
    columns = [F.col(name) for name in reports.columns]
    sign = F.when(F.col("ACAO") == "acrescentar", 1).when(F.col("ACAO") == "retirar", -1).otherwise(0)
    signed = reports.select(*columns, F.lit(1).alias("_times")).unionByName(changes.select(*columns, sign.alias("_times")))
    left = signed.groupBy(*columns).agg(F.sum("_times").alias("_times")).filter("_times > 0")
    return left.withColumn("_times", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).drop("_times")


def _report_day() -> Column:
    return F.to_date(parse_local_timestamp("dt_registo"))


def _of_days(rows: DataFrame, day: Column, days: DataFrame) -> DataFrame:
    """Rows whose ``day`` is one of ``days``, NULL included."""
    return rows.join(days.select(F.col(days.columns[0]).alias("_day")), day.eqNullSafe(F.col("_day")), "left_semi")


class StoredPanel:
    """The incidents and the daily panel of one folder of raw tables, stored as exported and with corrected days."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.reports = self.raw.incidents.select(*INCIDENT_FIELDS)
        self.report_table, self.panel_table, self.report_days, self.panel_days = (
            source_table(name, source_dir) for name in ("incidents_stored", "panel_stored", "incidents_corrected", "panel_corrected"))
        checkpoint_dir(spark)

    def build(self) -> None:
        """Store incidents and panel as exported, unless that is done already."""
        if stored_path(self.spark, self.report_table) is None:
            replace_table(self.reports.withColumn(REPORT_DAY, _report_day()), self.report_table)
        if stored_path(self.spark, self.panel_table) is None:
            replace_table(self._panel(self.reports, CALENDAR_START, CALENDAR_END), self.panel_table)

    def correct(self, changes: DataFrame) -> DataFrame:
        """Store anew the days that ``changes`` concern; returns counts before and after where they differ."""
        days = changes.select(_report_day().alias(REPORT_DAY)).distinct().checkpoint()
        before = _of_days(self.reports, _report_day(), days)
        after = stored(corrected_reports(before, changes), "corrected")
        # A row without a report stands for each day, so that a day without reports is replaced too.
        replace_table(after.withColumns({REPORT_DAY: _report_day(), "is_report": F.lit(True)})
                      .unionByName(days.withColumn("is_report", F.lit(False)), allowMissingColumns=True), self.report_days)
        first, last = days.agg(F.min(REPORT_DAY), F.max(REPORT_DAY)).first()
        start = max(first or CALENDAR_END, CALENDAR_START)
        end = min((last or CALENDAR_START) + dt.timedelta(days=1), CALENDAR_END)
        replace_table(_of_days(self._panel(after, start, end), F.col(PANEL_DAY), days), self.panel_days)
        return self._differences()

    def incidents(self) -> DataFrame:
        """The stored incidents, up to date."""
        corrected = self._up_to_date(self.report_table, self.report_days, REPORT_DAY)
        return corrected.filter(F.coalesce("is_report", F.lit(True))).select(*INCIDENT_FIELDS)

    def panel(self) -> DataFrame:
        """The stored panel, up to date."""
        return self._up_to_date(self.panel_table, self.panel_days, PANEL_DAY)

    def _up_to_date(self, table: str, corrected: str, day: str) -> DataFrame:
        exported = open_table(self.spark, table)
        if stored_path(self.spark, corrected) is None:
            return exported.withColumn("is_report", F.lit(True)) if day == REPORT_DAY else exported
        anew = open_table(self.spark, corrected)
        days = anew.select(F.col(day).alias("_day")).distinct()
        kept = exported.join(days, F.col(day).eqNullSafe(F.col("_day")), "left_anti")
        return kept.unionByName(anew, allowMissingColumns=True)

    def _panel(self, reports: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        raw = self.raw
        return daily_panel(geography_dim(raw.parishes, raw.census_cells), incident_fact(reports),
                           asset_dim(raw.recycling_points, raw.collection_circuits), weather_fact(raw.weather_hourly), start, end)

    def _differences(self) -> DataFrame:
        """Days and parishes whose counts differ between the stored panel and its corrected days."""
        def counts(table: str, when: str) -> DataFrame:
            return open_table(self.spark, table).select(
                PANEL_DAY, normalize_key("freguesia").alias("freguesia_norm"),
                *(F.col(c).alias(f"{name}_{when}") for name, c in COUNTS.items())).distinct()

        names = [f"{name}_{when}" for name in COUNTS for when in ("antes", "depois")]
        both = counts(self.panel_table, "antes").join(counts(self.panel_days, "depois"), [PANEL_DAY, "freguesia_norm"])
        changed = " or ".join(f"{name}_antes != {name}_depois" for name in COUNTS)
        return both.filter(changed).select(PANEL_DAY, "freguesia_norm", *names)


def panel_incremental_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the published corrections to the stored panel; returns the parish days whose counts changed."""
    stored = StoredPanel(spark, source_dir)
    stored.build()
    return stored.correct(stored.raw.incident_changes)
