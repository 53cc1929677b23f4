"""Census and geography reports.

The census arrives as a long cube: each cell is one (area, year, sex,
education, age) combination, and code ``T`` marks a precomputed total. The
reports filter to the cells they need before summing, so detail cells are
never added to totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.operators.aggregates import distinct_lookup, distinct_values
from citypanel.operators.cleaning import is_total_cell
from citypanel.sources.tables import RawTables, with_table_order

# Census years compared by the change report.
EARLIER_CENSUS = "2011"
LATER_CENSUS = "2021"


def _sex_total():
    return F.coalesce((F.col("dim_3") == "T") | (F.col("dim_3_t") == "HM"), F.lit(False))


def census_population_by_education_df(cells: DataFrame, year: str = LATER_CENSUS) -> DataFrame:
    """Population per area and education level from cells that total sex and age."""
    rows = cells.filter((F.col("ano_referencia") == year) & _sex_total() & (F.col("dim_5") == "T"))
    return rows.groupBy("geocod", "dim_4").agg(F.sum("valor").cast("long").alias("persons"))


def census_population_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_population_by_education_df(RawTables(spark, source_dir).census_cells)


def census_year_change_df(cells: DataFrame, earlier: str = EARLIER_CENSUS, later: str = LATER_CENSUS) -> DataFrame:
    """Population change between two censuses per area code, from total cells."""
    totals = cells.filter(is_total_cell())
    agg = totals.groupBy("geocod").agg(
        F.sum(F.when(F.col("ano_referencia") == earlier, F.col("valor"))).cast("long").alias("pop_2011"),
        F.sum(F.when(F.col("ano_referencia") == later, F.col("valor"))).cast("long").alias("pop_2021"))
    change = F.when(F.col("pop_2011").isNull() | F.col("pop_2021").isNull() | (F.col("pop_2011") == 0),
                    F.lit(None).cast("double")) \
        .otherwise((F.col("pop_2021") - F.col("pop_2011")) * F.lit(100.0) / F.col("pop_2011"))
    return agg.select("geocod", "pop_2011", "pop_2021", change.alias("change_pct"))


def census_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_year_change_df(RawTables(spark, source_dir).census_cells)


def census_total_consistency_df(cells: DataFrame) -> DataFrame:
    """Per area and year: the total cell against the sums of its sex, education and age details."""
    sex_total = _sex_total()
    d4_total, d5_total = F.col("dim_4") == "T", F.col("dim_5") == "T"

    def cond_sum(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("valor"))).cast("long")

    return cells.groupBy("geocod", "ano_referencia").agg(
        cond_sum(sex_total & d4_total & d5_total).alias("total"),
        cond_sum(F.col("dim_3_t").isin("H", "M") & d4_total & d5_total).alias("sex_sum"),
        cond_sum(sex_total & ~d4_total & d5_total).alias("edu_sum"),
        cond_sum(sex_total & d4_total & ~d5_total).alias("age_sum"),
        F.count(F.when(F.col("valor").isNull(), F.lit(1))).alias("null_cells"),
    )


def census_total_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_total_consistency_df(RawTables(spark, source_dir).census_cells)


def municipality_code_lookup_df(parishes_ordered: DataFrame, order: str = "_row_order") -> DataFrame:
    """One municipality name per code: the last distinct (code, name) pair in table order wins."""
    return distinct_lookup(parishes_ordered, "codigoine", "concelho", order)


def municipality_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    parishes = with_table_order(RawTables(spark, source_dir).parishes)
    return municipality_code_lookup_df(parishes)


def weather_municipalities_df(parishes: DataFrame) -> DataFrame:
    """Distinct municipality names whose weather must be fetched."""
    return distinct_values(parishes, "concelho")


def weather_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_municipalities_df(RawTables(spark, source_dir).parishes)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables as views, for the tests.
# ---------------------------------------------------------------------------

CENSUS_POPULATION_BY_EDUCATION_SQL = """
SELECT geocod, dim_4, SUM(valor) AS persons FROM census_cells
WHERE ano_referencia = '2021' AND (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_5 = 'T'
GROUP BY 1, 2
"""

CENSUS_YEAR_CHANGE_SQL = """
WITH t AS (SELECT geocod,
                  SUM(CASE WHEN ano_referencia = '2011' THEN valor END) AS pop_2011,
                  SUM(CASE WHEN ano_referencia = '2021' THEN valor END) AS pop_2021
           FROM census_cells
           WHERE (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_4 = 'T' AND dim_5 = 'T' GROUP BY 1)
SELECT geocod, pop_2011, pop_2021,
       CASE WHEN pop_2011 IS NULL OR pop_2021 IS NULL OR pop_2011 = 0 THEN NULL
            ELSE (pop_2021 - pop_2011) * 100.0 / pop_2011 END AS change_pct
FROM t
"""

CENSUS_TOTAL_CONSISTENCY_SQL = """
SELECT geocod, ano_referencia,
  SUM(CASE WHEN (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_4 = 'T' AND dim_5 = 'T' THEN valor END) AS total,
  SUM(CASE WHEN dim_3_t IN ('H', 'M') AND dim_4 = 'T' AND dim_5 = 'T' THEN valor END) AS sex_sum,
  SUM(CASE WHEN (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_4 <> 'T' AND dim_5 = 'T' THEN valor END) AS edu_sum,
  SUM(CASE WHEN (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_4 = 'T' AND dim_5 <> 'T' THEN valor END) AS age_sum,
  COUNT(*) FILTER (WHERE valor IS NULL) AS null_cells
FROM census_cells GROUP BY 1, 2
"""

MUNICIPALITY_CODE_LOOKUP_SQL = """
WITH o AS (SELECT codigoine, concelho, row_number() OVER () AS pos FROM parishes),
p AS (SELECT codigoine, concelho, MIN(pos) AS first_pos FROM o GROUP BY 1, 2)
SELECT codigoine, arg_max(concelho, first_pos) AS concelho FROM p GROUP BY 1
"""

WEATHER_MUNICIPALITIES_SQL = "SELECT DISTINCT concelho FROM parishes WHERE concelho IS NOT NULL"
