"""Daily complaint prediction per parish from calendar, weather and infrastructure.

Examples are distinct (day, municipality, parish) rows of the daily panel over
the incident period. Features come from the row itself and its weekday; the
parish's identity enters as target encodings (median and mean of its daily
complaints) computed from training days only. The collection and pest
sub-counts are left out: they are parts of the label, known only afterwards.

The model is MLlib gradient-boosted trees with absolute loss (the report's
error measure). Training days end on a cut-off; the following month is the
test. The last two training weeks validate the trees against two simple
rules, the parish's median and the parish's median on that weekday; the one
with the lowest validation error predicts the test days. What that method needs (the
encodings, and the trees if they won) is stored for reuse, and the test errors of the
model and of the parish-mean baseline are stored with its path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypanel.plans.complaints import INCIDENT_PERIOD_END, INCIDENT_PERIOD_START
from citypanel.plans.gold import panel_from_raw
from citypanel.session import checkpoint_dir
from citypanel.sources.files import new_version_path, replace_table
from citypanel.sources.tables import RawTables

TRAIN_END = dt.date(2025, 11, 15)
VALIDATION_DAYS = 14
KEYS = ["data_referencia", "concelho", "freguesia"]
NUMERIC_FEATURES = ["populacao_residente_distrito", "num_ecopontos", "capacidade_instalada_litros",
                    "ratio_hab_por_ecoponto", "temp_media", "precipitacao_total_mm"]


def model_examples(panel: DataFrame) -> DataFrame:
    """Distinct (day, municipality, parish) panel rows with the label and raw features."""
    return panel.dropDuplicates(KEYS).select(
        *KEYS, F.col("total_queixas_diarias").cast("double").alias("label"),
        F.dayofweek("data_referencia").cast("double").alias("weekday"),
        F.col("is_fim_de_semana").cast("double").alias("weekend"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])


def parish_encoding(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Median and mean daily complaints per parish, and the median per parish and weekday."""
    per_parish = train.groupBy("concelho", "freguesia").agg(
        F.percentile_approx("label", 0.5, 10000).cast("double").alias("parish_median"),
        F.avg("label").alias("parish_mean"))
    per_weekday = train.groupBy("concelho", "freguesia", "weekday").agg(
        F.percentile_approx("label", 0.5, 10000).cast("double").alias("weekday_median"))
    return per_parish, per_weekday


def with_features(rows: DataFrame, encoding: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Join parish encodings and make every feature non-NULL (missing flags for weather).

    A parish weekday without training days falls back to the parish median.
    """
    per_parish, per_weekday = encoding
    out = (rows.join(per_parish, ["concelho", "freguesia"], "left")
           .join(per_weekday, ["concelho", "freguesia", "weekday"], "left")
           .withColumn("weekday_median", F.coalesce(F.col("weekday_median"), F.col("parish_median"))))
    fills = {c: F.coalesce(F.col(c), F.lit(0.0))
             for c in NUMERIC_FEATURES + ["parish_median", "parish_mean", "weekday_median"]}
    flags = {f"{c}_missing": F.col(c).isNull().cast("double") for c in ("temp_media", "precipitacao_total_mm")}
    return out.withColumns(flags).withColumns(fills)


FEATURES = ["weekday", "weekend", "parish_median", "parish_mean", "weekday_median", *NUMERIC_FEATURES,
            "temp_media_missing", "precipitacao_total_mm_missing"]

# Methods to choose from, with the column that holds their prediction.
TREES = "gbt_absolute"
CANDIDATES = {TREES: "prediction", "parish_median": "parish_median", "parish_weekday_median": "weekday_median"}


def _pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=20, maxDepth=4,
                     stepSize=0.1, seed=seed),
    ])


def predict_complaints(examples: DataFrame, model_path: str, method: str) -> DataFrame:
    """``examples`` (see ``model_examples``) with the stored model's prediction in ``predicted``.

    ``parish_mean``, the baseline, is there too. ``model_path`` and ``method`` stand in the stored table
    ``complaint_model_report``.
    """
    read = examples.sparkSession.read
    described = with_features(examples, (read.parquet(f"{model_path}/parishes"), read.parquet(f"{model_path}/weekdays")))
    if method == TREES:
        described = PipelineModel.load(f"{model_path}/trees").transform(described)
    return described.withColumn("predicted", F.greatest(F.col(CANDIDATES[method]), F.lit(0.0)))


def fit_complaint_model(examples: DataFrame, model_path: str, train_end: dt.date = TRAIN_END) -> str:
    """Choose a method on the last training weeks, fit it on all training days and store what it predicts with.

    Returns the method's name. The trees are fitted a second time only if they were the best.
    """
    day = F.col("data_referencia")
    train = examples.filter(day <= F.lit(train_end))
    fit_end = train_end - dt.timedelta(days=VALIDATION_DAYS)
    fit, valid = train.filter(day <= F.lit(fit_end)), train.filter(day > F.lit(fit_end))
    fit_enc = parish_encoding(fit)
    scored = _pipeline().fit(with_features(fit, fit_enc)).transform(with_features(valid, fit_enc))
    errors = scored.agg(*(F.avg(F.abs(F.col("label") - F.greatest(F.col(column), F.lit(0.0)))).alias(name)
                          for name, column in CANDIDATES.items())).first().asDict()
    method = min(errors, key=lambda name: (errors[name] if errors[name] is not None else float("inf"), name))

    encoding = parish_encoding(train)
    for rows, name in zip(encoding, ("parishes", "weekdays")):
        rows.write.parquet(f"{model_path}/{name}")
    if method == TREES:
        _pipeline().fit(with_features(train, encoding)).save(f"{model_path}/trees")
    return method


def complaint_count_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, store and evaluate the model; returns the test-day predictions."""
    checkpoint_dir(spark)
    panel = panel_from_raw(RawTables(spark, source_dir), INCIDENT_PERIOD_START,
                           INCIDENT_PERIOD_END + dt.timedelta(days=1))
    examples = model_examples(panel).checkpoint()
    model_path = new_version_path(spark, "models", "complaint_count")
    method = fit_complaint_model(examples, model_path)
    scored = predict_complaints(examples.filter(F.col("data_referencia") > F.lit(TRAIN_END)), model_path, method)
    report = scored.agg(
        F.avg(F.abs(F.col("label") - F.col("predicted"))).alias("test_mae"),
        F.avg(F.abs(F.col("label") - F.col("parish_mean"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    ).withColumns({"method": F.lit(method), "model_path": F.lit(model_path)})
    replace_table(report, "complaint_model_report")
    return replace_table(scored.select(*KEYS, F.col("label").cast("long").alias("actual"), "predicted"),
                         "complaint_model_predictions")
