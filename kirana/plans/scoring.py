"""Scoring the margin features with a supplied model, and training one.

A model is anything with ``score(df) -> df`` that keeps the input columns and
adds ``predicted_CM: struct<value: double>`` (the batch-prediction output
layout).  Two kinds are provided:

* :class:`LinearMarginModel` - a linear formula evaluated as a Spark column
  expression (JVM-side, no Python workers).  :data:`STAND_IN_MODEL` is the
  simple formula the job is tested with.
* :class:`SparkMLMarginModel` - a fitted ``pyspark.ml`` pipeline, for example
  the one :func:`train_margin_model` saves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import as_date
from kirana.plans.fulfilment import resolve_as_of
from kirana.plans.margin import FEATURE_COLUMNS, features_from


class LinearMarginModel:
    """``predicted_cm = intercept + sum(weight * column)``; NULL when an input is NULL."""

    def __init__(self, weights: dict[str, float], intercept: float = 0.0):
        self.weights = dict(weights)
        self.intercept = float(intercept)

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for name, weight in self.weights.items():
            expr = expr + F.lit(float(weight)) * F.col(name).cast("double")
        return expr

    def score(self, features: DataFrame) -> DataFrame:
        return features.withColumn("predicted_CM", F.struct(self.prediction().alias("value")))


# The stand-in for the hosted margin model: 0.5 * gp - 4 * order_quantity - 2000.
STAND_IN_MODEL = LinearMarginModel({"gp": 0.5, "order_quantity": -4.0}, intercept=-2000.0)


class SparkMLMarginModel:
    """A fitted ``pyspark.ml`` model whose output column holds the predicted margin."""

    def __init__(self, model: PipelineModel, prediction_col: str = "prediction"):
        self.model = model
        self.prediction_col = prediction_col

    @classmethod
    def load(cls, path: str, prediction_col: str = "prediction") -> "SparkMLMarginModel":
        return cls(PipelineModel.load(path), prediction_col)

    def score(self, features: DataFrame) -> DataFrame:
        out = self.model.transform(features)
        value = F.col(self.prediction_col).cast("double")
        scored = out.withColumn("predicted_CM", F.struct(F.when(~F.isnan(value), value).alias("value")))
        return scored.select(*features.columns, "predicted_CM")


def batch_score(features: DataFrame, model) -> DataFrame:
    """Apply ``model`` to every feature row; input columns kept, ``predicted_CM`` added."""
    return model.score(features)


def extract_predictions(scored: DataFrame) -> DataFrame:
    """Campaign, predicted margin and order number of each scored row."""
    return scored.select("utm_campaign", F.col("predicted_CM.value").alias("predicted_cm"),
                         "order_no")


def score_margin(features: DataFrame, model=STAND_IN_MODEL) -> DataFrame:
    return extract_predictions(batch_score(features, model))


def prediction_error_by_campaign(features: DataFrame, model=STAND_IN_MODEL) -> DataFrame:
    """MAE, RMSE and bias of predicted against actual margin per campaign."""
    scored = batch_score(features, model).select(
        "utm_campaign", F.col("cm"), F.col("predicted_CM.value").alias("p"))
    pairs = scored.where(F.col("cm").isNotNull() & F.col("p").isNotNull())
    diff = F.col("p") - F.col("cm")
    return pairs.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(diff).alias("bias"))


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------

EXCLUDED_FROM_TRAINING = ("cm", "order_no", "order_date")
HOLDOUT_DAYS = 7
# Text values are hashed to this many features, however many SKUs and campaigns there are.
TEXT_FEATURES = 1 << 13


def _training_pipeline(features: DataFrame) -> Pipeline:
    """Impute numbers, hash text values to a fixed number of features, then a ridge regression."""
    types = dict(features.dtypes)
    inputs = [c for c in FEATURE_COLUMNS if c not in EXCLUDED_FROM_TRAINING]
    text = [c for c in inputs if types[c] == "string"]
    numeric = [c for c in inputs if c not in text]
    prep = ", ".join(
        [f"coalesce(cast(`{c}` AS double), 0.0) AS `_n_{c}`" for c in numeric]
        + [f"CASE WHEN `{c}` IS NULL THEN '(null)' WHEN trim(`{c}`) = '' THEN '(blank)' "
           f"ELSE `{c}` END AS `_s_{c}`" for c in text])
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {prep} FROM __THIS__"),
        FeatureHasher(inputCols=[f"_s_{c}" for c in text], outputCol="_text", numFeatures=TEXT_FEATURES),
        VectorAssembler(inputCols=[f"_n_{c}" for c in numeric] + ["_text"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="cm", predictionCol="prediction",
                         regParam=0.01, elasticNetParam=0.0, maxIter=100, solver="l-bfgs")])


def train_margin_model(features: DataFrame, as_of, model_path: str | None = None) -> DataFrame:
    """Fit a margin regressor on lines before ``as_of - 7`` and test it on the last 7 days.

    Returns one row: training and test row counts, the test RMSE of always
    predicting the mean training margin, and the fitted model's test RMSE.
    The fitted pipeline is saved to ``model_path`` for scoring.
    """
    as_of = as_date(as_of)
    rows = features.where(F.col("cm").isNotNull())
    split = F.lit(as_of - dt.timedelta(days=HOLDOUT_DAYS))
    train = rows.where(F.col("order_date") < split)
    test = rows.where(F.col("order_date").between(split, F.lit(as_of - dt.timedelta(days=1))))
    model = _training_pipeline(rows).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    mean_cm = train.agg(F.avg("cm")).first()[0]
    predicted = model.transform(test)
    rmse = RegressionEvaluator(labelCol="cm", predictionCol="prediction",
                               metricName="rmse").evaluate(predicted)
    in_test = F.col("order_date") >= split
    return rows.agg(
        F.count_if(F.col("order_date") < split).alias("train_rows"),
        F.count_if(in_test).alias("test_rows"),
        F.sqrt(F.avg(F.when(in_test, (F.col("cm") - F.lit(mean_cm)) ** 2))).alias("baseline_rmse"),
    ).withColumn("rmse", F.lit(float(rmse)))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def score_margin_job(spark: SparkSession, root: str, as_of=None, model=STAND_IN_MODEL) -> DataFrame:
    return score_margin(features_from(spark, root, resolve_as_of(spark, root, as_of)), model)


def prediction_error_by_campaign_job(spark: SparkSession, root: str, as_of=None,
                                     model=STAND_IN_MODEL) -> DataFrame:
    return prediction_error_by_campaign(
        features_from(spark, root, resolve_as_of(spark, root, as_of)), model)


def train_margin_model_job(spark: SparkSession, root: str, as_of=None,
                           model_path: str | None = None) -> DataFrame:
    from kirana.session import workspace

    as_of = resolve_as_of(spark, root, as_of)
    path = model_path or workspace(spark, "margin_model", key=f"{root}|{as_of}") + "/model"
    # Fitting reads its input many times, so the join is computed once and stored.
    features, inputs = features_from(spark, root, as_of), workspace(spark, "margin_model_inputs")
    features.write.parquet(inputs)
    return train_margin_model(spark.read.schema(features.schema).parquet(inputs), as_of, path)
