"""Margin models trained elsewhere, compared with the current one before they take over.

Such a model comes as a JSON file: the names of its inputs, and the weights (one list
per unit) and biases of its layers.  All layers but the last cut off negative values.
"""

from __future__ import annotations

import json
from importlib.resources import files
from pathlib import Path

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kirana.plans import conversions
from kirana.plans.margin import features_from
from kirana.plans.scoring import STAND_IN_MODEL, batch_score
from kirana.session import workspace
from kirana.sources.tables import read_table

BATCH_ROWS = 4096
#: A small network over gross profit and quantity.
NETWORK_FILE = str(files("kirana.plans") / "models" / "margin_network.json")


class NetworkMarginModel:
    """A network that numpy evaluates in batches; NULL when an input is NULL or not a number."""

    def __init__(self, inputs: list[str], layers: list[tuple[np.ndarray, np.ndarray]]):
        self.inputs, self.layers = inputs, layers

    @classmethod
    def load(cls, path: str) -> "NetworkMarginModel":
        found = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(found["inputs"], [(np.array(x["weights"], float), np.array(x["bias"], float)) for x in found["layers"]])

    def score(self, features: DataFrame) -> DataFrame:
        layers = self.layers

        def make_predict():
            def predict(values: np.ndarray) -> np.ndarray:
                for i, (weights, bias) in enumerate(layers):
                    values = (np.maximum(values, 0) if i else values) @ weights.T + bias
                return values[:, 0]
            return predict

        predict = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=BATCH_ROWS, input_tensor_shapes=[[len(self.inputs)]])
        given = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in self.inputs])
        value = predict(given)
        return (features.withColumn("_value", value)
                .withColumn("predicted_CM", F.struct(F.when(~F.isnan("_value"), F.col("_value")).alias("value"))).drop("_value"))


def model_report(scored: DataFrame, clicks: DataFrame, run_ts, model: str) -> DataFrame:
    """One row: errors of the predictions in column ``model`` and the conversion value they would restate."""
    gap = F.col(model) - F.col("cm").cast("double")
    errors = scored.agg(F.count(F.lit(1)).alias("rows"), F.count(gap).alias("n"), F.avg(F.abs(gap)).alias("mae"),
                        F.sqrt(F.avg(gap * gap)).alias("rmse"), F.avg(gap).alias("bias"))
    restated = conversions.conversion_adjustments(
        scored.select("utm_campaign", F.col(model).alias("predicted_cm"), "order_no"), clicks, run_ts)
    name = F.lit(model).alias("model")
    return errors.select(name, "*").join(
        restated.agg(F.sum("adjusted_value").cast("bigint").alias("restated_value")).select(name, "*"), "model")


def challenger_model_report_job(spark: SparkSession, root: str, as_of=None, model_file: str = NETWORK_FILE) -> DataFrame:
    """The current margin model and one read from a file, compared on the same order lines."""
    as_of, run_ts = conversions.run_parameters(spark, root, as_of, None)
    both = features_from(spark, root, as_of).select("utm_campaign", "order_no", "cm", "gp", "order_quantity")
    for name, model in (("current", STAND_IN_MODEL), ("challenger", NetworkMarginModel.load(model_file))):
        both = batch_score(both, model).withColumn(name, F.col("predicted_CM.value")).drop("predicted_CM")
    # Both models are applied once; the reports read the stored predictions.
    path = workspace(spark, "compared_predictions")
    both.write.parquet(path)
    scored, clicks = spark.read.schema(both.schema).parquet(path), read_table(spark, root, "order_clicks")
    return model_report(scored, clicks, run_ts, "current").unionByName(model_report(scored, clicks, run_ts, "challenger"))
