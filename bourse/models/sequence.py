"""A price model that reads each asset's last ten feature rows.

MLlib's linear regression is fitted once over the scaled samples of all assets.
The scalers are those the samples were made with; they are saved, loaded and
applied with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.scaling import minmax_inverse, minmax_scale
from bourse.operators import datasets as D
from bourse.operators.indicators import FEATURES


@dataclass(frozen=True)
class SequenceModel:
    """Fitted weights, the features of a row in order, and every asset's scaler."""

    weights: LinearRegressionModel
    feature_cols: tuple[str, ...]
    scalers: DataFrame  # asset, column_name, lo, hi


def _bounds(model: SequenceModel) -> DataFrame:
    """``asset, lo, hi, close_lo, close_hi``, the first two in the order of the features."""
    def side(name: str) -> list:
        return [F.max(F.when(F.col("column_name") == c, F.col(name))) for c in (*model.feature_cols, "close")]

    lo, hi = side("lo"), side("hi")
    return model.scalers.groupBy("asset").agg(F.array(*lo[:-1]).alias("lo"), F.array(*hi[:-1]).alias("hi"),
                                              lo[-1].alias("close_lo"), hi[-1].alias("close_hi"))


def fit(usable: DataFrame) -> SequenceModel:
    """Fit on the 'train' samples of all assets."""
    samples = D.build_sequences(D.minmax_scale(usable)).filter(F.col("split") == "train")
    learner = LinearRegression(featuresCol="inputs", labelCol="y", predictionCol="y_hat", solver="normal", regParam=1e-4)
    # Without the vectors' size, MLlib works out all samples once more to see it.
    inputs = array_to_vector(F.flatten("x")).alias("inputs", metadata={"ml_attr": {"num_attrs": D.TIMESTEPS * len(FEATURES)}})
    return SequenceModel(learner.fit(samples.select(inputs, "y")),
                         tuple(FEATURES), D.fit_minmax(usable))


def save(model: SequenceModel, path: str) -> None:
    """Write the weights, their feature list and the scalers into one folder."""
    model.weights.write().overwrite().save(f"{path}/weights")
    model.scalers.write.mode("overwrite").parquet(f"{path}/scalers")
    model.scalers.sparkSession.createDataFrame([(list(model.feature_cols),)], "feature_cols array<string>").write.mode(
        "overwrite").parquet(f"{path}/features")


def load(spark: SparkSession, path: str) -> SequenceModel:
    """A model as :func:`save` wrote it."""
    columns = spark.read.parquet(f"{path}/features").first()["feature_cols"]
    return SequenceModel(LinearRegressionModel.load(f"{path}/weights"), tuple(columns), spark.read.parquet(f"{path}/scalers"))


def evaluate(model: SequenceModel, usable: DataFrame) -> DataFrame:
    """``asset, n_train, n_test, rmse`` with the error of the later samples in price units."""
    samples = D.build_sequences(D.minmax_scale(usable)).withColumn("inputs", array_to_vector(F.flatten("x")))
    scored = model.weights.transform(samples).join(_bounds(model), "asset")
    later = F.col("split") != "train"
    error = (F.col("y_hat") - F.col("y")) * F.when(F.col("close_hi") > F.col("close_lo"),
                                                   F.col("close_hi") - F.col("close_lo")).otherwise(1.0)
    return scored.groupBy("asset").agg(F.count_if(~later).alias("n_train"), F.count_if(later).alias("n_test"),
                                       F.sqrt(F.avg(F.when(later, F.pow(error, 2)))).alias("rmse"))


def forecast(model: SequenceModel, usable: DataFrame) -> DataFrame:
    """``asset, price``: the close expected after each asset's last ten rows; shorter series have none."""
    scaled = F.flatten(F.transform("x", lambda row: F.transform(
        row, lambda v, i: minmax_scale(v, F.get("lo", i), F.get("hi", i)))))
    latest = D.latest_sequence(usable).join(_bounds(model), "asset").withColumn("inputs", array_to_vector(scaled))
    return model.weights.transform(latest).select(
        "asset", minmax_inverse(F.col("y_hat"), F.col("close_lo"), F.col("close_hi")).alias("price"))
