"""A boosted-tree price model of ten-row sequences that stops when validation stops improving.

Trees are added one by one on the 'train' samples of all assets.  The error on the
'validation' samples, which are later in time, decides how many are kept: once new
trees no longer lower it, fitting ends and the best number is restored.  The trees
learn the change of the scaled close, in units of its usual size, since trees
cannot forecast a level they have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import datasets as D
from bourse.operators.bars import series_window

#: Most trees, and the share by which validation error must still fall for more of them.
MOST_TREES, LEAST_GAIN = 40, 0.001
DEPTH, RATE, SEED = 3, 0.1, 42


@dataclass(frozen=True)
class SequenceTrees:
    """Fitted trees, the usual size of a change, and every asset's scaler."""

    trees: GBTRegressionModel
    unit: float
    scalers: DataFrame  # asset, column_name, lo, hi


def change_samples(usable: DataFrame) -> DataFrame:
    """The sequence samples with the scaled close ``before`` each one; an asset's first sample has none."""
    scaled = D.minmax_scale(usable).withColumn("before", F.lag("close_scaled").over(series_window()))
    return D.build_sequences(scaled, keep=("before",)).filter(F.col("asset").isNotNull() & F.col("date").isNotNull())


def with_inputs(samples: DataFrame) -> DataFrame:
    """Samples with their ten rows as one vector ``inputs``, which need not be saved with them."""
    return samples.withColumn("inputs", array_to_vector(F.flatten("x")))


def fit(samples: DataFrame, scalers: DataFrame, most_trees: int = MOST_TREES) -> SequenceTrees:
    """Fit on rows of ``inputs, before, y, split`` until the validation error no longer falls."""
    change = F.col("y") - F.col("before")
    unit = samples.filter(F.col("split") == "train").agg(F.coalesce(F.stddev(change), F.lit(0.0))).first()[0] or 1.0
    learner = GBTRegressor(featuresCol="inputs", labelCol="change", predictionCol="change_hat", maxIter=most_trees,
                           stepSize=RATE, maxDepth=DEPTH, seed=SEED, validationIndicatorCol="later", validationTol=LEAST_GAIN)
    rows = samples.select("inputs", (change / unit).alias("change"), (F.col("split") == "validation").alias("later"))
    return SequenceTrees(learner.fit(rows), unit, scalers)


def save(model: SequenceTrees, path: str) -> None:
    """Write the trees, their unit and the scalers into one folder."""
    model.trees.write().overwrite().save(f"{path}/trees")
    model.scalers.write.mode("overwrite").parquet(f"{path}/scalers")
    model.scalers.sparkSession.createDataFrame([(model.unit,)], "unit double").write.mode("overwrite").parquet(f"{path}/unit")


def load(spark: SparkSession, path: str) -> SequenceTrees:
    """A model as :func:`save` wrote it."""
    return SequenceTrees(GBTRegressionModel.load(f"{path}/trees"), spark.read.parquet(f"{path}/unit").first()["unit"],
                         spark.read.parquet(f"{path}/scalers"))


def evaluate(model: SequenceTrees, samples: DataFrame) -> DataFrame:
    """``asset, n_train, n_validation, val_mse, status``: the error of scaled closes on each asset's later samples.

    An asset with fewer than two training samples is 'skipped' and has no error.
    """
    later = F.col("split") == "validation"
    error = F.col("before") + F.col("change_hat") * F.lit(model.unit) - F.col("y")
    enough = F.col("n_train") >= 2
    return (model.trees.transform(samples).groupBy("asset")
            .agg(F.count_if(~later).alias("n_train"), F.count_if(later).alias("n_validation"),
                 F.avg(F.when(later, error * error)).alias("val_mse"))
            .select("asset", "n_train", "n_validation", F.when(enough, F.col("val_mse")).alias("val_mse"),
                    F.when(enough, "ok").otherwise("skipped").alias("status")))
