"""One boosted-tree price model for all assets, with a scaler for each.

Features and closes are min-max scaled per asset with bounds from that asset's
training rows, so assets at different price levels share one distributed MLlib
fit.  The trees learn the change from the scaled close to the next one, since trees
cannot forecast a level they have not seen.  The bounds are part of the model:
they are saved, loaded and applied with it, and forecasts are mapped back by the
same bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.scaling import minmax_inverse, minmax_scale
from bourse.operators.datasets import SCALED_COLUMNS, fit_minmax
from bourse.operators.indicators import FEATURES
from bourse.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class TreeParams:
    """MLlib settings.  Each tree is several Spark jobs, so ``n_trees`` sets the time of a fit."""

    n_trees: int = 10
    learning_rate: float = 0.2
    max_depth: int = 3
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class PriceModel:
    """Fitted trees, the features they read in order, and every asset's scaler."""

    trees: GBTRegressionModel
    feature_cols: tuple[str, ...]
    scalers: DataFrame  # asset, column_name, lo, hi


def _with_scalers(rows: DataFrame, scalers: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Add the scaled feature vector ``x`` and the asset's close bounds; assets without a scaler drop out."""
    def bound(column: str, side: str) -> Column:
        return F.max(F.when(F.col("column_name") == column, F.col(side)))

    wide = scalers.groupBy("asset").agg(
        *[bound(c, side).alias(f"{c}__{side}") for c in (*feature_cols, "close") for side in ("lo", "hi")])
    place = {c: i for i, c in enumerate(FEATURES)}
    scaled = F.array(*[minmax_scale(F.col("features")[place[c]], F.col(f"{c}__lo"), F.col(f"{c}__hi"))
                       for c in feature_cols])
    # One row per asset: sent to every task, so that the assets' rows stay where they are.
    return rows.join(F.broadcast(wide), "asset").withColumn("x", array_to_vector(scaled))


def _scaled_close(price: str) -> Column:
    return minmax_scale(F.col(price), F.col("close__lo"), F.col("close__hi"))


def _price() -> Column:
    return minmax_inverse(_scaled_close("close") + F.col("y_hat"), F.col("close__lo"), F.col("close__hi"))


def fit(split: DataFrame, params: TreeParams = TreeParams()) -> PriceModel:
    """Fit on the 'train' rows of all assets (labelled rows with ``features, target, split``)."""
    train = split.filter(F.col("split") == "train")
    ensure_checkpoint_dir(split.sparkSession)
    scalers = fit_minmax(train, columns=SCALED_COLUMNS).checkpoint()  # scaling and saving both read them
    # MLlib goes through its input several times before it keeps its own form of it.
    rows = _with_scalers(train, scalers, FEATURES).select(
        "x", (_scaled_close("target") - _scaled_close("close")).alias("y")).persist(StorageLevel.DISK_ONLY)
    learner = GBTRegressor(featuresCol="x", labelCol="y", predictionCol="y_hat", maxIter=params.n_trees,
                           stepSize=params.learning_rate, maxDepth=params.max_depth,
                           subsamplingRate=params.subsample, featureSubsetStrategy=str(params.colsample),
                           seed=params.seed)
    try:
        return PriceModel(learner.fit(rows), tuple(FEATURES), scalers)
    finally:
        rows.unpersist()


def save(model: PriceModel, path: str) -> None:
    """Write the trees, their feature list and the scalers into one folder."""
    spark = model.scalers.sparkSession
    model.trees.write().overwrite().save(f"{path}/trees")
    model.scalers.write.mode("overwrite").parquet(f"{path}/scalers")
    spark.createDataFrame([(list(model.feature_cols),)], "feature_cols array<string>").write.mode(
        "overwrite").parquet(f"{path}/features")


def load(spark: SparkSession, path: str) -> PriceModel:
    """A model as :func:`save` wrote it."""
    columns = spark.read.parquet(f"{path}/features").first()["feature_cols"]
    return PriceModel(GBTRegressionModel.load(f"{path}/trees"), tuple(columns), spark.read.parquet(f"{path}/scalers"))


def evaluate(model: PriceModel, split: DataFrame) -> DataFrame:
    """``asset, n_train, n_test, rmse`` with the error of the 'test' rows in price units.

    An asset without training rows has no scaler, so its error is null.
    """
    test = _with_scalers(split.filter(F.col("split") == "test"), model.scalers, model.feature_cols)
    scored = model.trees.transform(test)
    errors = scored.groupBy("asset").agg(F.sqrt(F.avg(F.pow(F.col("target") - _price(), 2))).alias("rmse"))
    counts = split.groupBy("asset").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                        F.count_if(F.col("split") == "test").alias("n_test"))
    return counts.join(errors, "asset", "left")


def forecast(model: PriceModel, snapshots: DataFrame, name: str = "xgboost") -> DataFrame:
    """Forecasts of ``asset, date, close, features`` rows, shaped like stored model scores."""
    scored = model.trees.transform(_with_scalers(snapshots, model.scalers, model.feature_cols))
    return scored.select("asset", "date", F.lit(name).alias("model"), _price().alias("price"),
                         F.lit(None).cast("int").alias("action_code"), F.col("close").alias("last_close"))
