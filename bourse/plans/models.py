"""Model training, storage and scoring jobs over a data folder."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.signals import trade_signal
from bourse.models import policy, pooled, sequence, sequence_trees, walk_forward
from bourse.models.pooled import TreeParams
from bourse.operators import datasets as D
from bourse.operators import ensemble as E
from bourse.operators import indicators as I
from bourse.operators.bars import series_window
from bourse.plans.history import features, usable
from bourse.session import ensure_checkpoint_dir, scratch_root
from bourse.sources import tables

#: Models that :func:`train_and_forecast` trains, and their weight in its ensemble.
TRAINED_WEIGHTS = {"tree": 3, "sequence": 3, "policy": 1}


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    """A table computed once and read back from the checkpoint folder.

    Parquet is compressed, and each later step reads only the columns that it needs.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _split_rows(feats: DataFrame) -> DataFrame:
    """Labelled rows with their split, saved: fitting, storing and judging a model read them several times."""
    split = D.chronological_split(D.next_close_label(D.usable_rows(feats), with_vector=False))
    return _saved(split.select("asset", "close", *I.FEATURES, "target", "split"), "split-rows").withColumn(
        "features", I.feature_vector())


def checkpointed_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table computed once and saved to the checkpoint folder.

    Scoring jobs read it twice (training rows and latest rows); saving it
    keeps the pandas EMA pass from running once per branch.
    """
    return _saved(features(spark, folder), "features")


def trained_price_model(feats: DataFrame, path: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Fit the price model, save it to ``path`` and return its report per asset."""
    split = _split_rows(feats)
    pooled.save(pooled.fit(split, params), path)
    return pooled.evaluate(pooled.load(feats.sparkSession, path), split)


def price_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: rows and hold-out error of the saved price model."""
    return trained_price_model(checkpointed_features(spark, folder), scratch_root(spark, "price-model"))


def sequence_model_fit(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per asset: samples and validation error of the stored sequence model that stopped in time."""
    path = path or scratch_root(spark, "sequence-trees")
    usable = D.usable_rows(checkpointed_features(spark, folder))
    samples = sequence_trees.with_inputs(_saved(sequence_trees.change_samples(usable), "sequence-samples"))
    known = samples.filter(F.col("before").isNotNull())
    sequence_trees.save(sequence_trees.fit(known, D.fit_minmax(usable)), path)
    return sequence_trees.evaluate(sequence_trees.load(spark, path), samples)


def trained_model_forecasts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each asset's latest bar scored by the saved price model, and the ensemble it votes in.

    Trains and saves a model first unless ``path`` names one.  Its forecast takes
    the place of the stored tree model's; the other stored scores of the same
    session vote along.
    """
    feats = checkpointed_features(spark, folder)
    if path is None:
        path = scratch_root(spark, "price-model")
        trained_price_model(feats, path)
    own = pooled.forecast(pooled.load(spark, path), I.latest_snapshot(D.usable_rows(feats)))
    own = own.checkpoint()
    others = tables.model_scores(spark, folder).filter(F.col("model") != "xgboost").join(
        own.select("asset", "date"), ["asset", "date"], "left_semi").select(*own.columns)
    voted = E.predict_ensemble(own.unionByName(others))
    return (own.select("asset", "date", "last_close", F.col("price").alias("model_price"),
                       trade_signal(F.col("price"), F.col("last_close")).alias("model_action"))
            .join(voted.select("asset", "date", "predicted_price", "action", "n_votes"), ["asset", "date"]))


def policy_values(spark: SparkSession, folder: str) -> DataFrame:
    """Learned action values per asset and coarse state."""
    return policy.fit_q(D.build_transitions(D.usable_rows(features(spark, folder))))


def policy_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy action for each asset's latest state; 0 (Hold) when unseen."""
    feats = checkpointed_features(spark, folder)
    q = policy.fit_q(D.build_transitions(D.usable_rows(feats)))
    return policy.greedy_actions(I.latest_snapshot(feats), q)


def save_scalers(scalers: DataFrame, path: str, mode: str = "overwrite") -> None:
    scalers.write.mode(mode).parquet(path)


def store_listing(files: DataFrame, scalers: DataFrame) -> DataFrame:
    """Per stored (asset, model): path, features, status and its scaler as a map."""
    specific = (scalers.filter(F.col("model").isNotNull())
                .groupBy("asset", "model")
                .agg(F.map_from_entries(F.array_sort(F.collect_list(
                    F.struct("column_name", F.struct("lo", "hi"))))).alias("scaler")))
    generic = (scalers.filter(F.col("model").isNull())
               .groupBy("asset")
               .agg(F.map_from_entries(F.array_sort(F.collect_list(
                   F.struct("column_name", F.struct("lo", "hi"))))).alias("generic_scaler")))
    return (files.join(specific, ["asset", "model"], "left").join(generic, "asset", "left")
            .select("asset", "model", "path", "feature_cols", "status", "trained_at",
                    F.when(F.col("scaler").isNotNull(), F.lit("specific"))
                    .when(F.col("generic_scaler").isNotNull(), F.lit("generic"))
                    .otherwise(F.lit("none")).alias("scaler_kind"),
                    F.coalesce("scaler", "generic_scaler").alias("scaler")))


def model_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model listing and scalers as store tables, load them back, list them."""
    root = scratch_root(spark, "model-store")
    files_path, scalers_path = os.path.join(root, "models"), os.path.join(root, "scalers")
    tables.read_table(spark, folder, "model_files").write.mode("overwrite").parquet(files_path)
    save_scalers(tables.read_table(spark, folder, "scaler_params"), scalers_path)
    return store_listing(spark.read.parquet(files_path), spark.read.parquet(scalers_path))


def _failed(feats: DataFrame, kind: str, exc: Exception) -> DataFrame:
    return feats.select("asset").distinct().select(
        "asset", F.lit(kind).alias("model"), F.lit(None).cast("long").alias("n_train"),
        F.lit(None).cast("long").alias("n_test"), F.lit(None).cast("double").alias("metric"),
        F.lit(f"failed: {type(exc).__name__}").alias("status"))


def train_trees(feats: DataFrame, path: str) -> DataFrame:
    """Fit and save the price model; assets with fewer than two training rows are 'skipped'."""
    split = _split_rows(feats)
    pooled.save(pooled.fit(split), path)
    report = pooled.evaluate(pooled.load(feats.sparkSession, path), split)
    return report.select("asset", F.lit("xgboost").alias("model"), "n_train", "n_test", F.col("rmse").alias("metric"),
                         F.when(F.col("n_train") < 2, F.lit("skipped")).otherwise(F.lit("ok")).alias("status"))


def train_sequence(feats: DataFrame, path: str) -> DataFrame:
    """Fit and save the sequence model; assets with fewer than two training samples are 'skipped'."""
    usable = D.usable_rows(feats)
    sequence.save(sequence.fit(usable), path)
    report = sequence.evaluate(sequence.load(feats.sparkSession, path), usable)
    n_train = F.coalesce("n_train", F.lit(0).cast("long"))
    return feats.select("asset").distinct().join(report, "asset", "left").select(
        "asset", F.lit("seq_linear").alias("model"), n_train.alias("n_train"),
        F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"), F.col("rmse").alias("metric"),
        F.when(n_train < 2, F.lit("skipped")).otherwise(F.lit("ok")).alias("status"))


def train_policy(feats: DataFrame, path: str) -> DataFrame:
    """Fit and save the trading policy; an asset whose own fit breaks off is 'failed'.

    ``n_train`` counts the asset's transitions; the policy has no test rows.
    """
    transitions = D.build_transitions(D.usable_rows(feats))
    policy.fit_q(transitions).write.mode("overwrite").parquet(path)
    learned = feats.sparkSession.read.parquet(path).select("asset", F.lit(True).alias("_done")).distinct()
    return (transitions.groupBy("asset").agg(F.count(F.lit(1)).alias("n_train")).join(learned, "asset", "left")
            .select("asset", F.lit("rl").alias("model"), "n_train", F.lit(None).cast("long").alias("n_test"),
                    F.lit(None).cast("double").alias("metric"),
                    F.when(F.col("_done"), F.lit("ok")).otherwise(F.lit("failed")).alias("status")))


def train_all(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit every model kind for every asset from one feature build.

    The feature table is written once and read back by all fits.  Each kind's
    models are stored; one kind failing does not stop the others, its assets
    get a 'failed' status row instead.
    """
    ensure_checkpoint_dir(spark)
    root = store or scratch_root(spark, "training")
    feats_path = os.path.join(root, "features")
    features(spark, folder).write.mode("overwrite").parquet(feats_path)
    feats = spark.read.parquet(feats_path)
    status = []
    for kind, train in (("xgboost", train_trees), ("seq_linear", train_sequence), ("rl", train_policy)):
        try:
            status.append(train(feats, os.path.join(root, kind)).checkpoint())  # evaluated here, where it may fail
        except Exception as exc:  # a failing learner must not stop the others
            status.append(_failed(feats, kind, exc))
    return reduce(DataFrame.unionByName, status)


def walk_forward_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Each year forecast by a model of the years before it, next to repeating the last close."""
    ensure_checkpoint_dir(spark)
    rows = usable(spark, folder, include_macd=False).withColumn("target_date", F.lead("date").over(series_window()))
    return walk_forward.evaluate_years(D.next_close_label(rows, with_vector=False))


def _tree_forecasts(usable: DataFrame, path: str) -> DataFrame:
    split = _split_rows(usable)
    pooled.save(pooled.fit(split), path)
    model = pooled.load(usable.sparkSession, path)
    pooled.evaluate(model, split).write.mode("overwrite").parquet(f"{path}/report")
    return pooled.forecast(model, I.latest_snapshot(usable)).select("asset", "price", "action_code")


def _sequence_forecasts(usable: DataFrame, path: str) -> DataFrame:
    sequence.save(sequence.fit(usable), path)
    model = sequence.load(usable.sparkSession, path)
    sequence.evaluate(model, usable).write.mode("overwrite").parquet(f"{path}/report")
    return sequence.forecast(model, usable).withColumn("action_code", F.lit(None).cast("int"))


def _policy_choices(usable: DataFrame, path: str) -> DataFrame:
    policy.fit_q(D.build_transitions(usable)).write.mode("overwrite").parquet(path)
    values = usable.sparkSession.read.parquet(path)
    return (policy.greedy_actions(I.latest_snapshot(usable), values).join(values, "asset", "left_semi")
            .select("asset", F.lit(None).cast("double").alias("price"), "action_code"))


def _scores_or_none(usable: DataFrame, forecast: Callable[[DataFrame, str], DataFrame], path: str, scores_path: str) -> None:
    """Write one model kind's score of every asset; what cannot be fitted or scored is null."""
    latest = I.latest_snapshot(usable).select("asset", "date", F.col("close").alias("last_close"))
    try:
        latest.join(forecast(usable, path), "asset", "left").write.mode("overwrite").parquet(scores_path)
    except Exception:  # one model kind failing must not stop the others
        logging.getLogger(__name__).exception("no forecasts from %s", path)
        (latest.withColumns({"price": F.lit(None).cast("double"), "action_code": F.lit(None).cast("int")})
         .write.mode("overwrite").parquet(scores_path))


def train_and_forecast(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Train all models, store them, and answer for each asset's latest bar with each and their ensemble.

    ``store`` gets the feature table, each model with its feature list, scalers
    and hold-out error, and the scores that the ensemble reads.  Forecasts come
    from the models as loaded from there.
    """
    root = store or scratch_root(spark, "forecast-models")
    features(spark, folder).write.mode("overwrite").parquet(f"{root}/features")
    # All training steps go through an asset's rows by date: they are dealt by asset once, not by each step.
    rows = D.usable_rows(spark.read.parquet(f"{root}/features")).select("asset", "date", "close", *I.FEATURES)
    usable = rows.repartition("asset").persist(StorageLevel.DISK_ONLY)
    for kind, forecast in (("tree", _tree_forecasts), ("sequence", _sequence_forecasts), ("policy", _policy_choices)):
        _scores_or_none(usable, forecast, f"{root}/{kind}", f"{root}/scores/model={kind}")
    usable.unpersist()
    scores = spark.read.parquet(f"{root}/scores")
    single = E.with_votes(scores, weights=TRAINED_WEIGHTS).withColumn("action", F.col("vote"))
    final = E.predict_ensemble(scores, TRAINED_WEIGHTS).withColumns(
        {"model": F.lit(E.ENSEMBLE), "price": F.col("predicted_price")})
    columns = ("asset", "date", "last_close", "model", "price", "action")
    return single.select(*columns).unionByName(final.select(*columns))
