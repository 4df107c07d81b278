"""Weighted ensembles of per-model forecasts.

A ``scores`` table holds one row per (asset, date, model): a forecast price
(price models) or an action code (policy models) and the close the model saw.
Each row votes Buy, Sell or Hold; valid prices enter a weighted mean; one
grouped aggregate per (asset, date) produces price, vote weights and action.
Groups are bounded: there is at most one row per model in each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.signals import (
    HOLD, MODEL_KINDS, MODEL_WEIGHTS, decide, decode_action, deviation_grade,
    deviation_pct, model_vote, model_weight, trade_signal, valid_price,
)

SCORE_KEYS = ("asset", "date")
ENSEMBLE = "ensemble"


def with_votes(scores: DataFrame, price: str = "price", code: str = "action_code",
               last_close: str = "last_close", model: str = "model",
               weights: dict[str, int] = MODEL_WEIGHTS) -> DataFrame:
    """Add each row's ``weight``, ``vote`` and ``valid`` (price enters the mean)."""
    return scores.withColumns({
        "weight": model_weight(F.col(model), weights),
        "vote": model_vote(F.col(price), F.col(code), F.col(last_close)),
        "valid": valid_price(F.col(price)),
    })


def ensemble_aggregates(price: str = "price", last_close: str = "last_close") -> list[Column]:
    """Aggregate expressions over voted rows (see :func:`with_votes`)."""
    w = F.col("weight")
    vote = F.col("vote")

    def weight_of(action: str) -> Column:
        return F.coalesce(F.sum(F.when(vote == action, w)), F.lit(0)).cast("int")

    return [
        F.max(last_close).alias("last_close"),
        F.sum(F.when(F.col("valid"), w * F.col(price))).alias("_num"),
        F.sum(F.when(F.col("valid"), w)).alias("_den"),
        weight_of("Buy").alias("buy_weight"),
        weight_of("Sell").alias("sell_weight"),
        weight_of("Hold").alias("hold_weight"),
        F.count(F.lit(1)).cast("int").alias("n_models"),
        F.count(vote).cast("int").alias("n_votes"),
    ]


def finish_ensemble(agg: DataFrame) -> DataFrame:
    """Turn the sums of :func:`ensemble_aggregates` into price and action."""
    price = F.try_divide(F.col("_num"), F.col("_den"))
    return (agg.withColumn("predicted_price", price)
            .withColumn("price_weight", F.coalesce(F.col("_den"), F.lit(0)).cast("int"))
            .withColumn("action", decide(F.col("buy_weight"), F.col("sell_weight"),
                                         F.col("hold_weight"), F.col("predicted_price"),
                                         F.col("last_close")))
            .drop("_num", "_den"))


def combine(scores: DataFrame, keys=SCORE_KEYS, weights: dict[str, int] = MODEL_WEIGHTS) -> DataFrame:
    """Weighted mean price and weighted vote per key, with the tie-break.

    One hash aggregate with a map-side partial step.
    """
    voted = with_votes(scores, weights=weights)
    return finish_ensemble(voted.groupBy(*keys).agg(*ensemble_aggregates()))


def ensemble_price(scores: DataFrame) -> DataFrame:
    return combine(scores).select("asset", "date", "predicted_price", "price_weight")


def ensemble_vote(scores: DataFrame) -> DataFrame:
    return combine(scores).select("asset", "date", "buy_weight", "sell_weight",
                                  "hold_weight", "action")


def predict_ensemble(scores: DataFrame, weights: dict[str, int] = MODEL_WEIGHTS) -> DataFrame:
    return combine(scores, weights=weights).select("asset", "date", "last_close", "predicted_price",
                                  "action", "n_models", "n_votes")


def trade_signals(scores: DataFrame) -> DataFrame:
    """Each stored forecast with a price, turned into Buy / Sell / Hold."""
    return (scores.filter(F.col("price").isNotNull())
            .select("score_id", "asset", "date", "model", "price", "last_close",
                    trade_signal(F.col("price"), F.col("last_close")).alias("action")))


def decoded_actions(scores: DataFrame) -> DataFrame:
    """Each stored policy action code as Hold, Buy or Sell."""
    return (scores.filter(F.col("action_code").isNotNull())
            .select("score_id", "asset", "date", "model", "action_code",
                    decode_action(F.col("action_code")).alias("action")))


def deviation_grades(scores: DataFrame) -> DataFrame:
    """Distance of each forecast from the last close, in percent, and its grade."""
    dev = deviation_pct(F.col("price"), F.col("last_close"))
    return (scores.withColumn("deviation_pct", dev)
            .select("score_id", "asset", "date", "model", "deviation_pct",
                    deviation_grade(F.col("deviation_pct")).alias("grade")))


def model_breakdown(scores: DataFrame, keys=SCORE_KEYS) -> DataFrame:
    """Per key, a map from model to (price to 4 places, vote, weight).

    The four weighted kinds always appear, abstaining when they have no row;
    other models appear when they have one.
    """
    voted = with_votes(scores)
    entry = F.struct(F.col("model").alias("key"),
                     F.struct(F.round(F.col("price"), 4).alias("price"),
                              F.col("vote").alias("action"),
                              F.col("weight").cast("int").alias("weight")).alias("value"))
    defaults = F.array(*[
        F.struct(F.lit(k).alias("key"),
                 F.struct(F.lit(None).cast("double").alias("price"),
                          F.lit(None).cast("string").alias("action"),
                          F.lit(MODEL_WEIGHTS[k]).cast("int").alias("weight")).alias("value"))
        for k in MODEL_KINDS])
    grouped = voted.groupBy(*keys).agg(F.collect_list(entry).alias("_e"),
                                       F.count("vote").cast("int").alias("n_votes"))
    present = F.transform(F.col("_e"), lambda e: e["key"])
    missing = F.filter(defaults, lambda d: ~F.array_contains(present, d["key"]))
    entries = F.array_sort(F.concat(F.col("_e"), missing))
    return grouped.select(*keys, F.map_from_entries(entries).alias("breakdown"), "n_votes")


def normalize_model_type(model_type: str | None) -> str:
    """Trimmed, lower-cased model type; unknown names are an error."""
    name = (model_type or "xgboost").strip().lower()
    if name not in MODEL_KINDS:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_KINDS}")
    return name


def single_model_aggregates(model_name: str) -> list[Column]:
    """The named model's row at a key: stored price (0 as null) and its vote."""
    pick = F.when(F.col("model") == model_name, F.lit(1))
    price = F.max_by(F.col("price"), pick)
    code = F.max_by(F.col("action_code"), pick)
    lc = F.max("last_close")
    vote = model_vote(price, code, lc)
    return [
        F.when(price != 0, price).alias(f"{model_name}_price"),
        F.coalesce(vote, F.lit(HOLD)).alias(f"{model_name}_action"),
    ]


def predict_single(scores: DataFrame, model_type: str = "xgboost",
                   keys=SCORE_KEYS) -> DataFrame:
    """One named model per key; no row or an abstaining row gives (null, Hold)."""
    name = normalize_model_type(model_type)
    price, action = single_model_aggregates(name)
    return (scores.groupBy(*keys).agg(price.alias("price"), action.alias("action"))
            .select(*keys, F.lit(name).alias("model"), "price", "action"))


def latest_rows(scores: DataFrame, key: str = "asset", order: str = "date") -> DataFrame:
    """Rows at each asset's latest date (all models of that date)."""
    latest = F.max(order).over(Window.partitionBy(key))
    return scores.withColumn("_latest", latest).filter(F.col(order) == F.col("_latest")).drop("_latest")
