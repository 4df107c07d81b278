"""Stand-in scorers built from the indicators, and what they feed.

They fill the four weighted model slots with values SQL can reproduce, so
the ensemble, its backtest and the forecast-error report can run over every
warmed-up bar of full history.  The ensemble here is computed row-wise from
columns (no regrouping): the same vote, weight and tie-break rules as
:mod:`bourse.operators.ensemble`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.signals import (
    BUY, HOLD, MODEL_WEIGHTS, SELL, decide, trade_signal, valid_price,
)
from bourse.operators.bars import series_window

# The policy stand-in: Buy when RSI is under 45, Sell when over 55.
RSI_BUY_BELOW = 45.0
RSI_SELL_ABOVE = 55.0
# Stand-in ensemble rows start once the 20-row indicators are warm.
WARM_ROW = 20


def standin_outputs() -> list[tuple[str, Column | None, Column | None]]:
    """(model, price, vote) per slot; a null vote abstains."""
    lstm_price = F.when(F.col("ma_20") != 0, F.col("ma_20"))
    rl_vote = (F.when(F.col("rsi") < RSI_BUY_BELOW, F.lit(BUY))
               .when(F.col("rsi") > RSI_SELL_ABOVE, F.lit(SELL)).otherwise(F.lit(HOLD)))
    out = []
    for model, price in (("xgboost", F.col("ma_5")), ("gru", F.col("ma_10")),
                         ("lstm", lstm_price)):
        out.append((model, price, trade_signal(price, F.col("close"))))
    out.append(("rl", None, rl_vote))
    return out


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def with_standin_ensemble(rows: DataFrame) -> DataFrame:
    """Add ``predicted_price``, vote weights and ``action`` from the stand-ins."""
    outputs = standin_outputs()
    num, den, votes = [], [], {BUY: [], SELL: [], HOLD: []}
    for model, price, vote in outputs:
        w = MODEL_WEIGHTS[model]
        if price is not None:
            ok = F.coalesce(valid_price(price), F.lit(False))
            num.append(F.when(ok, price * w).otherwise(F.lit(0.0)))
            den.append(F.when(ok, F.lit(w)).otherwise(F.lit(0)))
        for action in votes:
            votes[action].append(F.when(vote == action, F.lit(w)).otherwise(F.lit(0)))
    den_total = _total(den)
    price = F.when(den_total > 0, _total(num) / den_total)
    staged = rows.withColumns({
        "predicted_price": price,
        "buy_weight": _total(votes[BUY]).cast("int"),
        "sell_weight": _total(votes[SELL]).cast("int"),
        "hold_weight": _total(votes[HOLD]).cast("int"),
    })
    return staged.withColumn("action", decide(F.col("buy_weight"), F.col("sell_weight"),
                                              F.col("hold_weight"), F.col("predicted_price"),
                                              F.col("close")))


def ma_ensemble_signals(usable: DataFrame, key: str = "asset", order: str = "date") -> DataFrame:
    """The stand-in ensemble on each usable row from the 20th on."""
    numbered = usable.withColumn("_k", F.row_number().over(series_window(key, order)))
    warm = numbered.filter(F.col("_k") >= WARM_ROW)
    return (with_standin_ensemble(warm)
            .select(key, order, F.col("close").alias("last_close"), "predicted_price",
                    "buy_weight", "sell_weight", "hold_weight", "action"))


def ma_signal(usable: DataFrame) -> DataFrame:
    """The moving-average rule: trade_signal of ma_5 against the close."""
    return usable.withColumn("action", trade_signal(F.col("ma_5"), F.col("close")))


def ensemble_signal(usable: DataFrame, key: str = "asset", order: str = "date") -> DataFrame:
    """The stand-in ensemble's action, Hold before the 20th usable row."""
    numbered = usable.withColumn("_k", F.row_number().over(series_window(key, order)))
    voted = with_standin_ensemble(numbered)
    return voted.withColumn("action", F.when(F.col("_k") >= WARM_ROW, F.col("action"))
                            .otherwise(F.lit(HOLD)))


def rmse_by_asset(rows: DataFrame, target: str, forecast: Column, key: str = "asset") -> DataFrame:
    """Per asset: number of rows, mean squared error and its root."""
    err = F.pow(F.col(target) - forecast, 2)
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg(err).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def standin_accuracy(split_rows: DataFrame, key: str = "asset") -> DataFrame:
    """Hold-out RMSE per asset and stand-in model, ranked within the asset.

    ``split_rows`` are labelled rows with ``rn`` and ``split``; labelled rows
    are the usable rows minus the last, so ``rn`` is also the usable row
    number and the ensemble needs no join.
    """
    voted = with_standin_ensemble(split_rows)
    ensemble_price = F.when(F.col("rn") >= WARM_ROW, F.col("predicted_price"))
    forecasts = F.array(
        *[F.struct(F.lit(m).alias("model"), F.when(F.col(c) != 0, F.col(c)).alias("forecast"))
          for m, c in (("xgboost", "ma_5"), ("gru", "ma_10"), ("lstm", "ma_20"))],
        F.struct(F.lit("ensemble").alias("model"), ensemble_price.alias("forecast")))
    long = (voted.filter(F.col("split") == "test")
            .select(key, "target", F.inline(forecasts))
            .filter(F.col("forecast").isNotNull()))
    per_model = (long.groupBy(key, "model")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("target") - F.col("forecast"), 2))).alias("rmse")))
    rank = F.rank().over(Window.partitionBy(key).orderBy("rmse"))
    return per_model.withColumn("rank", rank.cast("int"))
