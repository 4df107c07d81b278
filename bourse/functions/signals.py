"""Trading signals, action codes, model weights and deviation grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY, SELL, HOLD = "Buy", "Sell", "Hold"

# Ensemble weight of each model kind; any other model name weighs 1.
MODEL_WEIGHTS = {"xgboost": 3, "gru": 3, "lstm": 2, "rl": 1}
OTHER_MODEL_WEIGHT = 1
# The model kinds every breakdown lists, voting or not.
MODEL_KINDS = ("xgboost", "gru", "lstm", "rl")

# Stored policy action codes.
ACTION_CODES = {0: HOLD, 1: BUY, 2: SELL}

# Relative band around the last close inside which a forecast means Hold.
SIGNAL_BAND = 0.01

# Deviation grades: under 10% of the last close is ok, under 30% a warning.
GRADE_OK_BELOW = 10.0
GRADE_WARN_BELOW = 30.0


def model_weight(model: Column, weights: dict[str, int] = MODEL_WEIGHTS) -> Column:
    """Weight of a model name, exact and case-sensitive."""
    expr = None
    for name, weight in weights.items():
        expr = (F.when(model == name, F.lit(weight)) if expr is None
                else expr.when(model == name, F.lit(weight)))
    return expr.otherwise(F.lit(OTHER_MODEL_WEIGHT))


def trade_signal(price: Column, last_close: Column, band: float = SIGNAL_BAND) -> Column:
    """Buy above ``last_close * (1 + band)``, Sell below ``last_close * (1 - band)``.

    The bounds are products, not a ratio, so rounding matches the written
    rule.  NaN compares greater than every number in Spark, so it is caught
    first and holds.  A null price gives null.
    """
    return (F.when(price.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(price), F.lit(HOLD))
            .when(price > last_close * F.lit(1.0 + band), F.lit(BUY))
            .when(price < last_close * F.lit(1.0 - band), F.lit(SELL))
            .otherwise(F.lit(HOLD)))


def decode_action(code: Column) -> Column:
    """0 Hold, 1 Buy, 2 Sell; any other code, or null, Hold."""
    return (F.when(code == 1, F.lit(BUY))
            .when(code == 2, F.lit(SELL))
            .otherwise(F.lit(HOLD)))


def model_vote(price: Column, action_code: Column, last_close: Column) -> Column:
    """What one model row votes: a price votes its signal, else a code votes.

    Invalid prices still vote (NaN Hold, negative Sell).  A row with neither
    abstains (null).
    """
    return (F.when(price.isNotNull(), trade_signal(price, last_close))
            .when(action_code.isNotNull(), decode_action(action_code)))


def valid_price(price: Column) -> Column:
    """Non-null, finite and above zero (NaN is excluded explicitly)."""
    return (price.isNotNull() & ~F.isnan(price)
            & (price < F.lit(float("inf"))) & (price > 0))


def deviation_pct(price: Column, last_close: Column) -> Column:
    """``|price - last_close| / last_close * 100``; null on a zero close."""
    return F.try_divide(F.abs(price - last_close), last_close) * F.lit(100.0)


def deviation_grade(deviation: Column) -> Column:
    """unknown without a deviation, ok under 10, warn under 30, else bad."""
    return (F.when(deviation.isNull(), F.lit("unknown"))
            .when(F.isnan(deviation), F.lit("bad"))
            .when(deviation < GRADE_OK_BELOW, F.lit("ok"))
            .when(deviation < GRADE_WARN_BELOW, F.lit("warn"))
            .otherwise(F.lit("bad")))


def decide(buy_w: Column, sell_w: Column, hold_w: Column,
           predicted_price: Column, last_close: Column) -> Column:
    """The action with the strictly largest weight.

    On a tie for the largest, or with no votes, the weighted price decides
    through ``trade_signal``; without a price the answer is Hold.  A tie can
    therefore give an action no model chose.
    """
    fallback = F.coalesce(trade_signal(predicted_price, last_close), F.lit(HOLD))
    return (F.when((buy_w > sell_w) & (buy_w > hold_w), F.lit(BUY))
            .when((sell_w > buy_w) & (sell_w > hold_w), F.lit(SELL))
            .when((hold_w > buy_w) & (hold_w > sell_w), F.lit(HOLD))
            .otherwise(fallback))
