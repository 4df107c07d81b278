"""A Hold / Buy / Sell policy per asset by fitted Q iteration (offline).

States are coarse buckets of three indicators (RSI band, return sign and
moving-average trend), so an asset has at most 45 states.  The transition
table is first reduced in Spark to per (asset, state, action, next state)
counts and reward sums; each asset's small model is then iterated in one
grouped task.  Unseen states act as Hold (value 0).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.signals import decode_action
from bourse.operators.indicators import FEATURES
from bourse.session import ship_package

DISCOUNT = 0.99
ROUNDS = 20
# Q values are rounded before actions are compared, so ties break alike.
Q_DECIMALS = 9
RSI_BAND = 20.0


def state_key(features: Column) -> Column:
    """Bucket a feature vector into a small integer state."""
    pos = {name: i for i, name in enumerate(FEATURES)}
    rsi = features[pos["rsi"]]
    ret = features[pos["daily_return"]]
    trend = features[pos["ma_5"]] - features[pos["ma_20"]]
    rsi_bucket = F.least(F.greatest(F.floor(rsi / RSI_BAND), F.lit(0)), F.lit(4))
    return (rsi_bucket * 9 + (F.signum(ret) + 1) * 3 + (F.signum(trend) + 1)).cast("int")


def transition_model(transitions: DataFrame) -> DataFrame:
    """Counts and reward sums per (asset, state, action, next state, terminal)."""
    return (transitions
            .select("asset", state_key(F.col("state")).alias("s"), F.col("action").alias("a"),
                    state_key(F.col("next_state")).alias("s2"), "terminal", "reward")
            .groupBy("asset", "s", "a", "s2", "terminal")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("r")))


Q_SCHEMA = "asset string, state int, action int, q double, n bigint"


def _value_iteration(model: pd.DataFrame, rounds: int, discount: float) -> pd.DataFrame:
    """Fitted Q iteration on one asset's aggregated transition model."""
    states = np.union1d(model["s"].to_numpy(), model["s2"].to_numpy())
    index = {s: i for i, s in enumerate(states)}
    s_idx = model["s"].map(index).to_numpy()
    s2_idx = model["s2"].map(index).to_numpy()
    a = model["a"].to_numpy().astype(int)
    n = model["n"].to_numpy().astype(float)
    r = model["r"].to_numpy().astype(float)
    live = ~model["terminal"].to_numpy().astype(bool)
    cell = s_idx * 3 + a
    size = len(states) * 3
    visits = np.bincount(cell, weights=n, minlength=size)
    seen = visits > 0
    reward = np.bincount(cell, weights=r, minlength=size)
    q = np.where(seen, reward / np.where(seen, visits, 1.0), -np.inf)
    for _ in range(rounds):
        v = q.reshape(-1, 3).max(axis=1)
        v = np.where(np.isfinite(v), v, 0.0)
        future = np.bincount(cell, weights=n * np.where(live, v[s2_idx], 0.0), minlength=size)
        q = np.where(seen, (reward + discount * future) / np.where(seen, visits, 1.0), -np.inf)
    keep = np.nonzero(seen)[0]
    return pd.DataFrame({"asset": model["asset"].iloc[0], "state": states[keep // 3].astype("int32"),
                         "action": (keep % 3).astype("int32"), "q": np.round(q[keep], Q_DECIMALS),
                         "n": visits[keep].astype("int64")})


def fit_q(transitions: DataFrame, rounds: int = ROUNDS, discount: float = DISCOUNT) -> DataFrame:
    """Q(asset, state, action) after ``rounds`` updates; columns asset, state, action, q, n.

    The transition table is reduced in Spark (partial aggregation) to a model
    of at most 45 states x 3 actions x 45 next states per asset; each asset's
    model is then solved in one grouped task, so the rounds cost no shuffles.
    An asset whose data cannot be solved has no rows; the others are unaffected.
    """
    model = transition_model(transitions)
    ship_package(transitions.sparkSession)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            if pdf[["s", "s2", "r"]].isna().any(axis=None):
                raise ValueError("transitions without a state or reward")
            return _value_iteration(pdf, rounds, discount)
        except (ArithmeticError, LookupError, TypeError, ValueError):
            return pd.DataFrame({"asset": pd.Series(dtype=str), "state": pd.Series(dtype="int32"),
                                 "action": pd.Series(dtype="int32"), "q": pd.Series(dtype=float),
                                 "n": pd.Series(dtype="int64")})

    return model.groupBy("asset").applyInPandas(solve, Q_SCHEMA)


def greedy_actions(snapshots: DataFrame, q: DataFrame) -> DataFrame:
    """Best action for each asset's latest state; ties to the lowest code, unseen 0."""
    states = snapshots.select("asset", "date", state_key(F.col("features")).alias("state"))
    best = F.struct(F.col("q"), (-F.col("action")).alias("neg"))
    choice = (q.groupBy("asset", "state")
              .agg(F.max_by(F.col("action"), best).alias("action_code")))
    return (states.join(choice, ["asset", "state"], "left")
            .select("asset", "date", F.coalesce("action_code", F.lit(0)).cast("int").alias("action_code"))
            .withColumn("action", decode_action(F.col("action_code"))))

