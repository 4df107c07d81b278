"""Learned ensemble weights never do worse on the forecasts they are learned from."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.models.ensemble_weights import tune_ensemble_weights
from bourse.plans.forecasts import ensemble_weight_tuning

SCORES = "asset string, date date, model string, price double, last_close double"
BARS = "asset string, date date, close double"


def test_weights_move_to_the_better_model(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(21)]
    bars = [(a, d, 100.0 + n) for a in ("A", "B") for n, d in enumerate(days)]
    scores = []
    for asset in ("A", "B"):
        for n, day in enumerate(days[:-1]):
            scores += [(asset, day, "gru", 101.0 + n, 100.0 + n), (asset, day, "xgboost", 111.0 + n, 100.0 + n)]
    scores += [("A", days[-2], "late", 5.0, 100.0), ("A", days[0], "lstm", float("nan"), 100.0), ("A", days[1], "lstm", 9.0, None),
               (None, days[1], "rl", 1.0, 1.0), ("A", None, "rl", 1.0, 1.0), ("A", days[-1], "rl", 1.0, 1.0)]
    rows = {r["scheme"]: r for r in tune_ensemble_weights(spark.createDataFrame(scores, SCORES), spark.createDataFrame(bars, BARS)).collect()}
    # 20 dates: 4 to test; the outcome of the 16th date is known only on the first test date.
    fixed = rows["fixed"]
    assert fixed["weights"] == {"gru": 3.0, "xgboost": 3.0}
    assert (fixed["n_tuning"], fixed["n_test"]) == (30, 8)
    assert fixed["tuning_error"] == pytest.approx(sum(500 / (101 + n) for n in range(15)) / 15)
    assert fixed["test_error"] == pytest.approx(sum(500 / (101 + n) for n in range(16, 20)) / 4)
    tuned = rows["tuned"]
    assert tuned["weights"]["gru"] > 100 * tuned["weights"]["xgboost"] > 0
    assert tuned["tuning_error"] < 0.01 * fixed["tuning_error"] and tuned["test_error"] < 0.01 * fixed["test_error"]


def test_nothing_to_learn_from(spark):
    rows = tune_ensemble_weights(spark.createDataFrame([], SCORES), spark.createDataFrame([], BARS)).collect()
    assert [tuple(r) for r in rows] == [(s, {}, 0, None, 0, None) for s in ("fixed", "tuned")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_forecasts(spark, data_root, scale):
    first, again = ({r["scheme"]: r for r in ensemble_weight_tuning(spark, f"{data_root}/{scale}").collect()} for _ in range(2))
    assert first["tuned"]["weights"] == again["tuned"]["weights"]
    assert first["tuned"]["tuning_error"] <= first["fixed"]["tuning_error"]
    assert first["tuned"]["weights"].keys() == first["fixed"]["weights"].keys()
    assert min(first["tuned"]["weights"].values()) > 0
