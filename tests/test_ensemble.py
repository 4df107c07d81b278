"""The vote cases worked by hand: weights, tie-breaks and invalid prices."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from bourse.operators import ensemble as E

DAY = dt.date(2024, 1, 8)
SCHEMA = ("score_id bigint, asset string, date date, model string, price double, "
          "action_code int, last_close double")
CODES = {"Hold": 0, "Buy": 1, "Sell": 2}

# xgboost, gru, lstm prices and the rl action; None abstains.
CASES = [
    ((103, 102, 98, "Hold"), 101.375, "Buy"),
    ((102, 98, None, None), 100.0, "Hold"),
    ((110, 98, None, None), 104.0, "Buy"),
    ((98, None, 104, "Buy"), 100.4, "Hold"),
    ((101, None, None, None), 101.0, "Hold"),
    ((-5, None, 102, None), 102.0, "Sell"),
    ((float("nan"), None, 102, None), 102.0, "Hold"),
    ((None, None, None, "Sell"), None, "Sell"),
]


def scores(spark, case):
    rows = []
    for i, (model, value) in enumerate(zip(("xgboost", "gru", "lstm", "rl"), case)):
        if value is None:
            continue
        price = None if model == "rl" else float(value)
        code = CODES[value] if model == "rl" else None
        rows.append((i, "A", DAY, model, price, code, 100.0))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("case,price,action", CASES)
def test_vote_cases(spark, case, price, action):
    row = E.predict_ensemble(scores(spark, case)).collect()[0]
    assert row["action"] == action
    assert (row["predicted_price"] is None) if price is None else row["predicted_price"] == pytest.approx(price)


def test_no_models_holds(spark):
    only_abstainer = spark.createDataFrame([(1, "A", DAY, "gru", None, None, 100.0)], SCHEMA)
    row = E.predict_ensemble(only_abstainer).collect()[0]
    assert row["predicted_price"] is None and row["action"] == "Hold" and row["n_votes"] == 0


def test_breakdown_lists_abstainers(spark):
    df = scores(spark, (103.123456, None, None, "Buy"))
    row = E.model_breakdown(df).collect()[0]
    bd = row["breakdown"]
    assert set(bd) == {"xgboost", "gru", "lstm", "rl"}
    assert bd["xgboost"]["price"] == pytest.approx(103.1235)
    assert bd["gru"]["action"] is None and bd["gru"]["weight"] == 3
    assert row["n_votes"] == 2


def test_single_model_zero_price(spark):
    df = spark.createDataFrame([(1, "A", DAY, "gru", 0.0, None, 100.0)], SCHEMA)
    row = E.predict_single(df, " GRU ").collect()[0]
    assert row["price"] is None and row["action"] == "Sell"
    with pytest.raises(ValueError):
        E.predict_single(df, "ensemble")


def python_vote(rows, last_close):
    weights = {"xgboost": 3, "gru": 3, "lstm": 2, "rl": 1}

    def signal(p):
        if math.isnan(p):
            return "Hold"
        if p > last_close * 1.01:
            return "Buy"
        if p < last_close * 0.99:
            return "Sell"
        return "Hold"

    num = den = 0
    tally = {"Buy": 0, "Sell": 0, "Hold": 0}
    for model, price, code in rows:
        w = weights.get(model, 1)
        if price is not None:
            vote = signal(price)
            if not math.isnan(price) and not math.isinf(price) and price > 0:
                num, den = num + w * price, den + w
        elif code is not None:
            vote = {1: "Buy", 2: "Sell"}.get(code, "Hold")
        else:
            continue
        tally[vote] += w
    price = num / den if den else None
    best = max(tally.values())
    leaders = [a for a, v in tally.items() if v == best]
    if len(leaders) == 1:
        return price, leaders[0]
    return price, (signal(price) if price is not None else "Hold")


def test_random_groups_match_python(spark):
    rnd = random.Random(5)
    prices = [None, float("nan"), float("inf"), -3.0, 0.0, 99.0, 100.0, 101.0, 100.99, 99.01, 104.0, 95.5]
    rows, expected = [], {}
    sid = 0
    for g in range(400):
        day = DAY + dt.timedelta(days=g)
        group = []
        for model in rnd.sample(["xgboost", "gru", "lstm", "rl", "seq_linear"], rnd.randint(0, 5)):
            price = None if model == "rl" else rnd.choice(prices)
            code = rnd.choice([None, 0, 1, 2, 3, -1]) if model == "rl" else None
            group.append((model, price, code))
            sid += 1
            rows.append((sid, "A", day, model, price, code, 100.0))
        if group:
            expected[day] = python_vote(group, 100.0)
    got = E.predict_ensemble(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(expected)
    for r in got:
        price, action = expected[r["date"]]
        assert r["action"] == action, (r, price, action)
        assert (r["predicted_price"] is None and price is None) or r["predicted_price"] == pytest.approx(price)
