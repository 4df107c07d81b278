"""Training-set shapes, scaling laws and the trading ledger."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bourse.operators import backtest as BT
from bourse.operators import datasets as D
from bourse.operators import indicators as I

START = dt.date(2024, 1, 7)


def bars(spark, closes, asset="A"):
    rows = [(asset, START + dt.timedelta(days=i), c, c, c, c, 100.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "asset string, date date, open double, high double, "
                                       "low double, close double, volume double")


def usable(spark, closes):
    return D.usable_rows(I.add_features(bars(spark, closes)))


def test_split_and_sequence_sizes(spark):
    rows = usable(spark, [10.0 + (i % 5) for i in range(32)])
    split = D.chronological_split(D.next_close_label(rows)).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {"train": 24, "test": 7}
    samples = D.build_sequences(D.minmax_scale(rows))
    counts = {r["split"]: r["count"] for r in samples.groupBy("split").count().collect()}
    assert counts == {"train": 19, "validation": 3}
    first = samples.orderBy("date").first()
    assert len(first["x"]) == 10 and all(len(v) == 9 for v in first["x"])


def test_sequence_excludes_own_row(spark):
    rows = usable(spark, [float(i + 1) for i in range(15)])
    scaled = D.minmax_scale(rows).orderBy("date").collect()
    sample = D.build_sequences(D.minmax_scale(rows)).orderBy("date").first()
    assert sample["x"] == [r["features_scaled"] for r in scaled[:10]]
    assert sample["y"] == scaled[10]["close_scaled"]


def test_scaling_round_trip_and_constant_column(spark):
    rows = usable(spark, [5.0, 6.0, 7.5, 6.5] * 6)
    out = D.minmax_inverse(D.minmax_scale(rows)).collect()
    assert all(r["restored"] == pytest.approx(r["close"]) for r in out)
    const = D.minmax_scale(usable(spark, [10.0] * 12)).collect()
    assert all(r["close_scaled"] == 0 for r in const)


def test_latest_sequence_oldest_first(spark):
    rows = usable(spark, [float(i + 1) for i in range(25)])
    seq = D.latest_sequence(rows).collect()[0]
    closes_ma5 = [x[1] for x in seq["x"]]
    assert closes_ma5 == sorted(closes_ma5) and seq["last_close"] == 25.0
    assert D.latest_sequence(usable(spark, [1.0] * 9)).count() == 0


def test_transitions(spark):
    rows = usable(spark, [10.0 + (i % 3) for i in range(14)])
    t = D.build_transitions(rows)
    assert t.count() == 6 * 3
    last = t.filter("terminal").collect()
    assert len(last) == 6 and all(r["next_state"] == [0.0] * 9 for r in last)
    held = t.filter("position = 0 AND action = 0").collect()
    assert all(r["reward"] == 0 for r in held)


def ledger(closes, actions):
    cash, shares, out = 10_000.0, 0.0, []
    for k in range(10, len(closes) - 1):
        a = actions[k]
        if a == "Buy" and shares == 0:
            shares, cash = cash / closes[k], 0.0
        elif a == "Sell" and shares > 0:
            cash, shares = shares * closes[k], 0.0
        out.append((1 if shares > 0 else 0, cash + shares * closes[k + 1]))
    return out


def signals(spark, closes, actions):
    rows = [("A", START + dt.timedelta(days=i), c, a) for i, (c, a) in enumerate(zip(closes, actions))]
    return spark.createDataFrame(rows, "asset string, date date, close double, action string")


def test_hand_worked_ledger(spark):
    closes = [10.0] * 10 + [10.0, 10.0, 11.0, 12.0, 9.0, 10.0]
    actions = ["Hold"] * 10 + ["Sell", "Buy", "Buy", "Sell", "Hold", "Hold"]
    out = BT.backtest_signals(signals(spark, closes, actions)).orderBy("date").collect()
    assert [r["position"] for r in out] == [0, 1, 1, 0, 0]
    assert [r["equity"] for r in out] == pytest.approx([10000, 11000, 12000, 12000, 12000])
    assert [r["reward"] for r in out] == pytest.approx([0, 1000, 1000, 0, 0])


def test_backtest_matches_ledger_on_random_signals(spark):
    rnd = random.Random(7)
    closes = [round(50 + rnd.random() * 10, 2) for _ in range(80)]
    actions = [rnd.choice(["Buy", "Sell", "Hold"]) for _ in range(80)]
    out = BT.backtest_signals(signals(spark, closes, actions)).orderBy("date").collect()
    want = ledger(closes, actions)
    assert [(r["position"]) for r in out] == [p for p, _ in want]
    assert [r["equity"] for r in out] == pytest.approx([e for _, e in want], rel=1e-12)
    assert sum(r["reward"] for r in out) == pytest.approx(out[-1]["equity"] - 10_000)


def test_short_series_has_no_actions(spark):
    assert BT.backtest_signals(signals(spark, [1.0] * 11, ["Buy"] * 11)).count() == 0
    assert BT.backtest_signals(signals(spark, [1.0] * 12, ["Buy"] * 12)).count() == 1


def test_acting_rows(spark):
    closes = [10.0 + (i % 4) for i in range(32)]
    out = BT.backtest_signals(signals(spark, closes, ["Hold"] * 32))
    assert out.count() == 21
    assert out.agg(F.min("k"), F.max("k")).first() == (11, 31)


def test_summary_matches_ledger(spark):
    rnd = random.Random(11)
    closes = [round(20 + rnd.random() * 5, 2) for _ in range(60)]
    actions = [rnd.choice(["Buy", "Sell", "Hold"]) for _ in range(60)]
    curve = BT.backtest_signals(signals(spark, closes, actions))
    got = BT.summarize_backtest(curve).first()
    ledger_rows = ledger(closes, actions)
    equities = [e for _, e in ledger_rows]
    positions = [p for p, _ in ledger_rows]
    peak, worst = 10_000.0, 0.0
    for e in equities:
        peak = max(peak, e)
        worst = max(worst, 1 - e / peak)
    trades = sum(1 for prev, cur in zip([0] + positions, positions) if prev != cur)
    assert got["steps"] == len(equities)
    assert got["final_equity"] == pytest.approx(equities[-1], rel=1e-12)
    assert got["trades"] == trades
    assert got["max_drawdown"] == pytest.approx(worst, rel=1e-9, abs=1e-12)
