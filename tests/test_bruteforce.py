"""Whole-table checks against straightforward per-asset Python loops."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from bourse.plans import history, training_sets

FEATURES = ["daily_return", "ma_5", "ma_10", "ma_20", "volatility_5", "volatility_10",
            "volatility_20", "rsi", "macd"]


def clean_bars(folder):
    raw = pd.read_parquet(f"{folder}/bar_history.parquet")
    raw = raw[raw["date"].notna()].sort_values(["asset", "date", "file_row"], kind="mergesort")
    return raw.drop_duplicates(["asset", "date"], keep="first").reset_index(drop=True)


def num(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def ema(closes, span):
    a, out, e, gap = 2.0 / (span + 1), [], None, 0
    for x in closes:
        if x is None:
            gap += 1
        elif e is None:
            e, gap = x, 0
        else:
            k = (1 - a) ** (gap + 1)
            e, gap = (k * e + a * x) / (k + a), 0
        out.append(e)
    return out


def window(vals, i, n):
    if i + 1 < n:
        return None
    w = vals[i + 1 - n:i + 1]
    return None if any(v is None for v in w) else w


def features_of(series):
    closes = [num(c) for c in series["close"]]
    carried, last = [], None
    for c in closes:
        last = c if c is not None else last
        carried.append(last)
    e12, e26 = ema(closes, 12), ema(closes, 26)
    gains, losses = [], []
    rows = []
    for i, c in enumerate(closes):
        prev = carried[i - 1] if i else None
        ret = None if (i == 0 or carried[i] is None or prev in (None, 0)) else carried[i] / prev - 1
        change = None if i == 0 or c is None or closes[i - 1] is None else c - closes[i - 1]
        gains.append(change if change is not None and change > 0 else 0.0)
        losses.append(-change if change is not None and change < 0 else 0.0)
        row = {"daily_return": ret}
        for n in (5, 10, 20):
            w = window(closes, i, n)
            row[f"ma_{n}"] = None if w is None else sum(w) / n
            row[f"volatility_{n}"] = None if w is None else float(np.std(w, ddof=1))
        if i < 13:
            row["rsi"] = None
        else:
            g, l_ = sum(gains[i - 13:i + 1]) / 14, sum(losses[i - 13:i + 1]) / 14
            row["rsi"] = 100 - 100 / (1 + g / l_) if l_ > 0 else (100.0 if g > 0 else None)
        row["macd"] = None if e12[i] is None else e12[i] - e26[i]
        rows.append(row)
    out = pd.DataFrame(rows)
    out.insert(0, "date", series["date"].values)
    out.insert(0, "asset", series["asset"].values)
    for c in ["open", "high", "low", "close", "volume"]:
        out[c] = series[c].values
    return out.fillna(0.0)


@pytest.fixture(scope="module")
def expected(data_root):
    folder = f"{data_root}/sf0.01"
    bars = clean_bars(folder)
    return folder, pd.concat([features_of(g) for _, g in bars.groupby("asset", sort=True)])


def close_enough(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_feature_table_matches_loops(spark, expected):
    folder, want = expected
    got = history.features(spark, folder).toPandas()
    assert len(got) == len(want)
    merged = want.merge(got, on=["asset", "date"], suffixes=("_w", "_g"))
    assert len(merged) == len(want)
    for c in FEATURES + ["close", "volume"]:
        bad = [(w, g) for w, g in zip(merged[f"{c}_w"], merged[f"{c}_g"]) if not close_enough(w, g)]
        assert not bad, f"{c}: {len(bad)} differ, e.g. {bad[:3]}"


def test_snapshot_and_labels(spark, expected):
    folder, want = expected
    usable = want[want["close"] > 0]
    snap = history.latest_snapshots(spark, folder).toPandas().set_index("asset")
    last = want.sort_values("date").groupby("asset").tail(1).set_index("asset")
    for asset, row in last.iterrows():
        assert snap.loc[asset, "date"] == row["date"]
        assert all(close_enough(a, b) for a, b in zip(snap.loc[asset, "features"], row[FEATURES]))
    labelled = training_sets.labelled_rows(spark, folder).toPandas()
    assert len(labelled) == len(usable) - usable["asset"].nunique()
    nxt = usable.sort_values(["asset", "date"]).groupby("asset")["close"].shift(-1)
    want_targets = dict(zip(zip(usable.sort_values(["asset", "date"])["asset"],
                                usable.sort_values(["asset", "date"])["date"]), nxt))
    assert all(close_enough(t, want_targets[(a, d)]) for a, d, t in
               zip(labelled["asset"], labelled["date"], labelled["target"]))


def test_scalers_and_sequences(spark, expected):
    folder, want = expected
    usable = want[want["close"] > 0].sort_values(["asset", "date"])
    fit = training_sets.scaler_fit(spark, folder).toPandas()
    for _, r in fit.iterrows():
        col = usable.loc[usable["asset"] == r["asset"], r["column_name"]]
        assert close_enough(r["lo"], col.min()) and close_enough(r["hi"], col.max())
    seq = training_sets.latest_sequences(spark, folder).toPandas().set_index("asset")
    for asset, g in usable.groupby("asset"):
        if len(g) < 10:
            assert asset not in seq.index
            continue
        tail = g.tail(10)
        x = np.array([list(v) for v in seq.loc[asset, "x"]])
        assert np.allclose(x, tail[FEATURES].to_numpy(), rtol=1e-9, atol=1e-9)
    samples = training_sets.sequence_samples(spark, folder).toPandas()
    counts = usable.groupby("asset").size()
    assert len(samples) == int(sum(max(0, n - 10) for n in counts))


def test_scaler_drift_against_stored_rows(spark, expected):
    folder, want = expected
    usable = want[want["close"] > 0]
    stored = pd.read_parquet(f"{folder}/scaler_params.parquet")
    got = training_sets.scaler_drift(spark, folder).toPandas()
    assert len(got) == len(stored)
    for _, r in got.iterrows():
        col = usable.loc[usable["asset"] == r["asset"], r["column_name"]]
        if len(col) == 0:
            assert pd.isna(r["current_lo"]) and not r["stale"]
            continue
        assert close_enough(r["current_lo"], col.min()) and close_enough(r["current_hi"], col.max())
        assert r["stale"] == bool(col.min() < r["stored_lo"] or col.max() > r["stored_hi"])
