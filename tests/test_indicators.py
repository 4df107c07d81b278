"""Hand-worked indicator cases and a brute-force EMA check."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bourse.operators import indicators as I

START = dt.date(2024, 1, 7)


def bars(spark, closes, asset="A"):
    rows = [(asset, START + dt.timedelta(days=i), c, c, c, c, 100.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "asset string, date date, open double, high double, "
                                       "low double, close double, volume double")


def column(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def test_rising_series(spark):
    f = column(I.add_features(bars(spark, [float(x) for x in range(1, 31)])), "macd")
    out = I.add_features(bars(spark, [float(x) for x in range(1, 31)])).orderBy("date").collect()
    assert all(out[0][c] == 0 for c in I.FEATURES)
    assert out[1]["daily_return"] == pytest.approx(1.0)
    assert f[1] == pytest.approx(0.079772, abs=1e-6)
    assert out[3]["ma_5"] == 0 and out[4]["ma_5"] == pytest.approx(3.0)
    assert out[4]["volatility_5"] == pytest.approx(1.581139, abs=1e-6)
    assert out[12]["rsi"] == 0 and out[13]["rsi"] == pytest.approx(100.0)


def test_flat_and_falling_rsi(spark):
    flat = I.add_features(bars(spark, [10.0] * 30)).collect()
    assert all(r["rsi"] == 0 and r["macd"] == 0 and r["daily_return"] == 0 for r in flat)
    falling = I.add_features(bars(spark, [float(x) for x in range(30, 0, -1)])).collect()
    assert all(r["rsi"] == 0 for r in falling)


def test_alternating_rsi(spark):
    closes = [10.0 if i % 2 == 0 else 11.0 for i in range(30)]
    rsi = column(I.with_rsi(bars(spark, closes)), "rsi")
    assert rsi[12] is None
    assert rsi[13] == pytest.approx(53.846154, abs=1e-6)
    assert rsi[14] == pytest.approx(50.0)


def test_missing_close_carried_and_held(spark):
    df = bars(spark, [10.0, None, 12.0])
    assert column(I.with_daily_return(df), "daily_return") == [None, pytest.approx(0.0), pytest.approx(0.2)]
    ema = column(I.with_ema(df), "ema_12")
    assert ema[0] == 10 and ema[1] == 10 and ema[2] == pytest.approx(10.353741, abs=1e-6)


def test_nan_close_is_missing(spark):
    df = bars(spark, [10.0, float("nan"), 12.0])
    assert column(I.with_ema(df), "ema_12")[2] == pytest.approx(10.353741, abs=1e-6)
    assert column(I.with_gain_loss(df), "change") == [None, None, None]


def test_zero_previous_close_gives_null_return(spark):
    assert column(I.with_daily_return(bars(spark, [0.0, 5.0])), "daily_return") == [None, None]


def brute_ema(closes, span):
    a = 2.0 / (span + 1)
    out, e, gap = [], None, 0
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


def test_ema_matches_recurrence(spark):
    closes = [None, 5.0, 5.5, None, None, 6.25, 6.0, 7.5, None, 7.0] * 4
    got = I.with_ema(bars(spark, closes)).orderBy("date").collect()
    for span in (12, 26):
        want = brute_ema(closes, span)
        for g, w in zip(got, want):
            assert (g[f"ema_{span}"] is None and w is None) or math.isclose(g[f"ema_{span}"], w, rel_tol=1e-12)


def test_assets_do_not_affect_each_other(spark):
    a = bars(spark, [float(x) for x in range(1, 40)], "A")
    b = bars(spark, [float(x % 7) + 1 for x in range(1, 40)], "B")
    alone = I.add_features(a).orderBy("date").collect()
    together = I.add_features(a.unionByName(b)).filter(F.col("asset") == "A").orderBy("date").collect()
    assert alone == together


def test_later_bars_do_not_change_earlier_rows(spark):
    closes = [float(x % 11) + 3 for x in range(60)]
    short = I.add_features(bars(spark, closes[:40])).orderBy("date").collect()
    longer = I.add_features(bars(spark, closes)).orderBy("date").collect()[:40]
    assert short == longer
