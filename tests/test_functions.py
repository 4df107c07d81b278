"""Boundary cases of the column functions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bourse.functions import names, scaling, signals


def test_deviation_grades_at_boundaries(spark):
    rows = [(110.0, 100.0), (109.99, 100.0), (130.0, 100.0), (float("nan"), 100.0),
            (float("inf"), 100.0), (None, 100.0), (50.0, 0.0)]
    df = spark.createDataFrame(rows, "price double, last_close double")
    dev = signals.deviation_pct(F.col("price"), F.col("last_close"))
    got = df.select(dev.alias("d"), signals.deviation_grade(dev).alias("g")).collect()
    assert [r["g"] for r in got] == ["warn", "ok", "bad", "bad", "bad", "unknown", "unknown"]
    assert math.isclose(got[0]["d"], 10.0) and math.isnan(got[3]["d"]) and math.isinf(got[4]["d"])


def test_trade_signal_bounds_and_codes(spark):
    rows = [(101.0, 100.0), (101.0001, 100.0), (99.0, 100.0), (98.999, 100.0), (5.0, 0.0),
            (-1.0, 100.0), (float("nan"), 100.0)]
    df = spark.createDataFrame(rows, "price double, last_close double")
    got = [r[0] for r in df.select(signals.trade_signal(F.col("price"), F.col("last_close"))).collect()]
    assert got == ["Hold", "Buy", "Hold", "Sell", "Buy", "Sell", "Hold"]
    codes = spark.createDataFrame([(0,), (1,), (2,), (3,), (-1,), (None,)], "c int")
    assert [r[0] for r in codes.select(signals.decode_action(F.col("c"))).collect()] == \
        ["Hold", "Buy", "Sell", "Hold", "Hold", "Hold"]


def test_scaling_identity_and_constant(spark):
    df = spark.createDataFrame([(5.0, 2.0, 6.0), (5.0, 5.0, 5.0), (5.0, None, None)],
                               "x double, lo double, hi double")
    out = df.select(scaling.minmax_scale(F.col("x"), F.col("lo"), F.col("hi")).alias("s"),
                    scaling.minmax_inverse(scaling.minmax_scale(F.col("x"), F.col("lo"), F.col("hi")),
                                           F.col("lo"), F.col("hi")).alias("back")).collect()
    assert out[0]["s"] == 0.75 and out[1]["s"] == 0.0 and out[0]["back"] == 5.0
    assert out[1]["back"] == 5.0
    ident = df.select(scaling.minmax_inverse(F.col("x"), F.col("lo"), F.col("hi"))).collect()
    assert ident[2][0] == 5.0


def test_names(spark):
    df = spark.createDataFrame([("KARO.CA",), ("QMIDX",), ("a b.CA.X",)], "t string")
    got = df.select(names.name_from_ticker(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in got] == ["KARO", "QMIDX", "a b"]
    img = spark.createDataFrame([("static/images/x.png",), ("x.png",), (None,)], "p string")
    assert [r[0] for r in img.select(names.image_file(F.col("p"))).collect()] == ["x.png", "x.png", None]
