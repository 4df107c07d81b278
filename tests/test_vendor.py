"""Splits leave no jump in returns; versions and audits follow the vendor's deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators import vendor as V


def test_splits_leave_no_jump(spark):
    """Made-up bars: a 2:1 split, then a 1:3 reverse split, with missing values."""
    closes = [100.0, 101.0, 50.0, 51.0, 153.0, 150.0]
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), c, float("nan"), None, c, 60.0) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "asset string, date date, open double, high double, low double, close double, volume double")
    found = V.adjust_for_splits(bars).orderBy("date").collect()
    adjusted = [r.close for r in found]
    assert adjusted == pytest.approx([150.0, 151.5, 150.0, 153.0, 153.0, 150.0])
    assert all(0.95 < b / a < 1.05 for a, b in zip(adjusted, adjusted[1:]))
    assert [r.factor for r in found] == pytest.approx([1.5, 1.5, 3, 3, 1, 1])
    assert found[0].volume == pytest.approx(40.0) and found[0].high is None and found[0].low is None
