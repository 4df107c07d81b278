"""Physical plan shapes: partitioned windows, JVM-only expressions, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bourse.plans import forecasts, history


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = forecasts.stored_trade_signals(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "scored_at" not in text
    bars = history.daily_returns(spark, f"{data_root}/sf0.001")
    assert "PushedFilters: [IsNotNull(date)]" in plan_text(bars)


def test_results_ignore_partition_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = history.features(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = history.features(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(one) == sorted(seven)


def test_refresh_ignores_feed_row_order(spark, data_root):
    from bourse.operators import ingest as G
    from bourse.sources import tables

    folder = f"{data_root}/sf0.001"
    feed = tables.bar_feed(spark, folder)
    shuffled = feed.orderBy(F.rand(seed=3)).repartition(5)
    args = (tables.bar_history(spark, folder), tables.instruments(spark, folder))
    a = G.refresh_bars(args[0], feed, args[1], "2027-01-01")
    b = G.refresh_bars(args[0], shuffled, args[1], "2027-01-01")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
