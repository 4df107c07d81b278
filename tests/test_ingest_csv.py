"""Ingest, fetch planning, date parsing and CSV layouts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bourse.functions.dates import day_name, is_trading_day, session_date
from bourse.operators import ingest as G

HIST = "asset string, date date, open double, high double, low double, close double, volume double, file_row int"
FEED = ("feed_row_id bigint, batch_id bigint, received_at timestamp_ntz, ticker string, "
        "bar_time string, open double, high double, low double, close double, volume double")
CAT = "id bigint, name string, symbol string, image_url string"
D7, D8 = dt.date(2024, 1, 7), dt.date(2024, 1, 8)
T0 = dt.datetime(2024, 1, 9, 1, 0)


def catalog(spark):
    return spark.createDataFrame([(1, "KARO", "KARO.CA", None)], CAT)


def test_session_dates(spark):
    texts = ["2024-01-07", "2024-01-07 00:00:00+02:00", "2024-01-07T00:00:00", "2024-02-30",
             "N/A", "", None, "2024-01-07 00:00:00", "2024-1-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(session_date(F.col("t"))).collect()]
    assert got == [D7, D7, D7, None, None, None, None, None, None]
    csv = [r[0] for r in df.select(session_date(F.col("t"), allow_iso_local=False)).collect()]
    assert csv[2] is None and csv[1] == D7


def test_trading_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),), (D7,)], "d date")
    got = df.select(is_trading_day(F.col("d")), day_name(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(False, "Friday"), (False, "Saturday"), (True, "Sunday")]


def test_stored_row_wins_and_feed_fills(spark):
    hist = spark.createDataFrame([("KARO", D7, 10.0, 10.0, 10.0, 10.0, 1.0, 1)], HIST)
    feed = spark.createDataFrame([
        (1, 1, T0, "KARO.CA", "2024-01-07", 99.0, 99.0, 99.0, 99.0, 1.0),
        (2, 1, T0, "KARO.CA", "2024-01-08 00:00:00+02:00", 11.0, 11.0, 11.0, 11.0, 1.0),
        (3, 2, T0 + dt.timedelta(days=1), "KARO.CA", "2024-01-08", 12.0, 12.0, 12.0, float("nan"), 1.0),
        (4, 2, T0, "ZZZ.CA", "2024-01-08", 1.0, 1.0, 1.0, 1.0, 1.0),
    ], FEED)
    merged = G.merge_bars(hist, feed, catalog(spark), "2027-01-01").orderBy("date").collect()
    assert [(r["close"], r["origin"]) for r in merged] == [(10.0, "stored"), (11.0, "feed")]
    refreshed = G.refresh_bars(hist, feed, catalog(spark), "2027-01-01")
    again = G.refresh_bars(refreshed.withColumn("file_row", F.lit(1)), feed, catalog(spark), "2027-01-01")
    assert sorted(refreshed.collect()) == sorted(again.collect())
    report = G.ingest_report(catalog(spark), hist, feed, "2027-01-01").collect()[0]
    assert (report["fetched"], report["inserted"], report["total"]) == (2, 1, 2)
    rejects = G.rejected_feed_rows(feed, catalog(spark)).collect()
    assert [r["reason"] for r in rejects] == ["unknown_ticker"]


def test_fetch_plan(spark):
    hist = spark.createDataFrame([("KARO", D7, 1.0, 1.0, 1.0, 1.0, 1.0, 1)], HIST)
    plan = G.plan_fetch(catalog(spark), hist, "2024-01-10").collect()[0]
    assert (plan["mode"], plan["start_date"], plan["end_date"]) == \
        ("incremental", D8, dt.date(2024, 1, 11))
    empty = spark.createDataFrame([], HIST)
    assert G.plan_fetch(catalog(spark), empty, "2024-01-10").collect()[0]["mode"] == "full"


# Made-up CSV exports: a flat file, a vendor layout and a file without volume.
FILES = {
    "AAA.csv": ["Date,Open,High,Low,Close,Volume", "2024-01-07,10.0,11.0,9.0,10.5,100",
                "2024-01-08 00:00:00+02:00,10.5,11.5,10.0,abc,1.5e3", "2024-01-07,1,1,1,1,1",
                "junk,1,1,1,1,1", ""],
    "BBB.csv": ["Price,Close,High,Low,Open,Volume", "Ticker,BBB.CA,BBB.CA,BBB.CA,BBB.CA,BBB.CA",
                "Date,,,,,", "2024-01-07,20.5,21.0,19.0,20.0,200"],
    "CCC.csv": ["timestamp,Open,High,Low,Close", "2024-01-07,1,1,1,1"],
}


def lines(spark, names):
    rows, i = [], 0
    for name in names:
        for n, text in enumerate(FILES[name], start=1):
            i += 1
            rows.append((i, name, n, text))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_refresh_job_is_rerunnable(spark):
    from bourse.plans.ingest import initialize_bars_table, run_daily_refresh

    root = tempfile.mkdtemp(prefix="refresh-")
    hist = spark.createDataFrame([("KARO", D7, 10.0, 10.0, 10.0, 10.0, 1.0, 1)], HIST)
    feed = spark.createDataFrame([
        (1, 1, T0, "KARO.CA", "2024-01-08", 11.0, 11.0, 11.0, 11.0, 1.0),
        (2, 1, T0, "KARO.CA", "bad", 11.0, 11.0, 11.0, 11.0, 1.0)], FEED)
    bars = os.path.join(root, "bars")
    initialize_bars_table(hist, bars)
    out = run_daily_refresh(spark, bars, feed, catalog(spark), os.path.join(root, "w1"), "2027-01-01")
    run_daily_refresh(spark, bars, feed, catalog(spark), os.path.join(root, "w2"), "2027-01-01")
    assert spark.read.parquet(bars).count() == 2
    assert spark.read.parquet(out["rejects"]).first()["reason"] == "bad_bar_time"


def test_arrival_order_ignores_session_zone(spark):
    hist = spark.createDataFrame([], HIST)
    # made-up deliveries inside a daylight-saving gap of the session zone
    early = dt.datetime(2024, 3, 10, 2, 30)
    late = dt.datetime(2024, 3, 10, 3, 10)
    feed = spark.createDataFrame([
        (2, 1, late, "KARO.CA", "2024-01-08", 1.0, 1.0, 1.0, 2.0, 1.0),
        (1, 1, early, "KARO.CA", "2024-01-08", 1.0, 1.0, 1.0, 1.0, 1.0)], FEED)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = G.refresh_bars(hist, feed, catalog(spark), "2027-01-01").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["close"] == 1.0


def python_session_date(text, allow_iso_local=True):
    import re

    if text is None:
        return None
    shapes = [r"\d{4}-\d{2}-\d{2}", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}"]
    if allow_iso_local:
        shapes.append(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")
    if not any(re.fullmatch(p, text) for p in shapes):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def test_session_dates_match_python_on_random_text(spark):
    import random

    rnd = random.Random(9)
    texts = [None, "", " ", "N/A"]
    for _ in range(600):
        y, m, d = rnd.randint(1990, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        day = f"{y:04d}-{m:02d}-{d:02d}"
        tail = rnd.choice(["", " 00:00:00+02:00", " 00:00:00-03:00", "T00:00:00", " 00:00:00",
                           "T00:00", "x", " 12:30:00+03:00", "Z"])
        texts.append(rnd.choice([day + tail, day.replace("-", "/") + tail, " " + day, day + " "]))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for allow in (True, False):
        got = [r[0] for r in df.select(session_date(F.col("t"), allow_iso_local=allow)).collect()]
        want = [python_session_date(t, allow) for t in texts]
        assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merging_twice_equals_merging_once(spark, data_root, scale):
    from bourse.sources import tables

    folder = f"{data_root}/{scale}"
    feed, cat = tables.bar_feed(spark, folder), tables.instruments(spark, folder)
    once = G.merge_bars(tables.bar_history(spark, folder), feed, cat, "2027-01-01")
    as_history = once.drop("origin").withColumn("file_row", F.lit(1))
    twice = G.merge_bars(as_history, feed, cat, "2027-01-01").drop("origin")
    once = once.drop("origin")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
