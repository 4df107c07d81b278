"""Jobs that persist results: catalog appends, CSV loads, exports, feature tables."""

from __future__ import annotations

import datetime as dt
import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bourse.plans import catalog, forecasts, history
from bourse.sources import tables

CAT = "id bigint, name string, symbol string, image_url string"
ADDS = "add_id bigint, id bigint, name string, symbol string, image_url string, submitted_at timestamp_ntz"


def test_register_assets_keeps_keys_unique(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    path = os.path.join(root, "instruments")
    spark.createDataFrame([(1, "KARO", "KARO.CA", None), (2, "NILE", "NILE.CA", "x.png")], CAT) \
        .write.parquet(path)
    # made-up registrations: one new, one id clash, two repeating a new name
    adds = spark.createDataFrame([
        (1, 3, "DELTA", "DELTA.CA", None, None), (2, 1, "OTHER", "OTHER.CA", None, None),
        (3, 4, "TWIN", "TWIN.CA", None, None), (4, 5, "TWIN", "TWIN2.CA", None, None)], ADDS)
    report = {r["add_id"]: (r["status"], r["reason"]) for r in
              catalog.register_assets(spark, path, adds).collect()}
    assert report == {1: ("accepted", None), 2: ("rejected", "id_exists"),
                      3: ("rejected", "duplicate_in_batch"), 4: ("rejected", "duplicate_in_batch")}
    after = spark.read.parquet(path)
    assert after.count() == 3
    for col in ("id", "name", "symbol"):
        assert after.select(col).distinct().count() == 3


def test_export_predictions_header(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "predictions")
    preds = forecasts.daily_forecast_run(spark, f"{data_root}/sf0.001")
    forecasts.export_predictions(preds, out)
    lines = 0
    for name in glob.glob(os.path.join(out, "*.csv")):
        with open(name, newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["Asset", "Predicted_Price", "Action"]
        lines += len(rows) - 1
    assert lines == preds.count()


def test_feature_table_partitioned_by_asset(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="features-"), "features")
    built = history.build_feature_table(spark, f"{data_root}/sf0.001", out)
    assets = sorted(d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("asset="))
    assert assets == sorted(r[0] for r in built.select("asset").distinct().collect())
    one = spark.read.parquet(os.path.join(out, f"asset={assets[0]}"))
    dates = [r[0] for r in one.select("date").collect()]
    assert dates == sorted(dates)
    assert built.filter(F.col("macd").isNull()).count() == 0


def test_portfolio_answers_every_asset(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = tables.model_scores(spark, folder)
    wanted = spark.createDataFrame([("QMIDX",), ("NOPE",)], "asset string")
    got = {r["asset"]: r for r in forecasts.predict_portfolio(scores, wanted).collect()}
    assert got["NOPE"]["action"] == "Hold" and got["NOPE"]["status"] == "no_scores"
    assert got["QMIDX"]["status"] == "ok"


def test_cluster_without_shared_folder_is_an_error():
    from types import SimpleNamespace

    from bourse.session import ensure_checkpoint_dir

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster)


def test_half_visible_refresh_is_completed_by_a_rerun(spark, data_root):
    from bourse.plans import ingest as P
    from bourse.sources import tables

    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="refresh-")
    bars = os.path.join(root, "bars")
    history, feed, catalog = (t(spark, folder) for t in (tables.bar_history, tables.bar_feed, tables.instruments))
    P.initialize_bars_table(history, bars)
    out = P.run_daily_refresh(spark, bars, feed, catalog, root)
    report = spark.read.parquet(out["report"]).collect()
    # keep only one late session of the run, as if a write had been cut off
    part = os.path.join(bars, f"run={P.TODAY}")
    late = spark.createDataFrame(spark.read.parquet(part).orderBy("date", ascending=False).limit(1).collect())
    late.write.mode("overwrite").parquet(part)
    P.run_daily_refresh(spark, bars, feed, catalog, root)
    got, want = spark.read.parquet(bars).drop("run"), P.refreshed_bars(spark, folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sorted(spark.read.parquet(out["report"]).collect()) == sorted(report)


def test_feed_joins_need_no_broadcast(spark, data_root):
    """With automatic broadcasts off, no hint brings one back."""
    from bourse.plans import ingest as P

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (P.planned_feed_rows, P.merged_bars, P.refreshed_bars, P.refresh_report):
            plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_model_votes_and_stored_backtests(spark):
    """Made-up scores: a lone voter agrees with itself, and rewards add up to the gain."""
    from bourse.plans import forecasts as P

    day = dt.date(2024, 1, 1)
    close = [10.0, 11.0, 12.0, 11.0, 13.0]
    rows = [(i, "A", day + dt.timedelta(days=i), "gru", close[i % 5] * (1.1 if i % 2 else 0.9), None, close[i % 5])
            for i in range(20)]
    root = tempfile.mkdtemp(prefix="scores-")
    spark.createDataFrame(rows, "score_id long, asset string, date date, model string, price double, "
                                "action_code int, last_close double").write.parquet(f"{root}/model_scores.parquet")
    vote = P.model_vote_agreement(spark, root).first()
    assert (vote["scored"], vote["votes"], vote["agreements"], vote["agreement_share"]) == (20, 20, 20, 1.0)
    curve = P.stored_model_backtest(spark, root).orderBy("date").collect()
    assert len(curve) == 9 and abs(sum(r["reward"] for r in curve) - (curve[-1]["equity"] - 10_000)) < 1e-6


def test_feature_table_keeps_numeric_asset_names(spark):
    """Many exchanges use numbers as tickers; these names are made up."""
    root = tempfile.mkdtemp(prefix="numeric-")
    rows = [(name, dt.date(2024, 1, 1) + dt.timedelta(days=i), *[10.0 + i] * 4, 100.0, i + 1)
            for name in ("007", "1120", "1e3") for i in range(3)]
    (spark.createDataFrame(rows, "asset string, date date, open double, high double, low double, "
                                 "close double, volume double, file_row int")
     .write.parquet(os.path.join(root, "bar_history.parquet")))
    built = history.feature_build(spark, root)
    assert built.schema["asset"].dataType.simpleString() == "string"
    assert {r["asset"] for r in built.collect()} == {"007", "1120", "1e3"}
    assert built.where("asset = '007'").count() == 3


def test_model_store_lists_what_was_saved(spark, data_root):
    from bourse.plans import models

    folder = f"{data_root}/sf0.001"
    files = tables.read_table(spark, folder, "model_files").collect()
    scalers = {}
    for r in tables.read_table(spark, folder, "scaler_params").collect():
        scalers.setdefault((r["asset"], r["model"]), {})[r["column_name"]] = (r["lo"], r["hi"])
    found = {(r["asset"], r["model"]): r for r in models.model_store_round_trip(spark, folder).collect()}
    assert len(found) == len(files)
    for r in files:
        row, own, shared = found[r["asset"], r["model"]], scalers.get((r["asset"], r["model"])), scalers.get((r["asset"], None))
        assert (row["path"], row["feature_cols"], row["status"]) == (r["path"], r["feature_cols"], r["status"])
        assert row["scaler_kind"] == ("specific" if own else "generic" if shared else "none")
        assert {k: tuple(v) for k, v in (row["scaler"] or {}).items()} == (own or shared or {})


def test_refreshed_features_are_those_of_the_merged_series(spark, data_root):
    from bourse.plans import ingest

    folder = f"{data_root}/sf0.001"
    bars = ingest.refreshed_bars(spark, folder).toPandas().sort_values(["asset", "date"])
    found = ingest.refreshed_features(spark, folder).toPandas().sort_values(["asset", "date"])
    assert len(found) == len(bars) > tables.bar_history(spark, folder).select("asset", "date").distinct().count()
    mean = bars.groupby("asset")["close"].transform(lambda c: c.rolling(5).mean()).fillna(0)
    assert found["ma_5"].to_numpy() == pytest.approx(mean.to_numpy())


def test_portfolios_get_an_answer_for_each_known_asset(spark, data_root):
    folder = f"{data_root}/sf0.01"
    names = {r["id"]: r["name"] for r in tables.instruments(spark, folder).collect()}
    asked = {}
    for r in tables.read_table(spark, folder, "predict_requests").filter("portfolio_id is not null").collect():
        asked.setdefault(r["portfolio_id"], set()).add(r["asset_id"])
    found = {r["portfolio_id"]: r for r in forecasts.portfolio_forecasts(spark, folder).collect()}
    assert set(found) == set(asked)
    for portfolio, ids in asked.items():
        row = found[portfolio]
        assert set(row["unknown_ids"]) == {i for i in ids if i is not None and i not in names}
        assert set(row["results"]) == ({names[i] for i in ids if i in names} if row["status"] == "ok" else set())
