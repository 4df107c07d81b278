"""Models: saved ones forecast alike, scalers belong to their model, policies act."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from bourse.models import policy, pooled, sequence_trees
from bourse.operators import datasets as D
from bourse.plans import models
from bourse.plans.history import usable


def test_policy_prefers_rewarded_action(spark):
    day = dt.date(2024, 1, 1)
    state = [0.01, 1.0, 1.0, 1.0, 0.1, 0.1, 0.1, 50.0, 0.0]
    rows = []
    for i in range(20):
        for p in (0, 1):
            for a in (0, 1, 2):
                reward = {0: 0.0, 1: 0.01, 2: -0.01}[a]
                rows.append(("A", day + dt.timedelta(days=i), state, p, a, reward, state, i == 19))
    t = spark.createDataFrame(rows, "asset string, date date, state array<double>, position int, "
                                    "action int, reward double, next_state array<double>, "
                                    "terminal boolean")
    q = policy.fit_q(t, rounds=3)
    snap = spark.createDataFrame([("A", day, state), ("B", day, state)],
                                 "asset string, date date, features array<double>")
    got = {r["asset"]: r["action_code"] for r in policy.greedy_actions(snap, q).collect()}
    assert got == {"A": 1, "B": 0}


@pytest.fixture(scope="module")
def split(spark, data_root):
    from bourse.operators import datasets as D
    from bourse.plans.history import features

    rows = D.chronological_split(D.next_close_label(D.usable_rows(
        features(spark, f"{data_root}/sf0.001")))).cache()
    yield rows
    rows.unpersist()


def test_saved_price_model_forecasts_alike(spark, split):
    path = tempfile.mkdtemp(prefix="price-model-")
    model = pooled.fit(split, pooled.TreeParams(n_trees=5, max_depth=3))
    pooled.save(model, path)
    loaded = pooled.load(spark, path)
    report = pooled.evaluate(loaded, split).collect()
    assert len(report) == split.select("asset").distinct().count()
    assert all(r["rmse"] is not None and r["rmse"] >= 0 for r in report)
    rows = split.select("asset", "date", "close", "features")
    before, after = pooled.forecast(model, rows), pooled.forecast(loaded, rows)
    assert before.exceptAll(after).count() == 0 and after.count() == rows.count()


def test_forecasts_use_the_scalers_of_the_fit(spark, split):
    """A close scaler twice as wide must double the change that is forecast."""
    from pyspark.sql import functions as F

    model = pooled.fit(split, pooled.TreeParams(n_trees=5, max_depth=3))
    rows = split.select("asset", "date", "close", "features")
    wider = pooled.PriceModel(model.trees, model.feature_cols, model.scalers.withColumns(
        {c: F.when(F.col("column_name") == "close", F.col(c) * 2).otherwise(F.col(c)) for c in ("lo", "hi")}))
    both = pooled.forecast(model, rows).alias("a").join(pooled.forecast(wider, rows).alias("b"), ["asset", "date"])
    assert both.filter(F.abs(F.col("b.price") + F.col("a.last_close") - 2 * F.col("a.price")) > 1e-6).count() == 0
    typical = pooled.forecast(model, rows).selectExpr("percentile(abs(price / last_close - 1), 0.5)").first()[0]
    assert 0 < typical < 0.05


def test_training_run_isolates_a_failing_kind(spark, data_root, monkeypatch):
    from bourse.plans import models as M

    def broken(split, params=None):
        raise RuntimeError("learner unavailable")

    monkeypatch.setattr(M.pooled, "fit", broken)
    out = M.train_all(spark, f"{data_root}/sf0.001", store=tempfile.mkdtemp(prefix="train-")).collect()
    by_kind = {}
    for r in out:
        by_kind.setdefault(r["model"], set()).add(r["status"])
    assert by_kind == {"xgboost": {"failed: RuntimeError"}, "seq_linear": {"ok"}, "rl": {"ok"}}


def test_training_run_stores_every_kind_for_every_asset(spark, data_root):
    from bourse.plans import models as M

    store = tempfile.mkdtemp(prefix="train-")
    rows = M.train_all(spark, f"{data_root}/sf0.001", store=store).collect()
    assets = {r["asset"] for r in spark.read.parquet(f"{store}/features").select("asset").distinct().collect()}
    assert sorted((r["asset"], r["model"]) for r in rows) == sorted(
        (a, kind) for a in assets for kind in ("xgboost", "seq_linear", "rl"))
    assert {r["status"] for r in rows} == {"ok"}
    assert all(r["metric"] > 0 and r["n_test"] > 0 for r in rows if r["model"] == "seq_linear")
    usable = M.D.usable_rows(spark.read.parquet(f"{store}/features"))
    assert M.sequence.forecast(M.sequence.load(spark, f"{store}/seq_linear"), usable).count() == len(assets)


def test_assets_without_samples_are_skipped_by_the_sequence_model(spark, data_root):
    from bourse.plans import models as M
    from bourse.plans.history import features

    feats = features(spark, f"{data_root}/sf0.001").cache()
    short = feats.orderBy("asset", "date").limit(8).withColumn("asset", M.F.lit("short"))
    found = M.train_sequence(feats.unionByName(short), tempfile.mkdtemp(prefix="train-")).collect()
    assert {r["asset"]: (r["n_train"], r["status"]) for r in found}["short"] == (0, "skipped")
    assert sum(r["status"] == "ok" for r in found) == len(found) - 1
    feats.unpersist()


def test_one_broken_asset_leaves_the_policies_of_others(spark):
    day = dt.date(2024, 1, 1)
    state = [0.01, 1.0, 1.0, 1.0, 0.1, 0.1, 0.1, 50.0, 0.0]
    rows = [(a, day, state if a == "A" else None, 0, 1, 0.01, state, True) for a in ("A", "B")]
    t = spark.createDataFrame(rows, "asset string, date date, state array<double>, position int, "
                                    "action int, reward double, next_state array<double>, terminal boolean")
    assert {r["asset"] for r in policy.fit_q(t).collect()} == {"A"}


def test_later_bars_leave_a_year_as_it_was(spark, data_root):
    from pyspark.sql import functions as F

    from bourse.models.walk_forward import evaluate_years
    from bourse.operators import datasets as D
    from bourse.operators.bars import series_window
    from bourse.plans.history import usable

    rows = usable(spark, f"{data_root}/sf0.001", include_macd=False)

    def judged(bars):
        dated = bars.withColumn("target_date", F.lead("date").over(series_window()))
        return {r["year"]: r for r in evaluate_years(D.next_close_label(dated, with_vector=False)).collect()}

    every, until = judged(rows), judged(rows.filter("date < '2022-01-01'"))
    assert set(until) == {y for y in every if y < 2022} and len(until) > 2
    for year, row in until.items():
        assert (row["n_train"], row["n_test"]) == (every[year]["n_train"], every[year]["n_test"])
        assert row["model_error"] == pytest.approx(every[year]["model_error"])
    assert all(r["model_error"] <= 2 * r["naive_error"] for r in every.values() if r["n_train"] >= 1000)


def test_trained_models_answer_for_every_asset(spark, data_root, monkeypatch):
    from bourse.plans import models as M

    monkeypatch.setattr(M.pooled, "fit", lambda split: (_ for _ in ()).throw(RuntimeError("learner unavailable")))
    store = tempfile.mkdtemp(prefix="forecasts-")
    rows = M.train_and_forecast(spark, f"{data_root}/sf0.001", store).collect()
    by_asset = {}
    for r in rows:
        by_asset.setdefault(r["asset"], {})[r["model"]] = r
    assert by_asset and all(set(a) == {"tree", "sequence", "policy", "ensemble"} for a in by_asset.values())
    for answers in by_asset.values():
        assert answers["tree"]["price"] is None and answers["tree"]["action"] is None
        assert answers["policy"]["price"] is None
        assert answers["ensemble"]["price"] == pytest.approx(answers["sequence"]["price"])
        assert abs(answers["sequence"]["price"] / answers["sequence"]["last_close"] - 1) < 0.3
    again = M.sequence.forecast(M.sequence.load(spark, f"{store}/sequence"),
                                M.D.usable_rows(spark.read.parquet(f"{store}/features"))).collect()
    assert {r["asset"]: r["price"] for r in again} == {a: r["sequence"]["price"] for a, r in by_asset.items()}
    assert spark.read.parquet(f"{store}/sequence/report").filter("rmse is null").count() == 0


def test_noise_gets_fewer_trees_than_a_pattern(spark):
    """Made-up samples: the next change follows the last input, or nothing at all."""
    import numpy as np
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from bourse.models import sequence_trees as S

    rng = np.random.default_rng(3)
    inputs, noise = rng.normal(size=(1500, 6)), rng.normal(size=1500)
    trees = {}
    for name, change in (("pattern", np.tanh(2 * inputs[:, 5]) + 0.1 * noise), ("noise", noise)):
        rows = [(x.tolist(), 0.0, float(y), "train" if i < 1200 else "validation") for i, (x, y) in enumerate(zip(inputs, change))]
        samples = spark.createDataFrame(rows, "x array<double>, before double, y double, split string")
        samples = samples.withColumn("inputs", array_to_vector(F.col("x"))).cache()
        trees[name] = S.fit(samples, samples, most_trees=12).trees.getNumTrees
        samples.unpersist()
    assert trees["noise"] < trees["pattern"]


def test_sequence_model_reports_every_asset_and_repeats(spark, data_root):
    from bourse.operators import datasets as D
    from bourse.plans import models as M
    from bourse.plans.history import usable

    path = tempfile.mkdtemp(prefix="sequence-trees-")
    folder = f"{data_root}/sf0.001"
    found = {r["asset"]: r for r in M.sequence_model_fit(spark, folder, path).collect()}
    counts = {}
    for r in D.build_sequences(D.minmax_scale(usable(spark, folder))).groupBy("asset", "split").count().collect():
        counts.setdefault(r["asset"], {})[r["split"]] = r["count"]
    assert {a: (r["n_train"], r["n_validation"]) for a, r in found.items()} == {
        a: (c.get("train", 0), c.get("validation", 0)) for a, c in counts.items()}
    assert all(0 < r["val_mse"] < 0.05 for r in found.values() if r["status"] == "ok")


def test_trained_forecasts_vote_with_the_stored_models(spark, data_root):
    from bourse.functions.signals import MODEL_WEIGHTS
    from bourse.plans import models as M
    from bourse.sources import tables

    folder, path = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="price-model-")
    M.trained_price_model(M.checkpointed_features(spark, folder), path)
    found = M.trained_model_forecasts(spark, folder, path).collect()
    stored = {}
    for r in tables.model_scores(spark, folder).filter("model <> 'xgboost'").collect():
        stored.setdefault((r["asset"], r["date"]), []).append(r)
    assert found
    for r in found:
        prices = [(r["model_price"], 3)] + [
            (s["price"], MODEL_WEIGHTS.get(s["model"], 1)) for s in stored.get((r["asset"], r["date"]), [])
            if s["price"] is not None and 0 < s["price"] < float("inf")]
        assert r["predicted_price"] == pytest.approx(sum(p * w for p, w in prices) / sum(w for _, w in prices))
        change = r["model_price"] / r["last_close"] - 1
        assert r["model_action"] == ("Buy" if change > 0.01 else "Sell" if change < -0.01 else "Hold")


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sequence_samples_are_made_without_a_join(spark, data_root):
    """A join would shuffle every sample with its ten rows."""
    rows = usable(spark, f"{data_root}/sf0.001")
    samples = sequence_trees.change_samples(rows)
    assert "Join" not in plan_of(samples)
    closes = {(r["asset"], r["date"]): r["close_scaled"] for r in D.minmax_scale(rows).collect()}
    days = {}
    for asset, date in sorted(closes):
        days.setdefault(asset, []).append(date)
    for r in samples.collect():
        place = days[r["asset"]].index(r["date"])
        assert r["before"] == closes[r["asset"], days[r["asset"]][place - 1]]


def test_split_rows_are_worked_out_once(spark, data_root):
    assert "Window" not in plan_of(models._split_rows(usable(spark, f"{data_root}/sf0.001")))


def steps_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_scaled_without_a_shuffle(spark, data_root):
    split = models._split_rows(usable(spark, f"{data_root}/sf0.001"))
    scalers = D.fit_minmax(split).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        steps = steps_of(pooled._with_scalers(split, scalers, pooled.FEATURES))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in steps and "SortMergeJoin" not in steps


def test_training_steps_share_one_shuffle_by_asset(spark, data_root, monkeypatch, tmp_path):
    steps = []

    def look(rows):
        steps.append(steps_of(D.build_sequences(D.minmax_scale(rows))))
        raise ValueError("only the plan is looked at")

    monkeypatch.setattr(pooled, "fit", lambda *_: 1 / 0)
    monkeypatch.setattr(models.sequence, "fit", look)
    models.train_and_forecast(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert "Window" in steps[0] and "Exchange" not in steps[0].split("InMemoryRelation")[0]
