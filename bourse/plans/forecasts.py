"""Stored model outputs turned into signals, ensembles and answers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.signals import (
    HOLD, MODEL_KINDS, decode_action, deviation_grade, deviation_pct, trade_signal,
)
from bourse.models.ensemble_weights import tune_ensemble_weights
from bourse.operators import backtest as BT
from bourse.operators import ensemble as E
from bourse.operators import evaluation as V
from bourse.plans.ingest import REFRESHED_BARS_SQL, refreshed_bars
from bourse.session import scratch_root
from bourse.sources import tables


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return tables.model_scores(spark, folder)


def stored_trade_signals(spark: SparkSession, folder: str) -> DataFrame:
    return E.trade_signals(_scores(spark, folder))


def stored_policy_actions(spark: SparkSession, folder: str) -> DataFrame:
    return E.decoded_actions(_scores(spark, folder))


def ensemble_prices(spark: SparkSession, folder: str) -> DataFrame:
    return E.ensemble_price(_scores(spark, folder))


def ensemble_votes(spark: SparkSession, folder: str) -> DataFrame:
    return E.ensemble_vote(_scores(spark, folder))


def model_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    return E.model_breakdown(_scores(spark, folder))


def single_model_forecasts(spark: SparkSession, folder: str,
                           model_type: str = "xgboost") -> DataFrame:
    return E.predict_single(_scores(spark, folder), model_type)


def ensemble_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return E.predict_ensemble(_scores(spark, folder))


def forecast_deviation_grades(spark: SparkSession, folder: str) -> DataFrame:
    return E.deviation_grades(_scores(spark, folder))


def latest_forecasts(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Each catalog asset's ensemble at its latest scored date.

    Scores are first cut to the catalog (a semi join against the name
    column), then to each asset's latest date, so the ensemble aggregate
    only sees the rows it answers with.
    """
    names = catalog.select(F.col("name").alias("asset"))
    listed = scores.join(names, "asset", "left_semi")
    combined = E.predict_ensemble(E.latest_rows(listed))
    return (catalog.select(F.col("name").alias("asset"))
            .join(combined, "asset", "left")
            .select("asset", "date", "last_close", "predicted_price",
                    F.coalesce(F.col("action"), F.lit(HOLD)).alias("action")))


def daily_forecast_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every catalog asset, export the predictions as CSV and return them.

    The forecasts are written once to ``out_dir`` (a fresh folder by default)
    and both the export and the caller read that table.
    """
    out_dir = out_dir or scratch_root(spark, "daily-forecast")
    path = os.path.join(out_dir, "forecasts")
    latest_forecasts(tables.instruments(spark, folder), _scores(spark, folder)).write.mode("overwrite").parquet(path)
    predictions = spark.read.parquet(path)
    export_predictions(predictions, os.path.join(out_dir, "csv"))
    return predictions


def export_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``Asset,Predicted_Price,Action`` as CSV, one line per asset.

    Tasks write in parallel; every part file starts with the header line, so
    any file can be read on its own.
    """
    (predictions.select(F.col("asset").alias("Asset"),
                        F.col("predicted_price").alias("Predicted_Price"),
                        F.col("action").alias("Action"))
     .write.mode("overwrite").option("header", True).csv(path))


def latest_answers(scores: DataFrame) -> DataFrame:
    """Per asset at its latest date: the ensemble and each model's answer.

    One grouped aggregate gives a wide row per asset; ``inline`` turns it into
    five rows ``(asset, model_type, price, action)``.
    """
    latest = E.with_votes(E.latest_rows(scores))
    singles = []
    for kind in MODEL_KINDS:
        price, action = E.single_model_aggregates(kind)
        singles += [price, action]
    wide = E.finish_ensemble(latest.groupBy("asset").agg(*E.ensemble_aggregates(), *singles))
    rows = F.array(
        F.struct(F.lit("ensemble").alias("model_type"), F.col("predicted_price").alias("price"),
                 F.col("action").alias("action")),
        *[F.struct(F.lit(k).alias("model_type"), F.col(f"{k}_price").alias("price"),
                   F.col(f"{k}_action").alias("action")) for k in MODEL_KINDS])
    return wide.select("asset", F.inline(rows))


def serve_requests(requests: DataFrame, catalog: DataFrame, scores: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Answer prediction requests by catalog id and model type.

    Bad requests are flagged with a status rather than failing the batch.
    ``keep`` names request columns to carry along.
    """
    raw = F.lower(F.trim(F.col("model_type")))
    default = F.when(F.col("portfolio_id").isNull(), F.lit("ensemble")).otherwise(F.lit("xgboost"))
    resolved = F.when(raw.isNull() | (raw == ""), default).otherwise(raw)
    known = resolved.isin("ensemble", *MODEL_KINDS)
    ids = catalog.select(F.col("id").alias("asset_id"), F.col("name").alias("asset_name"))
    staged = (requests.withColumn("model_type", resolved)
              .withColumn("_known", known)
              .join(ids, "asset_id", "left"))
    status = (F.when(~F.col("_known"), F.lit("unknown_model"))
              .when(F.col("asset_name").isNull(), F.lit("unknown_asset"))
              .otherwise(F.lit("ok")))
    answers = latest_answers(scores).withColumnRenamed("asset", "asset_name")
    ok = status == "ok"
    return (staged.withColumn("status", status)
            .join(answers, ["asset_name", "model_type"], "left")
            .select("request_id", "asset_id", "asset_name", "model_type",
                    F.when(ok, F.col("price")).alias("predicted_price"),
                    F.when(ok, F.coalesce(F.col("action"), F.lit(HOLD))).alias("action"),
                    "status", *keep))


def predict_request_serving(spark: SparkSession, folder: str) -> DataFrame:
    return serve_requests(tables.read_table(spark, folder, "predict_requests"),
                          tables.instruments(spark, folder), _scores(spark, folder))


def diagnose(scores: DataFrame) -> DataFrame:
    """Each model's latest forecast and the ensemble's, graded against the close."""
    latest = E.with_votes(E.latest_rows(scores))
    models = latest.select("asset", "date", "last_close", "model", "price",
                           F.col("vote").alias("action"), F.col("weight").cast("int").alias("weight"))
    ensemble = (E.finish_ensemble(latest.groupBy("asset", "date").agg(*E.ensemble_aggregates()))
                .select("asset", "date", "last_close", F.lit(E.ENSEMBLE).alias("model"),
                        F.col("predicted_price").alias("price"), "action",
                        F.lit(None).cast("int").alias("weight")))
    dev = deviation_pct(F.col("price"), F.col("last_close"))
    return (models.unionByName(ensemble)
            .withColumn("deviation_pct", dev)
            .withColumn("grade", deviation_grade(F.col("deviation_pct"))))


def ensemble_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return diagnose(_scores(spark, folder))


def policy_backtest(scores: DataFrame) -> DataFrame:
    """Replay stored policy actions on the closes the policy saw."""
    rl = (scores.filter((F.col("model") == "rl") & (F.col("last_close") > 0))
          .select("asset", "date", F.col("last_close").alias("close"),
                  decode_action(F.col("action_code")).alias("action")))
    return BT.backtest_signals(rl).select("asset", "date", "close", "action", "position",
                                          "equity", "reward")


def policy_signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return policy_backtest(_scores(spark, folder))


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the tests compare each query with it.
VOTED_SCORES_CTE = """
voted AS (
  SELECT *,
    CASE model WHEN 'xgboost' THEN 3 WHEN 'gru' THEN 3 WHEN 'lstm' THEN 2 WHEN 'rl' THEN 1
               ELSE 1 END AS weight,
    CASE WHEN price IS NOT NULL THEN
           CASE WHEN isnan(price) THEN 'Hold' WHEN price > last_close * 1.01 THEN 'Buy'
                WHEN price < last_close * 0.99 THEN 'Sell' ELSE 'Hold' END
         WHEN action_code IS NOT NULL THEN
           CASE action_code WHEN 1 THEN 'Buy' WHEN 2 THEN 'Sell' ELSE 'Hold' END
    END AS vote,
    coalesce(price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND price > 0, false)
      AS valid
  FROM model_scores)
"""

_ENSEMBLE_CTE = f"""
{VOTED_SCORES_CTE},
agg AS (
  SELECT asset, date, max(last_close) AS last_close,
    sum(CASE WHEN valid THEN weight * price END) AS num,
    sum(CASE WHEN valid THEN weight END) AS den,
    coalesce(sum(CASE WHEN vote = 'Buy' THEN weight END), 0)::INT AS buy_weight,
    coalesce(sum(CASE WHEN vote = 'Sell' THEN weight END), 0)::INT AS sell_weight,
    coalesce(sum(CASE WHEN vote = 'Hold' THEN weight END), 0)::INT AS hold_weight,
    count(*)::INT AS n_models, count(vote)::INT AS n_votes
  FROM voted GROUP BY asset, date),
ens AS (
  SELECT *, CASE WHEN den IS NULL THEN NULL ELSE num / den END AS predicted_price,
    coalesce(den, 0)::INT AS price_weight FROM agg),
decided AS (
  SELECT *, CASE
      WHEN buy_weight > sell_weight AND buy_weight > hold_weight THEN 'Buy'
      WHEN sell_weight > buy_weight AND sell_weight > hold_weight THEN 'Sell'
      WHEN hold_weight > buy_weight AND hold_weight > sell_weight THEN 'Hold'
      WHEN predicted_price IS NULL THEN 'Hold'
      WHEN predicted_price > last_close * 1.01 THEN 'Buy'
      WHEN predicted_price < last_close * 0.99 THEN 'Sell'
      ELSE 'Hold' END AS action
  FROM ens)
"""

STORED_TRADE_SIGNALS_SQL = f"""
WITH {VOTED_SCORES_CTE}
SELECT score_id, asset, date, model, price, last_close, vote AS action
FROM voted WHERE price IS NOT NULL
"""

STORED_POLICY_ACTIONS_SQL = """
SELECT score_id, asset, date, model, action_code,
       CASE action_code WHEN 1 THEN 'Buy' WHEN 2 THEN 'Sell' ELSE 'Hold' END AS action
FROM model_scores WHERE action_code IS NOT NULL
"""

ENSEMBLE_PRICES_SQL = f"WITH {_ENSEMBLE_CTE} SELECT asset, date, predicted_price, price_weight FROM decided"

ENSEMBLE_VOTES_SQL = f"""
WITH {_ENSEMBLE_CTE}
SELECT asset, date, buy_weight, sell_weight, hold_weight, action FROM decided
"""

ENSEMBLE_FORECASTS_SQL = f"""
WITH {_ENSEMBLE_CTE}
SELECT asset, date, last_close, predicted_price, action, n_models, n_votes FROM decided
"""

SINGLE_MODEL_FORECASTS_SQL = f"""
WITH {VOTED_SCORES_CTE},
keys AS (SELECT DISTINCT asset, date FROM model_scores),
x AS (SELECT asset, date, price, vote FROM voted WHERE model = 'xgboost')
SELECT k.asset, k.date, 'xgboost' AS model,
       CASE WHEN x.price = 0 THEN NULL ELSE x.price END AS price,
       coalesce(x.vote, 'Hold') AS action
FROM keys k LEFT JOIN x ON k.asset = x.asset AND k.date = x.date
"""

FORECAST_DEVIATION_GRADES_SQL = """
WITH d AS (
  SELECT score_id, asset, date, model,
    CASE WHEN price IS NULL OR last_close = 0 THEN NULL
         ELSE abs(price - last_close) / last_close * 100 END AS deviation_pct
  FROM model_scores)
SELECT *, CASE WHEN deviation_pct IS NULL THEN 'unknown' WHEN isnan(deviation_pct) THEN 'bad'
               WHEN deviation_pct < 10 THEN 'ok' WHEN deviation_pct < 30 THEN 'warn'
               ELSE 'bad' END AS grade
FROM d
"""

DAILY_FORECAST_RUN_SQL = f"""
WITH {_ENSEMBLE_CTE},
latest AS (SELECT asset, max(date) AS d FROM model_scores GROUP BY asset)
SELECT i.name AS asset, e.date, e.last_close, e.predicted_price, coalesce(e.action, 'Hold') AS action
FROM instruments i
LEFT JOIN latest l ON l.asset = i.name
LEFT JOIN decided e ON e.asset = l.asset AND e.date = l.d
"""

_LATEST_CTE = "latest AS (SELECT asset, max(date) AS d FROM model_scores GROUP BY asset)"

PREDICT_REQUEST_SERVING_SQL = f"""
WITH {_ENSEMBLE_CTE}, {_LATEST_CTE},
req AS (
  SELECT r.*, CASE WHEN coalesce(lower(trim(model_type)), '') = ''
                   THEN CASE WHEN portfolio_id IS NULL THEN 'ensemble' ELSE 'xgboost' END
                   ELSE lower(trim(model_type)) END AS mt
  FROM predict_requests r),
kinds AS (SELECT asset, d, unnest(['xgboost', 'gru', 'lstm', 'rl']) AS mt FROM latest),
ans AS (
  SELECT e.asset, 'ensemble' AS mt, e.predicted_price AS price, e.action
  FROM decided e JOIN latest l ON l.asset = e.asset AND l.d = e.date
  UNION ALL
  SELECT k.asset, k.mt, CASE WHEN v.price = 0 THEN NULL ELSE v.price END, coalesce(v.vote, 'Hold')
  FROM kinds k LEFT JOIN voted v ON v.asset = k.asset AND v.date = k.d AND v.model = k.mt),
resolved AS (
  SELECT r.request_id, r.asset_id, i.name AS asset_name, r.mt AS model_type,
    CASE WHEN r.mt NOT IN ('ensemble', 'xgboost', 'gru', 'lstm', 'rl') THEN 'unknown_model'
         WHEN i.name IS NULL THEN 'unknown_asset' ELSE 'ok' END AS status
  FROM req r LEFT JOIN instruments i ON i.id = r.asset_id)
SELECT r.request_id, r.asset_id, r.asset_name, r.model_type,
  CASE WHEN r.status = 'ok' THEN a.price END AS predicted_price,
  CASE WHEN r.status = 'ok' THEN coalesce(a.action, 'Hold') END AS action, r.status
FROM resolved r LEFT JOIN ans a ON a.asset = r.asset_name AND a.mt = r.model_type
"""

ENSEMBLE_DIAGNOSIS_SQL = f"""
WITH {_ENSEMBLE_CTE}, {_LATEST_CTE},
rows_ AS (
  SELECT v.asset, v.date, v.last_close, v.model, v.price, v.vote AS action, v.weight::INT AS weight
  FROM voted v JOIN latest l ON l.asset = v.asset AND l.d = v.date
  UNION ALL
  SELECT e.asset, e.date, e.last_close, 'ensemble', e.predicted_price, e.action, NULL
  FROM decided e JOIN latest l ON l.asset = e.asset AND l.d = e.date),
dev AS (
  SELECT *, CASE WHEN price IS NULL OR last_close = 0 THEN NULL
                 ELSE abs(price - last_close) / last_close * 100 END AS deviation_pct FROM rows_)
SELECT *, CASE WHEN deviation_pct IS NULL THEN 'unknown' WHEN isnan(deviation_pct) THEN 'bad'
               WHEN deviation_pct < 10 THEN 'ok' WHEN deviation_pct < 30 THEN 'warn'
               ELSE 'bad' END AS grade
FROM dev
"""

POLICY_BACKTEST_SQL = """
WITH rl AS (
  SELECT asset, date, last_close AS close,
    CASE action_code WHEN 1 THEN 'Buy' WHEN 2 THEN 'Sell' ELSE 'Hold' END AS action
  FROM model_scores WHERE model = 'rl' AND last_close > 0),
num AS (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) AS k,
         count(*) OVER (PARTITION BY asset) AS n,
         lead(close) OVER (PARTITION BY asset ORDER BY date) AS next_close FROM rl),
acting AS (SELECT * FROM num WHERE k >= 11 AND k <= n - 1),
pos AS (
  SELECT *, coalesce(last_value(CASE action WHEN 'Buy' THEN 1 WHEN 'Sell' THEN 0 END IGNORE NULLS)
           OVER (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
           AS position FROM acting),
eq AS (
  SELECT *, 10000 * product(CASE WHEN position = 1 THEN next_close / close ELSE 1.0 END)
           OVER (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS equity FROM pos)
SELECT asset, date, close, action, position, equity,
       equity - coalesce(lag(equity) OVER (PARTITION BY asset ORDER BY date), 10000) AS reward
FROM eq
"""


def predict_portfolio(scores: DataFrame, assets: DataFrame, model_type: str = "ensemble") -> DataFrame:
    """One answer per requested asset from its latest scores, for one model type.

    ``assets`` has an ``asset`` column.  Scores are cut to the requested
    assets before anything is computed; an asset without scores gets no
    price and Hold rather than failing the portfolio.
    """
    kind = (model_type or "ensemble").strip().lower()
    if kind != "ensemble":
        E.normalize_model_type(kind)
    wanted = assets.select("asset").distinct()
    answers = (latest_answers(scores.join(wanted, "asset", "left_semi"))
               .filter(F.col("model_type") == kind))
    return (wanted.join(answers, "asset", "left")
            .select("asset", F.lit(kind).alias("model_type"),
                    F.col("price").alias("predicted_price"),
                    F.coalesce(F.col("action"), F.lit(HOLD)).alias("action"),
                    F.when(F.col("price").isNull() & F.col("action").isNull(), F.lit("no_scores"))
                    .otherwise(F.lit("ok")).alias("status")))


def summarize_portfolios(served: DataFrame) -> DataFrame:
    """Per portfolio call: its model type and how its requests were answered."""
    ok = F.col("status") == "ok"

    def count(cond):
        return F.count_if(cond).cast("bigint")

    return (served.filter(F.col("portfolio_id").isNotNull())
            .groupBy("portfolio_id")
            .agg(F.min("model_type").alias("model_type"),
                 F.count(F.lit(1)).alias("requests"),
                 count(ok).alias("answered"),
                 count(F.col("status") == "unknown_asset").alias("unknown_asset"),
                 count(F.col("status") == "unknown_model").alias("unknown_model"),
                 count(ok & F.col("predicted_price").isNull()).alias("without_price"),
                 count(F.col("action") == "Buy").alias("buy"),
                 count(F.col("action") == "Sell").alias("sell"),
                 count(F.col("action") == "Hold").alias("hold")))


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    requests = tables.read_table(spark, folder, "predict_requests")
    served = serve_requests(requests, tables.instruments(spark, folder), _scores(spark, folder),
                            keep=("portfolio_id",))
    return summarize_portfolios(served)


def portfolio_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """One answer per portfolio call: a forecast and action for every asset on its list.

    The call's first request names the model.  Unknown asset ids are listed,
    and an unknown model gives no forecasts; neither fails the call.
    """
    asked = tables.read_table(spark, folder, "predict_requests").filter(F.col("portfolio_id").isNotNull())
    raw = F.lower(F.trim(F.min_by("model_type", "request_id")))
    calls = asked.groupBy("portfolio_id").agg(
        F.when(raw.isNull() | (raw == ""), F.lit("xgboost")).otherwise(raw).alias("model"))
    names = tables.instruments(spark, folder).select(F.col("id").alias("asset_id"), F.col("name").alias("asset"))
    answers = latest_answers(_scores(spark, folder)).withColumnRenamed("model_type", "model")
    known = F.col("asset").isNotNull() & F.col("model").isin("ensemble", *MODEL_KINDS)
    answer = F.struct(F.col("asset"), F.struct(F.col("price").alias("predicted_price"),
                                               F.coalesce(F.col("action"), F.lit(HOLD)).alias("action")))
    return (asked.select("portfolio_id", "asset_id").distinct()
            .join(calls, "portfolio_id").join(names, "asset_id", "left").join(answers, ["asset", "model"], "left")
            .groupBy("portfolio_id", "model")
            .agg(F.map_from_entries(F.collect_list(F.when(known, answer))).alias("results"),
                 F.array_sort(F.collect_set(F.when(F.col("asset").isNull(), F.col("asset_id")))).alias("unknown_ids"))
            .select("portfolio_id", "model",
                    F.when(F.col("model").isin("ensemble", *MODEL_KINDS), F.lit("ok"))
                    .otherwise(F.lit("unknown_model")).alias("status"), "results", "unknown_ids"))


def stored_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Trade each stored price model's own signals on the closes it saw."""
    close = F.col("last_close")
    rows = (_scores(spark, folder)
            .filter((F.col("model") != "rl") & (close > 0) & ~F.isnan(close) & (close < float("inf")))
            .groupBy("asset", "model", "date")
            .agg(F.min_by(F.struct("price", "last_close"), "score_id").alias("seen")))
    action = F.coalesce(trade_signal(F.col("seen.price"), F.col("seen.last_close")), F.lit(HOLD))
    signals = rows.select(F.struct("asset", "model").alias("series"), "date",
                          F.col("seen.last_close").alias("close"), action.alias("action"))
    return BT.backtest_signals(signals, key="series").select(
        "series.asset", "series.model", "date", "close", "action", "position", "equity", "reward")


def model_vote_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model, how often its vote is the ensemble's final action."""
    votes = E.with_votes(_scores(spark, folder)).alias("v")
    final = E.ensemble_vote(_scores(spark, folder)).alias("f")
    same = F.col("v.asset").eqNullSafe(F.col("f.asset")) & F.col("v.date").eqNullSafe(F.col("f.date"))
    return (votes.join(final, same).groupBy("v.model")
            .agg(F.count(F.lit(1)).alias("scored"), F.count("v.vote").alias("votes"),
                 F.count_if(F.col("v.vote") == F.col("f.action")).alias("agreements"))
            .withColumn("agreement_share", F.try_divide("agreements", "votes")))


PORTFOLIO_SUMMARY_SQL = f"""
WITH served AS ({PREDICT_REQUEST_SERVING_SQL})
SELECT r.portfolio_id, min(s.model_type) AS model_type, count(*) AS requests,
  count_if(s.status = 'ok')::BIGINT AS answered,
  count_if(s.status = 'unknown_asset')::BIGINT AS unknown_asset,
  count_if(s.status = 'unknown_model')::BIGINT AS unknown_model,
  count_if(s.status = 'ok' AND s.predicted_price IS NULL)::BIGINT AS without_price,
  count_if(s.action = 'Buy')::BIGINT AS buy, count_if(s.action = 'Sell')::BIGINT AS sell,
  count_if(s.action = 'Hold')::BIGINT AS hold
FROM served s JOIN predict_requests r USING (request_id)
WHERE r.portfolio_id IS NOT NULL
GROUP BY r.portfolio_id
"""


def forecast_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts against the closes that followed, per model and for the ensemble."""
    return V.forecast_scorecard(_scores(spark, folder), refreshed_bars(spark, folder))


def forecast_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard by asset and month, with subtotals."""
    return V.forecast_drilldown(_scores(spark, folder), refreshed_bars(spark, folder))


def ensemble_weight_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble weights learned from past forecasts next to the fixed ones, both judged on later dates."""
    return tune_ensemble_weights(_scores(spark, folder), refreshed_bars(spark, folder))


_JUDGED_CTE = f"""
{_ENSEMBLE_CTE},
later AS (SELECT asset, date, close FROM ({REFRESHED_BARS_SQL}) AS bars
          WHERE close > 0 AND NOT isnan(close) AND NOT isinf(close)),
given AS (
  SELECT asset, date, model, price, vote AS action, last_close FROM voted
  UNION ALL SELECT asset, date, 'ensemble', predicted_price, action, last_close FROM decided),
judged AS (
  SELECT g.*, CASE WHEN last_close > 0 AND NOT isnan(last_close) AND NOT isinf(last_close) THEN l.close END AS actual
  FROM given g ASOF LEFT JOIN later l ON g.asset = l.asset AND g.date < l.date),
flagged AS (
  SELECT *, actual IS NOT NULL AND price > 0 AND NOT isnan(price) AND NOT isinf(price) AS priced,
         actual IS NOT NULL AND action IN ('Buy', 'Sell') AS called FROM judged)
"""

FORECAST_SCORECARD_SQL = f"""
WITH {_JUDGED_CTE}
SELECT model, count(*) FILTER (priced) AS n_prices,
  avg(abs(price - actual) / actual * 100) FILTER (priced) AS error_pct,
  avg(abs(last_close - actual) / actual * 100) FILTER (priced) AS naive_pct,
  count(*) FILTER (called) AS n_calls,
  avg(CASE WHEN action = 'Buy' AND actual > last_close OR action = 'Sell' AND actual < last_close THEN 1.0::DOUBLE ELSE 0 END)
    FILTER (called) AS hit_rate
FROM flagged GROUP BY model
"""

FORECAST_DRILLDOWN_SQL = f"""
WITH {_JUDGED_CTE}
SELECT model, asset, month, count(*) FILTER (priced) AS n_prices,
  avg(abs(price - actual) / actual * 100) FILTER (priced) AS error_pct, count(*) FILTER (called) AS n_calls,
  avg(CASE WHEN action = 'Buy' AND actual > last_close OR action = 'Sell' AND actual < last_close THEN 1.0::DOUBLE ELSE 0 END)
    FILTER (called) AS hit_rate
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM flagged WHERE actual IS NOT NULL)
GROUP BY GROUPING SETS ((model, asset, month), (model, asset), (model, month), (model))
"""
