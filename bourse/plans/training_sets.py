"""Labelled rows, splits, scalers, sequences, transitions and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import backtest as BT
from bourse.operators import datasets as D
from bourse.operators import evaluation as V
from bourse.operators import standins as S
from bourse.plans.history import usable
from bourse.sources import tables


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows labelled with the next usable close."""
    return (D.next_close_label(usable(spark, folder))
            .select("asset", "date", "close", "features", "target"))


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows split chronologically: the latest fifth is 'test'."""
    labelled = D.next_close_label(usable(spark, folder, include_macd=False), with_vector=False)
    return (D.chronological_split(labelled)
            .select("asset", "date", F.col("rn").cast("int").alias("rn"), "split"))


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset min-max parameters of the nine features and the close."""
    return D.fit_minmax(usable(spark, folder))


def scaled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return D.minmax_scale(usable(spark, folder)).select(
        "asset", "date", "features_scaled", "close_scaled")


def restored_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled closes mapped back to prices; only the close is scaled, so no EMA pass."""
    rows = usable(spark, folder, include_macd=False)
    return D.minmax_inverse(D.minmax_scale(rows, features=()))


def sequence_samples(spark: SparkSession, folder: str) -> DataFrame:
    return D.build_sequences(D.minmax_scale(usable(spark, folder)))


def latest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_sequence(usable(spark, folder))


def policy_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return D.build_transitions(usable(spark, folder))


def ma_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the moving-average rule over full history."""
    signals = S.ma_signal(usable(spark, folder, include_macd=False))
    return BT.backtest_signals(signals).select("asset", "date", "action", "position")


def ma_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Equity and reward of trading the moving-average rule from 10,000 cash."""
    signals = S.ma_signal(usable(spark, folder, include_macd=False))
    return BT.backtest_signals(signals).select("asset", "date", "close", "position",
                                               "equity", "reward")


def ma_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out MSE and RMSE per asset when ma_5 forecasts the next close."""
    rows = D.chronological_split(D.next_close_label(usable(spark, folder, include_macd=False),
                                                    with_vector=False))
    test = rows.filter(F.col("split") == "test")
    return S.rmse_by_asset(test, "target", F.col("ma_5")).select("asset", "n_test", "mse", "rmse")


def ma_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in ensemble over every warmed-up bar."""
    return S.ma_ensemble_signals(usable(spark, folder, include_macd=False))


def ma_ensemble_backtest(spark: SparkSession, folder: str) -> DataFrame:
    signals = S.ensemble_signal(usable(spark, folder, include_macd=False))
    return BT.backtest_signals(signals).select("asset", "date", "action", "position",
                                               "equity", "reward")


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every round trip of the stand-in ensemble, with how many others were open meanwhile."""
    return BT.list_trades(BT.backtest_signals(S.ensemble_signal(usable(spark, folder, include_macd=False))))


def standin_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    rows = D.chronological_split(D.next_close_label(usable(spark, folder, include_macd=False),
                                                    with_vector=False))
    return S.standin_accuracy(rows).select("asset", "model", "n", "rmse", "rank")


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the tests compare each query with it.  The stand-in
# family needs the zero-filled close, moving averages and RSI only, so no EMA.
_USABLE_CTE = """
clean AS (
  SELECT asset, date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY file_row) AS rn
    FROM bar_history WHERE date IS NOT NULL) WHERE rn = 1),
x AS (SELECT asset, date, CASE WHEN NOT isnan(close) THEN close END AS x FROM clean),
gl AS (
  SELECT *, CASE WHEN ch > 0 THEN ch ELSE 0.0 END AS gain, CASE WHEN ch < 0 THEN -ch ELSE 0.0 END AS loss
  FROM (SELECT *, x - lag(x) OVER (PARTITION BY asset ORDER BY date) AS ch FROM x)),
feat AS (
  SELECT asset, date, coalesce(x, 0.0) AS close,
    coalesce(CASE WHEN count(x) OVER w5 = 5 THEN avg(x) OVER w5 END, 0.0) AS ma_5,
    coalesce(CASE WHEN count(x) OVER w10 = 10 THEN avg(x) OVER w10 END, 0.0) AS ma_10,
    coalesce(CASE WHEN count(x) OVER w20 = 20 THEN avg(x) OVER w20 END, 0.0) AS ma_20,
    coalesce(CASE WHEN row_number() OVER w < 14 THEN NULL
                  WHEN avg(loss) OVER w14 > 0 THEN 100 - 100 / (1 + avg(gain) OVER w14 / avg(loss) OVER w14)
                  WHEN avg(gain) OVER w14 > 0 THEN 100.0 END, 0.0) AS rsi
  FROM gl
  WINDOW w AS (PARTITION BY asset ORDER BY date),
         w5 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
usable AS (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) AS k,
         count(*) OVER (PARTITION BY asset) AS n,
         lead(close) OVER (PARTITION BY asset ORDER BY date) AS next_close
  FROM feat WHERE close > 0)
"""


def _signal(price: str, close: str) -> str:
    return (f"CASE WHEN {price} IS NULL THEN NULL WHEN isnan({price}) THEN 'Hold' "
            f"WHEN {price} > {close} * 1.01 THEN 'Buy' WHEN {price} < {close} * 0.99 THEN 'Sell' "
            f"ELSE 'Hold' END")


_STANDIN_CTE = f"""
votes AS (
  SELECT *, CASE WHEN ma_20 <> 0 THEN ma_20 END AS lstm_price,
    {_signal('ma_5', 'close')} AS v_x, {_signal('ma_10', 'close')} AS v_g,
    {_signal('CASE WHEN ma_20 <> 0 THEN ma_20 END', 'close')} AS v_l,
    CASE WHEN rsi < 45 THEN 'Buy' WHEN rsi > 55 THEN 'Sell' ELSE 'Hold' END AS v_r
  FROM usable),
sums AS (
  SELECT *,
    (CASE WHEN ma_5 > 0 THEN 3 ELSE 0 END + CASE WHEN ma_10 > 0 THEN 3 ELSE 0 END
     + CASE WHEN lstm_price > 0 THEN 2 ELSE 0 END) AS den,
    (CASE WHEN ma_5 > 0 THEN 3 * ma_5 ELSE 0 END + CASE WHEN ma_10 > 0 THEN 3 * ma_10 ELSE 0 END
     + CASE WHEN lstm_price > 0 THEN 2 * lstm_price ELSE 0 END) AS num,
    (CASE WHEN v_x = 'Buy' THEN 3 ELSE 0 END + CASE WHEN v_g = 'Buy' THEN 3 ELSE 0 END
     + CASE WHEN v_l = 'Buy' THEN 2 ELSE 0 END + CASE WHEN v_r = 'Buy' THEN 1 ELSE 0 END) AS buy_weight,
    (CASE WHEN v_x = 'Sell' THEN 3 ELSE 0 END + CASE WHEN v_g = 'Sell' THEN 3 ELSE 0 END
     + CASE WHEN v_l = 'Sell' THEN 2 ELSE 0 END + CASE WHEN v_r = 'Sell' THEN 1 ELSE 0 END) AS sell_weight,
    (CASE WHEN v_x = 'Hold' THEN 3 ELSE 0 END + CASE WHEN v_g = 'Hold' THEN 3 ELSE 0 END
     + CASE WHEN v_l = 'Hold' THEN 2 ELSE 0 END + CASE WHEN v_r = 'Hold' THEN 1 ELSE 0 END) AS hold_weight
  FROM votes),
ens AS (
  SELECT *, CASE WHEN den > 0 THEN num / den END AS predicted_price FROM sums),
decided AS (
  SELECT *, CASE
      WHEN buy_weight > sell_weight AND buy_weight > hold_weight THEN 'Buy'
      WHEN sell_weight > buy_weight AND sell_weight > hold_weight THEN 'Sell'
      WHEN hold_weight > buy_weight AND hold_weight > sell_weight THEN 'Hold'
      ELSE coalesce({_signal('predicted_price', 'close')}, 'Hold') END AS ens_action
  FROM ens)
"""


def _backtest_sql(action: str, source: str) -> str:
    return f"""
acting AS (
  SELECT *, {action} AS action FROM {source} WHERE k >= 11 AND k <= n - 1),
pos AS (
  SELECT *, coalesce(last_value(CASE action WHEN 'Buy' THEN 1 WHEN 'Sell' THEN 0 END IGNORE NULLS)
           OVER (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
           AS position FROM acting),
eq AS (
  SELECT *, 10000 * product(CASE WHEN position = 1 THEN next_close / close ELSE 1.0 END)
           OVER (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS equity FROM pos)
SELECT asset, date, close, action, position,
       equity, equity - coalesce(lag(equity) OVER (PARTITION BY asset ORDER BY date), 10000) AS reward
FROM eq
"""


MA_POSITIONS_SQL = f"WITH {_USABLE_CTE}, " + _backtest_sql(_signal("ma_5", "close"), "usable")

MA_BACKTEST_SQL = MA_POSITIONS_SQL

MA_ENSEMBLE_SQL = f"""
WITH {_USABLE_CTE}, {_STANDIN_CTE}
SELECT asset, date, close AS last_close, predicted_price, buy_weight, sell_weight, hold_weight,
       ens_action AS action
FROM decided WHERE k >= 20
"""

MA_ENSEMBLE_BACKTEST_SQL = (f"WITH {_USABLE_CTE}, {_STANDIN_CTE}, "
                            + _backtest_sql("CASE WHEN k >= 20 THEN ens_action ELSE 'Hold' END",
                                            "decided"))

_SPLIT_CTE = """
labelled AS (
  SELECT *, k AS rn, count(*) OVER (PARTITION BY asset) AS nl FROM usable WHERE next_close IS NOT NULL),
split AS (
  SELECT *, CASE WHEN rn > nl - (nl + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM labelled)
"""

SPLIT_ROWS_SQL = f"WITH {_USABLE_CTE}, {_SPLIT_CTE} SELECT asset, date, rn::INT AS rn, split FROM split"

MA_FORECAST_ERROR_SQL = f"""
WITH {_USABLE_CTE}, {_SPLIT_CTE}
SELECT asset, count(*) AS n_test, avg((next_close - ma_5) ^ 2) AS mse,
       sqrt(avg((next_close - ma_5) ^ 2)) AS rmse
FROM split WHERE split = 'test' GROUP BY asset
"""

STANDIN_MODEL_ACCURACY_SQL = f"""
WITH {_USABLE_CTE}, {_STANDIN_CTE}, {_SPLIT_CTE.replace('FROM usable', 'FROM decided')},
f AS (
  SELECT asset, 'xgboost' AS model, next_close AS target, CASE WHEN ma_5 <> 0 THEN ma_5 END AS fc FROM split WHERE split = 'test'
  UNION ALL SELECT asset, 'gru', next_close, CASE WHEN ma_10 <> 0 THEN ma_10 END FROM split WHERE split = 'test'
  UNION ALL SELECT asset, 'lstm', next_close, CASE WHEN ma_20 <> 0 THEN ma_20 END FROM split WHERE split = 'test'
  UNION ALL SELECT asset, 'ensemble', next_close, CASE WHEN rn >= 20 THEN predicted_price END
            FROM split WHERE split = 'test'),
m AS (SELECT asset, model, count(*) AS n, sqrt(avg((target - fc) ^ 2)) AS rmse
      FROM f WHERE fc IS NOT NULL GROUP BY asset, model)
SELECT asset, model, n, rmse, (rank() OVER (PARTITION BY asset ORDER BY rmse))::INT AS rank FROM m
"""


def ma_backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: how trading the moving-average rule over full history ended up."""
    signals = S.ma_signal(usable(spark, folder, include_macd=False))
    return BT.summarize_backtest(BT.backtest_signals(signals))

BACKTEST_SUMMARY_SQL = f"""
WITH bt AS ({MA_BACKTEST_SQL}),
s AS (
  SELECT *, greatest(max(equity) OVER w, 10000) AS peak,
         CASE WHEN position <> coalesce(lag(position) OVER w, 0) THEN 1 ELSE 0 END AS trade
  FROM bt
  WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT asset, count(*) AS steps, arg_max(equity, date) AS final_equity,
       arg_max(equity, date) / 10000 - 1 AS total_return, sum(trade)::BIGINT AS trades,
       max(1 - equity / peak) AS max_drawdown
FROM s GROUP BY asset
"""


def scaler_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scalers next to the ranges of the current usable rows.

    One row per stored scaler row (asset, model or null for generic,
    column).  ``stale`` is true when current values fall outside the stored
    range, i.e. scaled model inputs would leave [0, 1].
    """
    current = D.fit_minmax(usable(spark, folder)).select(
        "asset", "column_name", F.col("lo").alias("current_lo"), F.col("hi").alias("current_hi"))
    stored = tables.read_table(spark, folder, "scaler_params").select(
        "asset", "model", "column_name", F.col("lo").alias("stored_lo"), F.col("hi").alias("stored_hi"))
    stale = (F.col("current_lo") < F.col("stored_lo")) | (F.col("current_hi") > F.col("stored_hi"))
    return (stored.join(current, ["asset", "column_name"], "left")
            .select("asset", "model", "column_name", "stored_lo", "stored_hi", "current_lo",
                    "current_hi", stale.alias("stale")))


def universe_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Trade the stand-in ensemble's signals on all assets from one account."""
    return V.trade_universe(S.ensemble_signal(usable(spark, folder, include_macd=False)))


UNIVERSE_BACKTEST_SQL = f"""
WITH {_USABLE_CTE}, bt AS ({MA_ENSEMBLE_BACKTEST_SQL}),
days AS (
  SELECT b.date, count(*) AS active, count(*) FILTER (position = 1) AS held,
    coalesce(avg(next_close / u.close - 1) FILTER (position = 1), 0) AS portfolio_return,
    avg(next_close / u.close - 1) AS market_return
  FROM bt b JOIN usable u ON u.asset IS NOT DISTINCT FROM b.asset AND u.date = b.date GROUP BY b.date),
run AS (
  SELECT *, 10000 * product(1 + portfolio_return) OVER w AS equity, 10000 * product(1 + market_return) OVER w AS market_equity
  FROM days WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, equity / greatest(10000, max(equity) OVER (
  ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown FROM run
"""


def signal_rule_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """The moving-average rule that suited each asset's older history, tried on the latest fifth."""
    return V.tune_signal_rule(usable(spark, folder, include_macd=False))


SIGNAL_RULE_TUNING_SQL = f"""
WITH {_USABLE_CTE},
parts AS (SELECT *, k > n - (n + 4) // 5 AS test FROM usable),
numbered AS (
  SELECT asset, date, close, ma_5, ma_10, ma_20, test, row_number() OVER p AS i, lead(close) OVER p AS following,
         count(*) OVER (PARTITION BY asset, test) AS m
  FROM parts WINDOW p AS (PARTITION BY asset, test ORDER BY date)),
rules AS (SELECT w, b::DOUBLE AS b FROM unnest([5, 10, 20]) AS x(w), unnest([0.005, 0.01, 0.02, 0.05]) AS y(b)),
acting AS (
  SELECT *, CASE w WHEN 5 THEN ma_5 WHEN 10 THEN ma_10 ELSE ma_20 END AS ma
  FROM numbered, rules WHERE i BETWEEN 11 AND m - 1),
traded AS (
  SELECT *, CASE WHEN last_value(CASE WHEN ma > close * (1 + b) THEN 1 WHEN ma < close * (1 - b) THEN 0 END IGNORE NULLS)
           OVER (PARTITION BY asset, test, w, b ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1
         THEN following / close ELSE 1 END AS growth FROM acting),
results AS (
  SELECT asset, w, b, 10000 * product(growth) FILTER (NOT test) AS tuning_equity,
    10000 * product(growth) FILTER (test) AS test_equity,
    10000 * (arg_max(following, date) FILTER (test)) / (arg_min(close, date) FILTER (test)) AS hold_equity
  FROM traded GROUP BY asset, w, b HAVING bool_or(test) AND NOT bool_and(test))
SELECT asset, w::INT AS "window", b AS band, tuning_equity, test_equity, hold_equity FROM results
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY round(tuning_equity, 2) DESC, w, b) = 1
"""

TRADE_LEDGER_SQL = f"""
WITH {_USABLE_CTE}, bt AS ({MA_ENSEMBLE_BACKTEST_SQL}),
turns AS (
  SELECT * FROM (SELECT *, coalesce(lag(position) OVER (PARTITION BY asset ORDER BY date), 0) AS before FROM bt)
  WHERE position <> before),
trades AS (
  SELECT asset, date AS entry_date, close AS entry_close, exit_date, exit_close FROM (
    SELECT *, lead(date) OVER w AS exit_date, lead(close) OVER w AS exit_close FROM turns
    WINDOW w AS (PARTITION BY asset ORDER BY date)) WHERE position = 1),
final AS (SELECT asset, arg_max(close, date) AS last_close FROM usable GROUP BY asset)
SELECT t.asset, entry_date, entry_close, exit_date, coalesce(exit_close, last_close) AS exit_close,
       coalesce(exit_close, last_close) / entry_close - 1 AS gain,
       (SELECT count(*) FROM trades o WHERE o.asset <> t.asset AND (t.exit_date IS NULL OR o.entry_date < t.exit_date)
          AND (o.exit_date IS NULL OR o.exit_date > t.entry_date)) AS overlapping
FROM trades t JOIN final f ON f.asset = t.asset
"""
