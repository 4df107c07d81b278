"""Prices as the vendor gives them: versions, restatements and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import vendor as V
from bourse.plans.ingest import _CLEAN_CTE, _NO_NAN, _PLAN_CTE, TODAY
from bourse.sources import tables


def bar_versions(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """What each session's close was said to be, from when until when."""
    return V.bar_versions(tables.bar_feed(spark, folder), tables.instruments(spark, folder), today)


def forecast_input_audit(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """Each stored forecast's close against what the vendor had said by then, and says now."""
    return V.audit_forecast_inputs(tables.model_scores(spark, folder), bar_versions(spark, folder, today))


def split_adjusted_history(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """The whole price history on the basis of each asset's latest bar."""
    return V.split_adjusted_history(tables.bar_history(spark, folder), tables.bar_feed(spark, folder),
                                    tables.instruments(spark, folder), today)


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the tests compare each query with it.
_PRICED_CTE = f"""{_PLAN_CTE},
priced AS (SELECT * FROM matched WHERE date <= DATE '{TODAY}' AND close > 0 AND NOT isnan(close) AND NOT isinf(close))"""

BAR_VERSIONS_SQL = f"""
WITH {_PRICED_CTE},
moments AS (SELECT asset, date, received_at, arg_max(close, feed_row_id) AS close FROM priced GROUP BY ALL),
flagged AS (SELECT *, lag(close) OVER w IS DISTINCT FROM close AS changed FROM moments
            WINDOW w AS (PARTITION BY asset, date ORDER BY received_at)),
runs AS (SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY asset, date ORDER BY received_at))::INT AS version FROM flagged)
SELECT asset, date, version, any_value(close) AS close, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY asset, date ORDER BY version) AS valid_to, count(*) AS deliveries
FROM runs GROUP BY asset, date, version
"""

FORECAST_INPUT_AUDIT_SQL = f"""
WITH versions AS ({BAR_VERSIONS_SQL}),
met AS (
  SELECT s.*, k.close AS known_close, c.close AS current_close FROM model_scores s
  LEFT JOIN versions k ON k.asset = s.asset AND k.date = s.date AND k.valid_from <= s.scored_at
    AND (k.valid_to IS NULL OR s.scored_at < k.valid_to)
  LEFT JOIN versions c ON c.asset = s.asset AND c.date = s.date AND c.valid_to IS NULL)
SELECT score_id, asset, date, model, last_close, known_close, current_close,
       CASE WHEN known_close IS NULL THEN 'not_delivered' WHEN known_close <> last_close THEN 'differs'
            WHEN current_close <> last_close THEN 'restated' ELSE 'ok' END AS finding
FROM met
"""

SPLIT_ADJUSTED_HISTORY_SQL = f"""
WITH {_PRICED_CTE}, {_CLEAN_CTE},
current_view AS (
  SELECT asset, date, {_NO_NAN} FROM priced
  QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY received_at DESC, feed_row_id DESC) = 1),
bars AS (
  SELECT * FROM current_view
  UNION ALL SELECT asset, date, {_NO_NAN} FROM clean c
  WHERE close > 0 AND NOT isnan(close) AND NOT isinf(close)
    AND NOT EXISTS (SELECT 1 FROM current_view v WHERE v.asset = c.asset AND v.date = c.date)),
ratios AS (SELECT *, lag(close) OVER w / close AS r, close / lag(close) OVER w AS q FROM bars
           WINDOW w AS (PARTITION BY asset ORDER BY date)),
steps AS (
  SELECT *, CASE WHEN floor(r + 0.5) >= 2 AND abs(r - floor(r + 0.5)) <= floor(r + 0.5) / 10 THEN 1 / floor(r + 0.5)
                 WHEN floor(q + 0.5) >= 2 AND abs(q - floor(q + 0.5)) <= floor(q + 0.5) / 10 THEN floor(q + 0.5)
                 ELSE 1 END AS step FROM ratios),
factors AS (
  SELECT *, coalesce(product(step) OVER (PARTITION BY asset ORDER BY date
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0::DOUBLE) AS factor FROM steps)
SELECT asset, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume / factor AS volume, factor FROM factors
"""
