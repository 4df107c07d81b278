"""bourse: market time-series analytics on Spark.

One long DataFrame of daily bars keyed by ``(asset, date)`` flows through
cleaning, incremental ingest, technical indicators, training sets, model
scoring, weighted ensemble signals and backtests.  Every operator is a plain
function from DataFrames (or Columns) to a DataFrame (or Column), so the same
plan serves three assets or a whole market.
"""

from bourse.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
