"""Stored history: clean bars, calendar facts and the indicator table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import bars as B
from bourse.operators import indicators as I
from bourse.session import scratch_root
from bourse.sources import tables


def deduplicated_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per asset and date, the first occurrence in the file winning."""
    return B.dedup_bars(tables.bar_history(spark, folder))


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated bars without the copy count."""
    return deduplicated_bars(spark, folder).drop("copies")


def bar_preview(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each asset's first ``k`` clean bars, numbered by date."""
    return B.order_bars(clean_bars(spark, folder), k)


def stored_last_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored date per stored or listed asset."""
    return B.last_dates(tables.bar_history(spark, folder), tables.instruments(spark, folder))


def stored_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored date with its weekday, market status and bar count."""
    return B.trading_days(tables.bar_history(spark, folder))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return (I.with_daily_return(clean_bars(spark, folder))
            .select("asset", "date", "close", "daily_return"))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return (I.with_moving_averages(clean_bars(spark, folder))
            .select("asset", "date", "ma_5", "ma_10", "ma_20"))


def rolling_volatilities(spark: SparkSession, folder: str) -> DataFrame:
    return (I.with_volatility(clean_bars(spark, folder))
            .select("asset", "date", "volatility_5", "volatility_10", "volatility_20"))


def gains_and_losses(spark: SparkSession, folder: str) -> DataFrame:
    return (I.with_gain_loss(clean_bars(spark, folder))
            .select("asset", "date", "change", "gain", "loss"))


def relative_strength(spark: SparkSession, folder: str) -> DataFrame:
    return I.with_rsi(clean_bars(spark, folder)).select("asset", "date", "rsi")


def exponential_averages(spark: SparkSession, folder: str) -> DataFrame:
    bars = clean_bars(spark, folder).select("asset", "date", "close")
    return I.with_ema(bars).select("asset", "date", "ema_12", "ema_26")


def macd_line(spark: SparkSession, folder: str) -> DataFrame:
    bars = clean_bars(spark, folder).select("asset", "date", "close")
    return I.with_macd(bars).select("asset", "date", "macd")


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Bars plus the nine indicators, zero-filled, one row per clean bar."""
    return I.add_features(clean_bars(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return I.select_features(features(spark, folder))


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return I.latest_snapshot(features(spark, folder))


def write_feature_table(feature_df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist a feature table partitioned by asset, sorted by date inside.

    Rows arrive clustered by asset from the indicator windows, so sorting
    within partitions gives one sorted file per asset without a new shuffle.
    """
    (feature_df.sortWithinPartitions("asset", "date")
     .write.mode(mode).partitionBy("asset").parquet(path))


def build_feature_table(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Compute the feature table from stored history, write it and read it back.

    The schema is given on reading: asset names that are numbers stay text.
    """
    built = features(spark, folder)
    write_feature_table(built, path)
    return spark.read.schema(built.schema).parquet(path).select(*built.columns)


def feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table, write it by asset to a fresh folder and return it."""
    return build_feature_table(spark, folder, os.path.join(scratch_root(spark, "features"), "table"))


def usable(spark: SparkSession, folder: str, include_macd: bool = True) -> DataFrame:
    """Feature rows with a positive close, the rows every model uses.

    Without the MACD line the rows are the same, computed JVM-side only.
    """
    return I.add_features(clean_bars(spark, folder), include_macd=include_macd).filter(F.col("close") > 0)


def calendar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-day and one-year indicators that count calendar days, not bars."""
    return I.calendar_indicators(usable(spark, folder, include_macd=False))


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the tests compare each query with it.
CLEAN_BARS_CTE = """
clean AS (
  SELECT asset, date, open, high, low, close, volume, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY file_row) AS rn,
           count(*) OVER (PARTITION BY asset, date) AS copies
    FROM bar_history WHERE date IS NOT NULL) WHERE rn = 1)
"""

DEDUPLICATED_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"

BAR_PREVIEW_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT asset, date, rn::INT AS rn, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) AS rn FROM clean)
WHERE rn <= 5
"""

STORED_LAST_DATES_SQL = """
SELECT asset, max(date) AS last_date, count(date) AS rows, bool_or(listed) AS in_catalog FROM (
  SELECT asset, date, false AS listed FROM bar_history
  UNION ALL SELECT name, NULL, true FROM instruments) GROUP BY asset
"""

STORED_TRADING_DAYS_SQL = """
SELECT date, dayofweek(date) NOT IN (5, 6) AS is_trading_day, dayname(date) AS day_name,
       count(*) AS bars
FROM bar_history WHERE date IS NOT NULL GROUP BY date
"""

DAILY_RETURNS_SQL = f"""
WITH {CLEAN_BARS_CTE},
c AS (SELECT asset, date, close,
        last_value(CASE WHEN NOT isnan(close) THEN close END IGNORE NULLS) OVER (
          PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc
      FROM clean),
p AS (SELECT *, lag(cc) OVER (PARTITION BY asset ORDER BY date) AS pc FROM c)
SELECT asset, date, close,
       CASE WHEN cc IS NULL OR pc IS NULL OR pc = 0 THEN NULL ELSE cc / pc - 1 END AS daily_return
FROM p
"""

_WINDOWS = """
WINDOW w5 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGES_SQL = f"""
WITH {CLEAN_BARS_CTE},
x AS (SELECT asset, date, CASE WHEN NOT isnan(close) THEN close END AS x FROM clean)
SELECT asset, date,
  CASE WHEN count(x) OVER w5 = 5 THEN avg(x) OVER w5 END AS ma_5,
  CASE WHEN count(x) OVER w10 = 10 THEN avg(x) OVER w10 END AS ma_10,
  CASE WHEN count(x) OVER w20 = 20 THEN avg(x) OVER w20 END AS ma_20
FROM x {_WINDOWS}
"""

ROLLING_VOLATILITIES_SQL = f"""
WITH {CLEAN_BARS_CTE},
x AS (SELECT asset, date, CASE WHEN NOT isnan(close) THEN close END AS x FROM clean)
SELECT asset, date,
  CASE WHEN count(x) OVER w5 = 5 THEN stddev_samp(x) OVER w5 END AS volatility_5,
  CASE WHEN count(x) OVER w10 = 10 THEN stddev_samp(x) OVER w10 END AS volatility_10,
  CASE WHEN count(x) OVER w20 = 20 THEN stddev_samp(x) OVER w20 END AS volatility_20
FROM x {_WINDOWS}
"""

_GAIN_LOSS_CTE = f"""
{CLEAN_BARS_CTE},
x AS (SELECT asset, date, CASE WHEN NOT isnan(close) THEN close END AS x FROM clean),
ch AS (SELECT asset, date, x - lag(x) OVER (PARTITION BY asset ORDER BY date) AS change FROM x),
gl AS (SELECT asset, date, change,
         CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
         CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss FROM ch)
"""

GAINS_AND_LOSSES_SQL = f"WITH {_GAIN_LOSS_CTE} SELECT * FROM gl"

RELATIVE_STRENGTH_SQL = f"""
WITH {_GAIN_LOSS_CTE},
m AS (SELECT asset, date, row_number() OVER (PARTITION BY asset ORDER BY date) AS rn,
        avg(gain) OVER w AS g, avg(loss) OVER w AS l FROM gl
      WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT asset, date,
  CASE WHEN rn < 14 THEN NULL WHEN l > 0 THEN 100 - 100 / (1 + g / l)
       WHEN g > 0 THEN 100.0 END AS rsi
FROM m
"""

CALENDAR_INDICATORS_SQL = f"""
WITH {CLEAN_BARS_CTE},
usable AS (SELECT asset, date, close, CASE WHEN isnan(volume) OR volume IS NULL THEN 0 ELSE volume END AS volume
           FROM clean WHERE close > 0 AND NOT isnan(close)),
older AS (SELECT u.asset, u.date, o.close AS c FROM usable u ASOF JOIN usable o
          ON o.asset = u.asset AND o.date <= u.date - 30)
SELECT u.asset, u.date, u.close, (count(*) OVER month)::INT AS bars_30, avg(u.close) OVER month AS mean_30,
       avg(u.close * u.volume) OVER month AS value_30, u.close / c - 1 AS return_30,
       max(u.close) OVER year AS high_365, min(u.close) OVER year AS low_365
FROM usable u LEFT JOIN older o ON o.asset = u.asset AND o.date = u.date
WINDOW month AS (PARTITION BY u.asset ORDER BY u.date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW),
       year AS (PARTITION BY u.asset ORDER BY u.date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)
"""
