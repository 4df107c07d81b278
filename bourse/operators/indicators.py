"""Technical indicators over each asset's bars, in date order.

All windows share one partitioning (``asset``) and one ordering (``date``),
so the rolling indicators cost a single shuffle.  Windows count rows, not
calendar days.  The exponential averages are recursive and Spark has no
built-in for them; they run as one grouped Arrow pass per asset, which is
bounded because a clean series holds at most one row per session.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.operators.bars import BAR_COLUMNS, series_window
from bourse.session import ship_package

# Indicator settings: moving-average and volatility windows, RSI period and
# the two EMA spans whose difference is the MACD line.
MA_WINDOWS = (5, 10, 20)
RSI_PERIOD = 14
EMA_SPANS = (12, 26)

FEATURES = ("daily_return", "ma_5", "ma_10", "ma_20", "volatility_5",
            "volatility_10", "volatility_20", "rsi", "macd")


def _number(c: Column) -> Column:
    """A double with NaN read as null."""
    return F.when(~F.isnan(c), c)


def with_daily_return(df: DataFrame, key: str = "asset", order: str = "date",
                      close: str = "close") -> DataFrame:
    """Close over the previous close, minus 1, carrying a missing close forward.

    A zero previous close gives null rather than infinity.
    """
    w = series_window(key, order)
    carried = F.last(_number(F.col(close)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("_carried").over(w)
    return (df.withColumn("_carried", carried)
            .withColumn("daily_return", F.try_divide(F.col("_carried"), prev) - F.lit(1.0))
            .drop("_carried"))


def with_moving_averages(df: DataFrame, windows=MA_WINDOWS, key: str = "asset",
                         order: str = "date", close: str = "close") -> DataFrame:
    """``ma_n``: mean of the last ``n`` closes, null until ``n`` valid closes exist."""
    w = series_window(key, order)
    x = _number(F.col(close))
    cols = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        cols[f"ma_{n}"] = F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))
    return df.withColumns(cols)


def with_volatility(df: DataFrame, windows=MA_WINDOWS, key: str = "asset",
                    order: str = "date", close: str = "close") -> DataFrame:
    """``volatility_n``: sample standard deviation of the close price over ``n`` rows."""
    w = series_window(key, order)
    x = _number(F.col(close))
    cols = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        cols[f"volatility_{n}"] = F.when(F.count(x).over(frame) == n,
                                         F.stddev_samp(x).over(frame))
    return df.withColumns(cols)


def with_gain_loss(df: DataFrame, key: str = "asset", order: str = "date",
                   close: str = "close") -> DataFrame:
    """Close-to-close change split into a gain and a loss, both 0 when unknown."""
    x = _number(F.col(close))
    change = x - F.lag(x).over(series_window(key, order))
    return (df.withColumn("change", change)
            .withColumn("gain", F.when(F.col("change") > 0, F.col("change")).otherwise(0.0))
            .withColumn("loss", F.when(F.col("change") < 0, -F.col("change")).otherwise(0.0)))


def with_rsi(df: DataFrame, period: int = RSI_PERIOD, key: str = "asset",
             order: str = "date", close: str = "close") -> DataFrame:
    """Relative strength index from simple means of gains and losses.

    Null on the first ``period - 1`` rows; 100 with gains only; null when the
    window is flat.
    """
    w = series_window(key, order)
    frame = w.rowsBetween(-(period - 1), 0)
    staged = with_gain_loss(df, key, order, close)
    g = F.avg("gain").over(frame)
    l_ = F.avg("loss").over(frame)
    rn = F.row_number().over(w)
    rsi = (F.when(rn < period, F.lit(None).cast("double"))
           .when(l_ > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_))
           .when(g > 0, F.lit(100.0)))
    return staged.withColumn("rsi", rsi).drop("change", "gain", "loss")


def _ema_table(series: pa.Table, order: str, close: str, spans) -> pa.Table:
    series = series.sort_by(order)
    x = pd.to_numeric(series[close].to_pandas(), errors="coerce").astype("float64")
    for s in spans:
        # adjust=False: e = a*x + (1-a)*e_prev, seeded with the first close;
        # missing closes hold the value and decay the old weight.
        e = x.ewm(span=s, adjust=False, ignore_na=False).mean().to_numpy()
        series = series.append_column(f"ema_{s}", pa.array(e, mask=~np.isfinite(e)))
    return series


def with_ema(df: DataFrame, spans=EMA_SPANS, key: str = "asset", order: str = "date",
             close: str = "close") -> DataFrame:
    """``ema_s`` per span, without warm-up, holding through missing closes.

    Runs one Arrow pass per asset, where only the close is converted; the group is
    one asset's clean series, so its size is bounded by the number of sessions.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) +
                          [T.StructField(f"ema_{s}", T.DoubleType()) for s in spans])

    def run(series: pa.Table) -> pa.Table:
        return _ema_table(series, order, close, spans)

    return df.groupBy(key).applyInArrow(run, schema)


def with_macd(df: DataFrame, spans=EMA_SPANS, key: str = "asset", order: str = "date",
              close: str = "close", keep_ema: bool = False) -> DataFrame:
    """MACD line: fast minus slow EMA of the close; no signal line."""
    fast, slow = spans
    out = with_ema(df, spans, key, order, close).withColumn(
        "macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
    return out if keep_ema else out.drop(*[f"ema_{s}" for s in spans])


def calendar_indicators(usable: DataFrame, days: int = 30, long_days: int = 365) -> DataFrame:
    """Indicators over the last ``days`` and ``long_days`` calendar dates, whatever bars they have.

    Frames count dates rather than rows, so holidays, halts and gaps don't stretch
    them.  ``usable`` has positive closes only.
    """
    w = Window.partitionBy("asset").orderBy(F.unix_date("date"))
    month, year, older = (w.rangeBetween(*frame) for frame in (
        (1 - days, 0), (1 - long_days, 0), (Window.unboundedPreceding, -days)))
    return usable.select(
        "asset", "date", "close", F.count(F.lit(1)).over(month).cast("int").alias(f"bars_{days}"),
        F.avg("close").over(month).alias(f"mean_{days}"),
        F.avg(F.col("close") * F.col("volume")).over(month).alias(f"value_{days}"),
        (F.col("close") / F.last("close").over(older) - 1).alias(f"return_{days}"),
        F.max("close").over(year).alias(f"high_{long_days}"), F.min("close").over(year).alias(f"low_{long_days}"))


def add_features(bars: DataFrame, key: str = "asset", order: str = "date",
                 ma_windows=MA_WINDOWS, rsi_period: int = RSI_PERIOD,
                 ema_spans=EMA_SPANS, fill: bool = True, include_macd: bool = True) -> DataFrame:
    """The nine indicators after the bar columns; every row is kept.

    With ``fill`` every null or NaN in the bar and indicator columns becomes
    0, warm-up rows included, which is what the models consume.  Consumers
    that never read the MACD line pass ``include_macd=False``: the recursive EMA
    is the only step that leaves the JVM, and Catalyst cannot prune it.
    """
    base = bars.select(key, order, *BAR_COLUMNS)
    staged = with_daily_return(base, key, order)
    staged = with_moving_averages(staged, ma_windows, key, order)
    staged = with_volatility(staged, ma_windows, key, order)
    staged = with_rsi(staged, rsi_period, key, order)
    names = ["daily_return", *[f"ma_{n}" for n in ma_windows],
             *[f"volatility_{n}" for n in ma_windows], "rsi"]
    if include_macd:
        staged = with_macd(staged, ema_spans, key, order)
        names.append("macd")
    out = staged.select(key, order, *BAR_COLUMNS, *names)
    if fill:
        out = out.na.fill(0.0, subset=[*BAR_COLUMNS, *names])
    return out


def feature_vector(features=FEATURES) -> Column:
    """The ordered feature array the models consume."""
    return F.array(*[F.col(c).cast("double") for c in features])


def select_features(features_df: DataFrame, key: str = "asset", order: str = "date",
                    features=FEATURES) -> DataFrame:
    """Every column but the bar columns, as one ordered array."""
    return features_df.select(key, order, feature_vector(features).alias("features"))


def latest_snapshot(features_df: DataFrame, key: str = "asset", order: str = "date",
                    features=FEATURES) -> DataFrame:
    """Each asset's last row: date, close and feature vector.

    A grouped ``max_by`` over rows already partitioned by asset adds no
    shuffle after the indicator windows.
    """
    row = F.struct(F.col(order).alias("date"), F.col("close").alias("close"),
                   feature_vector(features).alias("features"))
    return (features_df.groupBy(key)
            .agg(F.max_by(row, F.col(order)).alias("_s"))
            .select(key, "_s.date", "_s.close", "_s.features"))
