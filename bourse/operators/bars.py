"""Clean stored bars: one row per asset and date, numbered and summarised.

Every later window runs on the output of :func:`dedup_bars`, so a repeated
session never counts twice and a missing date never sorts as "latest".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.dates import day_name, is_trading_day

BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def series_window(key: str = "asset", order: str = "date"):
    """Rows of one asset in date order; frames built from it count rows."""
    return Window.partitionBy(key).orderBy(order)


def dedup_bars(history: DataFrame, key: str = "asset", order: str = "date",
               position: str = "file_row") -> DataFrame:
    """One bar per (asset, date); the row earliest in the file wins.

    Null dates are dropped.  ``copies`` counts the stored rows of the pair.
    The reduction is an aggregate with a map-side partial step, so a hot
    asset with many repeated rows is collapsed before the shuffle.
    """
    # One min_by per column keeps fixed-width buffers, so the aggregate stays
    # a hash aggregate; file_row is unique per asset, so all picks agree.
    first = [F.min_by(F.col(c), F.col(position)).alias(c) for c in BAR_COLUMNS]
    return (history.filter(F.col(order).isNotNull())
            .groupBy(key, order)
            .agg(*first, F.count(F.lit(1)).alias("copies")))


def order_bars(bars: DataFrame, k: int = 5, key: str = "asset",
               order: str = "date") -> DataFrame:
    """Number each asset's bars by date and keep the first ``k``.

    A ``row_number() <= k`` filter lets Spark cut each group before the sort
    completes (a window group limit).
    """
    rn = F.row_number().over(series_window(key, order))
    return (bars.withColumn("rn", rn).filter(F.col("rn") <= k)
            .select(key, order, "rn", *BAR_COLUMNS))


def last_dates(history: DataFrame, catalog: DataFrame, key: str = "asset",
               order: str = "date") -> DataFrame:
    """Latest stored date and dated row count per asset, stored or listed.

    Stored rows and catalog names are unioned and reduced by one grouped
    aggregate instead of a full outer join.
    """
    stored = history.select(F.col(key).alias("asset"), F.col(order).alias("_d"),
                            F.lit(False).alias("_listed"))
    listed = catalog.select(F.col("name").alias("asset"),
                            F.lit(None).cast("date").alias("_d"),
                            F.lit(True).alias("_listed"))
    return (stored.unionByName(listed)
            .groupBy("asset")
            .agg(F.max("_d").alias("last_date"),
                 F.count("_d").alias("rows"),
                 F.max("_listed").alias("in_catalog")))


def trading_days(history: DataFrame, order: str = "date") -> DataFrame:
    """Each distinct stored date, whether the market trades then, and its bar count."""
    return (history.filter(F.col(order).isNotNull())
            .groupBy(F.col(order).alias("date"))
            .agg(F.count(F.lit(1)).alias("bars"))
            .select("date", is_trading_day(F.col("date")).alias("is_trading_day"),
                    day_name(F.col("date")).alias("day_name"), "bars"))
