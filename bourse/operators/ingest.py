"""Bringing stored daily history up to date from landed vendor bars.

The feed resends trailing sessions many times and one ticker can dominate
it, so every reduction here is a grouped aggregate with a map-side partial
step (``min_by`` over an arrival-order key) rather than a window over raw
rows: repeated deliveries collapse before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.dates import is_trading_day, session_date, wall_clock_micros
from bourse.functions.names import name_from_ticker
from bourse.functions.signals import valid_price
from bourse.operators.bars import BAR_COLUMNS, dedup_bars

FULL, INCREMENTAL, UP_TO_DATE = "full", "incremental", "up_to_date"


def _day(today) -> Column:
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    return F.lit(today).cast("date")


def _no_nan(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Every raw feed row as a typed bar with its session date and a status."""
    date = session_date(F.col("bar_time"), allow_iso_local=True)
    return feed.select(
        "feed_row_id", name_from_ticker(F.col("ticker")).alias("asset"), date.alias("date"),
        *[_no_nan(c) for c in BAR_COLUMNS],
        F.when(date.isNull(), F.lit("bad_date")).otherwise(F.lit("ok")).alias("status"))


def dated_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a readable session date."""
    date = session_date(F.col("bar_time"), allow_iso_local=True)
    return feed.withColumn("date", date).filter(F.col("date").isNotNull())


def _symbols(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("symbol").alias("ticker"), F.col("name").alias("asset"))


def stored_last_dates(history: DataFrame) -> DataFrame:
    """``(asset, last_date)``: latest non-null stored date per stored asset."""
    return (history.filter(F.col("date").isNotNull())
            .groupBy("asset").agg(F.max("date").alias("last_date")))


def plan_fetch(catalog: DataFrame, history: DataFrame, today) -> DataFrame:
    """Per catalog asset: full history, nothing, or ``[last + 1, today + 1)``."""
    t = _day(today)
    mode = (F.when(F.col("last_date").isNull(), F.lit(FULL))
            .when(F.col("last_date") >= t, F.lit(UP_TO_DATE))
            .otherwise(F.lit(INCREMENTAL)))
    inc = F.col("mode") == INCREMENTAL
    return (catalog.select(F.col("name").alias("asset"))
            .join(stored_last_dates(history), "asset", "left")
            .withColumn("mode", mode)
            .select("asset", "last_date", "mode",
                    F.when(inc, F.date_add("last_date", 1)).alias("start_date"),
                    F.when(inc, F.date_add(t, 1)).alias("end_date")))


def _planned(rows: DataFrame, catalog: DataFrame, history: DataFrame, today) -> DataFrame:
    """Rows with ``ticker, date`` that the assets' plans ask for, named by the catalog."""
    t = _day(today)
    plan = plan_fetch(catalog, history, today).join(_symbols(catalog), "asset")
    keep = (((F.col("mode") == FULL) & (F.col("date") <= t))
            | ((F.col("mode") == INCREMENTAL) & (F.col("date") >= F.col("start_date"))
               & (F.col("date") < F.col("end_date"))))
    return rows.join(plan, "ticker").filter(keep)


def read_feed(feed: DataFrame, catalog: DataFrame, history: DataFrame, today) -> DataFrame:
    """Feed rows each asset's plan asks for; repeated deliveries are all kept."""
    return (_planned(dated_feed(feed), catalog, history, today)
            .select("feed_row_id", "asset", "date", "received_at", *BAR_COLUMNS))


# Arrival keys pack (priority, position, row id) into one exact DECIMAL(38,0)
# so that "first wins" is a min_by over a fixed-width, mutable buffer: the
# reduction stays a hash aggregate with a map-side partial step.
_ID_OFFSET = 2 ** 63          # row ids become non-negative, below 2 * 10**19
_TIME_OFFSET = 10 ** 16       # microseconds since 1970, shifted non-negative
_POSITION_SCALE = 10 ** 20    # room for the shifted row id
_PRIORITY_SCALE = 10 ** 37    # room for a position below 10**17


def arrival_key(priority: int, position: Column, row_id: Column) -> Column:
    """Exact ordering key of (priority, position, row id); smaller arrives first."""
    dec = "decimal(38,0)"

    def big(v: int) -> Column:
        return F.lit(str(v)).cast(dec)

    return (big(priority * _PRIORITY_SCALE) + position.cast(dec) * big(_POSITION_SCALE)
            + (row_id.cast(dec) + big(_ID_OFFSET))).cast(dec)


def _arrival_winners(rows: DataFrame) -> DataFrame:
    """One row per (asset, date): the smallest ``_key`` wins."""
    winners = (rows.groupBy("asset", "date")
               .agg(*[F.min_by(F.col(c), F.col("_key")).alias(c) for c in (*BAR_COLUMNS, "_from_feed")]))
    origin = F.when(F.col("_from_feed"), F.lit("feed")).otherwise(F.lit("stored"))
    return winners.withColumn("origin", origin).drop("_from_feed")


def _stored_side(history: DataFrame) -> DataFrame:
    """Raw stored rows; within a session the smallest file_row wins."""
    return (history.filter(F.col("date").isNotNull())
            .select("asset", "date", *BAR_COLUMNS, F.lit(False).alias("_from_feed"),
                    arrival_key(0, F.col("file_row"), F.lit(0)).alias("_key")))


def sessions(feed: DataFrame, catalog: DataFrame, today) -> DataFrame:
    """One row per (asset, date) of the feed up to ``today``: the first arrival.

    The earliest ``(received_at, feed_row_id)`` wins and NaN reads as null.
    ``_key`` is the winner's arrival key and ``deliveries`` counts the rows.
    Reducing by ticker before the catalog join collapses a hot ticker's
    repeated deliveries before anything is shuffled.
    """
    micros = wall_clock_micros(F.col("received_at")) + F.lit(_TIME_OFFSET)
    rows = dated_feed(feed).filter(F.col("date") <= _day(today)).select(
        "ticker", "date", *[_no_nan(c) for c in BAR_COLUMNS],
        arrival_key(1, micros, F.col("feed_row_id")).alias("_key"))
    first = rows.groupBy("ticker", "date").agg(
        *[F.min_by(F.col(c), F.col("_key")).alias(c) for c in BAR_COLUMNS],
        F.min("_key").alias("_key"), F.count(F.lit(1)).alias("deliveries"))
    return (first.join(_symbols(catalog), "ticker")
            .select("asset", "date", *BAR_COLUMNS, "_key", "deliveries"))


def merge_bars(history: DataFrame, feed: DataFrame, catalog: DataFrame, today) -> DataFrame:
    """Stored bars plus every usable feed bar; a stored bar always wins.

    No date window applies, so old gaps are backfilled.  Among feed bars of
    one session the earliest ``(received_at, feed_row_id)`` wins.
    """
    fresh = sessions(feed, catalog, today).select(
        "asset", "date", *BAR_COLUMNS, F.lit(True).alias("_from_feed"), "_key")
    both = _stored_side(history).unionByName(fresh)
    return _arrival_winners(both).select("asset", "date", *BAR_COLUMNS, "origin")


def eligible_sessions(feed: DataFrame, catalog: DataFrame, last_dates: DataFrame, today) -> DataFrame:
    """Sessions after the asset's last stored date, up to today, as :func:`sessions` gives them."""
    return (sessions(feed, catalog, today).join(last_dates, "asset", "left")
            .filter(F.col("last_date").isNull() | (F.col("date") > F.col("last_date")))
            .drop("last_date"))


def refresh_bars(history: DataFrame, feed: DataFrame, catalog: DataFrame, today) -> DataFrame:
    """Stored history brought up to date; stored rows win and each date appears once.

    New sessions are all after the asset's last stored date, so they never
    clash with stored ones and the two sides are simply unioned.
    """
    stored = dedup_bars(history).drop("copies")
    new = eligible_sessions(feed, catalog, stored_last_dates(history), today)
    return stored.unionByName(new.select("asset", "date", *BAR_COLUMNS))


def rejected_feed_rows(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed rows that cannot be ingested, with the reason."""
    symbols = catalog.select(F.col("symbol").alias("ticker"), F.lit(True).alias("_known"))
    date = session_date(F.col("bar_time"), allow_iso_local=True)
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_ticker"))
              .when(date.isNull(), F.lit("bad_bar_time")))
    return (feed.join(symbols, "ticker", "left")
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .drop("_known"))


def ingest_report(catalog: DataFrame, history: DataFrame, feed: DataFrame, today) -> DataFrame:
    """Per catalog asset: mode, rows fetched and inserted, totals and a note."""
    t = _day(today)
    per_day = dated_feed(feed).groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_n"))
    per_asset = _planned(per_day, catalog, history, today).groupBy("asset").agg(F.sum("_n").alias("fetched"),
                                             F.count(F.lit(1)).alias("inserted"),
                                             F.max("date").alias("_new_last"))
    stored = (history.filter(F.col("date").isNotNull())
              .groupBy("asset").agg(F.count_distinct("date").alias("_stored")))
    plan = plan_fetch(catalog, history, today)
    note = (F.when(F.col("mode") == UP_TO_DATE, F.lit(UP_TO_DATE))
            .when(F.col("fetched") == 0,
                  F.when(~is_trading_day(t), F.lit("market_closed")).otherwise(F.lit("no_data")))
            .otherwise(F.lit("updated")))
    return (plan.join(per_asset, "asset", "left").join(stored, "asset", "left")
            .withColumn("fetched", F.coalesce("fetched", F.lit(0)).cast("bigint"))
            .withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("bigint"))
            .select("asset", "mode", "fetched", "inserted",
                    (F.coalesce("_stored", F.lit(0)) + F.col("inserted")).cast("bigint").alias("total"),
                    F.greatest("last_date", "_new_last").alias("latest_date"),
                    note.alias("note")))


def reconcile_vendor(history: DataFrame, feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored sessions that the vendor's latest delivery would fill or contradicts.

    The vendor's view of a session is its last delivery with a valid close.  A
    finding is a ``gap`` without a stored bar, ``no_close`` where the stored close
    is missing or not positive, or ``differs``.  Only sessions from an asset's
    first to its last stored date count.  Both sides are reduced to one row per
    session before they meet.
    """
    micros = F.coalesce(wall_clock_micros(F.col("received_at")) + F.lit(_TIME_OFFSET), F.lit(0))
    latest = (dated_feed(feed).filter(valid_price(F.col("close")))
              .select("ticker", "date", "close", arrival_key(1, micros, F.col("feed_row_id")).alias("_key"))
              .groupBy("ticker", "date").agg(F.max_by("close", "_key").alias("vendor_close"), F.max("_key").alias("_key"))
              .join(_symbols(catalog), "ticker").select("asset", "date", "vendor_close", "_key"))
    stored = dedup_bars(history).select("asset", "date", F.lit(True).alias("_stored"), _no_nan("close"))
    asset = Window.partitionBy("asset")
    stored_date = F.when(F.col("_stored"), F.col("date"))
    close, vendor = F.col("stored_close"), F.col("vendor_close")
    finding = (F.when(F.col("_stored").isNull(), F.lit("gap"))
               .when(close.isNull() | (close <= 0), F.lit("no_close"))
               .when(close != vendor, F.lit("differs")))
    return (latest.unionByName(stored, allowMissingColumns=True)
            .groupBy("asset", "date")
            .agg(F.max("_stored").alias("_stored"), F.max("close").alias("stored_close"),
                 F.max_by("vendor_close", "_key").alias("vendor_close"))
            .withColumns({"_first": F.min(stored_date).over(asset), "_last": F.max(stored_date).over(asset)})
            .filter(vendor.isNotNull() & F.col("date").between(F.col("_first"), F.col("_last")))
            .withColumn("finding", finding).filter(F.col("finding").isNotNull())
            .select("asset", "date", "finding", "stored_close", "vendor_close",
                    F.when(F.col("finding") == "differs", vendor / close).alias("ratio")))
