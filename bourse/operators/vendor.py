"""What the vendor's feed says about prices: current bars, their versions, and splits.

A session is delivered many times, so each reduction is a grouped aggregate that
collapses repeats before anything is joined or put into a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.dates import wall_clock_micros
from bourse.functions.signals import valid_price
from bourse.operators.bars import BAR_COLUMNS, dedup_bars, series_window
from bourse.operators.ingest import arrival_key, dated_feed

PRICES = ("open", "high", "low", "close")
#: A jump counts as a split if the ratio of closes is off a whole number by at most one part in so many.
SPLIT_PARTS = 10


def _priced_rows(feed: DataFrame, today) -> DataFrame:
    return dated_feed(feed).filter(valid_price(F.col("close")) & (F.col("date") <= F.lit(today).cast("date")))


def _named(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    return rows.join(catalog.select(F.col("symbol").alias("ticker"), F.col("name").alias("asset")), "ticker").drop("ticker")


def current_vendor_bars(feed: DataFrame, catalog: DataFrame, today) -> DataFrame:
    """The vendor's last delivery of each session with a valid close."""
    key = arrival_key(1, wall_clock_micros(F.col("received_at")) + F.lit(10 ** 16), F.col("feed_row_id"))
    latest = _priced_rows(feed, today).withColumn("_key", key).groupBy("ticker", "date").agg(
        *[F.max_by(F.col(c), F.col("_key")).alias(c) for c in BAR_COLUMNS])
    return _named(latest, catalog).select("asset", "date", *BAR_COLUMNS)


def adjust_for_splits(bars: DataFrame, parts: int = SPLIT_PARTS) -> DataFrame:
    """``bars`` on the basis of each asset's latest one, with the ``factor`` that was applied.

    Consecutive closes whose ratio is nearly a whole number of two or more mark a
    split, or a reverse split if the later close is the larger one.  A bar's factor
    is the running product, from the latest bar backwards, of all splits after it.
    """
    before = F.lag("close").over(series_window())

    def times(ratio: Column) -> Column:
        whole = F.floor(ratio + 0.5)
        return F.when((whole >= 2) & (F.abs(ratio - whole) <= whole / F.lit(parts)), whole.cast("double"))

    step = F.coalesce(1 / times(before / F.col("close")), times(F.col("close") / before), F.lit(1.0))
    later = Window.partitionBy("asset").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("_step").over(later), F.lit(1.0))

    def number(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    return (bars.withColumn("_step", step).withColumn("factor", factor)
            .select("asset", "date", *[(number(c) * F.col("factor")).alias(c) for c in PRICES],
                    (number("volume") / F.col("factor")).alias("volume"), "factor"))


def split_adjusted_history(history: DataFrame, feed: DataFrame, catalog: DataFrame, today) -> DataFrame:
    """Every session as the vendor has it now, or as stored where the vendor has none, without split jumps."""
    stored = dedup_bars(history).filter(valid_price(F.col("close"))).select("asset", "date", *BAR_COLUMNS)
    both = (stored.withColumn("_first", F.lit(1)).unionByName(
        current_vendor_bars(feed, catalog, today).withColumn("_first", F.lit(0))))
    return adjust_for_splits(both.groupBy("asset", "date").agg(
        *[F.min_by(F.col(c), F.col("_first")).alias(c) for c in BAR_COLUMNS]))


def bar_versions(feed: DataFrame, catalog: DataFrame, today) -> DataFrame:
    """Each close the vendor gave for a session, with the time from and until which it stood.

    Deliveries of one moment count once, the last row winning.  An unbroken run of
    equal closes is one version, so a close that comes back is a new one.
    """
    moments = _priced_rows(feed, today).groupBy("ticker", "date", "received_at").agg(
        F.max_by("close", "feed_row_id").alias("close"))
    session = Window.partitionBy("asset", "date")
    order = session.orderBy("received_at")
    changed = F.coalesce((F.col("close") != F.lag("close").over(order)).cast("int"), F.lit(1))
    runs = (_named(moments, catalog).withColumn("_changed", changed)
            .withColumn("version", F.sum("_changed").over(order).cast("int"))
            .groupBy("asset", "date", "version")
            .agg(F.first("close").alias("close"), F.min("received_at").alias("valid_from"), F.count(F.lit(1)).alias("deliveries")))
    return runs.select("asset", "date", "version", "close", "valid_from",
                       F.lead("valid_from").over(session.orderBy("version")).alias("valid_to"), "deliveries")


def audit_forecast_inputs(scores: DataFrame, versions: DataFrame) -> DataFrame:
    """Whether the close each forecast used was the vendor's at that time, and still is.

    A session's versions are gathered into one short array before the join, so a
    score meets one row however often its session was restated.
    """
    known = (versions.groupBy("asset", "date")
             .agg(F.array_sort(F.collect_list(F.struct("version", "valid_from", "close"))).alias("_versions")))
    then = F.filter("_versions", lambda v: v["valid_from"] <= F.col("scored_at"))
    finding = (F.when(F.col("known_close").isNull(), "not_delivered")
               .when(F.col("known_close") != F.col("last_close"), "differs")
               .when(F.col("current_close") != F.col("last_close"), "restated").otherwise("ok"))
    return (scores.join(known, ["asset", "date"], "left")
            .withColumns({"known_close": F.try_element_at(then, F.lit(-1))["close"],
                          "current_close": F.try_element_at("_versions", F.lit(-1))["close"]})
            .select("score_id", "asset", "date", "model", "last_close", "known_close", "current_close", finding.alias("finding")))
