"""All-in or flat trading of a signal series at the close.

Re-expresses a step-by-step trading account as window functions: the
position is the last Buy or Sell seen, and equity is the starting cash times
the running product of close-to-next-close ratios over invested rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.signals import BUY, SELL
from bourse.operators.bars import series_window

INITIAL_CASH = 10_000.0
# Trading starts flat on this row of a series (numbered from 1); the last row
# never acts because its result would need the next close.
FIRST_ACTING_ROW = 11


def number_rows(df: DataFrame, key: str = "asset", order: str = "date",
                close: str = "close") -> DataFrame:
    """Add ``k`` (1..n in date order), ``n`` and ``next_close``."""
    w = series_window(key, order)
    return df.withColumns({
        "k": F.row_number().over(w),
        "n": F.count(F.lit(1)).over(Window.partitionBy(key)),
        "next_close": F.lead(close).over(w),
    })


def acting_positions(numbered: DataFrame, key: str = "asset", order: str = "date",
                     action: str = "action") -> DataFrame:
    """Rows ``FIRST_ACTING_ROW .. n-1`` with the position after each action.

    Buy when flat enters, Sell when invested exits, anything else keeps the
    position, so the position is the latest Buy (1) or Sell (0) seen.
    """
    w = series_window(key, order)
    acting = numbered.filter((F.col("k") >= FIRST_ACTING_ROW) & (F.col("k") <= F.col("n") - 1))
    signal = F.when(F.col(action) == BUY, F.lit(1)).when(F.col(action) == SELL, F.lit(0))
    position = F.coalesce(
        F.last(signal, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    return acting.withColumn("position", position.cast("int"))


def with_equity(positioned: DataFrame, key: str = "asset", order: str = "date",
                close: str = "close") -> DataFrame:
    """Equity after each acting row, valued at the next close, and its change.

    While invested, equity grows by ``next_close / close`` per row; while
    flat it stays put, so equity is the starting cash times a running
    product.  Rewards therefore sum to the last equity minus the start.
    """
    w = series_window(key, order)
    factor = F.when(F.col("position") == 1, F.col("next_close") / F.col(close)).otherwise(F.lit(1.0))
    equity = F.lit(INITIAL_CASH) * F.product(factor).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (positioned.withColumn("equity", equity)
            .withColumn("reward", F.col("equity") - F.lag("equity", 1, INITIAL_CASH).over(w)))


def backtest_signals(signals: DataFrame, key: str = "asset", order: str = "date",
                     close: str = "close", action: str = "action") -> DataFrame:
    """Positions, equity and reward for a table of (asset, date, close, action).

    Rows must have positive closes; the caller filters them.  All windows
    share the asset partitioning, so the whole backtest is one shuffle.
    """
    numbered = number_rows(signals, key, order, close)
    return with_equity(acting_positions(numbered, key, order, action), key, order, close)


def summarize_backtest(curve: DataFrame, key: str = "asset", order: str = "date") -> DataFrame:
    """Per asset: steps, final equity, total return, trades and maximum drawdown.

    ``curve`` is the output of :func:`backtest_signals`.  A trade is any
    change of position (an entry or an exit); drawdown is the largest fall
    of equity below its running peak, as a fraction of that peak (the peak
    includes the starting cash).
    """
    w = series_window(key, order)
    peak = F.greatest(F.max("equity").over(w.rowsBetween(Window.unboundedPreceding,
                                                         Window.currentRow)),
                      F.lit(INITIAL_CASH))
    staged = curve.withColumns({
        "_drawdown": F.lit(1.0) - F.col("equity") / peak,
        "_trade": (F.col("position") != F.lag("position", 1, 0).over(w)).cast("int"),
    })
    return (staged.groupBy(key)
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.max_by("equity", order).alias("final_equity"),
                 F.sum("_trade").alias("trades"),
                 F.max("_drawdown").alias("max_drawdown"))
            .withColumn("total_return", F.col("final_equity") / F.lit(INITIAL_CASH) - F.lit(1.0))
            .select(key, "steps", "final_equity", "total_return", "trades", "max_drawdown"))


def list_trades(curve: DataFrame) -> DataFrame:
    """Every round trip of a backtest, with the number of other assets' trades open meanwhile.

    ``curve`` is the output of :func:`backtest_signals`.  A trade without an exit is
    still open and is valued at the asset's last close.  Trades that overlap started
    before this one ended and did not end before it started.  Both numbers come from
    running totals by date, so trades are never paired.
    """
    w = series_window()
    final = F.last("next_close").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    turns = (curve.withColumns({"_before": F.lag("position", 1, 0).over(w), "_final": final})
             .filter(F.col("position") != F.col("_before")))
    trades = (turns.withColumns({"exit_date": F.lead("date").over(w), "exit_close": F.coalesce(F.lead("close").over(w), "_final")})
              .filter(F.col("position") == 1)
              .select("asset", F.col("date").alias("entry_date"), F.col("close").alias("entry_close"), "exit_date", "exit_close"))
    # One row per date, so this window is as long as the calendar.
    dates = (trades.select(F.inline(F.array(F.struct(F.col("entry_date").alias("date"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                                            F.struct(F.col("exit_date").alias("date"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
             .groupBy("date").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    past = Window.orderBy(F.col("date").asc_nulls_last())
    # Open trades end on no date, which comes last: all trades have started before it.
    totals = dates.select("date", F.coalesce(F.sum("starts").over(past.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begun"),
                          F.sum("ends").over(past.rowsBetween(Window.unboundedPreceding, 0)).alias("ended"))
    entry, leave = totals.select(F.col("date").alias("entry_date"), "ended"), totals.select(F.col("date").alias("_end"), "begun")
    return (trades.join(entry, "entry_date").join(leave, F.col("exit_date").eqNullSafe(F.col("_end")))
            .select("asset", "entry_date", "entry_close", "exit_date", "exit_close",
                    (F.col("exit_close") / F.col("entry_close") - 1).alias("gain"),
                    (F.col("begun") - F.col("ended") - 1).alias("overlapping")))
