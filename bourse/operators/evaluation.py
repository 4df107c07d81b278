"""How forecasts and trading rules would have done.

Windows run over one asset's clean sessions, so they are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.signals import BUY, SELL, valid_price
from bourse.operators import backtest as BT
from bourse.operators import ensemble as E
from bourse.operators.bars import series_window
from bourse.operators.datasets import chronological_split

# Moving-average rules: buy when the mean of so many closes lies more than the
# band above the close, sell when it lies more than the band below.
RULE_WINDOWS = (5, 10, 20)
RULE_BANDS = (0.005, 0.01, 0.02, 0.05)


def with_actual(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the ``actual`` close that followed each score, and its ``actual_date``.

    The actual close is that of the asset's first bar after the scored session
    with a valid close.  Scores and bars of an asset are read backwards in one
    window, where the last close passed is the one that followed.  Scores without
    a valid last close have no actual.
    """
    later = (bars.filter(F.col("asset").isNotNull() & F.col("date").isNotNull() & valid_price(F.col("close")))
             .select("asset", "date", F.col("close").alias("later_close"), F.col("date").alias("later_date")))
    backwards = (Window.partitionBy("asset").orderBy(F.desc("date"), F.col("later_close").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.col("date").isNotNull() & valid_price(F.col("last_close"))
    return (
        scores.unionByName(later, allowMissingColumns=True)
        .withColumns({"actual": F.last("later_close", ignorenulls=True).over(backwards),
                      "actual_date": F.last("later_date", ignorenulls=True).over(backwards)})
        .filter(F.col("later_close").isNull())
        .withColumns({name: F.when(known, F.col(name)) for name in ("actual", "actual_date")})
        .drop("later_close", "later_date")
    )


def judged_scores(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Scores of the models and of their ensemble with the ``actual`` close that followed."""
    voted = E.with_votes(scores).select("asset", "date", "model", "price", F.col("vote").alias("action"), "last_close")
    final = E.predict_ensemble(scores).select("asset", "date", F.lit(E.ENSEMBLE).alias("model"),
                                              F.col("predicted_price").alias("price"), "action", "last_close")
    return with_actual(voted.unionByName(final), bars)


def _measures() -> dict[str, Column]:
    """Price errors and direction hits of a group of judged scores."""
    actual, last_close = F.col("actual"), F.col("last_close")
    priced = actual.isNotNull() & valid_price(F.col("price"))
    called = actual.isNotNull() & F.col("action").isin(BUY, SELL)
    hit = F.when(F.col("action") == BUY, actual > last_close).otherwise(actual < last_close)

    def error(price: Column) -> Column:
        return F.avg(F.when(priced, F.abs(price - actual) / actual * 100))

    return {"n_prices": F.count_if(priced), "error_pct": error(F.col("price")), "naive_pct": error(last_close),
            "n_calls": F.count_if(called), "hit_rate": F.avg(F.when(called, hit.cast("double")))}


def forecast_scorecard(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Per model and for the ensemble: price error and direction hits against the next close.

    A model whose scores all lack an actual keeps its row.
    """
    return judged_scores(scores, bars).groupBy("model").agg(*[m.alias(name) for name, m in _measures().items()])


def forecast_drilldown(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """The scorecard by asset and month, with subtotals by asset, by month and over both.

    A null asset or month stands for all of them.  Groups without an actual are left out.
    """
    judged = judged_scores(scores, bars).filter(F.col("actual").isNotNull()).withColumn("month", F.trunc("date", "month"))
    model, asset, month = F.col("model"), F.col("asset"), F.col("month")
    measures = {name: m for name, m in _measures().items() if name != "naive_pct"}
    return (judged.groupingSets([[model, asset, month], [model, asset], [model, month], [model]], model, asset, month)
            .agg(*[m.alias(name) for name, m in measures.items()]))


def trade_universe(signals: DataFrame) -> DataFrame:
    """One account spread equally over all held assets each session, next to holding every asset.

    ``signals`` is as for :func:`bourse.operators.backtest.backtest_signals`.
    Assets are reduced to one row per session before the account is run, so the
    window over all sessions has as many rows as the calendar has days.
    """
    gain = F.col("next_close") / F.col("close") - 1
    held = F.col("position") == 1
    days = BT.acting_positions(BT.number_rows(signals)).groupBy("date").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(held).alias("held"),
        F.coalesce(F.avg(F.when(held, gain)), F.lit(0.0)).alias("portfolio_return"),
        F.avg(gain).alias("market_return"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def grown(name: str) -> Column:
        return F.lit(BT.INITIAL_CASH) * F.product(1 + F.col(name)).over(so_far)

    peak = F.greatest(F.max("equity").over(so_far), F.lit(BT.INITIAL_CASH))
    return (days.withColumns({"equity": grown("portfolio_return"), "market_equity": grown("market_return")})
            .withColumn("drawdown", F.col("equity") / peak - 1))


def tune_signal_rule(usable: DataFrame) -> DataFrame:
    """Per asset, the moving-average rule that earned most before the latest fifth, and what it earns there.

    Both parts are traded alone from the starting cash.  Every rule is a column
    over the same window, so trying more rules adds no rows and no shuffle.
    Equal results, in whole cents, go to the smaller window, then the smaller
    band.  Assets with a part too short to trade are left out.
    """
    part = ["asset", "split"]
    numbered = BT.number_rows(chronological_split(usable), part)
    acting = numbered.filter((F.col("k") >= BT.FIRST_ACTING_ROW) & (F.col("k") <= F.col("n") - 1))
    so_far = series_window(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close, rules = F.col("close"), [(w, b) for w in RULE_WINDOWS for b in RULE_BANDS]

    def growth(window: int, band: float) -> Column:
        mean = F.col(f"ma_{window}")
        signal = F.when(mean > close * F.lit(1 + band), 1).when(mean < close * F.lit(1 - band), 0)
        return F.when(F.last(signal, ignorenulls=True).over(so_far) == 1, F.col("next_close") / close).otherwise(1.0)

    def equity(rule: int, split: str) -> Column:
        return F.lit(BT.INITIAL_CASH) * F.product(F.when(F.col("split") == split, F.col(f"growth_{rule}")))

    tested = F.col("split") == "test"
    results = F.array(*[
        F.struct((-F.round(equity(i, "train"), 2)).alias("order"), F.lit(w).alias("window"), F.lit(b).alias("band"),
                 equity(i, "train").alias("tuning_equity"), equity(i, "test").alias("test_equity"))
        for i, (w, b) in enumerate(rules)])
    bought, sold = F.min_by("close", F.when(tested, F.col("k"))), F.max_by("next_close", F.when(tested, F.col("k")))
    return (
        acting.withColumns({f"growth_{i}": growth(*rule) for i, rule in enumerate(rules)})
        .groupBy("asset").agg(F.array_min(results).alias("best"), (F.lit(BT.INITIAL_CASH) * sold / bought).alias("hold_equity"),
                              F.count_distinct("split").alias("parts"))
        .filter(F.col("parts") == 2)
        .select("asset", "best.window", "best.band", "best.tuning_equity", "best.test_equity", "hold_equity")
    )
