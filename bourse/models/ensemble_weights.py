"""Learn from past forecasts how much each model should weigh in the ensemble.

The latest fifth of the forecast dates is kept for testing.  Weights are learned
from forecasts whose outcome was known before that, by a search that starts from the
fixed weights: each step tries several multiples of every model's weight in one pass
over the forecasts and takes the best.  It ends when no multiple helps noticeably.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.signals import MODEL_WEIGHTS, OTHER_MODEL_WEIGHT, valid_price
from bourse.operators.evaluation import with_actual

#: What a step may multiply one model's weight by.
MULTIPLES = (0.125, 0.5, 0.8, 0.95, 1.05, 1.25, 2.0, 8.0)
#: A step must lower the error by this share of itself.
LEAST_GAIN = 1e-4


def _weighted(values: str, weights: list[float]) -> Column:
    return sum((F.col(values)[i] * w for i, w in enumerate(weights)), F.lit(0.0))


def _error(price: Column) -> Column:
    return F.abs(price - F.col("actual")) / F.col("actual") * 100


def tuned_weights(forecasts: DataFrame, weights: list[float]) -> list[float]:
    """Weights with a lower mean error over ``forecasts (actual, sums, counts)`` than the given ones.

    ``sums`` and ``counts`` hold each model's prices added up and their number.
    """
    moves = [(i, multiple) for i in range(len(weights)) for multiple in (1.0, *MULTIPLES)]
    while moves:
        changes = F.array(*[F.struct(F.lit(i).alias("model"), F.lit(weights[i] * (multiple - 1)).alias("change"))
                            for i, multiple in moves])
        tried = forecasts.select("actual", "sums", "counts", _weighted("sums", weights).alias("total"),
                                 _weighted("counts", weights).alias("weight"), F.posexplode(changes).alias("move", "to"))
        price = ((F.col("total") + F.col("to.change") * F.col("sums")[F.col("to.model")])
                 / (F.col("weight") + F.col("to.change") * F.col("counts")[F.col("to.model")]))
        # Rounded, so that the order in which errors are added up never decides between equal moves.
        errors = {r["move"]: float(f"{r['error']:.9e}") for r in tried.groupBy("move").agg(F.avg(_error(price)).alias("error")).collect()}
        best = min(errors, key=lambda move: (errors[move], move), default=0)
        if not errors or errors[best] >= errors[0] * (1 - LEAST_GAIN):
            break
        model, multiple = moves[best]
        weights = [w * multiple if i == model else w for i, w in enumerate(weights)]
    return weights


def tune_ensemble_weights(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """``scheme, weights, n_tuning, tuning_error, n_test, test_error`` for the fixed and the tuned weights.

    Errors are mean distances of the weighted price from the close that followed, in
    percent of that close.  Models without a forecast to learn from are left out.
    """
    judged = with_actual(scores.select("asset", "date", "model", "price", "last_close"), bars)
    judged = judged.filter(F.col("actual").isNotNull() & F.col("model").isNotNull() & valid_price(F.col("price"))).checkpoint()
    # Bounded by the calendar and by the kinds of models.
    dates = sorted(r["date"] for r in judged.select("date").distinct().collect())
    first_test = F.lit(dates[-len(dates) // 5] if dates else None).cast("date")
    tuning = F.col("actual_date") < first_test
    models = sorted(r["model"] for r in judged.filter(tuning).select("model").distinct().collect())

    def by_model(value: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(F.col("model") == m, value)), F.lit(0.0)) for m in models]).cast("array<double>")

    forecasts = (
        judged.filter(F.col("model").isin(models) & (tuning | (F.col("date") >= first_test)))
        .groupBy("asset", "date").agg(F.max("actual").alias("actual"), F.max(tuning).alias("tuning"),
                                      by_model(F.col("price")).alias("sums"), by_model(F.lit(1.0)).alias("counts"))
        .checkpoint())
    fixed = [float(MODEL_WEIGHTS.get(m, OTHER_MODEL_WEIGHT)) for m in models]
    schemes = {"fixed": fixed, "tuned": tuned_weights(forecasts.filter("tuning"), fixed)}

    def row(scheme: str, weights: list[float]) -> Column:
        error = _error(_weighted("sums", weights) / _weighted("counts", weights))
        pairs = F.map_from_arrays(F.array(*map(F.lit, models)).cast("array<string>"), F.array(*map(F.lit, weights)).cast("array<double>"))
        return F.struct(F.lit(scheme).alias("scheme"), pairs.alias("weights"),
                        F.count_if("tuning").alias("n_tuning"), F.avg(F.when(F.col("tuning"), error)).alias("tuning_error"),
                        F.count_if(~F.col("tuning")).alias("n_test"), F.avg(F.when(~F.col("tuning"), error)).alias("test_error"))

    return forecasts.agg(F.array(*[row(*s) for s in schemes.items()]).alias("rows")).select(F.inline("rows"))
