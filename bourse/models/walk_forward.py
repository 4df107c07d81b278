"""Forecasts of each year by a model that has seen only the years before.

The model is MLlib's linear regression of the next close's relative change on
indicators relative to the close, so assets at all price levels share one fit.
Inputs and changes are limited, since an unadjusted split would outweigh
thousands of ordinary sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 0.2


def _limited(x: Column) -> Column:
    return F.greatest(F.least(x, F.lit(LIMIT)), F.lit(-LIMIT))


def _inputs() -> Column:
    close = F.col("close")
    means = [_limited(F.col(f"ma_{n}") / close - 1) for n in (5, 10, 20)]
    spreads = [_limited(F.col(f"volatility_{n}") / close) for n in (5, 20)]
    return F.array(_limited(F.col("daily_return")), *means, *spreads, F.col("rsi") / 100)


def evaluate_years(labelled: DataFrame) -> DataFrame:
    """``year, n_train, n_test, model_error, naive_error`` for each year that can be judged.

    ``labelled`` has indicator rows with ``target``, the next close, and
    ``target_date``.  A year is trained on rows whose target lies before it and
    tested on rows that lie, with their target, within it.  Errors are root mean
    squares relative to the close; the naive forecast repeats the close.
    """
    rows = labelled.select(
        F.year("date").alias("year"), F.year("target_date").alias("target_year"), "target_date",
        array_to_vector(_inputs()).alias("features"), _inputs().alias("x"),
        (F.col("target") / F.col("close") - 1).alias("change")).checkpoint()
    spark = labelled.sparkSession
    # One row per pair of years: bounded by the calendar.
    counts = rows.groupBy("year", "target_year").count().collect()
    fitted = []
    for year in sorted({r["year"] for r in counts if r["year"] == r["target_year"]}):
        n_train = sum(r["count"] for r in counts if r["target_year"] < year)
        if n_train:
            model = LinearRegression(labelCol="label", solver="normal", regParam=1e-4).fit(
                rows.filter(F.col("target_date") < dt.date(year, 1, 1)).select("features", _limited(F.col("change")).alias("label")))
            fitted.append((year, n_train, float(model.intercept), [float(c) for c in model.coefficients]))
    models = spark.createDataFrame(fitted, "year int, n_train long, intercept double, weights array<double>")
    forecast = F.col("intercept") + F.aggregate(
        F.zip_with("x", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
    return rows.filter(F.col("year") == F.col("target_year")).join(models, "year").groupBy("year", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(F.pow(forecast - F.col("change"), 2))).alias("model_error"),
        F.sqrt(F.avg(F.pow("change", 2))).alias("naive_error"))
