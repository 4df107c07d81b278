"""Named Parquet tables of the market data set.

Each table lives at ``<folder>/<name>.parquet``.  Readers only declare the
scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "instruments", "bar_history", "bar_feed", "landed_lines", "model_scores",
    "model_files", "scaler_params", "predict_requests", "catalog_adds",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one named table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bar_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_history")


def bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_feed")


def instruments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instruments")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")

