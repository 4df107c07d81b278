"""The asset catalog: listing, id lookups, registrations and model lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.names import (
    file_from_name, image_file, name_from_ticker, symbol_from_name,
)
from bourse.functions.signals import MODEL_KINDS
from bourse.operators.indicators import FEATURES
from bourse.session import ensure_checkpoint_dir, scratch_root
from bourse.sources import tables

# Where catalog images are served from; stored paths keep only their file name.
DEFAULT_IMAGE_BASE = "https://assets.example.invalid/images"


def list_assets(spark: SparkSession, folder: str) -> DataFrame:
    """id, name and image path of every catalog row, as stored."""
    return tables.instruments(spark, folder).select("id", "name", F.col("image_url").alias("image"))


def resolve_ids(ids: DataFrame, catalog: DataFrame, base_url: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Resolve distinct non-null ids to catalog rows; unknown ids are flagged."""
    wanted = ids.filter(F.col("asset_id").isNotNull()).distinct()
    found = catalog.select(F.col("id").alias("asset_id"), "name", "symbol",
                           F.concat(F.lit(base_url.rstrip("/") + "/"),
                                    image_file(F.col("image_url"))).alias("image_url"),
                           F.lit(True).alias("found"))
    return (wanted.join(found, "asset_id", "left")
            .select("asset_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "name", "symbol", "image_url"))


def lookup_assets(spark: SparkSession, folder: str,
                  base_url: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    ids = tables.read_table(spark, folder, "predict_requests").select("asset_id")
    return resolve_ids(ids, tables.instruments(spark, folder), base_url)


def check_registrations(adds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accept a registration only if its id, name and symbol are all new and unique.

    Catalog clashes are left joins against one-column projections of the
    catalog.  In-batch clashes come from grouped counts (with a map-side
    partial step, so one value repeated across much of the batch collapses
    before the shuffle) keeping only the repeated values, which are then
    joined back.
    """
    flags = {}
    staged = adds
    for col in ("id", "name", "symbol"):
        hit = catalog.select(F.col(col).alias(col)).distinct().withColumn(f"_{col}_hit", F.lit(True))
        repeated = (adds.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select(col, F.lit(True).alias(f"_{col}_dup")))
        staged = staged.join(hit, col, "left").join(repeated, col, "left")
        flags[col] = F.coalesce(F.col(f"_{col}_hit"), F.lit(False))
    dup = (F.col("_id_dup").isNotNull() | F.col("_name_dup").isNotNull()
           | F.col("_symbol_dup").isNotNull())
    reason = (F.when(flags["id"], F.lit("id_exists"))
              .when(flags["name"], F.lit("name_exists"))
              .when(flags["symbol"], F.lit("symbol_exists"))
              .when(dup, F.lit("duplicate_in_batch")))
    return (staged.withColumn("reason", reason)
            .select("add_id", "id", "name", "symbol",
                    F.when(F.col("reason").isNull(), F.lit("accepted"))
                    .otherwise(F.lit("rejected")).alias("status"), "reason"))


def catalog_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Register the landed batches in a copy of the catalog; return the decisions."""
    copy = os.path.join(scratch_root(spark, "catalog"), "instruments")
    tables.instruments(spark, folder).write.parquet(copy)
    return register_assets(spark, copy, tables.read_table(spark, folder, "catalog_adds"))


def register_assets(spark: SparkSession, catalog_path: str, adds: DataFrame) -> DataFrame:
    """Append accepted registrations to a catalog table and return the report.

    The report is materialised before the append, so the check never reads
    the rows it is adding.
    """
    catalog = spark.read.parquet(catalog_path)
    ensure_checkpoint_dir(spark)
    report = check_registrations(adds, catalog).checkpoint(eager=True)
    accepted = (adds.join(report.filter(F.col("status") == "accepted").select("add_id"), "add_id")
                .select(*catalog.columns))
    accepted.write.mode("append").parquet(catalog_path)
    return report


def ticker_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct vendor ticker with its asset name, file name and symbol."""
    tickers = tables.bar_feed(spark, folder).select("ticker").distinct()
    name = name_from_ticker(F.col("ticker"))
    return tickers.select("ticker", name.alias("name"), file_from_name(name).alias("file_name"),
                          symbol_from_name(name).alias("symbol"))


def resolve_model_files(catalog: DataFrame, files: DataFrame, scalers: DataFrame,
                        kinds=MODEL_KINDS, features=FEATURES) -> DataFrame:
    """Per catalog asset and model kind: stored model, features, scaler and status."""
    kinds_arr = F.array(*[F.lit(k) for k in kinds])
    pairs = catalog.select(F.col("name").alias("asset"), F.explode(kinds_arr).alias("model"))
    stored = files.select("asset", "model", "path", F.col("feature_cols").alias("_cols"),
                          F.col("status").alias("_status"), F.lit(True).alias("_has"))
    counts = scalers.groupBy("asset", "model").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    specific = counts.filter(F.col("model").isNotNull()).withColumnRenamed("_n", "_specific")
    generic = (counts.filter(F.col("model").isNull()).drop("model")
               .withColumnRenamed("_n", "_generic"))
    known = F.array(*[F.lit(c) for c in features])
    stale = F.exists(F.col("_cols"), lambda c: ~F.array_contains(known, c))
    kind = (F.when(F.col("_specific").isNotNull(), F.lit("specific"))
            .when(F.col("_generic").isNotNull(), F.lit("generic")).otherwise(F.lit("none")))
    status = (F.when(F.col("_has").isNull(), F.lit("missing"))
              .when(F.col("_status") == "failed", F.lit("failed"))
              .when(F.coalesce(stale, F.lit(False)), F.lit("stale_features"))
              .otherwise(F.lit("ready")))
    return (pairs.join(stored, ["asset", "model"], "left")
            .join(specific, ["asset", "model"], "left")
            .join(generic, "asset", "left")
            .select("asset", "model", "path",
                    F.coalesce(F.col("_cols"), known).alias("feature_cols"),
                    kind.alias("scaler_kind"),
                    F.coalesce(F.col("_specific"), F.col("_generic"), F.lit(0)).cast("int")
                    .alias("scaler_columns"),
                    status.alias("status")))


def resolve_models(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_model_files(tables.instruments(spark, folder),
                               tables.read_table(spark, folder, "model_files"),
                               tables.read_table(spark, folder, "scaler_params"))


def chosen_scalers(resolved: DataFrame, scalers: DataFrame) -> DataFrame:
    """The scaler rows each (asset, model) must use: specific, else generic."""
    specific = (resolved.filter(F.col("scaler_kind") == "specific").select("asset", "model")
                .join(scalers.filter(F.col("model").isNotNull()), ["asset", "model"]))
    generic = (resolved.filter(F.col("scaler_kind") == "generic").select("asset", "model")
               .join(scalers.filter(F.col("model").isNull()).drop("model"), "asset"))
    cols = ["asset", "model", "column_name", "lo", "hi"]
    return specific.select(*cols).unionByName(generic.select(*cols))


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the tests compare each query with it.
LIST_ASSETS_SQL = "SELECT id, name, image_url AS image FROM instruments"

LOOKUP_ASSETS_SQL = f"""
WITH ids AS (SELECT DISTINCT asset_id FROM predict_requests WHERE asset_id IS NOT NULL)
SELECT ids.asset_id, i.id IS NOT NULL AS found, i.name, i.symbol,
       CASE WHEN i.image_url IS NULL THEN NULL
            ELSE '{DEFAULT_IMAGE_BASE}/' || regexp_extract(i.image_url, '[^/]*$') END AS image_url
FROM ids LEFT JOIN instruments i ON i.id = ids.asset_id
"""

CATALOG_REGISTRATION_SQL = """
WITH f AS (
  SELECT a.*,
    EXISTS (SELECT 1 FROM instruments i WHERE i.id = a.id) AS id_hit,
    EXISTS (SELECT 1 FROM instruments i WHERE i.name = a.name) AS name_hit,
    EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = a.symbol) AS symbol_hit,
    (count(*) OVER (PARTITION BY a.id) > 1 OR count(*) OVER (PARTITION BY a.name) > 1
     OR count(*) OVER (PARTITION BY a.symbol) > 1) AS dup
  FROM catalog_adds a),
r AS (SELECT *, CASE WHEN id_hit THEN 'id_exists' WHEN name_hit THEN 'name_exists'
                     WHEN symbol_hit THEN 'symbol_exists' WHEN dup THEN 'duplicate_in_batch'
                END AS reason FROM f)
SELECT add_id, id, name, symbol,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM r
"""

TICKER_NAMES_SQL = """
WITH t AS (SELECT DISTINCT ticker FROM bar_feed),
n AS (SELECT ticker, CASE WHEN strpos(ticker, '.') > 0
                          THEN substr(ticker, 1, strpos(ticker, '.') - 1) ELSE ticker END AS name
      FROM t)
SELECT ticker, name, name || '.csv' AS file_name, name || '.CA' AS symbol FROM n
"""

_NINE = "['" + "', '".join(FEATURES) + "']"

RESOLVE_MODELS_SQL = f"""
WITH pairs AS (SELECT name AS asset, unnest(['xgboost', 'gru', 'lstm', 'rl']) AS model FROM instruments),
spec AS (SELECT asset, model, count(*) AS n FROM scaler_params WHERE model IS NOT NULL GROUP BY asset, model),
gen AS (SELECT asset, count(*) AS n FROM scaler_params WHERE model IS NULL GROUP BY asset)
SELECT p.asset, p.model, f.path, coalesce(f.feature_cols, {_NINE}) AS feature_cols,
  CASE WHEN s.n IS NOT NULL THEN 'specific' WHEN g.n IS NOT NULL THEN 'generic' ELSE 'none' END
    AS scaler_kind,
  coalesce(s.n, g.n, 0)::INT AS scaler_columns,
  CASE WHEN f.asset IS NULL THEN 'missing' WHEN f.status = 'failed' THEN 'failed'
       WHEN len(list_filter(coalesce(f.feature_cols, []), lambda c: NOT list_contains({_NINE}, c))) > 0
         THEN 'stale_features'
       ELSE 'ready' END AS status
FROM pairs p
LEFT JOIN model_files f ON f.asset = p.asset AND f.model = p.model
LEFT JOIN spec s ON s.asset = p.asset AND s.model = p.model
LEFT JOIN gen g ON g.asset = p.asset
"""
