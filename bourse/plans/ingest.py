"""The daily refresh: plan, read, merge, append and report.

``TODAY`` is the refresh date the landed data set was cut at; every job takes
it as a parameter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import indicators as I
from bourse.operators import ingest as G
from bourse.operators.bars import BAR_COLUMNS, dedup_bars
from bourse.session import scratch_root
from bourse.sources import tables

TODAY = "2027-01-01"


def _inputs(spark: SparkSession, folder: str):
    return (tables.bar_history(spark, folder), tables.bar_feed(spark, folder),
            tables.instruments(spark, folder))


def normalized_feed(spark: SparkSession, folder: str) -> DataFrame:
    return G.normalize_feed(tables.bar_feed(spark, folder))


def fetch_plan(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    return G.plan_fetch(tables.instruments(spark, folder), tables.bar_history(spark, folder), today)


def planned_feed_rows(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    history, feed, catalog = _inputs(spark, folder)
    return G.read_feed(feed, catalog, history, today)


def merged_bars(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    history, feed, catalog = _inputs(spark, folder)
    return G.merge_bars(history, feed, catalog, today)


def refreshed_bars(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """Stored history after the daily refresh, one row per (asset, date)."""
    history, feed, catalog = _inputs(spark, folder)
    return G.refresh_bars(history, feed, catalog, today)


def refresh_report(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    history, feed, catalog = _inputs(spark, folder)
    return G.ingest_report(catalog, history, feed, today)


def vendor_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sessions to repair: gaps, missing closes and prices the vendor has restated."""
    history, feed, catalog = _inputs(spark, folder)
    return G.reconcile_vendor(history, feed, catalog)


def refreshed_features(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """The nine indicators over the history as it stands after the refresh."""
    return I.add_features(refreshed_bars(spark, folder, today))


STORED_RUN = "stored"


def initialize_bars_table(history: DataFrame, bars_path: str) -> None:
    """Create the curated bars table: one row per (asset, date), sorted."""
    (dedup_bars(history).drop("copies")
     .repartition("asset").sortWithinPartitions("asset", "date")
     .write.mode("errorifexists").parquet(os.path.join(bars_path, f"run={STORED_RUN}")))


def run_daily_refresh(spark: SparkSession, bars_path: str, feed: DataFrame,
                      catalog: DataFrame, work_dir: str, today: str = TODAY) -> dict:
    """Add the day's new bars to a curated bars table and write the report.

    Steps: quarantine unusable feed rows with a reason; write the earliest
    arrival of each new session to the table, in a partition of this run;
    write the per-asset report.  What is new is judged by the other runs'
    partitions only, so a rerun after a stop finds the same bars, whatever
    part of its own was already visible, and replaces that part and the
    report.  Unusable rows are data, not errors: one bad asset does not stop
    the rest.
    """
    before = spark.read.parquet(bars_path).filter(F.col("run").cast("string") != today)
    run = os.path.join(work_dir, f"run-{today}")
    (G.rejected_feed_rows(feed, catalog)
     .write.mode("overwrite").parquet(os.path.join(run, "rejects")))
    report = G.ingest_report(catalog, before, feed, today)
    report.write.mode("overwrite").parquet(os.path.join(run, "report"))
    (G.eligible_sessions(feed, catalog, G.stored_last_dates(before), today)
     .select("asset", "date", *BAR_COLUMNS)
     .write.mode("overwrite").parquet(os.path.join(bars_path, f"run={today}")))
    return {"rejects": os.path.join(run, "rejects"), "report": os.path.join(run, "report"),
            "bars": bars_path}


def daily_refresh_job(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """Run the refresh job end to end in a fresh scratch folder; return the table."""
    root = scratch_root(spark, "daily-refresh")
    bars_path = os.path.join(root, "bars")
    history, feed, catalog = _inputs(spark, folder)
    initialize_bars_table(history, bars_path)
    run_daily_refresh(spark, bars_path, feed, catalog, os.path.join(root, "work"), today)
    return spark.read.parquet(bars_path).select("asset", "date", *BAR_COLUMNS)


def incremental_ingest(spark: SparkSession, folder: str, today: str = TODAY,
                       files_per_batch: int = 16) -> DataFrame:
    """Consume the landed feed as a stream into a fresh table; return the table."""
    from bourse.streaming.feed_stream import start_feed_stream, stored_table

    root = scratch_root(spark, "feed-stream")
    query = start_feed_stream(spark, folder, tables.instruments(spark, folder),
                              tables.bar_history(spark, folder), root, today,
                              file_filter="bar_feed.parquet", max_files_per_trigger=files_per_batch)
    query.awaitTermination()
    return stored_table(spark, root)


def trading_halts(spark: SparkSession, folder: str, today: str = TODAY) -> DataFrame:
    """Stream the landed feed and list every asset's trading halts, those still open included."""
    from bourse.streaming.halts import current_halts, start_session_stream

    root = scratch_root(spark, "halts")
    start_session_stream(spark, folder, tables.instruments(spark, folder), root, today,
                         file_filter="bar_feed.parquet").awaitTermination()
    return current_halts(spark, root, tables.bar_history(spark, folder), today)


# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the tests compare each query with it.
_SESSION_DATE = r"""CASE WHEN regexp_full_match(bar_time,
  '\d{4}-\d{2}-\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}|\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
  THEN try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d')::DATE END"""

_NO_NAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                    for c in BAR_COLUMNS)

NORMALIZED_FEED_SQL = f"""
WITH p AS (SELECT *, {_SESSION_DATE} AS d FROM bar_feed)
SELECT feed_row_id, split_part(ticker, '.', 1) AS asset, d AS date, {_NO_NAN},
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM p
"""

_PLAN_CTE = f"""
last AS (SELECT asset, max(date) AS last_date FROM bar_history WHERE date IS NOT NULL GROUP BY asset),
plan AS (
  SELECT i.name AS asset, l.last_date,
    CASE WHEN l.last_date IS NULL THEN 'full' WHEN l.last_date >= DATE '{TODAY}' THEN 'up_to_date'
         ELSE 'incremental' END AS mode
  FROM instruments i LEFT JOIN last l ON l.asset = i.name),
planned AS (
  SELECT *, CASE WHEN mode = 'incremental' THEN last_date + 1 END AS start_date,
            CASE WHEN mode = 'incremental' THEN DATE '{TODAY}' + 1 END AS end_date FROM plan),
matched AS (
  SELECT f.*, i.name AS asset, {_SESSION_DATE} AS date
  FROM bar_feed f JOIN instruments i ON i.symbol = f.ticker)
"""

FETCH_PLAN_SQL = f"WITH {_PLAN_CTE} SELECT asset, last_date, mode, start_date, end_date FROM planned"

PLANNED_FEED_ROWS_SQL = f"""
WITH {_PLAN_CTE}
SELECT m.feed_row_id, m.asset, m.date, m.received_at, m.open, m.high, m.low, m.close, m.volume
FROM matched m JOIN planned p ON p.asset = m.asset
WHERE m.date IS NOT NULL AND (
  (p.mode = 'full' AND m.date <= DATE '{TODAY}')
  OR (p.mode = 'incremental' AND m.date >= p.start_date AND m.date < p.end_date))
"""

_CLEAN_CTE = """
clean AS (
  SELECT asset, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY file_row) AS rn
    FROM bar_history WHERE date IS NOT NULL) WHERE rn = 1)
"""

REFRESHED_BARS_SQL = f"""
WITH {_PLAN_CTE}, {_CLEAN_CTE},
eligible AS (
  SELECT m.* FROM matched m LEFT JOIN last l ON l.asset = m.asset
  WHERE m.date IS NOT NULL AND m.date <= DATE '{TODAY}' AND (l.last_date IS NULL OR m.date > l.last_date)),
firsts AS (
  SELECT asset, date, {_NO_NAN} FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY received_at, feed_row_id) AS rn
    FROM eligible) WHERE rn = 1)
SELECT * FROM clean
UNION ALL
SELECT f.* FROM firsts f WHERE NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.asset = f.asset AND c.date = f.date)
"""

MERGED_BARS_SQL = f"""
WITH {_PLAN_CTE}, {_CLEAN_CTE},
fresh AS (
  SELECT asset, date, {_NO_NAN} FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY received_at, feed_row_id) AS rn
    FROM matched WHERE date IS NOT NULL AND date <= DATE '{TODAY}') WHERE rn = 1)
SELECT *, 'stored' AS origin FROM clean
UNION ALL
SELECT f.*, 'feed' AS origin FROM fresh f WHERE NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.asset = f.asset AND c.date = f.date)
"""

REFRESH_REPORT_SQL = f"""
WITH {_PLAN_CTE},
kept AS (
  SELECT m.asset, m.date FROM matched m JOIN planned p ON p.asset = m.asset
  WHERE m.date IS NOT NULL AND (
    (p.mode = 'full' AND m.date <= DATE '{TODAY}')
    OR (p.mode = 'incremental' AND m.date >= p.start_date AND m.date < p.end_date))),
fetched AS (SELECT asset, count(*) AS fetched, count(DISTINCT date) AS inserted, max(date) AS new_last
            FROM kept GROUP BY asset),
stored AS (SELECT asset, count(DISTINCT date) AS n FROM bar_history WHERE date IS NOT NULL GROUP BY asset)
SELECT p.asset, p.mode, coalesce(f.fetched, 0) AS fetched, coalesce(f.inserted, 0) AS inserted,
       coalesce(s.n, 0) + coalesce(f.inserted, 0) AS total,
       CASE WHEN p.last_date IS NULL THEN f.new_last WHEN f.new_last IS NULL THEN p.last_date
            ELSE greatest(p.last_date, f.new_last) END AS latest_date,
       CASE WHEN p.mode = 'up_to_date' THEN 'up_to_date'
            WHEN coalesce(f.fetched, 0) = 0 THEN
              CASE WHEN dayofweek(DATE '{TODAY}') IN (5, 6) THEN 'market_closed' ELSE 'no_data' END
            ELSE 'updated' END AS note
FROM planned p LEFT JOIN fetched f ON f.asset = p.asset LEFT JOIN stored s ON s.asset = p.asset
"""

VENDOR_RECONCILIATION_SQL = f"""
WITH {_PLAN_CTE}, {_CLEAN_CTE},
vendor AS (
  SELECT asset, date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY received_at DESC NULLS LAST, feed_row_id DESC) AS rn
    FROM matched WHERE date IS NOT NULL AND close > 0 AND NOT isnan(close) AND NOT isinf(close)) WHERE rn = 1),
span AS (SELECT asset, min(date) AS lo, max(date) AS hi FROM clean GROUP BY asset),
met AS (
  SELECT v.asset, v.date, v.close AS vendor_close, CASE WHEN NOT isnan(c.close) THEN c.close END AS stored_close,
         CASE WHEN c.asset IS NULL THEN 'gap' WHEN c.close IS NULL OR isnan(c.close) OR c.close <= 0 THEN 'no_close'
              WHEN c.close <> v.close THEN 'differs' END AS finding
  FROM vendor v JOIN span s ON s.asset = v.asset AND v.date BETWEEN s.lo AND s.hi
  LEFT JOIN clean c ON c.asset = v.asset AND c.date = v.date)
SELECT asset, date, finding, stored_close, vendor_close,
       CASE WHEN finding = 'differs' THEN vendor_close / stored_close END AS ratio
FROM met WHERE finding IS NOT NULL
"""

TRADING_HALTS_SQL = f"""
WITH bars AS ({MERGED_BARS_SQL}),
gaps AS (SELECT asset, date AS last_date, lead(date) OVER (PARTITION BY asset ORDER BY date) AS resumed FROM bars)
SELECT *, (coalesce(resumed, DATE '{TODAY}') - last_date)::INT AS days FROM gaps
WHERE coalesce(resumed, DATE '{TODAY}') - last_date > 10
"""
