"""Derived tables of large rows are written without gathering many of them."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bourse.llm import phrases, search
from bourse.llm.common import stored


def rows_by_group(table):
    """Most rows of any row group, and the number of rows."""
    files = [pq.read_metadata(f.removeprefix("file:").replace("///", "/")) for f in table.inputFiles()]
    return max(f.row_group(g).num_rows for f in files for g in range(f.num_row_groups)), sum(f.num_rows for f in files)


def test_large_rows_are_written_one_by_one(spark):
    table = spark.range(0, 30, 1, 1).select("id", F.repeat(F.lit("x"), F.lit(1000)).alias("text"))
    assert rows_by_group(stored(table, "rows", large_rows=True)) == (1, 30)
    assert rows_by_group(stored(table, "rows")) == (30, 30)


def test_blocks_of_documents_are_large_rows(spark, monkeypatch):
    """Made-up documents; each is longer than a block."""
    written = []
    for module in (phrases, search):
        monkeypatch.setattr(module, "stored", lambda df, *a, **k: written.append(stored(df, *a, **k)) or written[-1])
    docs = spark.range(0, 3, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("red fox "), F.lit(1_100_000)).alias("text"), F.lit("en").alias("lang"))
    index, _ = search.index_documents(docs)
    assert rows_by_group(index) == (1, 3)
    monkeypatch.setattr(phrases, "discard", lambda table: None)
    phrases.frequent_phrases(docs, longest=2)
    blocks = [t for t in written if "codes" in t.columns]
    assert [rows_by_group(t) for t in blocks] == [(1, 3)] * 3
