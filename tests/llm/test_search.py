"""Ranked search finds what scoring every document one by one finds."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from bourse.llm import search

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def terms(text):
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def scored_one_by_one(docs, items, count=20):
    """Every document's score for every item, worked out without an index."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    total = sum(n for *_, n in bags)
    having = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        asked, found = Counter(terms(text)), []
        for doc_id, bag, n in bags:
            damping = 75 + 25 * n * len(bags) // total
            score = sum(k * math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * having[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * damping)) for t, k in asked.items() if t in bag)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, d[3], -d[0]) for rank, d in enumerate(sorted(found)[:count], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_finds_the_same_documents_as_scoring_all(spark, data_root, scale, monkeypatch):
    monkeypatch.setattr(search, "PART_TERMS", 300)
    docs, items = (spark.read.parquet(f"{data_root}/{scale}/{t}.parquet") for t in ("documents", "benchmark"))
    found = search.ranked_documents(spark, f"{data_root}/{scale}").collect()
    assert sorted(map(tuple, found), key=str) == scored_one_by_one(
        [(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])


def test_odd_rows(spark):
    """Copies, null ids, texts without terms, repeated items and long texts; all made up."""
    docs = [(i, "red fox") for i in range(40)] + [
        (None, "red fox"), (None, None), (50, None), (51, " .;"), (52, "fox " * 30_000), (53, "Red ÉTÉ été 7"), (53, "red")]
    items = [(1, "RED red fox"), (1, "RED red fox"), (2, None), (3, "unknown"), (None, "été"), (5, ""), (6, "É")]
    found = search.search_items(spark.createDataFrame(docs, DOCS).repartition(5),
                                spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, found), key=str) == scored_one_by_one(docs, items)


def test_search_across_blocks_and_other_columns(spark, monkeypatch):
    docs = [(i, " ".join(f"w{(i * k) % 97}" for k in range(1, 2 + i % 9))) for i in range(300)]
    items = [(i, f"w{i} w{i + 1} w{2 * i}") for i in range(20)]
    rows = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as query", "2 as terms", "3 as part").coalesce(2)
    blocks = search.index_documents(rows)[0]
    assert blocks.count() == 2
    found = search.search_items(rows, spark.createDataFrame(items, ITEMS).selectExpr("*", "0 as query", "0 as doc_id"), 7)
    assert sorted(map(tuple, found.collect()), key=str) == scored_one_by_one(docs, items, 7)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], DOCS)
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert search.search_items(none, items).count() == 0
    assert search.search_items(some, items.limit(0)).count() == 0
