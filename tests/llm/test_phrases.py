"""Mined phrases are those that counting every phrase in memory gives."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from bourse.llm import phrases
from bourse.llm.common import stored

DOCS = "doc_id long, text string, lang string"


def counted_in_memory(docs, longest=5, least=100, listed=2000):
    counts = defaultdict(Counter)
    for text, lang in docs:
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        candidates = {p: c for p, c in count.items() if len(p) > 1 and c >= least}
        inside = {}
        for p, c in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(c, inside.get(p[i:i + size], 0))
        rows = []
        for p, a in candidates.items():
            if inside.get(p, 0) < a:
                score, _, left, right = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale,least,listed", [("sf0.01", 100, 2000), ("odd", 20, 50)])
def test_same_phrases_as_in_memory(spark, data_root, scale, least, listed):
    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet")
    found = phrases.collocations(docs, least_count=least, listed=listed).collect()
    assert found
    assert sorted(map(tuple, found)) == counted_in_memory([(r.text, r.lang) for r in docs.collect()], 5, least, listed)


def test_odd_rows(spark, monkeypatch):
    """Overlaps, breaks, control characters, null languages and blocks of one text; all made up."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1)
    monkeypatch.setattr(phrases, "MAP_BITS", 8)  # most bits are shared
    docs = [("a a a a a a a", "x"), ("New  York\tcity. New York, new york", None), ("new york\x1cé Ä ä", "und"), (None, "x"),
            ("", None), ("b c d e f g " * 5000, "x"), (" .\n,", "y"), ("a a a", "x"), ("new york city", None)]
    rows = spark.createDataFrame([(1, *d) for d in docs], DOCS).selectExpr("*", "1 as n", "2 as phrase").repartition(3)
    assert sorted(map(tuple, phrases.collocations(rows, least_count=2).collect())) == counted_in_memory(docs, least=2)


def test_each_phrase_is_written_out_by_one_block(spark, monkeypatch):
    """Made-up texts, each a block of its own: more blocks don't mean more rows to count."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1)
    monkeypatch.setattr(phrases, "discard", lambda table: None)
    written = []
    monkeypatch.setattr(phrases, "stored", lambda df, *a, **k: written.append(stored(df, *a, **k)) or written[-1])
    phrases.frequent_phrases(spark.createDataFrame([(i, "red fox", "en") for i in range(30)], DOCS), longest=2, least_count=2)
    blocks = [t for t in written if "codes" in t.columns]
    assert [t.count() for t in blocks] == [30] * 3
    assert [sorted(r.col for r in t.selectExpr("explode(phrases)").collect()) for t in blocks] == [[], ["fox", "red"], ["red fox"]]


def test_blocks_are_not_shuffled(spark, monkeypatch, capsys):
    """Blocks are read in place even where their phrases are too many to broadcast; the texts are made up."""
    monkeypatch.setattr(phrases, "stored", lambda df, *a, **k: "codes" in df.columns and df.explain() or stored(df, *a, **k))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        phrases.frequent_phrases(spark.createDataFrame([(i, "red fox", "en") for i in range(30)], DOCS), longest=2, least_count=2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [plan for plan in capsys.readouterr().out.split("== Physical Plan ==") if "Join" in plan]
    assert [plan.count("Exchange") for plan in joins] == [1, 1]  # of the phrases


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_large_counts_do_not_overflow(spark, monkeypatch):
    """A made-up corpus of trillions of words: the products pass 64 bits."""
    big = 3_000_000_000_000
    counted = spark.createDataFrame([("x", "a", 1, big), ("x", "b", 1, big - 1), ("x", "a b", 2, big - 7)],
                                    "lang string, phrase string, length int, a long")
    totals = spark.createDataFrame([("x", 5 * big)], "lang string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (counted, totals))
    row = phrases.collocations(spark.createDataFrame([], DOCS)).first()
    assert row.score == 1000 * (big - 7) * 5 * big // (big * (big - 1))
