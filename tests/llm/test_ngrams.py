"""Scores from the trie agree with the same model worked out in dictionaries."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bourse.llm import ngrams

DOCS = "doc_id long, text string"


def tokens(text):
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^ \t-\r]+", folded) + [None]


class Plain:
    """The same model in dictionaries."""

    def __init__(self, texts):
        self.one, self.two, self.three = Counter(), Counter(), Counter()
        for text in texts:
            run = [None, *tokens(text)]
            self.one.update(run[1:])
            self.two.update(zip(run, run[1:]))
            self.three.update(zip(run, run[1:], run[2:]))
        self.total = self.one.total()
        self.left = {}
        for table, above in ((self.two, self.one), (self.three, self.two)):
            for run, c in table.items():
                context = run[:-1] if len(run) > 2 else run[0]
                key = context if len(run) > 2 else (context,)
                self.left[key] = self.left.get(key, 1) - (c - ngrams.DISCOUNT) / above[context]

    def alone(self, word):
        return (self.one[word] + 1) / (self.total + len(self.one) + 1)

    def probability(self, before, last, word):
        pair = self.left.get((last,), 1) * self.alone(word)
        if (last, word) in self.two:
            pair += (self.two[last, word] - ngrams.DISCOUNT) / self.one[last]
        context = (before, last)
        triple = self.left.get(context, 1) * pair if last is not None else pair
        if last is not None and (*context, word) in self.three:
            triple += (self.three[*context, word] - ngrams.DISCOUNT) / self.two[context]
        return triple

    def row(self, text):
        words = tokens(text)
        run = [None, None, *words]
        return (len(words), sum(self.one[w] > 0 for w in words), self.total, sum(math.log10(self.alone(w)) for w in words),
                sum(math.log10(self.probability(*run[i:i + 3])) for i in range(len(words))))


def check(found, docs, model):
    assert len(found) == len(docs)
    want = sorted((str(i), *model.row(t)) for i, t in docs)
    for got, row in zip(sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found), want):
        assert got[:4] == row[:4]
        assert got[4] == pytest.approx(row[4], rel=1e-9)
        assert got[5] == pytest.approx(row[5], rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_agree_with_the_plain_model(spark, data_root, scale):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{scale}/documents.parquet").collect()]
    found = ngrams.document_scores(spark, f"{data_root}/{scale}").collect()
    check(found, docs, Plain([t for i, t in docs if zlib.crc32(str(i).encode()) % 7 != 2]))
    held_out = [r for r in found if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i, _ in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_odd_rows(spark):
    """Nulls, repeats, control characters, very long texts and other columns; all made up."""
    docs = [(1, "a b a b A B"), (1, "a b a b A B"), (None, "a b c"), (2, None), (3, ""), (4, "\x1cx É\x85 a"), (5, "a b " * 40_000)]
    rows = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as row", "2 as found", "3 as rare_words", "text is null as key")
    found = ngrams.score_texts(rows, F.lit(True))
    assert found.columns[:5] == ["doc_id", "row", "found", "rare_words", "key"]
    check(found.collect(), docs, Plain([t for _, t in docs]))


def test_rare_pairs_and_triples_count_in_any_corpus(spark, monkeypatch):
    """Made-up texts in many groups and parts: what occurs once is known beside words that fill the corpus."""
    monkeypatch.setattr(ngrams, "GROUP_BYTES", 2_000)
    monkeypatch.setattr(ngrams, "PART_TOKENS", 5_000)
    docs = [(i, f"the w{i} of the w{i % 7} and " + "the same " * (i % 50)) for i in range(600)]
    rows = spark.createDataFrame(docs, DOCS).repartition(3)
    check(ngrams.score_texts(rows, F.col("doc_id") % 5 != 0).collect(), docs, Plain([t for i, t in docs if i % 5]))


def test_no_training_text(spark):
    rows = spark.createDataFrame([(1, "a b")], DOCS)
    assert ngrams.score_texts(rows.limit(0), F.lit(True)).count() == 0
    row = ngrams.score_texts(rows, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_probabilities_after_any_context_sum_to_one():
    texts = ["a b c a b d", "a b c", "b c d a", "", "c a b"] * 3
    model = Plain(texts)
    for before in (None, "a", "b"):
        for last in ("a", "b", "c"):
            every = sum(model.probability(before, last, w) for w in [*model.one, "unknown"])
            assert every == pytest.approx(1)


@given(st.lists(st.integers(0, 2**64 - 1), max_size=60), st.lists(st.integers(0, 2**64 - 1), max_size=20))
def test_coded_sequences_read_back_and_are_searched(values, others):
    values = np.array(sorted(values), np.uint64)
    coded = ngrams.Ascending(values)
    if len(values):
        assert (coded.at(np.arange(len(values))) == values).all()
    asked = np.array([*values.tolist(), *others], np.uint64)
    places = coded.find(np.zeros(len(asked), np.int64), np.full(len(asked), len(values)), asked)
    assert [p >= 0 for p in places] == [v in set(values.tolist()) for v in asked.tolist()]
    assert all(values[p] == v for p, v in zip(places, asked) if p >= 0)
