"""Source targets fill up like vessels, and the documents taken come near them."""

from __future__ import annotations

import pytest

from bourse.llm.mixing import cycled_weights, mix_plan, mix_sources, source_targets, with_copies

SCHEMA = "doc_id long, source string, text string, copies string, slice int"


def test_excess_goes_to_the_others_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90), ("d", 0)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0), ("d", 5.0)], "source string, weight double")
    got = {r["source"]: r["target"] for r in source_targets(sizes, weights).collect()}
    # "a" stops at 30 and "d" at 0; the other 170 words are shared 2 to 1
    assert got == pytest.approx({"a": 30.0, "b": 340 / 3, None: 170 / 3, "d": 0.0})


def test_words_taken_come_near_the_targets(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", "w " * (i % 50 + 1), "x", 1) for i in range(900)]
    docs = spark.createDataFrame(rows + [(5000, "s1", None, "x", 1), (5001, "empty", "", "x", 1)], SCHEMA)
    plan = mix_plan(docs, cycled_weights(docs)).cache()
    taken = {}
    for r in with_copies(docs, plan, "n", keep=("target",)).collect():
        words = len((r["text"] or "").split())
        assert r["n"] <= 3 or not words
        taken.setdefault(r["source"], [r["target"], 0])[1] += r["n"] * words
    assert all(abs(got - target) <= 25 for target, got in taken.values())
    mix = mix_sources(docs, cycled_weights(docs))
    assert mix.columns == docs.columns
    assert mix.count() == with_copies(docs, plan, "n").agg({"n": "sum"}).first()[0]


def test_no_documents_give_no_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs, cycled_weights(docs)).count() == 0
