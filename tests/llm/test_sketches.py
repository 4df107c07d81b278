"""Sketches estimate containment, merge, and stand for their text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bourse.llm.sketches import containment, merged, sketch, sketch_of


def test_sketch_keeps_hashes_below_the_limit():
    text = " ".join(f"w{i}" for i in range(20000)).encode()
    every, kept = sketch(text, scale=1), sketch(text)
    assert len(every) == 19996
    assert np.array_equal(kept, every[every < 2**60])
    assert len(sketch(b"")) == 0 and len(sketch(b"one two")) == 1


def test_unequal_documents(spark):
    small = " ".join(f"a{i}" for i in range(900))
    large = " ".join(f"b{i}" for i in range(20000))
    rows = [(small, small + " " + large), (small, large), (small, small.upper()), (None, ""), ("", "x")]
    of = sketch_of(spark)
    found = spark.createDataFrame(rows, "a string, b string").select(of(F.col("a")).alias("a"), of(F.col("b")).alias("b"))
    got = [r[0] for r in found.select(containment(F.col("a"), F.col("b"))).collect()]
    assert got[0] > 0.97 and got[1:] == [0.0, 1.0, 1.0, 0.0]
    union = found.select(F.size(merged(F.col("a"), F.col("b"))), F.size("a"), F.size("b")).collect()
    assert union[1][0] == union[1][1] + union[1][2] and union[3][0] == 0 and union[4][0] == 1


def test_short_texts_keep_enough_to_compare(spark):
    words = [f"a{i}" for i in range(30)]
    rows = [(" ".join(words), " ".join(words[:15] + [f"b{i}" for i in range(15)])), ("w " * 5000, "w " * 9)]
    of = sketch_of(spark)
    found = spark.createDataFrame(rows, "a string, b string").select(of(F.col("a")).alias("a"), of(F.col("b")).alias("b"))
    assert [r[0] for r in found.select(containment(F.col("a"), F.col("b"))).collect()] == [11 / 26, 1.0]


def test_merged_sketches_equal_that_of_all_shingles(spark):
    a, b = ([f"{name}{i}" for i in range(count)] for name, count in (("a", 60), ("b", 40)))
    of = sketch_of(spark, 1)
    row = spark.createDataFrame([(" ".join(a), " ".join(b), " ".join(a + b))], "a string, b string, c string").select(
        *[of(F.col(c)).alias(c) for c in "abc"]).select(merged(F.col("a"), F.col("b")).alias("m"), "c").first()
    assert row["m"] == row["c"]
