"""Every stage of the corpus pipeline takes effect and copes with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Columns whose names the stages use themselves.
CLASHING = ("row_key", "copies", "slice", "words", "fp", "root", "found", "p", "id")


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Given documents and made-up odd ones, among them copies, a benchmark passage and an address."""
    path = str(tmp_path_factory.mktemp("corpus"))
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    known = sorted({w for r in given.where("lang = 'en'").select("text").collect() for w in r["text"].split() if w.isalpha()})
    rng = random.Random(8)

    def prose(count: int) -> str:
        return " ".join(rng.choices(known, k=count))

    passage, copied = prose(20), prose(80)
    odd = [(-1, None, None, None, None), (-2, "", "en", None, 0), (-3, "12 !? 34", None, "odd", 8),
           (-4, f"{prose(30)} {passage} {prose(30)}", "en", "odd", None), (-5, copied, None, "odd", 1), (-6, copied, None, None, 1),
           (-5, copied, None, "odd", 1), (None, f"{copied} the end", None, "odd", None),
           (-7, f"{prose(40)} someone@mail.example.com", None, "odd", 1),
           (-8, prose(200_000), None, "odd", 1)]
    docs = given.unionByName(spark.createDataFrame(odd, given.schema)).select(
        "*", *[F.lit(name).alias(name) for name in CLASHING])
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        ids.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    language, distinct, clean, redacted, mixed = ids
    assert not language & {-1, -2, -3} and language >= {-4, -5, -6, -7, -8, None}
    assert distinct & {-5, -6, None} <= {-6, None} and -6 in distinct
    assert -4 in distinct and -4 not in clean and -7 in clean
    assert redacted == clean and mixed <= redacted


def test_whole_run(spark, folder):
    shared = spark.sparkContext.getCheckpointDir().split(":", 1)[-1]
    before = set(os.listdir(shared))
    mix = corpus_pipeline.run(spark, folder)
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(shared)) - before if not name.startswith(".")] == ["corpus-mix"]
    assert mix.where("text like '%@mail.example.com%'").count() == 0
    assert mix.count() > 0


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
