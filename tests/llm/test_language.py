"""Languages are told on held-out documents, and texts without letters are unknown."""

from __future__ import annotations

from pyspark.sql import functions as F

from bourse.llm.language import document_languages, drop_unidentified, language_predictor


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_unlearned_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = language_predictor(docs)
    other = [
        "Il governo ha annunciato ieri una nuova legge che riguarda tutte le scuole del paese",
        "Rząd ogłosił wczoraj nową ustawę dotyczącą wszystkich szkół w kraju",
        "Правительство объявило вчера новый закон обо всех школах страны",
        "政府昨天宣布了一项关于全国所有学校的新法律并将于明年开始实施",
        "xqzv kjwq zzpt vvkx qqjw pfft zxcv wqkj jjzx",
    ]
    rows = spark.createDataFrame([(t,) for t in other], "text string").select(found(F.col("text"))["rejected"]).collect()
    assert all(r[0] for r in rows)
    lost = docs.where("text is not null and lang is not null").select(found(F.col("text")).alias("f")).where("f.rejected")
    assert lost.count() <= 0.005 * docs.count()


def test_texts_without_letters_are_unknown(spark, data_root):
    known = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang").withColumn("score", F.lit(1))
    odd = spark.createDataFrame([(10**6, None, "en", 1), (10**6 + 1, "", None, 1), (10**6 + 2, "12 !?", "fr", 1)], known.schema)
    docs = known.unionByName(odd)
    found = odd.select(language_predictor(docs)(F.col("text")).alias("f")).select("f.*").collect()
    assert {tuple(r) for r in found} == {("und", 0.0, True)}
    kept = drop_unidentified(docs)
    assert kept.columns == docs.columns and kept.count() == known.count()


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert docs.select(language_predictor(docs)(F.col("text"))["lang"]).first()[0] == "und"
    assert drop_unidentified(docs.limit(0)).count() == 0
