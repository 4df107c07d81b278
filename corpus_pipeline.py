"""Turn raw documents into a training mix, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the next:
those in a known language, one of each group of near duplicates, those without
benchmark passages, all without personal data, and finally the mix of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.llm.common import discard, last_table_kept, stored
from bourse.llm.decontamination import drop_contaminated
from bourse.llm.language import drop_unidentified
from bourse.llm.mixing import cycled_weights, mix_sources
from bourse.llm.pii import redact_documents
from bourse.llm.simhash import drop_near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return drop_unidentified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by what it was."""
    return redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target."""
    return mix_sources(docs, cycled_weights(docs))


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it.

    What a stage read and wrote for itself is deleted after it, so only the mix stays.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        with last_table_kept(spark):
            docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
        if before is not None:
            discard(before)
        before = docs
    return docs
