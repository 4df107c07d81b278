"""Remove passages that repeat across documents, sentence by sentence.

Every sentence begins one run of consecutive sentences and ends another, each the
shortest with a given number of words.  Runs are hashed and counted over all
documents.  The first place where a run occurs keeps it; everywhere else the
sentences it covers are removed.  A repeated passage of whole sentences that is
longer than a run is covered from both ends, while repeated short phrases are not.

Sentences end at a line feed or after ``.``, ``!`` or ``?`` before white space.  The
first place is that with the smallest id, then the smallest position; null ids come
last.  Exact repeats of a whole row are one row with a repeated text.  Null texts
stay null.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import free_name, row_key, stored
from bourse.session import ship_package

#: Least number of words in a run.
RUN_WORDS = 25

_SENTENCE = re.compile(rb"[^\n]*?(?:[.!?](?=[ \t\r\f\v])[ \t\r\f\v]*|\n+|\Z)")


def sentences(text: bytes) -> list[bytes]:
    """The text cut after each sentence; joined, the parts are the text again."""
    return [s for s in _SENTENCE.findall(text) if s]


def runs(text: bytes, run_words: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """First sentence, last sentence and hash of each run of the text."""
    parts = [(i, p) for i, s in enumerate(sentences(text)) if (p := b" ".join(s.split()))]
    sizes = [p.count(b" ") + 1 for _, p in parts]
    spans, first, last, held = set(), 0, 0, 0
    for first in range(len(parts)):  # the shortest run from each sentence on
        while held < run_words and last < len(parts):
            held, last = held + sizes[last], last + 1
        if held < run_words:
            break
        spans.add((first, last - 1))
        held -= sizes[first]
    first = held = 0
    for last, size in enumerate(sizes):  # and the shortest up to each sentence
        held += size
        while held - sizes[first] >= run_words:
            held, first = held - sizes[first], first + 1
        if held >= run_words:
            spans.add((first, last))
    return [(parts[a][0], parts[b][0], xxhash.xxh64_intdigest(b" ".join(p for _, p in parts[a:b + 1])) - 2**63)
            for a, b in sorted(spans)]


def runs_of(run_words: int = RUN_WORDS) -> Callable[[Column], Column]:
    """The runs as a column function of a text column."""
    @F.arrow_udf("array<struct<first:int,last:int,hash:long>>")
    def of(texts: pa.Array) -> pa.Array:
        found = [runs(t.as_py() or b"", run_words) for t in texts]
        flat = list(zip(*(r for row in found for r in row))) or [[], [], []]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(flat, (pa.int32(), pa.int32(), pa.int64()))], names=["first", "last", "hash"]))
    return lambda text: of(text.cast("binary"))


def without_spans() -> Callable[[Column, Column], Column]:
    """A column function of a text and spans: the ``text`` without their sentences, and the number ``removed``."""
    @F.arrow_udf("text string, removed long")
    def of(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, covered in zip(texts, spans):
            text, gone = text.as_py(), set()
            for span in covered.as_py() or ():
                gone.update(range(span["first"], span["last"] + 1))
            if gone:
                text = b"".join(s for i, s in enumerate(sentences(text)) if i not in gone)
            kept.append(None if text is None else text.decode())
            removed.append(len(gone))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(removed, pa.int64())], names=["text", "removed"])
    return lambda text, spans: of(text.cast("binary"), spans)


def repeated_spans(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``key, spans``: runs that occurred before, for each document that has some."""
    each = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(runs_of(run_words)(F.col("text")))),
                  "sentence-runs")
    # Stored, the repeated runs are broadcast or joined in a way that can split a hot one.
    again = stored(each.groupBy("hash").count().where("count > 1").select("hash"), "sentence-again")
    hits = stored(each.join(again, "hash").select(
        "hash", "first", "last", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), "text_hash")
        .alias("key")), "sentence-repeats")
    place = F.struct("key", "first")
    origins = stored(hits.groupBy("hash").agg(F.min(place).alias("origin")), "sentence-origins")
    return hits.join(origins, "hash").where(place != F.col("origin")).groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with its texts shortened, and ``removed``, the number of sentences taken out."""
    ship_package(docs.sparkSession)
    key, removed, done = (free_name(docs, n) for n in ("key", "removed", "done"))
    spans = stored(repeated_spans(docs, run_words).withColumnRenamed("key", key).withColumnRenamed("spans", done), "sentence-spans")
    cut = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text"))).join(spans, key, "left").withColumn(
        done, without_spans()(F.col("text"), F.col(done)))
    return cut.select(*[F.col(done)["text"].alias(c) if c == "text" else F.col(c) for c in docs.columns],
                      F.col(done)["removed"].alias(removed))


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "removed", "text")
