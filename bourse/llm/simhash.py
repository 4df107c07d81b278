"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set if it is set in more than half of the hashes of the
text's word shingles.  Two fingerprints link if they differ in at most two
bits; documents that links connect form a component.

Links are found with a covering family of bit masks.  Bit ``i`` is given a
non-zero vector of three bits, and mask ``v`` keeps the bits whose vector has an
odd product with ``v``.  For any two bits some ``v`` leaves out both, so every
pair within the radius agrees under at least one of the seven masks.  Inside the
buckets of equal masked values, two fingerprints within two bits of each other
share a value within one bit of both.  Grouping by these shared values confirms
every link without comparing all pairs, so large families of near copies cost no
more per member than small ones.

A null text counts as empty.  Texts without words have fingerprint zero and link
like others.  A null id never names a component that has another id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import free_name, row_key, stored
from bourse.llm.components import connected_components
from bourse.session import ship_package

SHINGLE_WORDS = 3
BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=HASH_SEED), map(b" ".join, runs)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start:start + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_of(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """The fingerprint as a column function of a text column."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())
    return lambda text: of(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks() -> list[int]:
    """Seven masks such that any two bit positions are both left out by one of them."""
    return [sum(1 << i for i in range(BITS) if ((i % 7 + 1) & v).bit_count() % 2) for v in range(1, 8)]


def links(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect the distinct values of ``fp`` at two or fewer differing bits."""
    masks = covering_masks()
    flips = [[0] + [_signed(1 << i) for i in range(BITS) if not m >> i & 1] for m in masks]
    tables = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("kept"))
                       for k, m in enumerate(masks)])
    bucket = Window.partitionBy("mask", "kept")
    met = (
        prints.select("fp", F.inline(tables))
        .withColumn("members", F.count("*").over(bucket)).where("members > 1")
    )
    steps = F.element_at(F.array(*[F.array(*map(F.lit, f)) for f in flips]), F.col("mask") + 1)
    near = stored(met.select("fp", F.explode(F.transform(steps, lambda s: F.col("fp").bitwiseXOR(s))).alias("between"))
                  .distinct(), "simhash-between")
    shared = near.groupBy("between").agg(F.min("fp").alias("a"), F.max("fp").alias("last")).where("a < last")
    return near.join(shared, "between").where("fp != a").select("a", F.col("fp").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fp, component_id`` for every row: the smallest id reachable over links, itself included."""
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint_of(shingle_words)(F.col(text_col)).alias("fp")),
                    "simhash-prints")
    classes = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "simhash-classes")
    roots = connected_components(links(classes.select("fp")))
    placed = classes.join(roots, classes["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(named, "root").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each component: the one with the smallest id."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text")))
    groups = near_duplicate_groups(keyed, key, "text", shingle_words)
    first = groups.where("id = component_id").select(F.col("id").alias(key))
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
