"""Mine fixed phrases from a corpus by joining occurrence relations.

The relation of length one holds every word occurrence, sorted by piece of text and
position.  Each further length comes from the one before, as in the SETM algorithm:
occurrences at adjacent positions of a piece are merge-joined into longer phrases,
these are grouped and counted over the whole corpus, and only occurrences of frequent
phrases go on to the next length.  The relations are kept in sorted blocks, so each
join stays inside its block, and only counts are shuffled.

Phrases are told apart by 64-bit hashes, whose occurrences are counted over all blocks.
Each frequent hash goes back to one block that has it, which gives the phrase's words, so
a phrase is written out once and not by every block.  The frequent hashes also switch on
bits in a map of fixed size, which every task uses to drop occurrences.  Hashes can share
a bit; what passes by that is counted at the next length like all else, and not found frequent.

A piece ends at ``. , ; : ! ?`` or a line break; words are separated by spaces and tabs,
with A-Z in lower case.  Everything is counted per language; a null language is ``und``,
a null text is empty.  Each row counts, repeated or not.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import discard, stored
from bourse.session import ship_package

LONGEST, LEAST_COUNT, LISTED = 5, 100, 2000
#: Text whose occurrences form one block, in bytes.
BLOCK_BYTES = 8_000_000
#: The map of frequent hashes has two to this power bits.
MAP_BITS = 26

_BREAK = b"\xff"  # in no UTF-8 text
_FOLD = bytes(255 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))

#: ``codes`` are places in ``words`` by occurrence, -1 between pieces; ``starts`` marks where a frequent phrase begins.
#: ``phrases`` are those that the block gives the words of, with their ``counts`` in all blocks.
RELATION = ("block long, lang string, n long, words array<binary>, codes binary, starts binary, "
            "phrases array<string>, counts array<long>")
_ARROW = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("words", pa.list_(pa.binary())), ("codes", pa.binary()),
                    ("starts", pa.binary()), ("phrases", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def occurrences(lang: str, texts: list[bytes]) -> dict:
    """The relation of all word occurrences of some texts."""
    ids, codes = {_BREAK: -1}, []
    for text in texts:
        tokens = text.translate(_FOLD).replace(_BREAK, b" \xff ").split()
        codes.append(np.array([ids.setdefault(w, len(ids) - 1) for w in tokens] + [-1], np.int32))
    every = np.concatenate(codes)
    return {"block": None, "lang": lang, "n": int((every >= 0).sum()), "words": list(ids)[1:], "codes": every.tobytes(),
            "starts": np.packbits(every >= 0).tobytes(), "phrases": [], "counts": []}


def joined(row: dict, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All codes, the positions where a phrase of ``length`` may be frequent, and its hash there."""
    codes = np.frombuffer(row["codes"], np.int32)
    starts = np.unpackbits(np.frombuffer(row["starts"], np.uint8), count=len(codes)).view(bool)
    # A phrase can be frequent only if it is without its last word, and without its first.
    places = np.flatnonzero(starts if length == 1 else starts[:-1] & starts[1:])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, row["words"]), np.uint64, len(row["words"]))
    # Another seed, or the word "en" in "de" would have the hash of "de" in "en".
    keys = np.full(len(places), xxhash.xxh64_intdigest(row["lang"], seed=1), np.uint64)
    for step in range(length):
        keys = (keys ^ hashes[codes[places + step]]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return codes, places, keys


def frequent(row: dict, length: int, common: np.ndarray, owned: np.ndarray, counts: np.ndarray) -> dict:
    """The relation's occurrences of phrases of ``length`` whose hashes are in the map ``common``.

    It gives the words of the phrases with the hashes ``owned``, beside their ``counts``.
    """
    codes, places, keys = joined(row, length)
    slots = keys >> np.uint64(65 - (8 * len(common)).bit_length())
    passed = common[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1
    places, keys, words = places[passed], keys[passed], row["words"]
    order = np.argsort(keys)
    first = places[order[np.searchsorted(keys, owned, sorter=order)]]
    phrases = [b" ".join([words[c] for c in codes[p:p + length]]).decode("utf-8", "replace") for p in first]
    inside = np.zeros(len(codes) + 1, bool)
    for step in range(length):
        inside[places + step] = True
    starts = np.zeros(len(codes), bool)
    starts[places] = True
    kept = inside[:-1] | np.concatenate([[False], inside[:-2]])  # and one break after each run
    used, codes = np.unique(np.where(inside[:-1], codes, -1)[kept], return_inverse=True)
    if len(used) and used[0] == -1:
        used, codes = used[1:], codes - 1
    return {"block": row["block"], "lang": row["lang"], "n": row["n"], "words": [words[c] for c in used], "codes": codes.astype(np.int32).tobytes(),
            "starts": np.packbits(starts[kept]).tobytes(), "phrases": phrases, "counts": counts}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for place in range(batch.num_rows):
            yield {name: batch[name][place].as_py() for name in ("block", "lang", "n", "words", "codes", "starts")}


def word_relation(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every word occurrence, as sorted blocks of one language each."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = defaultdict(list), Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held[lang].append(text.as_py())
                sizes[lang] += len(text.as_py())
                if sizes[lang] >= BLOCK_BYTES or sizes.total() >= 2 * BLOCK_BYTES:
                    largest = max(sizes, key=sizes.get)
                    yield pa.RecordBatch.from_pylist([occurrences(largest, held.pop(largest))], _ARROW)
                    del sizes[largest]
        for rows in held.items():
            yield pa.RecordBatch.from_pylist([occurrences(*rows)], _ARROW)

    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).cast("binary").alias("text")).where("text is not null").mapInArrow(build, RELATION)


def frequent_hashes(relation: DataFrame, length: int, least_count: int) -> DataFrame:
    """``key, count, block``: hashes of phrases of ``length`` with enough occurrences, and a block that has each."""
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, counts = np.unique(joined(row, length)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts), pa.array(np.full(len(keys), row["block"]))],
                                             names=["key", "count", "block"])

    return (relation.mapInArrow(tally, "key long, count long, block long").groupBy("key")
            .agg(F.sum("count").alias("count"), F.min("block").alias("block")).where(F.col("count") >= least_count))


def hash_map(hashes: DataFrame) -> np.ndarray:
    """The map with the bits of some hashes."""
    slot = F.shiftrightunsigned("key", 64 - MAP_BITS)
    words = (hashes.select(F.shiftright(slot, 6).alias("word"), (slot % 64).alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, int(bit)))").alias("bits"))).toPandas()
    common = np.zeros(2 ** MAP_BITS // 64, np.int64)
    common[words["word"]] = words["bits"]
    return common.view(np.uint8)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, length, a`` of all phrases with enough occurrences, and ``lang, n`` with the number of words."""
    spark = docs.sparkSession
    ship_package(spark)
    relation = stored(word_relation(docs).withColumn("block", F.monotonically_increasing_id()), "occurrences", large_rows=True, bucket_by="block")
    totals = stored(relation.groupBy("lang").agg(F.sum("n").alias("n")), "words")
    found = []
    for length in range(1, longest + 1):
        hashes = stored(frequent_hashes(relation, length, least_count), "phrase-hashes")
        common = spark.sparkContext.broadcast(hash_map(hashes))
        owned = hashes.groupBy("block").agg(F.collect_list(F.struct("key", "count")).alias("owned"))
        # Only the hashes are shuffled; with a hash join, the blocks need no sorting either.
        shorter, relation = relation, stored(relation.join(owned.hint("shuffle_hash"), "block", "left").mapInArrow(
            _keeping(length, common), RELATION), "occurrences", large_rows=True, bucket_by="block")
        discard(shorter)
        counts = relation.select("lang", F.inline(F.arrays_zip(F.col("phrases").alias("phrase"), F.col("counts").alias("a"))))
        found.append(stored(counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
                            .select("lang", "phrase", F.lit(length).alias("length"), "a"), "phrases"))
    discard(relation)
    return reduce(DataFrame.unionByName, found), totals


def _keeping(length: int, common) -> Callable:
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, owned in zip(_rows([batch]), batch["owned"]):
                keys, counts = (owned.values.field(k).to_numpy() if owned.is_valid else np.zeros(0, np.int64) for k in (0, 1))
                yield pa.RecordBatch.from_pylist([frequent(row, length, common.value, keys.view(np.uint64), counts)], _ARROW)
    return keep


def collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases whose words belong together most, by language.

    A phrase scores how much more often it occurs than its two parts would meet by
    chance, at the cut where that is least.  Phrases that never occur outside a
    longer one are left out.
    """
    counted, totals = frequent_phrases(docs, longest, least_count)
    words = F.split("phrase", " ")
    candidates = counted.where("length > 1").withColumn("words", words)

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.size("words")).alias("right"))
    left = counted.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("(cast(1000 * cast(a as decimal(20,0)) as decimal(38,0)) * n) div (cast(l as decimal(19,0)) * r)")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda begin: part(begin, size))))
    covered = (candidates.where("length > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of the documents in each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
