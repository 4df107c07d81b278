"""Find benchmark passages inside documents.

Benchmark items are cut into windows of consecutive words, and documents are
searched for all windows at once as in Wu and Manber's multi-pattern search,
with words as symbols.  The search looks at a block of three words at the end of
a window-sized frame.  A shift table says how far the frame can move before that
block could end a window, which skips most positions of clean text.  Where the
shift is zero, the block selects a bucket of windows, and comparing the frame
with them confirms an occurrence.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case.  An item with fewer words than a window is one window; items without
words are never found.  Null documents have no words.  Items that share an id
count once, and items without an id mark words but are not counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import ship_package

WINDOW_WORDS = 10
BLOCK_WORDS = 3
#: Documents are dropped for items of at least so many words.
LEAST_WORDS = 8
#: Benchmark text whose pattern tables one task holds at a time, in bytes.
PART_BYTES = 16_000_000

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLD = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return text.translate(_FOLD).split()


class Windows:
    """Shift table and buckets for windows that all have ``length`` words."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, set]] = defaultdict(dict)

    def add(self, words: list[bytes], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = b" ".join(words[end - self.block:end])
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets[block].setdefault(b" ".join(words), set()).add(item)

    def search(self, words: list[bytes]) -> Iterable[tuple[int, set]]:
        """The end of each occurrence and the items it belongs to."""
        size, shift, longest, join = self.block, self.shift, self.length - self.block + 1, b" ".join
        end, total = self.length, len(words)
        while end <= total:
            block = join(words[end - size:end])
            step = shift.get(block, longest)
            if not step:
                items = self.buckets[block].get(join(words[end - self.length:end]))
                if items:
                    yield end, items
                step = 1
            end += step


def window_tables(items: Iterable[tuple[str | None, bytes]], window_words: int = WINDOW_WORDS) -> list[Windows]:
    """Search tables for the windows of all items, one for each window length that occurs."""
    tables: dict[int, Windows] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, Windows(length)).add(words[start:start + length], item)
    return list(tables.values())


def benchmark_matches(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> Callable[[Column], Column]:
    """A column function of a text: ``n_words``, ``n_hit`` and ``items``, the ids found.

    The benchmark is the query set of this search.  It reaches the tasks in
    parts of bounded size, and a task builds the tables of one part at a time.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    texts = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).where(
        "text is not null")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = total // PART_BYTES + 1
    parts = [spark.sparkContext.broadcast([
        (r[0], bytes(r[1])) for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(count)) == part).collect()])
        for part in range(count)]
    held: list[list[Windows]] = []

    @F.arrow_udf("n_words long, n_hit long, items array<string>")
    def matches(column: pa.Array) -> pa.Array:
        counts, hit, found = [0] * len(column), {}, defaultdict(set)
        for part in parts:
            tables = held[0] if held else window_tables(part.value, window_words)
            if len(parts) == 1 and not held:
                held.append(tables)
            for row, text in enumerate(column):
                words = words_of(text.as_py() or b"")
                counts[row] = len(words)
                for table in tables:
                    for end, items in table.search(words):
                        marks = hit.setdefault(row, bytearray(len(words)))
                        marks[end - table.length:end] = b"\x01" * table.length
                        found[row] |= items
        rows = range(len(column))
        return pa.StructArray.from_arrays([
            pa.array(counts, pa.int64()), pa.array([hit[r].count(1) if r in hit else 0 for r in rows], pa.int64()),
            pa.array([sorted(found[r] - {None}) if r in found else [] for r in rows], pa.list_(pa.string()))],
            names=["n_words", "n_hit", "items"])

    return lambda text: matches(text.cast("binary"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no window of any benchmark item with ``least_words`` or more.

    Shorter items, such as a mere "Yes", occur in documents that never saw the benchmark.
    """
    benchmark = benchmark.where(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= least_words)
    return docs.where(benchmark_matches(benchmark, window_words)(docs["text"])["n_hit"] == 0)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = benchmark_matches(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", found(F.col("text")).alias("found")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
