"""Ranked lexical search over an index of compressed quadtrees.

Documents are indexed in blocks.  A block is a grid of terms by documents that is
halved in both directions again and again down to single cells, and only quarters
that hold an occurrence are kept (a k2-treap).  Every quarter stores the largest
impact inside it, rounded up to one byte; a cell stores how often the term occurs.
The path of a query's term leads through the quarters that its row crosses.  All
paths of a query descend together, always into the range of documents whose summed
maxima are highest, so the first documents reached are the best ones and most of
the grid is never looked at.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case.  Its weight falls with the number of documents that have it, its impact
rises with its occurrences in a document and falls with the document's length.
Texts that are null or without terms are never found.  Every row counts as a
document or a query of its own, repeated or not; equal scores are ordered by
ascending id, null ids last.  A query without known terms finds nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, nlargest, nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import stored
from bourse.session import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Text that is indexed together, in bytes; a longer document has a block of its own.
BLOCK_BYTES = 8_000_000
#: Terms of queries that are searched together.
PART_TERMS = 100_000
#: Inner quarters store impacts in steps of this size, rounded up.
STEP = 4000
#: Document ranges that descend one level at once.
TOGETHER = 64

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Place of a quarter among the kept ones of its parent, by the parent's four bits; -1 if it is not kept.
_PLACE = np.array([[(bits & (1 << q) - 1).bit_count() if bits >> q & 1 else -1 for q in range(4)] for bits in range(16)])

INDEX = ("doc_ids array<long>, damping array<long>, terms array<binary>, doc_counts array<int>, "
         "quarters array<binary>, maxima array<binary>, cells binary")


def impact(occurrences, damping):
    """How much a term counts in a document, for numbers and numpy arrays alike."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * damping)


def _spread(numbers: np.ndarray) -> np.ndarray:
    """A zero before every bit."""
    out = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = (out | out << np.uint64(shift)) & np.uint64(mask)
    return out


def quadtree(rows: np.ndarray, columns: np.ndarray, occurrences: np.ndarray, impacts: np.ndarray,
             height: int) -> tuple[list[bytes], list[bytes], bytes]:
    """Kept quarters and maxima of each level from the root down, and the cells' occurrences."""
    code = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(code)
    code, best = code[order], (-(-impacts[order] // STEP)).astype(np.uint8)
    quarters, maxima = [], []
    for _ in range(height):
        above = code >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
        quarters.append(np.bitwise_or.reduceat(np.left_shift(1, (code & np.uint64(3)).astype(np.uint8)), first)
                        .astype(np.uint8).tobytes())
        code, best = above[first], np.maximum.reduceat(best, first)
        maxima.append(best.tobytes())
    return quarters[::-1], maxima[::-1], occurrences[order].astype(np.uint32).tobytes()


def index_block(docs: list[tuple[int | None, list[bytes]]], documents: int, terms: int) -> dict:
    """The index of some documents, given as terms, out of a collection with so many documents and terms."""
    docs = sorted(docs, key=lambda d: (d[0] is None, d[0] or 0))
    lengths = np.array([len(words) for _, words in docs], np.int64)
    damping = 75 + 25 * lengths * documents // terms
    coded = pa.array([w for _, words in docs for w in words], pa.binary()).dictionary_encode()
    pairs, occurrences = np.unique(
        coded.indices.to_numpy().astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), lengths),
        return_counts=True)
    rows, columns = pairs // len(docs), pairs % len(docs)
    height = max(1, int(max(len(coded.dictionary), len(docs)) - 1).bit_length())
    quarters, maxima, cells = quadtree(rows, columns, occurrences, impact(occurrences, damping[columns]), height)
    return {"doc_ids": [i for i, _ in docs], "damping": damping, "terms": coded.dictionary,
            "doc_counts": np.bincount(rows).astype(np.int32), "quarters": quarters, "maxima": maxima, "cells": cells}


def _with_zero(numbers: np.ndarray) -> np.ndarray:
    """Numbers followed by a zero, which place -1 then leads to."""
    return np.append(numbers, numbers.dtype.type(0))


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.damping = row["doc_ids"], np.array(row["damping"], np.int64)
        self.cells = _with_zero(np.frombuffer(row["cells"], np.uint32))
        self.quarters = [_with_zero(np.frombuffer(q, np.uint8)) for q in row["quarters"]]
        self.maxima = [_with_zero(np.frombuffer(m, np.uint8)) for m in row["maxima"]]
        #: Number of the first kept quarter below each node.
        self.first = [np.cumsum(counts, dtype=np.int64) - counts for counts in map(np.bitwise_count, self.quarters)]

    def below(self, level: int, columns: np.ndarray, nodes: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> tuple:
        """First columns, nodes and bounds of both halves of document ranges; -1 where a path has ended."""
        shift, quarters, first = len(self.quarters) - level - 1, self.quarters[level][nodes], self.first[level][nodes]
        halves = []
        for half in (0, 1):
            place = _PLACE[quarters, (rows >> shift & 1) * 2 + half]
            under, begin = np.where(place < 0, -1, first + place), columns + (half << shift)
            if shift:
                impacts = self.maxima[level + 1][under].astype(np.int64) * STEP
            else:
                damping = self.damping[np.minimum(begin, len(self.damping) - 1)]
                impacts = impact(self.cells[under].astype(np.int64), damping[:, None])
            halves.append((begin, under, impacts @ weights))
        return tuple(map(np.concatenate, zip(*halves)))

    def best(self, terms: list[tuple[int, int]], count: int, least: int = 1) -> list[tuple[int | None, int]]:
        """Id and score of the ``count`` best documents that score ``least`` or more, for terms given as row and weight."""
        rows, weights = np.array(terms, np.int64).reshape(-1, 2).T
        start = np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.array([np.iinfo(np.int64).max])
        found, turn = [], 0
        heap = [(0, turn, 0, start)]
        while heap:
            _, _, level, ranges = heappop(heap)
            columns, nodes, bounds = (part[ranges[2] >= least] for part in ranges)
            if not len(columns):
                continue
            columns, nodes, bounds = self.below(level, columns, nodes, rows, weights)
            if level + 1 == len(self.quarters):
                found = nsmallest(count, found + [(-s, c) for s, c in zip(bounds.tolist(), columns.tolist()) if s >= least])
                least = -found[-1][0] if len(found) == count else least
                continue
            order = np.argsort(-bounds)[:np.count_nonzero(bounds >= least)]
            for some in (order[i:i + TOGETHER] for i in range(0, len(order), TOGETHER)):
                turn += 1
                heappush(heap, (-int(bounds[some[0]]), turn, level + 1, (columns[some], nodes[some], bounds[some])))
        return [(self.doc_ids[column], -score) for score, column in found]


def terms_of(text: Column) -> Column:
    """The terms of a text, repeats included."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The stored index, one row per block of documents, and the number of documents with a term."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        "text is not null")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(text.as_py().translate(_FOLD).split()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, sizes))], "terms": [sum(sizes)]})

    documents, terms = texts.select("text").mapInArrow(measure, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("doc_ids", pa.list_(pa.int64())), ("damping", pa.list_(pa.int64())), ("terms", pa.list_(pa.binary())),
            ("doc_counts", pa.list_(pa.int32())), ("quarters", pa.list_(pa.binary())),
            ("maxima", pa.list_(pa.binary())), ("cells", pa.binary())])
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                words = text.as_py().translate(_FOLD).split()
                if words:
                    held.append((doc_id.as_py(), words))
                    size += len(text.as_py())
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([index_block(held, documents, terms)], schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([index_block(held, documents, terms)], schema)

    return stored(texts.mapInArrow(build, INDEX), "search-index", large_rows=True), documents


def weighted_queries(index: DataFrame, documents: int, queries: DataFrame) -> DataFrame:
    """``query, terms`` with the weight of each known term, for ``query, terms`` as arrays of text."""
    asked = queries.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(
        F.count("*").alias("repeats")).withColumn("term", F.col("term").cast("binary"))
    having = (index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("doc_counts").alias("docs"))))
              .join(asked.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.sum("docs").alias("docs")))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("docs") + 1))).cast("long")
    return (asked.join(having, "term").withColumn("weight", weight * F.col("repeats")).where("weight > 0")
            .groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("terms")))


def search(index: DataFrame, documents: int, queries: DataFrame, count: int = 20) -> DataFrame:
    """``query, rank, doc_id, score`` of the best documents for queries given as ``query, terms``.

    ``query`` is a long that names each query.  Queries are packed into parts of
    bounded size, and each part meets every block of the index.
    """
    asked = stored(weighted_queries(index, documents, queries), "search-queries")
    parts = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // PART_TERMS + 1
    packed = (asked.groupBy(F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part"))
              .agg(F.collect_list(F.struct("query", "terms")).alias("queries")))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document that scores less than enough others of the same task is not among the best.
        scores: dict[int, list[int]] = defaultdict(list)
        for batch in batches:
            for place in range(batch.num_rows):
                row = {name: batch[name][place].as_py() for name in ("doc_ids", "damping", "quarters", "maxima", "cells")}
                block, queries, found = Block(row), batch["queries"][place].as_py(), []
                # Every lookup hashes all terms of the block, so there is one for all queries.
                asked = pa.array([t["term"] for query in queries for t in query["terms"]], pa.binary())
                rows = iter(pa.compute.index_in(asked, batch["terms"][place].values).to_pylist())
                for query in queries:
                    paths = [(r, t["weight"]) for t, r in zip(query["terms"], rows) if r is not None]
                    so_far = scores[query["query"]]
                    hits = block.best(paths, count, so_far[-1] if len(so_far) == count else 1)
                    scores[query["query"]] = nlargest(count, so_far + [score for _, score in hits])
                    found += [(query["query"], *hit) for hit in hits]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or
                                                 [pa.array([], pa.int64())] * 3, names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
            .join(packed, "part").mapInArrow(best, "query long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query", "rank", "doc_id", "score"))


def search_items(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best documents for the text of every item."""
    asked = stored(items.select("item_id", F.monotonically_increasing_id().alias("query"),
                                terms_of(F.col("text")).alias("terms")), "search-items")
    index, documents = index_documents(docs)
    found = search(index, documents, asked.select("query", "terms"), count)
    return asked.select("item_id", "query").join(found, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search_items(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
