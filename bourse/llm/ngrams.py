"""Score texts with an n-gram language model kept in an Elias-Fano coded trie.

The model is learned from the corpus itself: every word, every pair and every triple
of words in the training texts, however rare.  The trie is dealt out by first word, so
each task has some of its branches and none needs the whole.  Below each word stand
the words that follow it, below each of these the words that follow both.  A level
stores them side by side in ascending order, with pointers to where each context's
entries begin.  Both ascending sequences are Elias-Fano coded.  A lookup follows the
pointers of a context and searches the next word among its successors only.

Texts are handled in groups.  A group sends its own branches to the tasks that hold
the same first words, which add up the counts of all groups and send back, in the same
order, how often each entry occurs and how many successors it has.  A very frequent
word has branches in many tasks, dealt out by second word.

Probabilities are interpolated with absolute discounts, down to single words with one
added to each count.  Tokens are runs of anything but white space, with A-Z in lower
case, and one end token per text.  A null text is empty.  Every row is scored by itself,
repeated or not; a row without id is a training text.  Words are told apart by 64-bit
hashes, successors by 48 bits of theirs.  Frequent words travel as short codes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.llm.common import stored
from bourse.session import ship_package

DISCOUNT = 0.5
#: Texts are handled in groups of about so many bytes.
GROUP_BYTES = 8_000_000
#: Tokens whose entries make up one part of the trie, on average.
PART_TOKENS = 1_000_000
#: At most so many words have their branches dealt out by second word, in ``SLICES`` slices each.
SPLIT_WORDS, SLICES = 500, 64
#: So many frequent words are sent as codes of 16 bits; ``OTHER`` stands for any other word.
CODED_WORDS = OTHER = 2**16 - 1
#: A word is frequent in a group if it makes up one in so many tokens.
FREQUENT = 100_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_END = b""  # no word is empty


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, tokens as places among them, and the number of tokens of each text.

    An end token comes before the first text and after each one; place 0 is that token.
    """
    ids, parts = {_END: 0}, [np.zeros(1, np.int64)]
    for text in texts:
        parts.append(np.array([ids.setdefault(w, len(ids)) for w in text.translate(_FOLD).split()] + [0], np.int64))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids))
    return hashes, np.concatenate(parts), np.array([len(p) for p in parts[1:]], np.int64)


class Ascending:
    """An ascending sequence, Elias-Fano coded: low bytes as they are, high parts as gaps between bits."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        self.width = -(-(int(values[-1]) // self.size).bit_length() // 8) if self.size else 0
        self.low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.width].copy()
        bits = (values >> np.uint64(8 * self.width)).astype(np.int64) + np.arange(self.size)
        marks = np.zeros(int(bits[-1]) + 1 if self.size else 0, bool)
        marks[bits] = True
        self.high = np.packbits(marks)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "ones"}

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        if "ones" not in self.__dict__:
            self.ones = np.flatnonzero(np.unpackbits(self.high)).astype(np.uint32)
        out = (self.ones[places] - places).astype(np.uint64) << np.uint64(8 * self.width)
        for byte in range(self.width):
            out |= self.low[places, byte].astype(np.uint64) << np.uint64(8 * byte)
        return out

    def find(self, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Where each value stands between its ``begin`` and ``end``, or -1."""
        if not self.size:
            return np.full(len(values), -1)
        low, high, last = begin.copy(), end.copy(), self.size - 1
        while (some := np.flatnonzero(low < high)).size:
            middle = (low[some] + high[some]) // 2
            less = self.at(middle) < values[some]
            low[some[less]], high[some[~less]] = middle[less] + 1, middle[~less]
        return np.where((low < end) & (self.at(np.minimum(low, last)) == values), low, -1)


class Level:
    """The words that follow the entries of the level above in training texts, with their counts."""

    def __init__(self, parents: np.ndarray, words: np.ndarray, counts: np.ndarray, above: int, vocabulary: int) -> None:
        """Entries can repeat, their counts add up; those without any are left out."""
        self.vocabulary, some = vocabulary, counts > 0
        entries, places = np.unique(parents[some] * vocabulary + words[some], return_inverse=True)
        self.counts = np.bincount(places, counts[some], len(entries)).astype(np.int64)
        self.pointers = Ascending(np.searchsorted(entries, np.arange(above + 1) * vocabulary))
        self.words = Ascending(entries)

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of words after contexts, -1 where the context or the word after it never occurs."""
        out, some = np.full(len(words), -1), np.flatnonzero(parents >= 0)
        context = parents[some]
        begin, end = (self.pointers.at(context + k).astype(np.int64) for k in (0, 1))
        out[some] = self.words.find(begin, end, (context * self.vocabulary + words[some]).astype(np.uint64))
        return out

    def count(self, places: np.ndarray) -> np.ndarray:
        """Occurrences of the entries at some places, 0 for -1."""
        return np.append(self.counts, 0)[places]

    def successors(self, parents: np.ndarray) -> np.ndarray:
        """How many different words follow contexts, 0 for -1."""
        sizes = np.diff(self.pointers.at(np.arange(self.pointers.size)).astype(np.int64))
        return np.append(sizes, 0)[parents]


def _packed(*columns: np.ndarray) -> bytes:
    data = pickle.dumps(columns)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: pa.Scalar) -> tuple[np.ndarray, ...]:
    data = data.as_buffer()
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd"))


def _short(hashes: np.ndarray) -> np.ndarray:
    """The 48 bits that tell successors apart, as three numbers each."""
    return hashes.view(np.uint16).reshape(-1, 4)[:, :3]


class Branches:
    """The n-grams of a group of texts, laid out as in the trie: by part, first word, second word and third."""

    def __init__(self, hashes: np.ndarray, every: np.ndarray, split: np.ndarray, parts: int) -> None:
        """``every`` has the tokens from the first text's on; ``split`` the hashes of words dealt out by second word."""
        self.hashes, self.every = hashes, every.astype(np.int64)
        wide, many = np.isin(hashes, split), len(hashes)
        sizes = np.where(wide, SLICES + 1, 1)
        self.first = np.cumsum(sizes) - sizes
        # A split word has one node for its count, and one for each slice of its successors, here or not.
        slices = np.arange(sizes.sum()) - np.repeat(self.first, sizes)
        keys = np.repeat(hashes, sizes) + slices.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        part = keys % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.nodes, self.bounds = keys[order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))

        self.before = np.concatenate([[0], self.every[:-1]])
        slice_of = (hashes % np.uint64(SLICES)).astype(np.int64) + 1
        node = self.rank[self.first[self.before] + np.where(wide[self.before], slice_of[self.every], 0)]
        self.pairs, self.pair = np.unique(node * many + self.every, return_inverse=True)
        #: Tokens with two others before them in their text.
        self.third = np.flatnonzero(self.before[1:] != 0) + 1
        self.context = self.pair[self.third - 1]
        self.triples, self.triple = np.unique(self.context * many + self.every[self.third], return_inverse=True)

    def messages(self, training: np.ndarray, coded: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """For each part its entries, with their numbers of successors and their counts in ``training`` tokens.

        ``coded`` has the hashes of frequent words in ascending order.
        """
        many = len(self.hashes)
        alone = np.zeros(len(self.nodes), np.uint32)
        alone[self.rank[self.first]] = np.bincount(self.every[training], minlength=many)
        counts = [alone, *(np.bincount(at[some], minlength=len(entries)).astype(np.uint32) for at, some, entries in (
            (self.pair, training, self.pairs), (self.triple, training[self.third], self.triples)))]
        parents = [self.pairs // many, self.triples // many]
        below = [np.bincount(p, minlength=len(c)).astype(np.uint32) for p, c in zip(parents, counts)]
        places = np.searchsorted(coded, self.hashes)
        codes = np.where(np.append(coded, np.uint64(0))[places] == self.hashes, places, OTHER).astype(np.uint16)
        words, short = [entries % many for entries in (self.pairs, self.triples)], _short(self.hashes)
        bounds = [self.bounds]
        for level in parents:
            bounds.append(np.searchsorted(level, bounds[-1]))
        for part in np.flatnonzero(np.diff(self.bounds)).tolist():
            one, two, three = (slice(b[part], b[part + 1]) for b in bounds)
            second, third = words[0][two], words[1][three]
            rest = [short[w[codes[w] == OTHER]] for w in (second, third)]
            yield part, _packed(self.nodes[one], counts[0][one], below[0][one], codes[second], counts[1][two], below[1][two],
                                codes[third], counts[2][three], *rest)

    def scores(self, found: list[tuple[np.ndarray, ...]], room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is known, and its log10 probability by itself and after those before it.

        ``found`` has the answers to all messages in their order.
        """
        alone, after_one, pairs, after_two, triples = (np.concatenate(c).astype(np.int64) for c in zip(*found))
        alone, after_one = alone[self.rank[self.first]], np.add.reduceat(after_one[self.rank], self.first)

        def interpolated(count: np.ndarray, above: np.ndarray, successors: np.ndarray, shorter: np.ndarray) -> np.ndarray:
            share = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * successors * shorter) / np.maximum(above, 1)
            return np.where(above > 0, share, shorter)

        single = ((alone + 1) / room)[self.every]
        whole = interpolated(pairs[self.pair], alone[self.before], after_one[self.before], single)
        whole[self.third] = interpolated(triples[self.triple], pairs[self.context], after_two[self.context], whole[self.third])
        return alone[self.every] > 0, np.log10(single), np.log10(whole)


def look_up(messages: list[tuple[np.ndarray, ...]], coded: np.ndarray) -> tuple[list[tuple[np.ndarray, ...]], int, int]:
    """Build a part of the trie from all groups' branches and look each of them up in it.

    Gives counts and numbers of successors for every message, and how many tokens and distinct words the part has.
    """
    keys, alone, below_one, seconds, pair_counts, below_two, thirds, triple_counts, *rest = map(np.concatenate, zip(*messages))
    nodes, node = np.unique(keys, return_inverse=True)
    alone = np.bincount(node, alone).astype(np.int64)
    codes = np.concatenate([seconds, thirds])
    wide = np.zeros((len(codes), 4), np.uint16)
    wide[codes != OTHER, :3] = _short(coded)[codes[codes != OTHER]]
    wide[codes == OTHER, :3] = np.concatenate(rest)
    vocabulary, words = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
    seconds, thirds = words[:len(seconds)], words[len(seconds):]
    del codes, wide, words, rest

    parents = np.repeat(node, below_one)
    level = Level(parents, seconds, pair_counts, len(nodes), len(vocabulary))
    pair = level.find(parents, seconds)
    parents = np.repeat(pair, below_two)
    last = Level(parents, thirds, triple_counts, len(level.counts), len(vocabulary))
    found = (alone[node], level.successors(node), level.count(pair), last.successors(pair), last.count(last.find(parents, thirds)))
    cuts = [np.cumsum([len(m[column]) for m in messages])[:-1] for column in (0, 0, 3, 3, 6)]
    answers = [np.split(numbers.astype(np.uint32), cut) for numbers, cut in zip(found, cuts)]
    return list(zip(*answers)), int(alone.sum()), int((alone > 0).sum())


def tokenised(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Tokens of groups of texts, with the texts' other columns as ``kept``.

    ``tokens`` packs what :func:`tokens` gives and whether each text is for training;
    ``frequent`` has the group's frequent words.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("kept"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    schema = T.StructType([T.StructField("kept", T.ArrayType(rows.schema["kept"].dataType)), *T.StructType.fromDDL(
        "tokens binary, size long, frequent array<struct<key:long,times:long>>").fields])

    def group(some: pa.RecordBatch) -> pa.RecordBatch:
        hashes, every, sizes = tokens([t.as_py() for t in some["text"]])
        times = np.bincount(every[1:])
        most = np.flatnonzero(times * FREQUENT >= len(every))
        frequent = pa.StructArray.from_arrays([pa.array(hashes[most].view(np.int64)), pa.array(times[most], pa.int64())],
                                              names=["key", "times"])
        packed = _packed(hashes, every[1:].astype(np.int32), sizes, some["training"].to_numpy(zero_copy_only=False))
        kept, frequent = (pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (some["kept"], frequent))
        return pa.RecordBatch.from_arrays([kept, pa.array([packed], pa.binary()), pa.array([len(every) - 1]), frequent],
                                          names=schema.names)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    yield group(batch.slice(begin, end - begin))

    return rows.mapInArrow(build, schema).withColumn("group", F.monotonically_increasing_id())


def train(groups: DataFrame, split: np.ndarray, coded: np.ndarray, parts: int) -> DataFrame:
    """Count all n-grams of the training texts, and look up those of every group.

    Gives ``group, part, found``, and in one row of each part its ``total`` of tokens and of ``distinct`` words.
    """
    shared = groups.sparkSession.sparkContext.broadcast(coded)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, packed in zip(batch["group"].to_pylist(), batch["tokens"]):
                hashes, every, sizes, training = _unpacked(packed)
                for part, message in Branches(hashes, every, split, parts).messages(np.repeat(training, sizes), shared.value):
                    yield pa.RecordBatch.from_pydict({"group": [group], "part": [part], "message": [message]})

    def answer(table: pa.Table) -> pa.Table:
        found, total, distinct = look_up([_unpacked(m) for m in table["message"]], shared.value)
        none = [0] * (len(found) - 1)
        return pa.table({"group": table["group"], "part": table["part"], "found": pa.array([_packed(*f) for f in found], pa.binary()),
                         "total": [total, *none], "distinct": [distinct, *none]})

    return (groups.select("group", "tokens").mapInArrow(send, "group long, part long, message binary")
            .groupBy("part").applyInArrow(answer, "group long, part long, found binary, total long, distinct long"))


def score_texts(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens, n_known, train_tokens, base_score`` and ``score``.

    The model learns from the rows where ``training`` holds.  ``base_score`` is the
    score by single words, ``score`` that of the whole model.
    """
    ship_package(docs.sparkSession)
    groups = stored(tokenised(docs, training, text_col), "ngram-tokens", large_rows=True)
    size = groups.agg(F.sum("size")).first()[0] or 0
    frequent = (groups.select(F.inline("frequent")).groupBy("key").agg(F.sum("times").alias("times"))
                .orderBy(F.desc("times"), "key").limit(CODED_WORDS).toPandas())
    coded = frequent["key"].to_numpy(np.int64).view(np.uint64)
    split = coded[:SPLIT_WORDS][frequent["times"][:SPLIT_WORDS] * SPLIT_WORDS >= size]
    parts = size // PART_TOKENS + 1
    answers = stored(train(groups, split, np.sort(coded), parts), "ngram-counts")
    total, distinct = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct"))).first()
    kept = groups.schema["kept"].dataType.elementType
    schema = T.StructType([T.StructField("kept", kept), *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double").fields])

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")  # the group's own row has part -1
        hashes, every, sizes, _ = _unpacked(table["tokens"][0])
        known, alone, whole = Branches(hashes, every, split, parts).scores([_unpacked(f) for f in table["found"][1:]], total + distinct + 1)
        first = np.cumsum(sizes) - sizes
        sums = (np.add.reduceat(x, first) for x in (known.astype(np.int64), alone, whole))
        return pa.table([table["kept"][0].values, *map(pa.array, (sizes, *sums))], names=schema.names)

    rows = groups.select("group", F.lit(-1).cast("long").alias("part"), "kept", "tokens").unionByName(
        answers.select("group", "part", "found"), allowMissingColumns=True)
    return rows.groupBy("group").applyInArrow(score, schema).select(
        *(F.col("kept")[name].alias(name) for name in kept.names[1:]), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
