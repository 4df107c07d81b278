"""Language identification from averaged subword embeddings.

A text is read as letters in words; every run of two or three letters, word ends
included, is hashed to one of a fixed number of embeddings.  Their mean goes
through a linear softmax.  Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled documents and short
excerpts of them.  A part of the sample is held back to calibrate the softmax
temperature and the score below which a prediction is rejected.  For the latter,
models are also trained without some of the languages, which shows how texts score
whose language was not learned.

Texts that are null or have no letter are ``und`` with score zero and always
rejected.  Without any labelled text every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import ship_package

UNKNOWN = "und"
SLOTS = 2048
DIMENSIONS = 16
#: About so many labelled documents of each language are sampled for training.
SAMPLE_PER_LANGUAGE = 1000
EXCERPT_WORDS = 12
#: Accepted predictions are right at least this often on the held-back sample.
#: Documents in two languages have a low score but are still text, so this is
#: below what the model reaches on clean samples.
PRECISION = 0.95
#: A score must be this many times that of an even guess.
OVER_GUESS = 1.2
#: Rejecting unlearned languages may cost this share of the texts in learned ones.
LOST = 0.002
#: Languages are left out in at most so many groups, one group at a time.
GROUPS = 5
#: A text with fewer subwords says too little to be taken for another language.
SHORT = 40


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def subwords(text: str) -> np.ndarray | None:
    """How often each embedding slot occurs in the text; None without letters."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    kept = (codes[1:] > 0) | (codes[:-1] > 0)  # one gap between words is enough
    codes = codes[1:][kept]
    if not len(codes):
        return None
    codes = np.concatenate((np.zeros(1, np.uint32), codes))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = (pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F))[codes[1:-1] > 0]
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    return np.bincount(pairs >> shift, minlength=SLOTS) + np.bincount(triples >> shift, minlength=SLOTS)


@dataclass
class LanguageModel:
    """Trained scores of each slot for each language, and what calibration found."""

    languages: list[str]
    slot_scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    @property
    def least_score(self) -> float:
        """What any accepted text must reach."""
        return min(OVER_GUESS / max(1, len(self.languages)), 0.5)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slot_scores + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The most likely language, its calibrated probability, and whether to reject it."""
        counts = subwords(text) if text and self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, True
        size = counts.sum()
        shares = softmax(self.logits(counts / size) / self.temperature)
        score = float(shares.max())
        return self.languages[int(shares.argmax())], score, score < (self.threshold if size >= SHORT else self.least_score)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 1500, rate: float = 20.0, batch: int = 64,
          seed: int = 42) -> LanguageModel:
    """Fit embeddings and softmax in about ``steps`` batches; every fifth text calibrates instead."""
    languages = sorted(set(labels))
    x = np.zeros((2 * len(texts), SLOTS), np.float32)
    y, held = np.zeros(len(x), np.int64), np.zeros(len(x), bool)
    size = 0
    for number, (text, label) in enumerate(zip(texts, labels)):
        words = text.split()
        start = number * 7919 % max(1, len(words) - EXCERPT_WORDS)
        for part in (text, " ".join(words[start:start + EXCERPT_WORDS])):
            counts = subwords(part)
            if counts is not None:
                x[size] = counts / counts.sum()
                y[size], held[size] = languages.index(label), number % 5 == 4
                size += 1
    if not size:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0))
    x, y, held = x[:size], y[:size], held[:size]
    own = ~held if not held.all() else held
    model = LanguageModel(languages, *fit(x, y, own, len(languages), steps, rate, batch, seed))
    if held.any():
        calibrate(model, x[held], y[held])
        others = unlearned_scores(x, y, own, held, len(languages), steps // 3, rate, batch, seed)
        if len(others):
            learned = softmax(model.logits(x[held]) / model.temperature).max(axis=1)
            model.threshold = max(model.threshold, float(min(np.quantile(others, 0.9), np.quantile(learned, LOST))))
    return model


def fit(x: np.ndarray, y: np.ndarray, own: np.ndarray, languages: int, steps: int, rate: float, batch: int,
        seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot scores and bias of each language, learned from the rows marked in ``own``."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (SLOTS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, languages), np.float32)
    bias = np.zeros(languages, np.float32)
    own = np.flatnonzero(own)
    epochs = -(-steps * batch // len(own))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(random.permutation(own), max(1, len(own) // batch)):
            hidden = x[chosen] @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            error /= len(chosen)
            back = error @ weights.T
            weights -= step * 0.1 * hidden.T @ error
            bias -= step * 0.01 * error.sum(axis=0)
            embeddings -= step * x[chosen].T @ back
    return embeddings @ weights, bias


def unlearned_scores(x: np.ndarray, y: np.ndarray, own: np.ndarray, held: np.ndarray, languages: int, *how) -> np.ndarray:
    """Scores of held-back texts by models that did not learn their language; none with under three languages."""
    scores, groups = [], min(GROUPS, languages)
    for group in range(groups if languages > 2 else 0):
        left_out = y % groups == group
        rest = np.flatnonzero(np.arange(languages) % groups != group)
        learned = own & ~left_out
        if learned.any():
            slots, bias = fit(x, np.searchsorted(rest, y), learned, len(rest), *how)
            scores.append(softmax(x[held & left_out] @ slots + bias).max(axis=1))
    return np.concatenate(scores) if scores else np.zeros(0)


def calibrate(model: LanguageModel, x: np.ndarray, y: np.ndarray) -> None:
    """Choose the temperature with the least log loss, then the lowest threshold that is precise enough."""
    logits = model.logits(x)

    def loss(temperature: float) -> float:
        return float(-np.log(softmax(logits / temperature)[np.arange(len(y)), y] + 1e-12).mean())

    model.temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss)
    shares = softmax(logits / model.temperature)
    order = np.argsort(-shares.max(axis=1), kind="stable")
    right = np.cumsum(shares.argmax(axis=1)[order] == y[order]) / np.arange(1, len(y) + 1)
    model.threshold = model.least_score
    precise = np.flatnonzero(right >= PRECISION)
    if len(precise) and precise[-1] + 1 < len(y):
        model.threshold = max(model.threshold, float(shares.max(axis=1)[order][precise[-1]]))


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Texts and languages of a seeded sample of about ``per_language`` documents of each language."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).select("text", "lang")
    rows = sorted((r["lang"], r["text"]) for r in sample.collect())
    return [text for _, text in rows], [lang for lang, _ in rows]


def language_of(model: LanguageModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A column function of a text: ``lang``, ``score`` and ``rejected``."""
    ship_package(spark)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def of(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([
            pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
            pa.array([f[2] for f in found], pa.bool_())],
            names=["lang", "score", "rejected"])

    return of


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from: a fixed quarter by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_predictor(docs: DataFrame) -> Callable[[Column], Column]:
    """Train on the labelled documents that are not held out."""
    return language_of(train(*labelled_sample(docs.where(~held_out(F.col("doc_id"))))), docs.sparkSession)


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language the model does not reject."""
    return docs.where(~language_predictor(docs)(docs["text"])["rejected"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, held-out ones marked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    predict = language_predictor(docs)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
