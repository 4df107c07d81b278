"""Find and redact personal data in texts.

Patterns with checks (address ranges, card checksums, digit counts) give base
spans, which always stand.  They miss data that is written unusually, so broad
generators also propose overlapping candidates: anything around an at sign or
its spelled-out forms, and every sequence of digit groups of a likely length.  Boosted
trees score each candidate by its format, checksum included, and the text around it.
They are trained on all documents.  Examples of personal data are the base spans, and the same values rewritten into forms that no pattern
finds, such as a phone number without its country code or a spelled-out address.
Counterexamples are ordinary numbers put in the same places, such as years, dates,
coordinates, decimals, book numbers and order numbers, and the other candidates,
unless they have such an unusual form themselves: those may well be
personal data.  Candidates above a threshold, calibrated for each
kind on held-back candidates, become spans too, best first, where they overlap no span yet.

A null text counts as empty.  Without examples of both kinds there is no model,
and only base spans are found.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import discard, stored
from bourse.session import ship_package

KINDS = ("email", "ip", "card", "phone")
TREES, DEPTH = 24, 5
#: Share of accepted held-back candidates that must be personal data.
PRECISION = 0.95
#: A candidate must be personal data more likely than not, however precise the rest is.
LEAST_SCORE = 0.5

Span = tuple[int, int, int]  # kind, start, end

_HINT = re.compile(r"[0-9@]|[(\[]at[)\]]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?")
_NAME = re.compile(r"[\w.%+-]{1,64}\Z")
_HOST = re.compile(r"[\w-]{1,64}(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[\w-]{1,64}){1,8}")
_GROUP = re.compile(r"(\+?\(?)([0-9]++)")
_JOINT = re.compile(r"[ ().+/-]{0,3}\Z")
_YEAR = re.compile(r"(?:19|20)[0-9]{2}\Z")
#: Host names mostly end in a country's two letters or one of the oldest endings.
_ENDING = re.compile(r"(?:com|org|net|edu|gov|[a-z]{2})\Z")
_CUE = re.compile(r"(?:e-?mail|mail|tel|phone|call|fax|mobile|card|visa|ip|host|contact)\W*\Z", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(last, at + 1))
    return found


def base_spans(text: str) -> list[Span]:
    """Spans that match a pattern and pass its check, by kind and start."""
    if not _HINT.search(text):
        return []
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p := g.lstrip("0")) <= 3 and int(p or 0) <= 255 for g in m.groups()):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def candidates(text: str) -> list[Span]:
    """Every stretch that might be personal data; they may overlap."""
    if not _HINT.search(text):
        return []
    found = set(base_spans(text))
    for m in _AT.finditer(text):
        name, host = _NAME.search(text, max(0, m.start() - 64), m.start()), _HOST.match(text, m.end())
        if name and host:
            found.add((0, name.start(), host.end()))
    groups = [(m.start(), m.start(2), m.end()) for m in _GROUP.finditer(text)]
    for first, (start, _, end) in enumerate(groups):
        digits, dots = end - groups[first][1], 0
        for number in range(first, len(groups)):
            if number > first:
                if not _JOINT.match(text, end, groups[number][1]):
                    break
                dots += text[end:groups[number][1]] == "."
                end = groups[number][2]
                digits += end - groups[number][1]
            if number == first + 3 and dots == 3 and digits <= 12:
                found.add((1, start, end))
            elif 7 <= digits <= 19:
                found.add((3 if digits < 13 or text[start] in "+(0" else 2, start, end))
            if digits > 19:
                break
    return sorted(found)


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and of what stands around it."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - 1):start], text[end:end + 1]
    # Digits in an address say nothing about it.
    numbers = re.findall(r"[0-9]+", inside) if kind else []
    groups = [*map(len, numbers)] or [0]
    return [float(x) for x in (
        kind, min(end - start, 200), sum(groups), len(groups), max(groups), groups[0], groups[-1],
        inside.count("."), inside.count(" "), inside.count("-"), inside.count("@"), inside[0] == "+", "(" in inside or "[" in inside,
        sum(_YEAR.match(g) is not None for g in numbers), 13 <= sum(groups) <= 19 and passes_luhn("".join(numbers)),
        bool(_ENDING.search(inside)), before.isalnum(), after.isalnum(), before.isspace() or not before, after.isspace() or not after,
        bool(_CUE.search(text, max(0, start - 16), start)))]


#: So many features, from the first, describe the candidate itself and not its surroundings.
FORMAT = 16
OTHER, BASE, REWRITTEN, ORDINARY = range(4)


def unusual_forms(kind: int, value: str) -> list[str]:
    """A value of a base span as people also write it, where no pattern finds it."""
    if KINDS[kind] == "email":
        name, _, host = value.partition("@")
        # Addresses of one corpus are often built alike, so shorter ones are made from them as well.
        people = [(name, host), (name, ".".join(host.split(".")[-2:])), (name.split(".")[0], ".".join(host.split(".")[-2:]))]
        return [name + at + host.replace(".", dot) for name, host in people for at, dot in (
            (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", "."),
            (" [at] ", "."), (" @ ", "."))]
    if KINDS[kind] == "card":
        digits = _digits(value)
        return [joint.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for joint in (".", "/", "  ", " - ")]
    if KINDS[kind] == "phone":
        groups = re.findall("[0-9]+", value)
        forms = ["00" + value[1:], *(joint.join(groups) for joint in "-. ")]
        if sum(map(len, groups[1:])) >= 9:
            forms += [value[value.index(groups[0]) + len(groups[0]):].lstrip(" ).-"), *(j.join(groups[1:]) for j in "-. ")]
        return forms if len(groups) > 1 else forms[:1]
    return []


def ordinary_texts(seed: int) -> list[str]:
    """Numbers and phrases that look like personal data and are none, with other digits for each seed."""
    draw = random.Random(seed)

    def digits(count: int) -> str:
        return "".join(draw.choices("0123456789", k=count))

    year, month, day, hour, minute = (draw.randint(*span) for span in ((1900, 2090), (1, 12), (1, 28), (0, 23), (0, 59)))
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(3)]
    joint = draw.choice(" -/")
    return [
        " ".join(str(year + i) for i in range(draw.randint(2, 5))), f"{year}-{year + draw.randint(1, 9)}",
        f"{year}{draw.choice('-/.')}{month:02}{draw.choice('-/.')}{day:02}", f"{day:02}.{month:02}.{year} {hour:02}.{minute:02}",
        f"{year}-{month:02}-{day:02} {hour:02}:{minute:02}", f"{year}-{month:02}-{day:02} {hour:02}:{minute:02}:{digits(2)}",
        *(f"{sign}{draw.randint(0, 89)}.{digits(size)}{gap}{draw.randint(0, 179)}.{digits(size)}"
          for sign, gap, size in (("", " ", 4), ("-", " ", 4), ("", " ", 6), (draw.choice(("", "-")), draw.choice((" ", " -")), 5))),
        f"{draw.randint(0, 99)}.{digits(draw.randint(5, 17))}", f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}",
        f"978{joint}{digits(1)}{joint}{digits(4)}{joint}{digits(4)}{joint}{digits(1)}", digits(draw.randint(7, 12)),
        digits(draw.randint(13, 19)), " ".join([str(draw.randint(1, 999)), *(draw.choice(("000", digits(3))) for _ in range(draw.randint(2, 4)))]),
        f"{words[0]} @ {words[1]}.{words[2]}"]


def examples_of(text: str) -> list[tuple[list[float], int, float]]:
    """Features, label and weight of every candidate, and of other forms and ordinary numbers put in place of base spans."""
    base = base_spans(text)
    rows = [(features(text, s), BASE if s in base else OTHER, 1.0) for s in candidates(text)]
    for kind, start, end in base:
        before, after = text[max(0, start - 32):start], text[end:end + 32]
        for plain in (every := ordinary_texts(zlib.crc32(text[start:end].encode()))):
            changed, first, last = before + plain + after, len(before), len(before) + len(plain)
            known = base_spans(changed)
            rows += [(features(changed, s), ORDINARY, 1 / len(every)) for s in candidates(changed)
                     if s[1] < last and first < s[2] and s not in known]
        forms = unusual_forms(kind, text[start:end])
        for form in forms:
            changed, span = before + form + after, (kind, len(before), len(before) + len(form))
            near = {s for s in candidates(changed) if s[1] < span[2] and span[1] < s[2]} - set(base_spans(changed))
            if span in near:
                rows += [(features(changed, s), REWRITTEN if s == span else OTHER, 1 / len(forms)) for s in near]
    return rows


@dataclass
class SpanModel:
    """Boosted trees as nested tuples ``(feature, threshold, left, right)`` with numbers as leaves."""

    trees: list[tuple[float, tuple | float]] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=lambda: [math.inf] * len(KINDS))  # one for each kind

    def score(self, row: list[float]) -> float:
        """Probability that a candidate is personal data."""
        margin = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            margin += weight * node
        return 1 / (1 + math.exp(-2 * max(-300.0, min(300.0, margin))))

    def added_spans(self, text: str, base: list[Span]) -> list[Span]:
        """Candidates above the threshold, best first, that overlap no other span.

        Of about equally good ones the longest goes first, so no part of a number is left over.
        """
        if not self.trees or not _HINT.search(text):
            return []
        rated = [(self.score(features(text, s)), s) for s in set(candidates(text)) - set(base)]
        rated.sort(key=lambda r: (-round(r[0], 1), r[1][1] - r[1][2], r[1]))
        taken = bytearray(len(text))
        for _, start, end in base:
            taken[start:end] = b"\x01" * (end - start)
        added = []
        for score, (kind, start, end) in rated:
            if score >= self.thresholds[kind] and 1 not in taken[start:end]:
                taken[start:end] = b"\x01" * (end - start)
                added.append((kind, start, end))
        return added


def _as_tuples(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _as_tuples(node.leftChild()), _as_tuples(node.rightChild())


def least_precise_score(rated: list[tuple[float, bool, float]]) -> float:
    """The lowest threshold that leaves enough personal data among scored ``(score, personal, weight)``."""
    threshold, right, total = math.inf, 0.0, 0.0
    rated = sorted(rated, reverse=True)
    for (score, personal, weight), (after, *_) in zip(rated, [*rated[1:], (0.0,)]):
        if score < LEAST_SCORE:
            break
        right, total = right + personal * weight, total + weight
        if after < score and right / total >= PRECISION:
            threshold = max(LEAST_SCORE, (score + after) / 2)
    return threshold


def train(docs: DataFrame) -> SpanModel:
    """Fit the trees on the candidates of all documents and calibrate the thresholds."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<row:array<double>,label:int,weight:double>>")
    def examples(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("row", "label", "weight"), e)) for e in examples_of(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct(
            [("row", pa.list_(pa.float64())), ("label", pa.int32()), ("weight", pa.float64())])))

    held = F.pmod(F.xxhash64("text", "doc_id"), F.lit(4)) == 0
    every = stored(docs.select(held.alias("held"), F.inline(examples(F.col("text"))))
                   .groupBy("held", "row", "label").agg(F.round(F.sum("weight"), 6).alias("weight")), "personal-examples")
    # Any address form, and whatever looks like a rewritten value, may be personal data: no counterexamples.
    form = F.slice("row", 1, FORMAT).alias("form")
    unusual = every.where(F.col("label") == REWRITTEN).select(form).distinct()
    others = every.where((F.col("label") == OTHER) & (F.col("row")[0] != 0)).select("*", form)
    found = every.where(F.col("label") != OTHER).unionByName(others.join(unusual, "form", "left_anti").drop("form")).select(
        "held", "row", F.col("label").isin(BASE, REWRITTEN).alias("personal"), "weight")
    fit = found.where("not held")
    if fit.agg(F.count_distinct("personal")).first()[0] < 2:
        discard(every)
        return SpanModel()
    fitted: GBTClassificationModel = GBTClassifier(
        maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=42, weightCol="weight").fit(
        fit.orderBy("row", "personal", "weight").select(
            array_to_vector("row").alias("features"), F.col("personal").cast("double").alias("label"), "weight"))
    model = SpanModel([(w, _as_tuples(t._java_obj.rootNode())) for w, t in zip(fitted.treeWeights, fitted.trees)])

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(map(model.score, rows.to_pylist()), pa.float64())

    # Scores in steps of 1/10,000 keep what the thresholds are found in small, however many candidates there are.
    rated = (found.where("held").select(F.col("row")[0].cast("int").alias("kind"), F.round(score("row"), 4).alias("score"),
                                        "personal", "weight")
             .groupBy("kind", "score", "personal").agg(F.sum("weight").alias("weight")).collect())
    for kind in range(len(KINDS)):
        model.thresholds[kind] = least_precise_score([(r["score"], r["personal"], r["weight"]) for r in rated if r["kind"] == kind])
    discard(every)
    return model


def spans_of(model: SpanModel) -> Callable[[Column], Column]:
    """A column function of a text: ``base`` and ``added`` spans, ordered by kind and start."""
    kind = "array<struct<kind:int,start:long,end:long>>"

    @F.arrow_udf(f"base {kind}, added {kind}")
    def of(texts: pa.Array) -> pa.Array:
        base, added = [], []
        for t in texts:
            text = t.as_py() or ""
            known = base_spans(text)
            base.append(known)
            added.append(sorted(model.added_spans(text, known)) if text else [])
        of_span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], of_span)
             for rows in (base, added)], names=["base", "added"])

    return of


def redact(text: str, model: SpanModel) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    base = base_spans(text)
    pieces, last = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in base + model.added_spans(text, base)):
        if start >= last:
            pieces += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join(pieces) + text[last:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same documents without personal data; ``n_chars``, if there, follows the new text."""
    model = train(docs)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if (text := t.as_py()) is None else redact(text, model) for t in texts], pa.string())

    cleaned = docs.withColumn("text", clean(docs["text"]))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))
    return cleaned


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(name, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts of base spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", spans_of(train(docs))(F.col("text")).alias("found")).select("doc_id", "found.*")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"))
