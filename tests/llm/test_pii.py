"""Base spans equal plain pattern searches; trees add what patterns cannot take apart."""

from __future__ import annotations

import random
import re

import pytest

from pyspark.sql import functions as F

from bourse.llm import pii

# The pattern of each kind as it would be written without care for long texts.
PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([ -]?[0-9])+", lambda t: 13 <= len(d := re.sub("[ -]", "", t)) <= 19 and pii.passes_luhn(d)),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
)


def test_base_spans_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["@", ".", "a", "Z9", " ", "-", "+1", "(", ")", "4111111111111111", "25", "255.1.", "0007", "x@y.z", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        want = [(kind, m.start(), m.end()) for kind, (pattern, ok) in enumerate(PLAIN)
                for m in re.finditer(pattern, text) if ok(m[0])]
        assert pii.base_spans(text) == want, text


def test_long_texts_without_spaces_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**5, "+" * 10**5, "@" * 10**5, "a@" * 10**5):
        pii.base_spans(text)


def made_up_rows(rng, count):
    """Made-up people: numbers and addresses are invented."""
    for i in range(count):
        digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        card = next(digits + d for d in "0123456789" if pii.passes_luhn(digits + d))
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        yield i, f"Some words {phone} and more {card} here n{i}.x@mail.example.com or {rng.randrange(10**6)} for the rest", 0
    yield count, f"Write to {phone} {card} today", 0


def test_touching_numbers_are_told_apart(spark):
    rows = list(made_up_rows(random.Random(2), 300)) + [(900, None, 0), (901, "", 0), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert pii.redact(rows[300][1], pii.train(docs)) == "Write to [phone] [card] today"
    clean = {r["doc_id"]: r for r in pii.redact_documents(docs).collect()}
    assert clean[0]["text"].startswith("Some words [phone] and more [card] here [email] or")
    assert clean[0]["n_chars"] == len(clean[0]["text"]) and clean[900]["text"] is None and clean[901]["text"] == ""


# Made-up people and numbers, written as no pattern expects them.
UNUSUAL = {
    "(743) 555-3824": "phone", "743-555-3824": "phone", "743.555.3824": "phone", "743 555 3824": "phone",
    "1-743-555-3824": "phone", "001 (743) 555-3824": "phone",
    "ann.lee (at) mail (dot) example (dot) com": "email", "ann.lee [at] example [dot] com": "email",
    "ann.lee(at)example(dot)com": "email", "ann.lee (at) example.com": "email", "ann.lee @ example.com": "email",
    "4111.1111.1111.1111": "card", "4111/1111/1111/1111": "card", "4111 - 1111 - 1111 - 1111": "card"}


def test_unusual_forms_are_redacted(spark):
    rows = list(made_up_rows(random.Random(3), 300))
    # Numbers that are not personal, and unusual forms that the sample itself holds.
    rows += [(1000 + i, f"Order {10**15 + 7 * i} of 2024-01-{10 + i % 20} cost {10**7 + i} in all", 0) for i in range(200)]
    rows += [(2000 + i, f"Please ask {form} about it", 0) for i, form in enumerate(list(UNUSUAL) * 20)]
    model = pii.train(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert {form: pii.redact(f"Please ask {form} about it", model) for form in UNUSUAL} == {
        form: f"Please ask [{kind}] about it" for form, kind in UNUSUAL.items()}
    plain = "Order 1000000000000021 of 2024-01-12 cost 10000003 in all"
    assert pii.redact(plain, model) == plain


ORDINARY = (
    "years 1990 1991 1992 1993 were dry", "coordinates 52.520008 13.404954", "pi is 3.14159265358979", "ISBN 978-3-16-148410-0",
    "see @ noon.today", "on 2019-03-04 12:30 we met", "from 2019-03-04 12:30:55 on", "about 1 250 000 people", "order 20240112 came",
    "between 1998-2004 and 2011", "at -33.8688 151.2093 south", "costs 12500000 in all")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_ordinary_numbers_stay(spark, data_root, scale):
    model = pii.train(spark.read.parquet(f"{data_root}/{scale}/documents.parquet"))
    assert {text: pii.redact(text, model) for text in ORDINARY} == {text: text for text in ORDINARY}
    missed = [form for form, kind in UNUSUAL.items() if pii.redact(f"Please ask {form} about it", model) != f"Please ask [{kind}] about it"]
    assert not missed


def test_no_examples_leave_base_spans(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = pii.train(docs)
    assert not model.trees and pii.redact("to a@b.example now", model) == "to [email] now"
    assert pii.redact_documents(docs).count() == 0


def test_all_documents_are_learned_from(spark):
    """Made-up contacts among many texts that have none: these change nothing."""
    rows = [(i, f"Call +49 30 {1234567 + 7919 * i} or write to jo{i}@mail.example.org on 2021-03-{i % 28 + 1:02}") for i in range(200)]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    plain = spark.range(1000, 61_000).select(F.col("id").alias("doc_id"), F.lit("nothing here").alias("text"))
    assert pii.train(few) == pii.train(few.unionByName(plain))
