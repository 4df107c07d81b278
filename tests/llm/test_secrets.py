"""Secret spans equal plain pattern searches; ownership tells copies from live values."""

from __future__ import annotations

import random
import re
import time

from bourse.llm.secrets import secret_spans

PLAIN = (
    (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16))


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    # Made-up credentials only.
    parts = ["token", "Secret", "=", ": ", '"', "abcdefghijkl", "AKIA", "QWERTYUIOPASDF", "0123456789abcdef", "é", " ", "\n", "api_key", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(800)] + [None, "", "𝒜 token=abcdefghijkl"]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, base int")
    got = {r["doc_id"]: [(s["start"], s["place"], s["end"]) for s in r["base"]] for r in secret_spans(docs).collect()}
    want = {i: sorted((m.start(), place, m.end()) for place, (pattern, group, least) in enumerate(PLAIN)
                      for m in re.finditer(pattern, t or "") if len(m[group]) >= least) for i, t in enumerate(texts)}
    assert got == want


def test_values_of_several_owners_are_copies(spark):
    copied, own = "Zq8" * 10, "Xy7" * 10  # made up
    rows = [(i, f"use {copied} ok", f"owner{i}") for i in range(5)] + [(9, f"use {own} ok", None), (10, f"and {own}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    added = {r["doc_id"]: [(s["owners"], s["repositories"]) for s in r["added"]] for r in secret_spans(docs).collect()}
    assert added == {i: [] for i in range(5)} | {9: [(1, 2)], 10: [(1, 2)]}
    assert secret_spans(docs.limit(0)).count() == 0


def test_a_repost_leaves_a_credential_live(spark):
    value = "Kp4" * 10  # made up
    docs = spark.createDataFrame([(i, f"use {value} ok", f"owner{i}") for i in range(2)], "doc_id long, text string, source string")
    assert [[(s["owners"], s["live"]) for s in r["added"]] for r in secret_spans(docs).collect()] == [[(2, True)]] * 2


def test_paths_and_identifiers_are_no_secrets(spark):
    texts = ["see example.com/blog/2021/03/my-long-article-title-here", "id 123e4567-e89b-42d3-a456-426614174000 ok",
             "key " + "Rt5" * 9, f"token={'Hj6' * 9} ok"]  # made up
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: (len(r["base"]), len(r["added"])) for r in secret_spans(docs).collect()}
    assert found == {0: (0, 0), 1: (0, 0), 2: (0, 1), 3: (1, 0)}


def test_many_matches_take_time_in_proportion(spark):
    def seconds(count):
        text = " ".join(f"{i:016x}" for i in range(count))  # made up
        start = time.perf_counter()
        row = secret_spans(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).first()
        assert len(row["base"]) == count and row["base"][-1]["end"] == len(text)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(40_000) < 4 * seconds(20_000)


def test_a_value_in_a_third_of_all_rows(spark):
    common = "Vb2" * 10  # made up
    rows = [(i, f"use {common if i % 3 == 0 else f'{i:04}' + 'Gh9' * 8} ok", f"owner{i % 50}") for i in range(3000)]
    found = secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)).collect()
    assert len(found) == 3000 and all(len(r["added"]) == (r["doc_id"] % 3 > 0) for r in found)
