"""Window search equals looking at every position of every text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from bourse.llm.decontamination import benchmark_matches, drop_contaminated


def words(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(10, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(("the", "Of", "é", "and", "x1", "to", "in")) for _ in range(n))

    items = [(i, prose(rng.choice((3, 10, 12, 30)))) for i in range(12)] + [(20, "!?"), (21, None), (22, "rare")]
    texts = [prose(rng.choice((0, 5, 60))) for _ in range(60)] + [
        prose(8) + "; " + items[i][1].upper() + ". " + prose(4) for i in range(12)] + [None, "so rare, rare", prose(5000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", benchmark_matches(benchmark)(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == {i: plain(t, items) for i, t in enumerate(texts)}
    clean = {r["doc_id"] for r in drop_contaminated(docs, benchmark, least_words=1).collect()}
    assert clean == {r["doc_id"] for r in found if not r["n_hit"]}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_short_items_drop_nothing(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "one two three four five six seven eight"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Yes, of course"), (2, "One, two, three, four: five six seven eight")], "doc_id long, text string")
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [1]
