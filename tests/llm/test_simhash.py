"""Fingerprints and their links equal a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from bourse.llm.components import connected_components
from bourse.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, links, near_duplicate_groups


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprint_counts_bits():
    for text in ("", "One", "a B", "a b c", "Été a b c d a b c", "x " * 9000):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_masks_leave_out_every_two_bits():
    masks = covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in combinations(range(64), 2))


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(1)
    values = {0}
    for _ in range(12):
        value = rng.getrandbits(63)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.choice((1, 2, 3))):
                value ^= 1 << rng.randrange(63)
    want = roots(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2])
    edges = links(spark.createDataFrame([(v,) for v in values], "fp long"))
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in edges.collect())
    got = {v: v for v in values} | {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == want


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (3, 2)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (None, text, "z"), (5, None, "a"), (4, "", "b"), (9, "other words", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    groups = sorted((r["component_id"] for r in near_duplicate_groups(docs).collect()))
    assert groups == [1, 1, 1, 1, 4, 4, 9]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
