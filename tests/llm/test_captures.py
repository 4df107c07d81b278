"""Revisits resolve as a walk through each URL's captures in time order does."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from bourse.llm.captures import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, time timestamp, revisit boolean, headers map<string,string>, page string"


def test_canonical_urls(spark):
    urls = {"HTTP://www.Example.com:80/A/?b=2&a=1#x": "example.com/A?a=1&b=2", "https://example.com": "example.com",
            "example.com/#top": "example.com", "": "", "http://u:p@example.com:8080/?": "example.com:8080"}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", canonical_url(F.col("u")).alias("c")).collect()
    assert {r["u"]: r["c"] for r in rows} == urls


def test_latest_earlier_response_counts(spark):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1)
    rows = [(i, f"http://example.com/{rng.randrange(4)}", start + dt.timedelta(hours=rng.randrange(200)), rng.random() < 0.5,
             {"ETag": rng.choice("ab"), "Date": str(i), "Content-Length": str(i)}, "") for i in range(400)]
    want = {}
    for i, url, time, revisit, headers, _ in rows:
        if revisit:
            before = [r for r in rows if not r[3] and r[1] == url and (r[2], r[3], r[0]) < (time, True, i)]
            last = max(before, key=lambda r: (r[2], r[0]), default=None)
            want[i] = ("missing", None, None) if not last else (
                "resolved", last[0], str(last[0])) if last[4]["ETag"] == headers["ETag"] else ("mismatch", None, None)
    odd = [(900, None, start, True, None, ""), (901, "http://example.com/0", None, True, None, "")]
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert {i: (r["status"], r["original_id"], r["headers"]["content-length"] if r["original_id"] is not None else None)
            for i, r in got.items()} == want | {900: ("missing", None, None), 901: ("missing", None, None)}
    assert all(r["headers"]["date"] == str(i) for i, r in got.items() if i < 900)
