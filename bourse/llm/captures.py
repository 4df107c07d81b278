"""Resolve revisits in web archives to the full response they stand for.

A crawler that gets "not modified" stores a revisit record without a body.  Its
content is that of the latest earlier full response of the same canonical URL, if
their validators agree.  The resolved record has the headers of that response,
updated by those the revisit may change.

The as-of join works in two steps, so that a URL with a large share of all
captures is spread over tasks.  Captures are ordered within a URL and a slice of
time; what a slice passes on, its last full response, is one row, and the slices
of a URL are ordered by themselves.

A revisit is ``missing`` if there is no earlier full response.  It is a ``mismatch`` if
the entity tags of both records differ or, unless both have one, their modification
dates; otherwise it is ``resolved``, also without validators.  At equal times full
responses come first, then smaller record ids.  Captures without URL or time never
resolve.  Header names are compared in lower case; a null header map is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the body or the connection, which a revisit cannot change.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
#: Captures of one URL within so many seconds are ordered in one task.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, ``www.``, default port, fragment and closing slash, its query sorted."""
    def part(number: int) -> Column:
        return F.regexp_extract(F.trim(url), r"^(?:(?i:https?)://)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#]*)([^?#]*)\??([^#]*)", number)

    host = F.regexp_replace(F.lower(part(1)), r":(80|443)?\z", "")
    query = F.array_join(F.array_sort(F.filter(F.split(part(3), "&"), lambda p: p != "")), "&")
    return F.concat(host, F.regexp_replace(part(2), r"/+\z", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _headers(headers: Column) -> Column:
    """Lower-case header names; of names that differ in case only, the first value counts."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"]))


def _agree(a: Column, b: Column) -> Column:
    """Whether the tags are equal, else the dates; true if there is neither to compare.  Weak tags equal strong ones."""
    tag = [F.regexp_replace(h["etag"], "^W/", "") for h in (a, b)]
    return F.coalesce(tag[0] == tag[1], a["last-modified"] == b["last-modified"], F.lit(True))


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``record_id, url, original_id, status, headers`` for every revisit.

    ``captures`` has ``record_id, url, time`` (timestamp), ``revisit`` (boolean) and ``headers``.
    """
    rows = captures.select("record_id", "url", canonical_url(F.col("url")).alias("page"), F.unix_micros("time").alias("at"),
                           F.coalesce("revisit", F.lit(False)).alias("revisit"), _headers(F.col("headers")).alias("own"))
    placeable = F.col("page").isNotNull() & F.col("at").isNotNull()
    # Captures without URL or time have no order, so they are spread.
    rows = rows.withColumn("slice", F.when(placeable, F.floor(F.col("at") / (slice_seconds * 1_000_000)))
                           .otherwise(F.xxhash64("record_id")))
    full = F.when(~F.col("revisit") & F.col("at").isNotNull(), F.struct("record_id", F.col("own").alias("headers")))
    order = Window.partitionBy("page", "slice").orderBy("at", "revisit", "record_id")
    placed = rows.withColumn("near", F.last(full, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    passed_on = rows.where(full.isNotNull()).groupBy("page", "slice").agg(
        F.max_by(full, F.struct("at", "record_id")).alias("last"))
    slices = (
        rows.where(placeable).select("page", "slice").distinct().join(passed_on, ["page", "slice"], "left")
        .withColumn("far", F.last("last", ignorenulls=True).over(
            Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
        .select("page", "slice", "far").where("far is not null")
    )
    found = placed.where("revisit").join(slices, ["page", "slice"], "left").withColumn(
        "original", F.when(placeable, F.coalesce("near", "far")))
    old = F.col("original.headers")
    fixed = F.array(*map(F.lit, FIXED_HEADERS))
    new = F.map_filter("own", lambda name, _: ~F.array_contains(fixed, name))
    kept = F.map_filter(old, lambda name, _: ~F.array_contains(F.map_keys(new), name))
    status = F.when(F.col("original").isNull(), "missing").when(_agree(old, F.col("own")), "resolved").otherwise("mismatch")
    return found.withColumn("status", status).select(
        "record_id", "url", F.when(F.col("status") == "resolved", F.col("original.record_id")).alias("original_id"), "status",
        F.when(F.col("status") == "resolved", F.map_concat(kept, new)).otherwise(F.col("own")).alias("headers"))
