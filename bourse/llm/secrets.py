"""Find secrets in texts and tell copied examples from live credentials.

Patterns give base spans: assignments to a secret-sounding name, access key ids
and long hexadecimal strings.  Wider candidates, any long unbroken token with
a run of mixed letters and digits, are judged by how the whole corpus owns them.  The
hash of each value is counted over distinct repositories and owners: a value
that many owners have in many repositories is a widely copied example.  Any other
looks like a live credential, also when a repost gave it a second owner.  Live wide candidates become spans as well.

Everything is built-in functions.  Positions come from cutting the text at its
matches and adding up the lengths.  A null text counts as empty; a null owner or
repository counts as one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import let, stored, sums_before

#: Pattern, group that holds the secret, and least length of that group.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "token": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")
#: Letters and digits mixed in one long run, as paths of web addresses and UUIDs don't have them.
MIXED = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16}"
#: A value with more distinct owners and more repositories than these is a copied example.
LIVE_OWNERS, LIVE_REPOSITORIES = 3, 4


def pattern_spans(text: Column, kind: str) -> Column:
    """All leftmost matches of a pattern as ``kind, start, end, value``, too short ones dropped.

    Offsets count code points from zero; the end is exclusive.
    """
    pattern, group, least = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    place = F.lit(list(PATTERNS).index(kind))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))

    def spans(found: Column) -> Column:
        begins = F.zip_with(sums_before(F.transform(found, lambda s: s["gap"] + F.length(s["match"]))), found,
                            lambda before, s: F.struct((before + s["gap"]).alias("start"), s.alias("s")))
        return F.transform(F.filter(begins, lambda b: F.length(b["s"]["value"]) >= least), lambda b: F.struct(
            b["start"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("place"),
            (b["start"] + F.length(b["s"]["match"])).alias("end"), b["s"]["value"].alias("value")))

    # The text after the last match has none of its own.
    steps = F.filter(F.arrays_zip(matches.alias("match"), values.alias("value"), gaps.alias("gap")), lambda s: s["match"].isNotNull())
    none = F.array().cast("array<struct<start:long,place:int,end:long,value:string>>")
    return F.when(text.rlike(pattern), let(steps, spans)).otherwise(none)


def secret_spans(docs: DataFrame, id_cols: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id", live_owners: int = LIVE_OWNERS,
                 live_repositories: int = LIVE_REPOSITORIES) -> DataFrame:
    """``id_cols``, ``base`` and ``added`` spans with their ownership, one row per document.

    Every span is ``start, place, end, owners, repositories, live``; ``place`` is the
    position of its kind in ``PATTERNS``.
    """
    found = stored(
        docs.select(*id_cols, F.monotonically_increasing_id().alias("row"),
                    F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                    F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select(*id_cols, "row", "owner", "repository",
                F.concat(*[pattern_spans(F.col("text"), kind) for kind in PATTERNS]).alias("spans"))
        .withColumn("spans", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["place"].alias("place"), s["end"].alias("end"),
            F.xxhash64(s["value"]).alias("value"),
            s["value"].rlike(MIXED).alias("mixed")))), "secret-candidates")
    spans = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.inline("spans"))
    # Distinct owners are found in two steps, so that a value in a third of all
    # documents is one row per owner before it is counted.
    # Stored, they are broadcast or meet the spans in a join that can split a hot value.
    owners = stored(spans.groupBy("value", "owner").agg(F.count_distinct("repository").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")),
                    "secret-owners")
    wide = len(BASE)
    order = Window.partitionBy("row").orderBy("start")
    is_base = F.col("place") < wide
    clear = (F.coalesce(F.max(F.when(is_base, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
             & F.coalesce(F.min(F.when(is_base, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing)) >= F.col("end"), F.lit(True)))
    live = (F.col("owners") <= live_owners) | (F.col("repositories") <= live_repositories)
    judged = (
        spans.join(owners, "value").withColumn("clear", clear)
        .select("row", F.struct("start", "place", "end", "mixed", "owners", "repositories", live.alias("live"), "clear").alias("span"))
        .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    base = F.filter("spans", lambda s: s["place"] < wide)
    added = F.filter("spans", lambda s: (s["place"] == wide) & s["mixed"] & s["live"] & s["clear"])
    some = (found.where(F.size("spans") > 0).select(*id_cols, "row").join(judged, "row")
            .withColumn("base", base).select(*id_cols, "base", added.alias("added")))
    kind = some.schema["base"].dataType
    none = F.array().cast(kind)
    return some.unionByName(found.where(F.size("spans") == 0).select(*id_cols, none.alias("base"), none.alias("added")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["place"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, and how many of them look live or copied."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        place = list(PATTERNS).index(kind)
        return F.size(F.filter("base", lambda s: s["place"] == place)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("base", "added"))
    return found.select(
        "doc_id", *map(count, BASE), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(every).alias("spans"),
        F.size(F.filter(every, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(every, lambda s: ~s["live"])).cast("long").alias("n_copied"))
