"""Mix document sources to target weights.

Sources are filled like vessels under one water level: each gets words in
proportion to its weight, but none more than ``max_epochs`` times its own size;
what a full source cannot take is shared among the others by weight, until no
source is above its limit.  Repetitions are whole passes over a source plus a
seeded sample of its documents for the remaining fraction.

Rows with a null source form a source of their own.  Texts that are null or
have no word count zero words; a source without any word gets no share, and its
documents are left out of the mix.  Exact repeats of a row are taken alike.  An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import free_name, stored, word_count

MAX_EPOCHS = 3
CYCLE = (5.0, 2.0, 1.0)
#: The documents of a source are sampled in this many hash slices, so the
#: work of planning does not grow with the number of documents.
SLICES = 4096


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """``source, weight``: sources in code-point order, null last, weighed by a repeating cycle."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def _slice(docs: DataFrame, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(SLICES)).cast("int")


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from sizes and weights of the sources.

    With the sources ordered by limit over weight, those that fill up come
    first, so running sums give the final water level without iterating.
    Sources without a weight, or with one of zero or less, get nothing.
    """
    rated = (
        sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "s.source_size",
                F.greatest(F.coalesce(F.col("w.weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight"),
                (F.col("s.source_size") * max_epochs).alias("limit"))
    )
    order = Window.orderBy(F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).asc_nulls_last(),
                           F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) \
        + F.col("limit")
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        rated.withColumn("level", F.when(F.col("weight") > 0, left / weight_left))
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size",
                F.coalesce(F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")), F.lit(0.0))
                .alias("target"))
    )


def mix_plan(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """How to repeat each source: ``source, source_size, target, passes, last_slice, fillers``.

    Every document is taken ``passes`` times, and once more if its hash slice
    is at most ``last_slice``, the last that keeps the source below its target,
    or one of ``fillers``, later slices small enough to close the gap.  The words are counted in one pass over the
    documents and reduced to one row per source and slice before any shuffle,
    so a source with a third of all rows weighs no more than another.
    """
    slices = stored(
        docs.select("source", _slice(docs, seed).alias("slice"), word_count(docs["text"]).alias("words"))
        .groupBy("source", "slice").agg(F.sum("words").alias("words")), "mix-slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    each = Window.partitionBy("source")
    earlier = each.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "t.source_size", "t.target", passes.cast("long").alias("passes"), "s.slice", "s.words")
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("so_far", F.sum("words").over(earlier))
        .withColumn("whole", (F.col("rest") > 0) & (F.col("so_far") <= F.col("rest")))
        .withColumn("gap", F.col("rest") - F.coalesce(F.max(F.when(F.col("whole"), F.col("so_far"))).over(each), F.lit(0)))
        .withColumn("fits", ~F.col("whole") & F.col("words").between(1, F.col("gap")))
        .withColumn("filled", F.sum(F.when(F.col("fits"), F.col("words"))).over(earlier) - F.col("words") / 2)
    )
    return cut.groupBy("source", "source_size", "target", "passes").agg(
        F.coalesce(F.max(F.when(F.col("whole"), F.col("slice"))), F.lit(-1)).alias("last_slice"),
        F.collect_list(F.when(F.col("fits") & (F.col("filled") < F.col("gap")), F.col("slice"))).alias("fillers"))


def with_copies(docs: DataFrame, plan: DataFrame, name: str = "copies", seed: int = 42,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Add how often the mix takes each document; ``keep`` names plan columns to add as well."""
    place = _slice(docs, seed)
    more = (place <= F.col("p.last_slice")) | F.array_contains(F.col("p.fillers"), place)
    copies = F.col("p.passes") + more.cast("long")
    return docs.join(plan.alias("p"), docs["source"].eqNullSafe(F.col("p.source"))).select(
        *[docs[c] for c in docs.columns], *[F.col(f"p.{c}") for c in keep], copies.alias(name))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    copies = free_name(docs, "copies")
    plan = stored(mix_plan(docs, weights, max_epochs, seed), "mix-plan")
    each = free_name(docs, "repetition")
    return (
        with_copies(docs, plan, copies, seed).where(F.col(copies) > 0)
        .withColumn(each, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighed 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    plan = stored(mix_plan(docs, cycled_weights(docs)), "mix-plan")
    size = word_count(F.col("text"))
    return (
        with_copies(docs, plan, keep=("source_size", "target"))
        .select("doc_id", size.alias("size"), "source_size", "target",
                (size * F.col("copies")).alias("taken"), "source", "copies")
    )
