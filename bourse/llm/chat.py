"""Choose branches of reply trees and format them as training conversations.

Messages point at the message they reply to.  Joining the table with itself gives
each message the one it replies to, then the one two steps up, four steps up and
so on, with the scores summed on the way, so even long threads take few rounds.
Branches are ranked by the sum of their messages' scores.  The best of each
conversation are then walked from leaf to root over the same steps, which meets
every message once, and formatted.

Each turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed.  A backslash is put into every ``<|`` of a text, and one more where there
are some already, so no text can fake a control string and each can be read back
exactly.  The loss mask covers the assistant's texts and nothing else.

Null texts and roles count as empty, null scores as zero.  A message whose parent
is missing starts a conversation of its own branches; messages that reply to each
other in a circle belong to none.  Of messages that share their id in a conversation,
repeated rows included, one counts.  Line breaks in a role become spaces.  Null
conversation ids form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.common import let, stored, sums_before

START, END = "<|im_start|>", "<|im_end|>"


def _same(conv_a: str, conv_b: str, a: str, b: str) -> Column:
    return F.col(conv_a).eqNullSafe(F.col(conv_b)) & (F.col(a) == F.col(b))


def branches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``conv_id, node, score, length`` of each branch by its last message, and the steps up.

    ``messages`` has ``conv_id, node, parent, score``, with ``node`` unique in a
    conversation.  Table ``k`` of the steps has, as ``up``, the message ``2**k`` above.
    """
    nodes = messages.select("conv_id", "node", F.col("parent").alias("up"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), F.lit(1).alias("length"))
    level, steps = stored(nodes, "replies"), []
    total = level.count()
    while 2 ** len(steps) <= total and level.where("up is not null").limit(1).count():
        steps.append(level)
        higher = level.where("up is not null").alias("p").join(
            level.alias("q"), _same("p.conv_id", "q.conv_id", "p.up", "q.node"), "left").select(
            "p.conv_id", "p.node", "q.up", (F.col("p.score") + F.coalesce("q.score", F.lit(0.0))).alias("score"),
            (F.col("p.length") + F.coalesce("q.length", F.lit(0))).alias("length"))
        level = stored(level.where("up is null").unionByName(higher), "replies")
    replied = nodes.select(F.col("conv_id").alias("c"), F.col("up").alias("n")).where("n is not null").distinct()
    leaves = level.where("up is null").join(replied, _same("conv_id", "c", "node", "n"), "left_anti")
    return leaves.drop("up"), steps


def best_conversations(messages: DataFrame, per_conversation: int = 1) -> DataFrame:
    """``conv_id, leaf, rank, turns`` of the best branches; ``turns`` is an array of ``role, text``."""
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("length"), "node")
    leaves, ups = branches(messages)
    steps = (leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_conversation)
             .select("conv_id", F.col("node").alias("leaf"), "rank", F.col("node").alias("step"), F.lit(0).alias("place")))
    for k, up in reversed(list(enumerate(ups))):
        here = F.struct("step", "place")
        above = F.struct(F.col("up").alias("step"), (F.col("place") - 2 ** k).alias("place"))
        steps = steps.join(up.where("up is not null").select(F.col("conv_id").alias("c"), F.col("node").alias("n"), "up"),
                           _same("conv_id", "c", "step", "n"), "left").select(
            "conv_id", "leaf", "rank", F.inline(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))))
    said = messages.select(F.col("conv_id").alias("c"), F.col("node").alias("n"),
                           F.regexp_replace(F.coalesce("role", F.lit("")), r"\R", " ").alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return (
        steps.join(said, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("step") == F.col("n")))
        .groupBy("conv_id", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(turns: Column) -> Column:
    """``text`` of a whole conversation and ``loss``, the spans ``start, end`` a model is trained on."""
    def of(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END) + 1)
        spans = F.zip_with(sums_before(sizes), parts, lambda before, p: F.when(p["learnt"], F.struct(
            (before + F.length(p["head"])).alias("start"), (before + F.length(p["head"]) + F.length(p["body"])).alias("end"))))
        return F.struct(
            F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "").alias("text"),
            F.filter(spans, lambda s: s.isNotNull()).alias("loss"))

    return let(F.transform(turns, lambda turn: F.struct(
        F.concat(F.lit(START), escaped(turn["role"]), F.lit("\n")).alias("head"), escaped(turn["text"]).alias("body"),
        (turn["role"] == "assistant").alias("learnt"))), of)


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    parts = F.split(text, r"<\|im_end\|>\n")
    pattern = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)\z"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescaped(F.regexp_extract(part, pattern, 1)).alias("role"),
        unescaped(F.regexp_extract(part, pattern, 2)).alias("text")))


def loss_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def format_conversations(messages: DataFrame, per_conversation: int = 1) -> DataFrame:
    """``conv_id, leaf, rank, text, loss``: the best branches of each conversation, ready for training."""
    once = messages.groupBy("conv_id", "node").agg(F.min(F.struct("parent", "score", "role", "text")).alias("message")).select(
        "conv_id", "node", "message.*")
    return best_conversations(once, per_conversation).select(
        "conv_id", "leaf", "rank", formatted(F.col("turns")).alias("done")).select(
        "conv_id", "leaf", "rank", "done.text", "done.loss")
