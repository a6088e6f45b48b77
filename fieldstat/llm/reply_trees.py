"""Conversations from reply trees: the best branches, formatted for training.

Every message names the message that it answers. A branch runs from the first message of
a tree to a message without an answer. Branches are found by self-joins that double
their reach: after k joins every message knows its ancestor 2^k steps up, and the same steps
taken back from the leaves list every message of every branch. Depth therefore costs
joins by its logarithm. Branches are ranked by score within their tree and each chosen one
becomes a text.

In the text a turn reads ``<|role|>``, a line break, the message and ``<|end|>``. Inside a
message each backslash is doubled and ``<|`` becomes ``<\\|``, so no message can forge a
mark and every message can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstat.llm.common import write_and_read, write_and_read_thin

END = "<|end|>\n"


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, id, depth): every message of every branch, with its distance from the leaf.

    ``messages`` has tree_id, id (unique within a tree) and parent (null, or unknown, for a first message).
    Messages whose answers run in a circle have no first message and belong to no branch.
    """
    nodes = write_and_read_thin(messages.select("tree_id", "id", "parent"), "nodes")
    known = nodes.select("tree_id", F.col("id").alias("parent"))
    up = nodes.join(known, ["tree_id", "parent"]).select("tree_id", "id", F.col("parent").alias("up"))
    levels = [write_and_read_thin(up, "parents")]
    longest = nodes.count()
    while not levels[-1].isEmpty() and 2 ** len(levels) <= 2 * longest:
        last = levels[-1]
        above = last.select("tree_id", F.col("id").alias("up"), F.col("up").alias("next"))
        levels.append(write_and_read_thin(last.join(above, ["tree_id", "up"])
                                     .select("tree_id", "id", F.col("next").alias("up")), "ancestors"))
    leaves = nodes.join(levels[0].select("tree_id", F.col("up").alias("id")), ["tree_id", "id"], "left_anti")
    leaves = leaves.join(levels[-1], ["tree_id", "id"], "left_anti")   # still an ancestor: a circle
    found = leaves.select("tree_id", F.col("id").alias("leaf"), "id", F.lit(0).alias("depth"))
    for k in reversed(range(len(levels) - 1)):
        # One reference to the rows so far, or the plan would double with every join.
        own = F.struct("id", "depth")
        further = F.struct(F.col("up").alias("id"), (F.col("depth") + 2 ** k).alias("depth"))
        found = found.join(levels[k], ["tree_id", "id"], "left").select(
            "tree_id", "leaf", F.inline(F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, further))))
    return found


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(tree_id, leaf, score, formatted) of the ``best`` branches of each tree; null means all.

    ``messages`` has tree_id, id, parent, role, text and score. A branch scores the mean of its
    messages (null counts as 0); ties go to the smaller leaf. A null text is empty, a null role reads
    ``unknown``. Other columns are ignored.
    """
    chosen = branches(messages).join(
        messages.select("tree_id", "id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")),
        ["tree_id", "id"])
    role = F.replace(escaped(F.coalesce("role", F.lit("unknown"))), F.lit("|>"), F.lit("|\\>"))
    turn = F.concat(F.lit("<|"), role, F.lit("|>\n"),
                    escaped(F.coalesce("text", F.lit(""))), F.lit(END))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("at"), turn.alias("turn"))))
    texts = chosen.groupBy("tree_id", "leaf").agg(
        F.avg("score").alias("score"), F.array_join(F.transform(turns, lambda t: t["turn"]), "").alias("formatted"))
    if best is None:
        return texts
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))
    return texts.withColumn("_rank", rank).where(F.col("_rank") <= best).drop("_rank")


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    parts = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    mark = lambda t: F.instr(t, F.lit("|>\n"))
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring(t, F.lit(3), mark(t) - 3)).alias("role"),
        unescaped(F.substring(t, mark(t) + 3, F.length(t))).alias("text")))


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which each row answers the one before.

    Rows with the same turn, repeats included, follow one another in the order of role and text. Rows without
    an id are one conversation. tree_id is a struct of conv_id, which is never null itself.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("id"))
    return rows.select(F.struct("conv_id").alias("tree_id"), "id", (F.col("id") - 1).alias("parent"), "role", "text",
                       F.lit(0.0).alias("score"))


def training_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what a reader of the formatted text gets back.

    Digests cover all turns (role and text) and the text under the loss mask, which is that of the assistant.
    """
    messages = write_and_read(thread_messages(conversations), "messages")
    read = format_branches(messages, best=1).withColumn("turns", read_back(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return read.select(
        F.col("tree_id.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
