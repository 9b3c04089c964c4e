"""Chat training texts from trees of replies.

A tree's branches are its paths from the root to a leaf. They are found by joining the
replies with themselves, which doubles the length of the known steps each time; the
best-scored branches of each tree are written out as one conversation each.

The template writes a user turn as ``[INST] text [/INST]``, an assistant turn as
``text</s>`` and a turn of any other role as ``[ROLE role] text [/ROLE]``, after an
opening ``<s>``. Where a text holds such a mark itself, a backslash behind the mark's
bracket keeps the two apart, and reading a conversation back takes it out again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladenbuch.sources.intermediate import written

_MARK = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE|/?s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?ROLE|/?s>)")


def escape(text: str) -> str:
    """Tell marks inside a text from the template's own."""
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_conversation(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Text of (role, text) turns, and where in it the assistant's texts are, which alone count for the loss."""
    parts, spans, at = ["<s>"], [], 3
    for role, text in turns:
        text = escape(text)
        if role == "assistant":
            spans.append((at, at + len(text)))
            part = f"{text}</s>"
        elif role == "user":
            part = f"[INST] {text} [/INST]"
        else:
            name = escape(role).replace("%", "%25").replace("]", "%5D")
            part = f"[ROLE {name}] {text} [/ROLE]"
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``format_conversation`` was given."""
    turns, at = [], 3
    while at < len(formatted):
        role, close = "assistant", "</s>"
        if formatted.startswith("[INST] ", at):
            role, close, at = "user", " [/INST]", at + 7
        elif formatted.startswith("[ROLE ", at):
            stop = formatted.index("] ", at)
            role = unescape(formatted[at + 6:stop].replace("%5D", "]").replace("%25", "%"))
            close, at = " [/ROLE]", stop + 2
        stop = formatted.index(close, at)
        turns.append((role, unescape(formatted[at:stop])))
        at = stop + len(close)
    return turns


def threads(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Reply trees of plain conversations: every turn answers the one before it.

    Turns with equal ``order`` follow each other by role and text, those without any come
    last; repeated rows are turns of their own. Turns without a conversation ID form one
    conversation without an ID.
    """
    within = Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("_order"), "role", "text")
    rows = turns.select(
        F.col(conversation).alias("tree_id"), F.col(order).alias("_order"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("node", F.row_number().over(within).cast("long"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return rows.select("tree_id", "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _at(node: str) -> Column:
    """Join condition that ``node`` is the other side's ``at_node`` in the same tree; no tree ID counts as an ID."""
    return F.col("tree_id").eqNullSafe(F.col("at_tree")) & (F.col(node) == F.col("at_node"))


def branches(replies: DataFrame) -> DataFrame:
    """All root-to-leaf paths of reply trees: ``tree_id``, ``leaf``, ``path`` (nodes from the root on) and mean ``score``.

    ``replies`` has ``tree_id``, ``node`` (unique in its tree), ``parent`` (null for a
    root) and ``score`` (null counts as 0). A reply whose parent is missing starts a
    tree's branch itself; replies without a tree ID form one tree.

    Joining the steps to the parent with themselves gives steps over two, four, eight
    replies and so on. From the leaves, the longest steps are taken first and each
    shorter one fills the gaps, so the number of joins grows with the logarithm of the
    deepest tree. Only node numbers travel. Replies in a circle raise a ``ValueError``.
    """
    nodes = written(replies.select("tree_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "replies")
    there = nodes.select(F.col("tree_id").alias("at_tree"), F.col("node").alias("at_node"), F.col("score").alias("above_score"))
    answered = nodes.where("parent IS NOT NULL").select(F.col("tree_id").alias("at_tree"), F.col("parent").alias("at_node")).distinct()
    step = nodes.join(there, _at("parent")).select("tree_id", "node", F.col("parent").alias("above"), "above_score")
    most, steps = nodes.count(), []
    while not (step := written(step, f"steps-{2 ** len(steps)}")).isEmpty():
        if 2 ** len(steps) >= most:
            raise ValueError("Some replies answer each other in a circle.")
        steps.append(step.toDF("at_tree", "at_node", "next", "next_score"))
        step = step.join(steps[-1], _at("above")).select(
            "tree_id", "node", F.col("next").alias("above"), F.col("next_score").alias("above_score")
        )
    found = nodes.join(answered, _at("node"), "left_anti").select(
        "tree_id", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("height"), "node", "score"
    )
    for doubled in reversed(range(len(steps))):
        here = F.struct("height", "node", "score")
        above = F.struct(
            (F.col("height") + 2 ** doubled).alias("height"), F.col("next").alias("node"), F.col("next_score").alias("score")
        )
        found = found.join(steps[doubled], _at("node"), "left").select(
            "tree_id", "leaf", F.inline(F.when(F.col("next").isNull(), F.array(here)).otherwise(F.array(here, above)))
        )
    upwards = F.array_sort(F.collect_list(F.struct("height", "node", "score")))
    return found.groupBy("tree_id", "leaf").agg(upwards.alias("up")).select(
        "tree_id", "leaf", F.reverse("up.node").alias("path"),
        (F.aggregate("up.score", F.lit(0.0), lambda total, score: total + score) / F.size("up")).alias("score"),
    )


def format_trees(replies: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of every tree as conversations.

    Branches rank by mean score, then by leaf. Returns ``tree_id``, ``leaf``, ``rank``,
    ``formatted`` and ``loss_spans`` (code points of ``formatted`` that count for the
    loss, end exclusive). Null roles and texts count as empty.
    """
    replies = written(replies.select("tree_id", "node", "parent", "role", "text", "score"), "reply-texts")
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    chosen = branches(replies).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    steps = chosen.select(F.col("tree_id").alias("at_tree"), "leaf", "rank", F.posexplode("path").alias("step", "at_node"))
    turn = F.struct("step", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = replies.join(steps, _at("node")).groupBy("tree_id", "leaf", "rank").agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )

    def write(batches):
        for batch in batches:
            found = [format_conversation([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([
                batch["tree_id"], batch["leaf"], batch["rank"], pa.array([text for text, _ in found], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in marks] for _, marks in found], spans),
            ], ["tree_id", "leaf", "rank", "formatted", "loss_spans"])

    return paths.mapInArrow(write, "tree_id long, leaf long, rank int, formatted string, loss_spans array<struct<start:long,end:long>>")
