"""Conversations from reply trees, formatted as training text with a loss mask.

Messages point to the one they reply to. Joining the reply table with itself doubles the distance it
spans, so root-to-leaf paths of any depth are listed after a logarithmic number of joins, on ids only.
The best-scored branches of each tree are formatted, one conversation per path.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import written

BEGIN, END = "<|turn|>", "<|end|>\n"
# What could pass for a mark of this or another chat template: <|...|>, <s>, </s>, [INST], [/INST].
_TAIL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _TAIL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _TAIL)


def escape(text: str) -> str:
    """``text`` with a backslash inside everything that looks like a control string."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Inverse of :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """One text for ``(role, text)`` turns, and the bounds of each assistant text in it, in code points."""
    parts, bounds, at = [], [], 0
    for role, text in turns:
        head = BEGIN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == "assistant":
            bounds += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), bounds


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` got."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(BEGIN).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def _jumps(replies: DataFrame, longest: int) -> list[DataFrame]:
    """Tables that lead 1, 2, 4 ... replies up, until no way is that long or ``longest`` is reached.

    ``least`` is the smallest message on the way, the one arrived at left out.
    """
    jumps = [written(replies.withColumn("least", F.col("node")), "replies")]
    while 1 << (len(jumps) - 1) < longest and not jumps[-1].isEmpty():
        last = jumps[-1]
        further = last.select("tree", F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("least").alias("then"))
        both = last.join(further, ["tree", "parent"]).select("tree", "node", F.col("next").alias("parent"), F.least("least", "then").alias("least"))
        jumps.append(written(both, "replies"))
    return jumps


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, node, distance)``: every message on the way from each leaf to its root.

    ``messages`` has ``tree, node, parent``. A message whose parent is null or missing is a root. Where
    messages answer each other in a circle, the smallest of them counts as a root.
    """
    nodes = messages.select("tree", "node", "parent")
    up = nodes.join(nodes.select("tree", F.col("node").alias("parent")).distinct(), ["tree", "parent"]).select("tree", "node", "parent")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps = _jumps(up, largest)
    if not jumps[-1].isEmpty():  # ways longer than their tree lead into circles, and end there
        circles = jumps[-1].select("tree", F.col("parent").alias("node")).distinct()
        roots = jumps[-1].join(circles, ["tree", "node"]).filter("node = least").select("tree", "node")
        jumps = _jumps(up.join(roots, ["tree", "node"], "left_anti"), largest)
    leaves = nodes.join(jumps[0].select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("distance"))
    for k in reversed(range(len(jumps))):
        further = paths.join(jumps[k], ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), F.col("distance") + (1 << k))
        paths = written(paths.unionByName(further.toDF(*paths.columns)), "reply-paths")
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, branch, score, formatted, loss_bounds)``: the ``branches`` best-scored paths of every tree.

    ``messages`` has ``tree, node, parent, role, text, score``, with ``node`` unique in its tree. A path scores
    the sum of its messages; ties go to the earlier leaf. Null roles, texts and scores count as empty
    and 0; messages without a tree or node are left out.
    """
    messages = messages.filter("tree IS NOT NULL AND node IS NOT NULL")
    paths = reply_paths(messages)
    turns = paths.join(messages.select("tree", "node", "score"), ["tree", "node"])
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = turns.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
    ranked = ranked.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
    said = F.struct((-F.col("distance")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (
        paths.join(ranked, ["tree", "leaf"])
        .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy("tree", "branch", "score")
        .agg(F.sort_array(F.collect_list(said)).alias("turns"))
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in frame["turns"]]
            yield frame[["tree", "branch", "score"]].assign(formatted=[x[0] for x in made], loss_bounds=[x[1] for x in made])

    return whole.mapInPandas(run, f"tree {whole.schema['tree'].dataType.simpleString()}, branch int, score double, formatted string, loss_bounds array<long>")


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Messages of ``conversations (conv_id, turn, role, text)``, each a reply to the row before it.

    Rows go by turn, those without one first; rows of the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), (node - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the results back, and return a digest of what each one holds.

    Turns without a conversation id are one conversation with a null id.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, text, bounds in zip(frame["tree"], frame["formatted"], frame["loss_bounds"]):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(bounds[::2], bounds[1::2]))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    key = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))  # joins don't match nulls
    formatted = format_reply_trees(as_reply_trees(conversations.withColumn("conv_id", key)))
    digests = formatted.mapInPandas(run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return digests.withColumn("conv_id", F.expr("CAST(NULLIF(conv_id, '') AS LONG)"))
