"""Format reply trees as conversations.

Messages name the message that they reply to.  A tree has one conversation for
each way from its root to a leaf.  The ways are found with self-joins that double
their reach: after k joins every message knows its ancestors up to 2^k steps away, so
a thread of a thousand replies takes ten joins.

A turn is written as ``<turn role>``, a line feed, the text, ``</turn>`` and a line feed.  A
backslash goes before every backslash, ``<``, ``>`` and ``#`` of a role or text, and before a line feed in a role, so no text can
end a turn, open another or imitate a heading, and reading back is exact.

The loss mask holds the spans, in characters of the formatted text, that a model is
trained on: the texts of the assistant.

Defined results: null texts and roles count as empty.  A message that replies to
itself, to none, or to an id that is missing starts a tree.  Messages in a ring have no
root and belong to no conversation.  Rows with one id are one message with several turns, in
the order of role and text, so none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import checkpoint_dir

TURN = regex.compile(r"<turn ((?:[^\\<>\n]|\\.)*)>\n((?:[^\\<]|\\.)*)</turn>\n", regex.DOTALL)
LOSS_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each character that the template uses."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<>#])", r"\\$1")


def unescape(text: str) -> str:
    return regex.sub(r"\\(.)", r"\1", text, flags=regex.DOTALL)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if m is None:
            raise ValueError(f"no turn starts at character {at}")
        turns.append(Turn(unescape(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """Rows (leaf, node, distance) for every message on the way from each leaf up to its root.

    ``messages`` has the columns ``node`` and ``parent``.
    """
    checkpoint_dir(messages.sparkSession)
    nodes = messages.select("node", "parent").where("node IS NOT NULL").distinct()
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = nodes.join(known.distinct(), "parent", "left")
    up = F.when(F.col("known") & (F.col("node") != F.col("parent")), F.col("parent"))
    links = links.select("node", up.alias("up")).checkpoint()
    leaves = links.select("node").join(links.where("up IS NOT NULL").select(F.col("up").alias("node")), "node", "left_anti")

    # jumps[k] leads 2^k steps up; a way longer than the number of messages runs into a ring
    jumps, reached = [], leaves.distinct().select(F.col("node").alias("leaf"), "node", F.lit(0).alias("distance"))
    jump, messages = links.where("up IS NOT NULL"), links.count()
    while not jump.isEmpty():
        if 1 << len(jumps) > messages:
            reached = reached.join(jump.select("node").distinct(), "node", "left_anti")
            break
        jumps.append(jump)
        farther = jump.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jump = jump.join(farther, "up").select("node", F.col("top").alias("up")).checkpoint()
    for k, jump in reversed(list(enumerate(jumps))):
        higher = reached.join(jump, "node").select("leaf", F.col("up").alias("node"), (F.col("distance") + (1 << k)).alias("distance"))
        reached = reached.unionByName(higher).checkpoint()
    return reached


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the ways through reply trees, best first.

    ``messages`` has the columns ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.  A
    way ranks by the mean score of its messages, then by its leaf; ``branches`` keeps
    that many of each tree.  Returns ``(tree, leaf, rank, score, formatted, loss_mask)``.
    """
    checkpoint_dir(messages.sparkSession)
    paths = reply_paths(messages)
    role, text = F.regexp_replace(escaped(F.col("role")), "\n", "\\\\\n"), escaped(F.col("text"))
    turn = F.struct(
        F.concat(F.lit("<turn "), role, F.lit(">\n")).alias("head"),
        F.concat(text, F.lit("</turn>\n")).alias("body"),
        F.when(F.coalesce(F.col("role"), F.lit("")) == LOSS_ROLE, F.length(text)).otherwise(-1).alias("loss"),
    )
    turns = messages.select("tree", "node", "score", turn.alias("turn"))
    ways = paths.join(turns, "node")
    scored = ways.groupBy("tree", "leaf").agg(F.coalesce(F.avg("score"), F.lit(0.0)).alias("score"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    chosen = ranked
    if branches is not None:
        chosen = ranked.where(F.col("rank") <= branches).checkpoint()
        ways = ways.join(chosen.select("leaf"), "leaf", "left_semi")

    rows = ways.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "turn"))).alias("turns"))
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, row: Column) -> Column:
        head, body, loss = row["turn"]["head"], row["turn"]["body"], row["turn"]["loss"]
        first = state["length"] + F.length(head)
        span = F.array(F.struct(first.alias("start"), (first + loss).alias("end")))
        mask = F.when(loss >= 0, F.concat(state["mask"], span)).otherwise(state["mask"])
        return F.struct((first + F.length(body)).alias("length"), mask.alias("mask"))

    texts = F.transform("turns", lambda x: F.concat(x["turn"]["head"], x["turn"]["body"]))
    formatted = rows.select("leaf", F.array_join(texts, "").alias("formatted"), F.aggregate("turns", start, add)["mask"].alias("loss_mask"))
    return chosen.join(formatted, "leaf").select("tree", "leaf", "rank", "score", "formatted", "loss_mask")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Messages for rows (conv_id, turn, role, text), each a reply to the one before it.

    Rows with one turn number keep an order by role and text; those without a number come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    node = F.struct(F.col("conv_id"), F.col("at").alias("at"))
    parent = F.when(F.col("at") > 1, F.struct(F.col("conv_id"), (F.col("at") - 1).alias("at")))
    return at.select(F.col("conv_id").alias("tree"), node.alias("node"), parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (conv_id, formatted, loss_mask) to sizes and digests of what the formatted text holds."""
    for batch in batches:
        rows = []
        for conv_id, formatted, mask in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns = parse(formatted)
            loss = "".join(unescape(formatted[x["start"] : x["end"]]) for x in mask)
            whole = "".join(f"{t.role}\n{t.text}\n" for t in turns)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss)]
            rows.append((conv_id, len(turns), digests[0], len(loss), digests[1], len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
