"""Conversations as training text with a loss mask, in Spark expressions only.

Turns of a conversation are sorted, neighbours of the same role share one
block, and the blocks are joined:

    <|turn:ROLE|>text<|+|>more text of the same role<|/turn|>

Backslashes and control strings inside texts and roles are escaped, so a text
cannot end its turn or open another, and :func:`read_turns` gets back exactly
what went in.

NULL texts and roles count as empty; equal turn numbers are ordered by role
and text; rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART, END = "<|+|>", "<|/turn|>\n"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` lists first character (from 0) and length of every text of
    ``loss_role`` in ``formatted``; markers are never under the mask.
    """
    sorted_turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                        F.coalesce("text", F.lit("")).alias("text"))))
    gathered = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        first = i == 0
        same = ~first & (F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"] == turn["role"])
        opened = F.concat(F.when(first, "").otherwise(END), F.lit("<|turn:"), _escape_role(turn["role"]), F.lit("|>"))
        return F.struct(F.when(same, PART).otherwise(opened).alias("mark"), _escape(turn["text"]).alias("text"),
                        (turn["role"] == loss_role).alias("loss"))

    def advance(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["mark"])
        span = F.struct(start.alias("start"), F.length(piece["text"]).alias("length"))
        return F.struct((start + F.length(piece["text"])).alias("at"),
                        F.when(piece["loss"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = gathered.select("conv_id", F.transform("turns", piece).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    return pieces.select("conv_id", F.concat(text, F.lit(END)).alias("formatted"),
                         F.aggregate("pieces", nothing, advance)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    blocks = F.split(formatted, r"<\|/turn\|>\n")
    header = r"^<\|turn:((?:[^|\\]|\\[|\\])*+)\|>"

    def parts(block: Column) -> Column:
        opened = F.regexp_extract(block, header, 0)
        body = F.substring(block, F.length(opened) + 1, F.length(block))
        role = _unescape(F.regexp_extract(block, header, 1))
        return F.transform(F.split(body, r"<\|\+\|>"), lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), parts))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
