"""Formatting conversations for training, with the text that counts for the loss marked.

A conversation becomes a list of segments; joined, they are the formatted
text, and the segments flagged ``loss`` are what a model is trained to write
(the assistant's texts). Adjacent turns of one role share a header. The
template::

    <|start|>user<|text|>first turn<|next|>second turn by the same role<|end|>

Control strings inside texts and roles are escaped, so a text can't pose as
markup and every turn can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|`` wherever only backslashes, or nothing, stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``: array of (text, loss), in order.

    ``turns`` has conv_id, turn, role and text. Turns go by number, then role,
    then text, so repeated numbers give the same result in any row order; null
    numbers come first, null roles and texts count as empty. Turns without a
    conv_id form one conversation. Other columns are ignored. A formatted conversation
    is one row, so a single one must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def segment(value: Column, loss: Column | bool = False) -> Column:
        return F.struct(value.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def pieces(turn: Column, i: Column) -> Column:
        joins = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        ends = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != turn["role"])
        header = F.when(joins, F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT)))
        return F.array(
            segment(header),
            segment(escape(turn["text"]), turn["role"] == trained_role),
            segment(F.when(ends, F.lit(END)).otherwise(F.lit(""))),
        )

    return ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the loss covers, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""

    def block(part: Column) -> Column:
        pair = F.split(part, F.lit(r"<\|text\|>"), 2)
        texts = F.split(F.regexp_replace(pair[1], r"<\|end\|>$", ""), F.lit(r"<\|next\|>"), -1)
        return F.transform(texts, lambda t: F.struct(unescape(pair[0]).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, F.lit(r"<\|start\|>"), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block))
