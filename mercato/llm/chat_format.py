"""Conversations as single training texts, with a mask of what a model learns from.

The text marks every run of turns by one role as
``<|im_start|>role<|im_sep|>text<|im_end|>``; further turns of the run follow
after another ``<|im_sep|>``.  Where a turn's own text holds a control string,
a backslash is put behind the string's first character (one more where there
are some already), so no text can end its turn early, and taking one backslash
away gives the text back.  Built-in Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this template and of others in use, with any backslashes after the first character.
_CONTROL = r"([<\[])({slashes})(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|<?/?SYS>>|/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without control strings, from which ``unescape`` restores the original."""
    return F.regexp_replace(text, _CONTROL.format(slashes=r"\\*"), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _CONTROL.format(slashes=r"\\+").replace(r"(\\+)", r"\\(\\*)"), "$1$2$3")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_mask``.

    ``loss_mask`` lists the (start, length) in code points of each assistant
    text.  Turns sort by ``order`` (nulls first), ties by role and text; equal
    rows all stay.  Null roles and texts count as empty.  Rows with a null
    conversation form one conversation.  Other columns are left out.
    """
    turn = F.struct(
        F.col(order).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    sorted_turns = F.array_sort(F.collect_list(turn))
    blocks_type = "array<struct<role:string,texts:array<string>>>"

    def merge(blocks: Column, t: Column) -> Column:
        last = F.get(blocks, F.size(blocks) - 1)
        grown = F.struct(t["role"].alias("role"), F.concat(last["texts"], F.array(escape(t["text"]))).alias("texts"))
        fresh = F.struct(t["role"].alias("role"), F.array(escape(t["text"])).alias("texts"))
        return F.when(
            last["role"] == t["role"], F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(grown))
        ).otherwise(F.concat(blocks, F.array(fresh)))

    merged = turns.groupBy(F.col(conversation)).agg(sorted_turns.alias("turns")).select(
        conversation, F.aggregate("turns", F.array().cast(blocks_type), merge).alias("blocks")
    )
    opening = lambda b: F.concat(F.lit(START), escape(b["role"]), F.lit(SEPARATOR))
    # What is written, piece by piece, with a flag on the pieces that the model learns.
    piece = lambda value, learned: F.struct(value.alias("value"), learned.alias("learned"))
    pieces = F.flatten(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.flatten(
                    F.transform(
                        b["texts"],
                        lambda t, i: F.array(
                            piece(F.when(i == 0, opening(b)).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                            piece(t, b["role"] == LEARNED_ROLE),
                        ),
                    )
                ),
                F.array(piece(F.lit(END), F.lit(False))),
            ),
        )
    )

    def mark(acc: Column, p: Column) -> Column:
        span = F.struct(acc["at"].alias("start"), F.length(p["value"]).alias("length"))
        return F.struct(
            (acc["at"] + F.length(p["value"])).alias("at"),
            F.when(p["learned"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return merged.select(conversation, pieces.alias("pieces")).select(
        conversation,
        F.array_join(F.transform("pieces", lambda p: p["value"]), "").alias("formatted"),
        F.aggregate("pieces", nothing, mark)["spans"].alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    blocks = F.array_remove(F.split(formatted, r"<\|im_end\|>(?:<\|im_start\|>)?"), "")
    block_turns = lambda parts: F.transform(
        F.slice(parts, F.lit(2), F.size(parts) - 1),
        lambda t: F.struct(unescape(F.element_at(parts, 1)).alias("role"), unescape(t).alias("text")),
    )
    opened = F.transform(blocks, lambda b: F.split(F.regexp_replace(b, r"^<\|im_start\|>", ""), r"<\|im_sep\|>", -1))
    return F.flatten(F.transform(opened, block_turns))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the mask, unescaped and joined with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
