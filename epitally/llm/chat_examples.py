"""Turning conversations into training examples, one for each assistant reply.

A conversation is written as marked turns. Example ``n`` is the written text
up to the end of the n-th reply: all earlier turns are its context, and only
that reply is trained on. Every example is a whole text of its own, so their
size grows with the square of a conversation's length. Sorts and shuffles only
move what each example adds to the one before it.

Markers that occur inside texts get a backslash after their first character,
which ``unescaped`` takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The template's markers all begin with "<|"; the others are special tokens
#: of common vocabularies, which must not come out of a text either.
_CONTROL = r"(\||s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _joined(order: str, value: str) -> Column:
    """Concatenation of ``value`` over a group's rows by ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text).

    ``conv_id``, ``example`` (from 0), ``formatted`` (the whole example: all turns
    up to the reply), ``loss_start`` and ``loss_end`` (the reply, in characters of
    ``formatted``), ``start`` (characters that the example before it holds too),
    ``added`` (the text from there on) and ``last`` (it holds the whole
    conversation). Turns after the last reply make a row without a loss span, so
    that nothing of the conversation is missing.

    Turns are ordered by turn, role and text; repeated rows are turns of their
    own. A null role or text is an empty one; rows without a conv_id form one
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(TURN), escaped(role), F.lit(TEXT))
    written = turns.select(
        "conv_id", "turn", role.alias("role"), head.alias("head"), escaped(text).alias("body")
    ).withColumn("size", F.length("head") + F.length("body") + len(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    is_reply = F.col("role") == "assistant"
    placed = written.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.coalesce(F.count_if(is_reply).over(earlier), F.lit(0)).alias("example"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
        is_reply.alias("is_reply"),
        F.length("head").alias("head_size"),
        F.length("body").alias("body_size"),
        F.concat("head", "body", F.lit(END)).alias("written"),
    )
    reply_start = F.max(F.when(F.col("is_reply"), F.col("start") + F.col("head_size")))
    reply_size = F.max(F.when(F.col("is_reply"), F.col("body_size")))
    additions = placed.groupBy("conv_id", "example").agg(
        F.min("start").alias("start"),
        _joined("place", "written").alias("added"),
        reply_start.alias("loss_start"),
        (reply_start + reply_size).alias("loss_end"),
    )
    return with_context(additions)


def with_context(examples: DataFrame) -> DataFrame:
    """Put ``added`` of each example after that of all earlier ones: ``formatted``, and ``last``."""
    in_order = Window.partitionBy("conv_id").orderBy("example")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return examples.withColumns(
        {
            "formatted": F.array_join(F.collect_list("added").over(so_far), ""),
            "last": F.lead("example").over(in_order).isNull(),
        }
    )


def read_back(examples: DataFrame) -> DataFrame:
    """The conversations that ``prefix_examples`` has written, from its whole examples alone.

    ``conv_id``, ``turns`` (array of role and text), ``replies`` (all text under
    loss spans, unescaped, in order) and ``formatted`` (the written text).
    """
    reply = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    # Only the longest example goes on as a whole.
    read = examples.select(
        "conv_id",
        "example",
        F.when(F.col("last"), F.col("formatted")).alias("whole"),
        F.coalesce(unescaped(reply), F.lit("")).alias("reply"),
    )
    whole = read.groupBy("conv_id").agg(F.max("whole").alias("formatted"), _joined("example", "reply").alias("replies"))
    parts = F.split("formatted", r"<\|end\|>")
    turn = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda x: F.struct(
            unescaped(F.substring_index(F.substr(x, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescaped(F.substring_index(x, TEXT, -1)).alias("text"),
        ),
    )
    return whole.select("conv_id", turn.alias("turns"), "replies", "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the examples back, and digest what they hold per conversation."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(prefix_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
