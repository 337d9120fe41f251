"""Turn conversations into training examples, one for each assistant reply, with DataFrame functions only.

Every turn is written as ``<turn>``, its role, a line feed, its text,
``</turn>`` and a line feed. An example is the conversation up to the end of
one reply; only that reply is trainable. Inside roles and texts a backslash
is doubled, and the template's own strings get one backslash after their
``<``. No text can therefore end its turn or open another one, and
``unescaped`` gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
TRAINABLE_ROLE = "assistant"

#: What may not stand in a role or text as it is, and what is written for it. The line feed ends a role.
_TEXT_ESCAPES = {"<turn>": "<\\turn>", "</turn>": "<\\/turn>"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": "<\\n>"}


def _escaped(value: Column, escapes: dict[str, str]) -> Column:
    out = F.replace(F.coalesce(value, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for plain, safe in escapes.items():
        out = F.replace(out, F.lit(plain), F.lit(safe))
    return out


def _unescaped(value: Column, escapes: dict[str, str]) -> Column:
    for plain, safe in escapes.items():
        value = F.replace(value, F.lit(safe), F.lit(plain))
    return F.replace(value, F.lit("\\\\"), F.lit("\\"))


def unescaped(text: Column) -> Column:
    """The text of a turn, or a part of it under the loss mask, as it was before formatting."""
    return _unescaped(text, _TEXT_ESCAPES)


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``example`` numbers a conversation's rows from 1. ``text`` holds all turns
    up to and with the reply; ``loss_start`` (from 0) and ``loss_chars`` say
    which characters of it are trainable. Turns after the last reply come as
    one more row without trainable characters, so that nothing is lost; leave
    it out with ``loss_chars is not null``.

    Turns are ordered by ``turn`` (NULL first), then role and text; a repeated
    row is a repeated turn. A NULL role or text counts as empty, and rows
    without ``conv_id`` are one conversation. No turns give no rows. An
    example holds its whole context, so its size is that of the conversation;
    the examples of one conversation are cut from one text, row by row, and
    are only shuffled if the caller does so.
    """
    head = F.concat(F.lit(OPEN), _escaped(F.col("role"), _ROLE_ESCAPES), F.lit("\n"))
    written = conversations.select("conv_id", "turn", "role", "text", head.alias("head"), _escaped(F.col("text"), _TEXT_ESCAPES).alias("body"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.select(
        "conv_id",
        F.row_number().over(in_order).alias("no"),
        F.concat("head", "body", F.lit(CLOSE)).alias("formatted"),
        F.sum(F.length("head") + F.length("body") + len(CLOSE)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.when(F.col("role") == TRAINABLE_ROLE, F.length("body").cast("long")).alias("loss_chars"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("no", "formatted"))), lambda x: x["formatted"]), "").alias("whole"),
        F.sort_array(F.collect_list(F.struct("no", "end", "loss_chars"))).alias("turns"),
    )
    ends = F.filter("turns", lambda t: t["loss_chars"].isNotNull() | (t["no"] == F.size("turns")))
    return whole.select("conv_id", "whole", F.posexplode(ends).alias("at", "turn")).select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        F.substring("whole", F.lit(1), F.col("turn.end").cast("int")).alias("text"),
        (F.col("turn.end") - len(CLOSE) - F.col("turn.loss_chars")).alias("loss_start"),
        F.col("turn.loss_chars").alias("loss_chars"),
    )


def turns_of(text: Column) -> Column:
    """Read the turns of an example's ``text`` back: an array of ``role`` and ``text``."""
    parts = F.split(text, CLOSE)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(_unescaped(F.substring(role, F.lit(len(OPEN) + 1), F.length(role)), _ROLE_ESCAPES).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: digests of all turns and of all trainable text.

    A conversation's last example holds all its turns. ``turns_sha256`` is taken
    over role, line feed, text and line feed of each; ``loss_sha256`` over what
    the loss masks of all examples cover, one after the other. ``formatted_chars``
    is the size of all examples together.
    """
    loss = unescaped(F.substring("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int")))
    read = examples.groupBy("conv_id").agg(
        turns_of(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
