"""Chat logs as training text with a loss mask.

A log is a list of events. ``message`` opens a message, ``delta`` adds streamed text to the
latest message of its turn, ``edit`` and ``regenerate`` put a new text in its place, which
later deltas may continue. The final messages of a conversation are then rendered in turn
order. One conversation becomes one row, since it is one training example.

The template puts ``<s>``, the role and a line break before each text and ``</s>`` after it.
Control strings inside a text, also those of other common templates, get a backslash behind
their first character, one more if they have some already, so they can neither end a turn
nor be lost: reading takes one away again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings that tokenizers of chat models read as control tokens, without their first character.
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|[a-z_]+\|>)"
START, END = "<s>", "</s>"


def escaped(text: Column) -> Column:
    """``text`` with its control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The exact inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``events`` (conv_id, seq, turn, kind, role, text) into (conv_id, turn, seq, role, text).

    A message keeps the seq of its first event.
    Events of one seq follow each other in order of kind and text. A delta or an edit before
    any message of its turn opens one. A null text is empty; a null role takes the last known one.
    """
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("seq", "kind", "text")
    up_to_now = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens, renews = F.col("kind") == "message", F.col("kind").isin("message", "edit", "regenerate")
    numbered = events.withColumns(
        {
            "message": F.sum(F.when(opens, 1).otherwise(0)).over(up_to_now),
            "version": F.sum(F.when(renews, 1).otherwise(0)).over(up_to_now),
            "place": F.row_number().over(in_turn),
        }
    )
    versions = numbered.groupBy("conv_id", "turn", "message", "version").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("place", "role")))["role"].alias("role"),
        F.min("seq").alias("seq"),
    )
    return (
        versions.groupBy("conv_id", "turn", "message")
        .agg(
            F.max(F.struct("version", F.array_join("parts.text", "").alias("text")))["text"].alias("text"),
            F.max(F.when(F.col("role").isNotNull(), F.struct("version", "role")))["role"].alias("role"),
            F.min("seq").alias("seq"),
        )
        .select("conv_id", "turn", "seq", "role", "text")
    )


def as_events(messages: DataFrame) -> DataFrame:
    """A log that opens each of ``messages`` (conv_id, turn, role, text) once."""
    return messages.select("conv_id", F.lit(0).alias("seq"), "turn", F.lit("message").alias("kind"), "role", "text")


def rendered(messages: DataFrame, learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """(conv_id, segments) of ``messages`` (conv_id, turn, role, text), one row a conversation.

    ``segments`` holds the training text in pieces, each with ``loss``: whether a model
    learns to write it. Messages come in order of turn, those without one last. Within a turn
    they come in order of ``seq``, if there is such a column, then of role and text, repeated
    ones included. A null text is empty and so is a null role.
    """
    seq = F.col("seq") if "seq" in messages.columns else F.lit(0)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = F.struct(F.col("turn").isNull().alias("late"), "turn", seq.alias("seq"), role.alias("role"), text.alias("text"))
    turns = F.array_sort(F.collect_list(ordered))

    def pieces(turn: Column) -> Column:
        mark = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        parts = ((mark, F.lit(False)), (escaped(turn["text"]), turn["role"].isin(*learn)), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    grouped = messages.groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(segments["text"], "")


def learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Array of (role, text) from a rendered conversation."""
    turns = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
        ),
    )


def round_trip(conversations: DataFrame) -> DataFrame:
    """Render the final messages of ``conversations`` and describe what can be read back from the result.

    ``conversations`` is a log of events or, without the columns ``seq`` and ``kind``, a table of messages.
    Per conversation: the number of turns and a digest of their roles and texts, length and
    digest of what a model learns, and the length of the training text.
    """
    events = conversations if {"seq", "kind"} <= set(conversations.columns) else as_events(conversations)
    text = rendered(final_messages(events)).select("conv_id", learned(F.col("segments")).alias("loss"), formatted(F.col("segments")).alias("formatted"))
    turns = text.select("*", read_turns(F.col("formatted")).alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
