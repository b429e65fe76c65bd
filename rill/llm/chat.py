"""Chat transcripts rebuilt from event logs and rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of a turn's start, of the text after the role, and of the turn's end.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: str | Column) -> Column:
    """``text`` with a backslash put into whatever could read as the start of a mark, ``<|``.

    Strings that already look escaped get one more, so ``unescaped`` gives
    every text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str | Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log of chat events into the messages that stand at its end.

    ``events`` has ``conv_id``, ``seq`` (the order of events in a
    conversation), ``message`` (the message an event belongs to, ordered as
    the conversation is), ``role``, ``kind`` and ``text``. Kinds are ``delta``
    (text to append), ``edit`` (text that replaces what the message held) and
    ``regenerate`` (the message starts again, with this text if it has any);
    any other kind is taken as ``delta``.

    Returns ``conv_id, message, role, text``. Null texts are empty; the role
    is that of the first event that has one, or empty. Events equal in
    ``seq`` are ordered by kind and text; an event delivered twice counts
    once. Other columns are left out.
    """
    restart = F.col("kind").isin("edit", "regenerate")
    folded = events.groupBy("conv_id", "message").agg(
        F.coalesce(F.max(F.when(restart, F.col("seq"))), F.min("seq")).alias("since"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("first"),
        F.array_sort(F.collect_set(F.struct(
            "seq", F.coalesce(~restart, F.lit(True)).alias("later"), F.coalesce("text", F.lit("")).alias("text")))).alias("parts"))
    standing = F.filter("parts", lambda part: part["seq"].isNull() | (part["seq"] >= F.col("since")))
    return folded.select("conv_id", "message", F.coalesce("first.role", F.lit("")).alias("role"),
                         F.array_join(F.transform(standing, lambda part: part["text"]), "").alias("text"))


def rendered(messages: DataFrame) -> DataFrame:
    """Render each conversation's messages, in order, as one marked-up string.

    Returns ``conv_id``, ``segments`` (``text`` and ``loss``, whether a model
    is trained on it: the assistant's texts only) and ``formatted``, all
    segments in a row. Roles and texts are escaped, so no text can pass for a
    mark. A message without text still has its marks. A conversation becomes
    one string, so it must fit in a row.
    """
    text = escaped("text")
    turn = F.struct("message", "role", F.array(
        F.struct(F.concat(F.lit(START), escaped("role"), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(text.alias("text"), (F.col("role") == LEARNED).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))).alias("segments"))
    turns = F.array_sort(F.collect_list(turn))
    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def parsed(formatted: str | Column) -> Column:
    """The turns of a rendered string: an array of ``role`` and ``text``, as they were."""
    parts = F.split(formatted, r"<\|end\|>")
    whole = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(whole, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(START) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(part, TEXT, -1)).alias("text")))


def learned(segments: str | Column) -> Column:
    """All text under the loss mask, as it was, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def transcripts(events: DataFrame) -> DataFrame:
    """Render the conversations of an event log and describe what the renderings say when read back."""
    read = rendered(final_messages(events)).select(
        "conv_id", parsed("formatted").alias("turns"), learned("segments").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
