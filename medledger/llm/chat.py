"""Chat formatting whose text can be read back turn by turn, in DataFrame operations only.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. A text that holds such a mark, or a control
string of another common template, would be taken for one. Each
conversation is therefore read back by the template's grammar; if the turns
differ from the source, the conflicting places are escaped by a backslash
inside the control string, and the result is read back again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that tokenizers of chat models take for control tokens.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_AFTER_FIRST = "|".join(re.escape(c[1:]) for c in CONTROL)
_BARE = "|".join(re.escape(c) for c in CONTROL)


def escape(text: Column) -> Column:
    """Add a backslash behind the first character of every control string, also of one that has backslashes there."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_AFTER_FIRST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_AFTER_FIRST})", "$1$2$3")


def _role_line(role: Column) -> Column:
    """A role as one line: line feeds and backslashes are spelled out."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def _segments(turns: Column, written) -> Column:
    """The formatted text in order, in pieces that are learned or not."""
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(START), written(_role_line(t.role)), F.lit("\n")), F.lit(False)),
        segment(written(t.text), t.role == "assistant"),
        segment(F.lit(END), F.lit(False)))))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; null where it breaks the grammar."""
    parts = F.split(formatted, re.escape(START))
    bodies = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        line = F.substring_index(body, "\n", 1)
        skipped = F.length(line) + 1
        text = F.substring(body, skipped + 1, F.length(body) - skipped - len(END))
        well_formed = F.endswith(body, F.lit(END)) & ~F.rlike(F.concat(line, F.lit("\n"), text), F.lit(_BARE))
        return F.when(well_formed, F.struct(_role(unescape(line)).alias("role"), unescape(text).alias("text")))

    return F.transform(bodies, turn)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: its ID, ``formatted``, and ``segments``, the same text in pieces with the
    loss mask ``learned``: true for what an assistant says, without marks.

    Turns are ordered by ``turn``, then role and text; repeated rows are
    turns of their own. Null roles and texts count as empty, null turn numbers
    come first, and rows without a conversation ID form one conversation.
    Other columns are not read. A conversation becomes one string, so it must fit in memory.
    """
    empty = F.lit("")
    source = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), empty).alias("role"),
                 F.coalesce(F.col(text), empty).alias("text")).alias("said"))
    source = source.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conversation", F.transform("said", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
    plain = source.withColumn("segments", _segments(F.col("turns"), lambda t: t))
    same = F.coalesce(parse(_joined(F.col("segments"))) == F.col("turns"), F.lit(False))
    written = plain.select("conversation", "turns", F.when(same, F.col("segments")).otherwise(
        _segments(F.col("turns"), escape)).alias("segments"))
    written = written.withColumn("formatted", _joined(F.col("segments")))
    return written.select(
        F.col("conversation").alias(conversation),
        F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a conversation cannot be read back"))).alias("formatted"),
        "segments")


def read_chats(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What :func:`format_chats` wrote, as ``turns`` parsed from the text and ``learned``, the unescaped text under the loss mask."""
    learned = F.filter("segments", lambda s: s.learned)
    return chats.select(
        conversation, "formatted", parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(learned, lambda s: unescape(s.text)), "").alias("learned"))
